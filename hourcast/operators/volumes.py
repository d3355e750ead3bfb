"""Volumes and fact-table reports: counts per table and city, ratios,
duplicates, late documents and the per-hour views of overlapping forecasts.

All of them aggregate with map-side partial aggregation; the dimension is
joined after aggregating, so only one row per city crosses the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.functions.time import seconds_between
from hourcast.schemas import HOURS_PER_DOCUMENT, LOADED_MEASURES
from hourcast.session import broadcast_if_small


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "n")


def table_counts(raw: DataFrame, staging: DataFrame, fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Row count of the raw, staging, fact and dimension tables."""
    return (
        _count(raw, "raw")
        .unionByName(_count(staging, "staging"))
        .unionByName(_count(fact, "fact"))
        .unionByName(_count(dim, "dimension"))
    )


def raw_count_by_city(docs: DataFrame) -> DataFrame:
    """Documents per stored city text; NULL is one group, text compared exactly."""
    return docs.groupBy("city").agg(F.count(F.lit(1)).alias("n"))


def fact_count_by_city(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows per dimension city; a city without rows is absent."""
    per_id = fact.filter(F.col("city_id").isNotNull()).groupBy("city_id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.join(broadcast_if_small(dim.select("city_id", "city_name")), "city_id").select("city_name", "n")


def staging_backlog(staging: DataFrame) -> DataFrame:
    """Staging size and rows still waiting (processed FALSE) in one pass."""
    return staging.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("processed") == F.lit(False)).alias("unprocessed"),
    )


def processing_ratio(fact: DataFrame, raw: DataFrame, hours: int = HOURS_PER_DOCUMENT) -> DataFrame:
    """Fact rows against ``raw documents * hours``, in percent; NULL without documents."""
    f = fact.agg(F.count(F.lit(1)).alias("fact_rows"))
    r = raw.agg(F.count(F.lit(1)).alias("raw_documents"))
    return f.crossJoin(r).select(
        "fact_rows",
        "raw_documents",
        F.try_divide(F.col("fact_rows") * 100.0, F.col("raw_documents") * float(hours)).alias("ratio_percent"),
    )


def processing_ratio_by_city(
    raw: DataFrame, fact: DataFrame, dim: DataFrame, hours: int = HOURS_PER_DOCUMENT
) -> DataFrame:
    """Per dimension city: documents whose city text equals its name, fact rows and ratio."""
    docs = raw.groupBy(F.col("city").alias("city_name")).agg(F.count(F.lit(1)).alias("documents"))
    rows = fact.groupBy("city_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    base = broadcast_if_small(dim.select("city_id", "city_name"))
    out = base.join(docs, "city_name", "left").join(rows, "city_id", "left")
    documents = F.coalesce(F.col("documents"), F.lit(0)).cast("bigint")
    fact_rows = F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint")
    return out.select(
        "city_name",
        documents.alias("documents"),
        fact_rows.alias("fact_rows"),
        F.try_divide(fact_rows * 100.0, documents * float(hours)).alias("ratio"),
    )


def duplicate_documents(docs: DataFrame) -> DataFrame:
    """Ids stored more than once, with their number of copies."""
    return (
        docs.groupBy("_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def retried_fetches(docs: DataFrame) -> DataFrame:
    """(run, city) pairs that stored several distinct documents, as retries do."""
    return (
        docs.filter(F.col("city").isNotNull())
        .groupBy("dag_run_id", "city")
        .agg(
            F.count_distinct("_id").alias("documents"),
            F.min("ingestion_timestamp").alias("first_ingestion"),
            F.max("ingestion_timestamp").alias("last_ingestion"),
        )
        .filter(F.col("documents") > 1)
    )


def late_documents(docs: DataFrame) -> DataFrame:
    """Documents whose run date lies a day or more before their fetch date."""
    run_date = F.try_to_date(F.col("execution_date"), "yyyy-MM-dd")
    ingested_on = F.to_date(F.col("ingestion_timestamp"))
    rows = docs.select(
        "_id",
        run_date.alias("execution_date"),
        ingested_on.alias("ingested_on"),
    ).filter(F.col("execution_date").isNotNull())
    late = rows.select(
        "_id",
        "execution_date",
        "ingested_on",
        F.datediff("ingested_on", "execution_date").cast("int").alias("days_late"),
    ).filter(F.col("days_late") >= 1)
    # Copies of one id are identical; keep one.
    return late.dropDuplicates(["_id"])


def fact_with_city(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows with their city names; NULL or unknown city ids drop out."""
    names = broadcast_if_small(dim.select("city_id", "city_name"))
    return fact.join(names, "city_id").select(
        "id", "city_name", "observation_time", "ingestion_time", *LOADED_MEASURES, "source_doc_id"
    )


def approx_distinct_hours(fact: DataFrame) -> DataFrame:
    """Rows and distinct forecast hours per city.

    The count is exact: a city's hours are few next to its rows, so they are
    combined map-side and one scan is enough at any size.
    """
    per_hour = (
        fact.filter(F.col("city_id").isNotNull())
        .groupBy("city_id", "observation_time")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_hour.groupBy("city_id").agg(
        F.sum("n").alias("rows"), F.count("observation_time").alias("approx_hours")
    )


def _latest_per_hour(fact: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """Per (city_id, observation_time): count and the row with the latest ingestion.

    ``max`` over a struct led by ``ingestion_time`` picks the latest row with
    partial aggregation, instead of sorting each key's rows in a window.
    """
    latest = F.max(F.struct(F.col("ingestion_time"), *[F.col(m) for m in measures]))
    return (
        fact.filter(F.col("city_id").isNotNull())
        .groupBy("city_id", "observation_time")
        .agg(F.count(F.lit(1)).alias("n_forecasts"), latest.alias("latest"))
    )


def latest_forecast_per_hour(fact: DataFrame) -> DataFrame:
    """The most recently fetched forecast of every city and hour."""
    measures = ("temperature_2m", "precipitation", "wind_speed_10m", "relative_humidity_2m")
    agg = _latest_per_hour(fact, measures)
    return agg.select(
        "city_id",
        "observation_time",
        "n_forecasts",
        F.col("latest.ingestion_time").alias("latest_ingestion"),
        *[F.col(f"latest.{m}").alias(m) for m in measures],
    )


def daily_city_summary(fact: DataFrame) -> DataFrame:
    """Daily weather per city from the latest forecast of each hour."""
    latest = _latest_per_hour(fact, ("temperature_2m", "precipitation")).select(
        "city_id",
        F.to_date("observation_time").alias("day"),
        F.col("latest.temperature_2m").alias("t"),
        F.col("latest.precipitation").alias("p"),
    )
    return latest.groupBy("city_id", "day").agg(
        F.count(F.lit(1)).alias("hours"),
        F.min("t").alias("min_temperature"),
        F.max("t").alias("max_temperature"),
        F.avg(F.col("t").cast("double")).alias("mean_temperature"),
        F.sum("p").cast("decimal(16,2)").alias("total_precipitation"),
    )


def forecast_revisions(fact: DataFrame) -> DataFrame:
    """How forecasts of one city and hour changed between fetches (keys fetched twice or more)."""
    return (
        fact.filter(F.col("city_id").isNotNull())
        .groupBy("city_id", "observation_time")
        .agg(
            F.count(F.lit(1)).alias("n_forecasts"),
            F.min("ingestion_time").alias("first_ingestion"),
            F.max("ingestion_time").alias("last_ingestion"),
            F.min("temperature_2m").alias("min_temperature"),
            F.max("temperature_2m").alias("max_temperature"),
            F.max_by("temperature_2m", "ingestion_time").alias("last_t"),
            F.min_by("temperature_2m", "ingestion_time").alias("first_t"),
        )
        .filter(F.col("n_forecasts") >= 2)
        .select(
            "city_id",
            "observation_time",
            "n_forecasts",
            "first_ingestion",
            "last_ingestion",
            "min_temperature",
            "max_temperature",
            (F.col("max_temperature") - F.col("min_temperature")).cast("decimal(6,2)").alias("temperature_spread"),
            (F.col("last_t") - F.col("first_t")).cast("decimal(6,2)").alias("last_minus_first"),
        )
    )


def document_horizons(docs: DataFrame) -> DataFrame:
    """Documents by forecast horizon: how many hours their time arrays hold.

    The processing ratio assumes a fixed number of hours per document; this
    shows how far the stored documents depart from it. ``hours`` is NULL for
    documents without a time array.
    """
    hours = F.array_size("data.hourly.time").cast("int")
    counts = docs.groupBy(hours.alias("hours")).agg(F.count(F.lit(1)).alias("documents"))
    total = counts.agg(F.sum("documents").alias("total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "hours", "documents", (F.col("documents") / F.col("total")).alias("share")
    )


def load_latency_by_day(fact: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Delay between fetching a forecast and loading it, per ingestion day.

    ``lag`` is ``created_at - ingestion_time`` in seconds; rows without
    ``created_at`` count in ``rows`` only. ``late_rows`` are those loaded more
    than ``late_after_s`` seconds after their fetch.
    """
    lag = seconds_between(F.col("ingestion_time"), F.col("created_at")).cast("double")
    return (
        fact.select(F.to_date("ingestion_time").alias("day"), lag.alias("lag"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("lag").alias("loaded_rows"),
            F.min("lag").alias("min_lag_s"),
            F.avg("lag").alias("mean_lag_s"),
            F.max("lag").alias("max_lag_s"),
            F.count_if(F.col("lag") > late_after_s).alias("late_rows"),
        )
    )
