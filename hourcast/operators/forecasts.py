"""Analyses of the fact table's overlapping forecasts: their versions, spells of rain, errors by lead time and their correction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.fetch import FORECAST_TIMEZONE
from hourcast.functions.time import zoneless
from hourcast.schemas import LOADED_MEASURES

HOUR = "interval '1' hour"
COMPARED_MEASURES = ("temperature_2m", "precipitation", "wind_speed_10m", "pressure_msl")


def rain_spells(fact: DataFrame) -> DataFrame:
    """Each city's spells of wet hours, neighbours at most an hour apart, in the latest forecast of every hour.

    Spells are first found within each day of a city, so no task holds a city's
    whole history. Only those at the start or end of a day's hours can go on in the
    next one; these few are joined up in a second step.
    """
    latest = fact.filter(F.col("city_id").isNotNull()).groupBy("city_id", "observation_time").agg(
        F.max(F.struct("ingestion_time", "precipitation")).alias("l")
    )
    hours = latest.select("city_id", "observation_time", F.to_date("observation_time").alias("day"), F.col("l.precipitation").alias("rain"))
    in_day = Window.partitionBy("city_id", "day").orderBy("observation_time")
    wet = F.coalesce(F.col("rain") > 0, F.lit(False))
    goes_on = F.lag("wet").over(in_day) & (F.col("observation_time") - F.lag("observation_time").over(in_day) <= F.expr(HOUR))
    marked = hours.withColumn("wet", wet).select(
        "*", F.coalesce(goes_on, F.lit(False)).alias("goes_on"),
        (F.row_number().over(in_day) == 1).alias("opens"), F.lead("wet").over(in_day).isNull().alias("closes"),
    )
    number = F.count_if(F.col("wet") & ~F.col("goes_on")).over(in_day)
    parts = marked.withColumn("spell", number).filter("wet").groupBy("city_id", "day", "spell").agg(
        F.min("observation_time").alias("spell_start"), F.max("observation_time").alias("spell_end"), F.count(F.lit(1)).alias("hours"),
        F.sum("rain").alias("total_precipitation"), F.max("rain").alias("peak_precipitation"),
        F.bool_or("opens").alias("opens"), F.bool_or("closes").alias("closes"),
    )
    at_border = F.col("opens") | F.col("closes")
    in_order = Window.partitionBy("city_id").orderBy("spell_start")
    joins = F.col("opens") & F.lag("closes").over(in_order) & (F.col("spell_start") - F.lag("spell_end").over(in_order) <= F.expr(HOUR))
    border = parts.filter(at_border).withColumn("begins", ~F.coalesce(joins, F.lit(False)))
    joined = border.withColumn("spell", F.count_if("begins").over(in_order)).groupBy("city_id", "spell").agg(
        F.min("spell_start").alias("spell_start"), F.max("spell_end").alias("spell_end"), F.sum("hours").alias("hours"),
        F.sum("total_precipitation").alias("total_precipitation"), F.max("peak_precipitation").alias("peak_precipitation"),
    )
    columns = ["city_id", "spell_start", "spell_end", "hours", F.col("total_precipitation").cast("decimal(16,2)"), "peak_precipitation"]
    return parts.filter(~at_border).select(*columns).unionByName(joined.select(*columns))


def lead_days(observation_time: Column, ingestion_time: Column, timezone: str = FORECAST_TIMEZONE) -> Column:
    """Calendar days from a fetch (UTC clock) to a forecast hour (local wall clock)."""
    fetched = F.convert_timezone(F.lit("UTC"), F.lit(timezone), ingestion_time)
    return F.datediff(F.to_date(observation_time), F.to_date(fetched))


def forecast_error_by_lead(fact: DataFrame, measures: tuple[str, ...] = COMPARED_MEASURES) -> DataFrame:
    """Bias, mean absolute error and root mean square error of each measure by days of lead.

    The last forecast of an hour is taken as the truth if it was made on that
    day; every earlier one is compared with it. All measures are summed up in one
    row per lead time before they are put below each other.
    """
    rows = fact.filter(F.col("city_id").isNotNull()).select("city_id", "observation_time", "ingestion_time", *measures)
    last = rows.groupBy("city_id", "observation_time").agg(F.max(F.struct("ingestion_time", *measures)).alias("truth"))
    last = last.filter(lead_days(F.col("observation_time"), F.col("truth.ingestion_time")) <= 0)
    pairs = rows.join(last, ["city_id", "observation_time"]).filter(F.col("ingestion_time") < F.col("truth.ingestion_time"))
    lead = lead_days(F.col("observation_time"), F.col("ingestion_time")).cast("int").alias("lead_days")
    errors = pairs.select(lead, *[(F.col(m) - F.col(f"truth.{m}")).cast("double").alias(m) for m in measures])
    wide = errors.groupBy("lead_days").agg(*[
        F.struct(
            F.lit(m).alias("measure"), F.count(m).alias("pairs"), F.avg(m).alias("bias"),
            F.avg(F.abs(m)).alias("mean_abs_error"), F.sqrt(F.avg(F.col(m) * F.col(m))).alias("rmse"),
        ).alias(m) for m in measures
    ])
    long = wide.select("lead_days", F.explode(F.array(*measures)).alias("e")).filter("e.pairs > 0")
    return long.select("e.measure", "lead_days", "e.pairs", "e.bias", "e.mean_abs_error", "e.rmse")


def forecast_versions(fact: DataFrame) -> DataFrame:
    """The distinct forecasts of each city and hour in turn, each with the time from which, and until which, it held.

    Fetches in a row that agree in all measures are one version; a forecast that
    comes back after another one is a new version. Everything happens in one
    shuffle and one sort by city and hour, a group being the fetches of one hour.
    """
    key = ["city_id", "observation_time"]
    of_hour = Window.partitionBy(*key)
    in_turn = of_hour.orderBy("ingestion_time", "id")
    values = F.struct(*LOADED_MEASURES)
    fetches = fact.filter(F.col("city_id").isNotNull()).select(
        *key, "ingestion_time", *LOADED_MEASURES, F.row_number().over(in_turn).alias("place"),
        values.eqNullSafe(F.lag(values).over(in_turn)).alias("unchanged"), F.count(F.lit(1)).over(of_hour).alias("fetches"),
    )
    by_place = of_hour.orderBy("place")
    end = F.coalesce(F.lead("place").over(by_place), F.col("fetches") + 1)
    return fetches.filter(~F.col("unchanged")).select(
        *key, F.col("ingestion_time").alias("valid_from"), F.lead("ingestion_time").over(by_place).alias("valid_to"),
        (end - F.col("place")).cast("bigint").alias("n_fetches"), *LOADED_MEASURES,
    )


#: Days of fetches before the cutoff that a correction learns from: long enough for every hour of the day, short enough for one season.
LEARNED_DAYS = 14
#: Fetches of a city at an hour of the day that make it a usual temperature.
MIN_FETCHES = 5
#: Forecasts this many degrees from the usual temperature are taken for faults of the service.
MAX_DEVIATION = 15.0
#: Weight of the assumption that forecasts are right, in squared degrees; it fades as pairs of forecast and truth come in.
PRIOR_WEIGHT = 20.0


def correct_temperatures(fact: DataFrame, cutoff: dt.datetime | None = None) -> DataFrame:
    """``id`` and ``corrected_temperature`` of all forecasts fetched from ``cutoff`` on (by default the last 7 days).

    Forecasts scatter the more, the further they look ahead. So each is moved
    towards what is usual in its city at that hour of the day, by as much as
    would have been best for earlier forecasts with its lead time. Both are
    learned from rows fetched before the cutoff only. A city unknown by then
    keeps its forecasts.
    """
    if cutoff is None:
        latest = fact.agg(F.max("ingestion_time")).first()[0]
        cutoff = (latest or dt.datetime(1970, 1, 1)) - dt.timedelta(days=7)
    fetched = F.col("ingestion_time")
    rows = fact.filter(F.col("city_id").isNotNull() & F.col("temperature_2m").isNotNull()).select(
        "id", "city_id", "observation_time", "ingestion_time", F.col("temperature_2m").cast("double").alias("forecast"),
        F.hour("observation_time").alias("hour"), lead_days(F.col("observation_time"), fetched).alias("lead"),
    )
    past = rows.filter((fetched < zoneless(cutoff)) & (fetched >= zoneless(cutoff - dt.timedelta(days=LEARNED_DAYS))))
    usual = past.groupBy("city_id", "hour").agg(F.median("forecast").alias("usual"), F.count(F.lit(1)).alias("n"))
    usual = usual.filter(F.col("n") >= MIN_FETCHES).drop("n")

    last = past.groupBy("city_id", "observation_time").agg(F.max(F.struct("ingestion_time", "lead", "forecast")).alias("truth"))
    pairs = past.join(last.filter("truth.lead <= 0"), ["city_id", "observation_time"]).filter("ingestion_time < truth.ingestion_time")
    off, truly_off = F.col("forecast") - F.col("usual"), F.col("truth.forecast") - F.col("usual")
    likely = (F.abs(off) <= MAX_DEVIATION) & (F.abs(truly_off) <= MAX_DEVIATION)
    trust = pairs.join(usual, ["city_id", "hour"]).filter(likely).groupBy("lead").agg(
        ((F.sum(off * truly_off) + PRIOR_WEIGHT) / (F.sum(off * off) + PRIOR_WEIGHT)).alias("trust")
    )
    new = rows.filter(fetched >= zoneless(cutoff)).join(usual, ["city_id", "hour"], "left").join(trust, "lead", "left")
    moved = F.col("usual") + F.when(F.abs(off) <= MAX_DEVIATION, off * F.coalesce("trust", F.lit(1.0))).otherwise(0.0)
    return new.select("id", F.coalesce(moved, "forecast").alias("corrected_temperature"))
