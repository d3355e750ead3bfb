"""Report jobs: the monitoring dashboard refresh and the exploratory analysis."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.time import zoneless
from hourcast.operators import analytics, monitoring as mon
from hourcast.operators.flatten import flatten_lenient
from hourcast.session import new_workspace
from hourcast.sources.tables import read_table

PANEL_COLUMNS = ("panel", "metric", "label", "sample_time", "value", "band")


def _panel(df: DataFrame, panel: str, band: Column | None = None, metric: Column | None = None) -> DataFrame:
    return df.select(
        F.lit(panel).alias("panel"),
        (metric if metric is not None else F.col("metric")).alias("metric"),
        F.col("label"),
        F.col("sample_time"),
        F.col("value").cast("double").alias("value"),
        (band if band is not None else F.lit(None).cast("string")).alias("band"),
    )


def dashboard_panels(samples: DataFrame, runs: DataFrame, end: dt.datetime | None = None,
                     span: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """All nine monitoring panels over the trailing ``span``, as one long table.

    Raw documents, processed rows and the staging backlog (last values);
    the processing ratio (last value, with its colour band); raw and
    processed rows per city (last values); volume over time (15-second
    steps); collection errors (last value per source, with its band); and
    the last successful collection.
    """
    end = end if end is not None else mon.latest_sample_time(samples)
    latest = mon.latest_value(samples, end, span)
    stats = {
        mon.RAW_TOTAL: "raw_documents",
        mon.PROCESSED_TOTAL: "processed_rows",
        mon.STAGING_UNPROCESSED: "staging_unprocessed",
        mon.RAW_BY_CITY: "raw_by_city",
        mon.PROCESSED_BY_CITY: "processed_by_city",
    }
    panel_name = F.lit(None).cast("string")
    for metric, name in stats.items():
        panel_name = F.when(F.col("metric") == metric, F.lit(name)).otherwise(panel_name)
    stat_panels = latest.filter(F.col("metric").isin(*stats)).select(
        panel_name.alias("panel"), "metric", "label", "sample_time",
        F.col("value").cast("double").alias("value"), F.lit(None).cast("string").alias("band"),
    )
    banded = mon.banded_panels(samples)
    if end is not None:
        banded = banded.filter(F.col("sample_time").between(
            zoneless(end - span), zoneless(end)))
    last_banded = banded.groupBy("panel", "label").agg(F.max(F.struct("sample_time", "value", "band")).alias("l"))
    band_panels = last_banded.select(
        "panel",
        F.when(F.col("panel") == "processing_ratio", F.lit("processing_ratio_percent"))
        .otherwise(F.lit(mon.COLLECTION_ERRORS)).alias("metric"),
        "label",
        F.col("l.sample_time").alias("sample_time"),
        F.col("l.value").alias("value"),
        F.col("l.band").alias("band"),
    )
    volume = mon.volume_over_time(samples, end, span).withColumnRenamed("window_start", "sample_time")
    last = mon.last_collection(runs).select(
        F.lit("last_collection").alias("panel"),
        F.lit(mon.LAST_COLLECTION).alias("metric"),
        F.lit(None).cast("string").alias("label"),
        F.col("last_success").alias("sample_time"),
        (F.col("epoch_ms") / 1000.0).alias("value"),
        F.lit(None).cast("string").alias("band"),
    )
    return (
        stat_panels.unionByName(band_panels)
        .unionByName(_panel(volume, "volume_over_time"))
        .unionByName(last)
    )


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh every monitoring panel from the sample history and collection attempts."""
    return dashboard_panels(read_table(spark, tables_dir, "metric_samples"), read_table(spark, tables_dir, "collector_runs"))


REPORT_COLUMNS = ("section", "city", "measure", "name", "value")


def _long(df: DataFrame, section: str, names: list[str], city: Column | None = None,
          measure: Column | None = None) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        (city if city is not None else F.lit(None).cast("string")).alias("city"),
        (measure if measure is not None else F.lit(None).cast("string")).alias("measure"),
        F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).cast("double").alias("value")) for n in names])).alias("kv"),
    ).select("section", "city", "measure", "kv.name", "kv.value")


def analysis_report(spark: SparkSession, raw: DataFrame, folder: str, measure: str = "precipitation") -> DataFrame:
    """The exploratory analysis end to end, as one long table of results.

    The lenient flatten is written once to ``folder`` and every section reads
    that table, so the nested documents are scanned and exploded only once.
    The per-city series is written beside it (it is as long as the frame).
    Sections: documents per city with rank, the summary, median and
    histogram of ``measure``, and box statistics per city.
    """
    frame_path = f"{folder}/analysis_frame"
    flatten_lenient(raw).write.mode("overwrite").parquet(frame_path)
    frame = spark.read.parquet(frame_path)
    analytics.city_series(frame).write.mode("overwrite").parquet(f"{folder}/city_series")

    ranks = analytics.rank_cities(raw)
    summary = analytics.summary_stats(frame, measure)
    median = analytics.median_value(frame, measure)
    hist = analytics.histogram(frame, measure)
    box = analytics.box_stats(frame)
    series_rows = spark.read.parquet(f"{folder}/city_series").agg(F.count(F.lit(1)).alias("rows"))
    return (
        _long(ranks, "documents_by_city", ["n", "rank"], city=F.col("city"))
        .unionByName(_long(summary, "summary", ["n", "min", "max", "mean", "std"], measure=F.lit(measure)))
        .unionByName(_long(median, "median", ["median"], measure=F.lit(measure)))
        .unionByName(
            _long(hist, "histogram", ["lo_edge", "hi_edge", "n"], measure=F.format_string("%s bin %02d", F.lit(measure), F.col("bin")))
        )
        .unionByName(_long(box, "box", ["n", "q1", "median", "q3", "whisker_lo", "whisker_hi"], city=F.col("city"),
                           measure=F.col("measure")))
        .unionByName(_long(series_rows, "city_series", ["rows"]))
    )


def forecast_analysis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the exploratory analysis over every raw document."""
    folder = new_workspace(spark, "analysis")
    return analysis_report(spark, read_table(spark, tables_dir, "raw_forecasts"), folder)
