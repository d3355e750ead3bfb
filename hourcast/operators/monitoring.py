"""Monitoring over the metric-sample history and the collection attempts.

Samples are long rows ``(sample_time, metric, label, value)``; a series is a
``(metric, label)`` pair, NULL label included. The dashboard's reducers
(last value, bands, windows, running totals) become aggregations here.

Running computations over time (error totals, outage streaks, held gauge
values) would naively need one window over each series' whole history, i.e.
one task per series however long the history grows. They are instead split
by calendar day: a window per (series, day) does the in-day work, and a
second, tiny window over per-day summaries carries state from earlier days.
No task ever holds more than one series-day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.time import epoch_seconds, zoneless
from hourcast.schemas import HOURS_PER_DOCUMENT
from hourcast.session import broadcast_if_small

SERIES = ("metric", "label")
RAW_TOTAL = "forecast_raw_documents_total"
RAW_BY_CITY = "forecast_raw_documents_by_city"
PROCESSED_TOTAL = "forecast_processed_rows_total"
PROCESSED_BY_CITY = "forecast_processed_rows_by_city"
STAGING_TOTAL = "forecast_staging_rows_total"
STAGING_UNPROCESSED = "forecast_staging_unprocessed_total"
COLLECTION_ERRORS = "forecast_collection_errors_total"
LAST_COLLECTION = "forecast_last_collection_timestamp"

VOLUME_METRICS = (RAW_TOTAL, PROCESSED_TOTAL, RAW_BY_CITY, PROCESSED_BY_CITY)


def epoch_millis(ts: Column) -> Column:
    """Milliseconds from 1970-01-01 to a zoneless time read as UTC, truncated."""
    return (epoch_seconds(ts) * 1000).cast("long")


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned window of ``seconds`` holding a zoneless time."""
    return ts - F.make_dt_interval(secs=F.pmod(epoch_seconds(ts), F.lit(seconds)).cast("decimal(18,6)"))


def latest_sample_time(samples: DataFrame) -> dt.datetime | None:
    """Greatest sample_time of the table: the default end of a dashboard range."""
    return samples.agg(F.max("sample_time")).first()[0]


def _latest(value_col: str = "value", time_col: str = "sample_time") -> Column:
    """Struct of the latest non-NULL sample; the greatest value wins a tie in time."""
    return F.max(F.when(F.col(value_col).isNotNull(), F.struct(F.col(time_col).alias("t"), F.col(value_col).alias("v"))))


def latest_value(samples: DataFrame, end: dt.datetime | None = None, span: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Last non-NULL value of every series with one in ``[end - span, end]``."""
    end = end if end is not None else latest_sample_time(samples)
    if end is None:
        return samples.limit(0).select(*SERIES, "sample_time", "value")
    in_range = samples.filter(
        F.col("sample_time").between(zoneless(end - span), zoneless(end)) & F.col("value").isNotNull()
    )
    last = in_range.groupBy(*SERIES).agg(_latest().alias("l"))
    return last.select(*SERIES, F.col("l.t").alias("sample_time"), F.col("l.v").alias("value"))


def volume_over_time(
    samples: DataFrame,
    end: dt.datetime | None = None,
    span: dt.timedelta = dt.timedelta(hours=1),
    step_seconds: int = 15,
    metrics: tuple[str, ...] = VOLUME_METRICS,
) -> DataFrame:
    """Volumes over ``(end - span, end]`` in epoch-aligned steps, in total and per city.

    Each (window, series) keeps the value of its latest non-NULL sample;
    windows without one are absent rather than zero.
    """
    end = end if end is not None else latest_sample_time(samples)
    if end is None:
        return samples.limit(0).select(F.col("sample_time").alias("window_start"), *SERIES, "value")
    rows = samples.filter(
        (F.col("sample_time") > zoneless(end - span))
        & (F.col("sample_time") <= zoneless(end))
        & F.col("metric").isin(*metrics)
        & F.col("value").isNotNull()
    )
    windows = rows.groupBy(window_start(F.col("sample_time"), step_seconds).alias("window_start"), *SERIES).agg(
        _latest().alias("l")
    )
    return windows.select("window_start", *SERIES, F.col("l.v").alias("value"))


def threshold_band(value: Column, steps: list[tuple[float | None, str]]) -> Column:
    """Colour of ``value`` by ascending threshold steps ``[(None, base), (t1, c1), ...]``.

    A value at or above a step's threshold takes its colour; NULL stays NULL.
    """
    band = F.lit(None).cast("string")
    for threshold, colour in steps:
        cond = value.isNotNull() if threshold is None else value >= F.lit(threshold)
        band = F.when(cond, F.lit(colour)).otherwise(band)
    return band


# Dashboard colour steps: the processing ratio and the collection error count.
RATIO_BANDS = [(None, "red"), (50.0, "yellow"), (80.0, "green")]
ERROR_BANDS = [(None, "green"), (1.0, "yellow"), (5.0, "red")]


def _series_points(samples: DataFrame) -> DataFrame:
    """One value per (sample_time, series): the greatest non-NULL one, or NULL."""
    return samples.groupBy("sample_time", *SERIES).agg(F.max("value").alias("value"))


def banded_panels(samples: DataFrame, hours: int = HOURS_PER_DOCUMENT) -> DataFrame:
    """Every sample of the ratio and collection-error panels with its colour band."""
    points = _series_points(
        samples.filter(F.col("metric").isin(RAW_TOTAL, PROCESSED_TOTAL, COLLECTION_ERRORS))
    ).filter(F.col("value").isNotNull())
    totals = (
        points.filter(F.col("label").isNull() & F.col("metric").isin(RAW_TOTAL, PROCESSED_TOTAL))
        .groupBy("sample_time")
        .agg(
            F.max(F.when(F.col("metric") == PROCESSED_TOTAL, F.col("value"))).alias("processed"),
            F.max(F.when(F.col("metric") == RAW_TOTAL, F.col("value"))).alias("raw"),
        )
        .filter(F.col("processed").isNotNull() & F.col("raw").isNotNull())
    )
    ratio = F.try_divide(F.col("processed") * 100.0, F.col("raw") * float(hours))
    ratio_rows = totals.select(
        "sample_time",
        F.lit("processing_ratio").alias("panel"),
        F.lit(None).cast("string").alias("label"),
        ratio.alias("value"),
    ).withColumn("band", threshold_band(F.col("value"), RATIO_BANDS))
    error_rows = points.filter(F.col("metric") == COLLECTION_ERRORS).select(
        "sample_time",
        F.lit("collection_errors").alias("panel"),
        "label",
        "value",
        threshold_band(F.col("value"), ERROR_BANDS).alias("band"),
    )
    return ratio_rows.unionByName(error_rows)


def last_collection(runs: DataFrame) -> DataFrame:
    """Latest cycle in which at least one source succeeded, also in epoch ms."""
    last = runs.agg(F.max(F.when(F.col("ok"), F.col("cycle_time"))).alias("last_success"))
    return last.select("last_success", epoch_millis(F.col("last_success")).alias("epoch_ms"))


def _cycles(runs: DataFrame, failed: Column) -> DataFrame:
    """Distinct (source, cycle_time) with a failure flag and the cycle's day."""
    return (
        runs.dropDuplicates()
        .groupBy("source", "cycle_time")
        .agg(failed.alias("failed"))
        .withColumn("day", F.to_date("cycle_time"))
    )


def _running_count(cycles: DataFrame, flag: str, out: str) -> DataFrame:
    """Running count of ``flag`` rows per source over all time, split by day."""
    per_day = cycles.groupBy("source", "day").agg(F.count_if(F.col(flag)).alias("in_day"))
    earlier = Window.partitionBy("source").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(
        "source", "day", F.coalesce(F.sum("in_day").over(earlier), F.lit(0)).alias("offset")
    )
    in_day = Window.partitionBy("source", "day").orderBy("cycle_time").rowsBetween(Window.unboundedPreceding, 0)
    running = cycles.withColumn("_running", F.count_if(F.col(flag)).over(in_day))
    return running.join(offsets, ["source", "day"]).withColumn(out, F.col("offset") + F.col("_running")).drop(
        "_running", "offset"
    )


def collection_errors(runs: DataFrame) -> DataFrame:
    """Running total of failed collection cycles per source.

    A cycle fails for a source when any of its rows there is not ok. Rows
    start at the source's first failure; the total never decreases.
    """
    cycles = _cycles(runs, F.bool_or(~F.col("ok")))
    counted = _running_count(cycles, "failed", "total")
    return counted.filter(F.col("total") >= 1).select("cycle_time", "source", F.col("total").cast("bigint"))


def collector_outage_streaks(runs: DataFrame) -> DataFrame:
    """Maximal runs of consecutive failed cycles per source.

    A cycle fails when every row of the source at that time is not ok.
    Gaps and islands: a cycle's position among all cycles minus its position
    among failed cycles is constant along a streak. Both positions are
    day-split running counts, so a streak crossing midnight stays whole.
    """
    cycles = _cycles(runs, F.bool_and(~F.col("ok"))).withColumn("one", F.lit(True))
    indexed = _running_count(_running_count(cycles, "one", "idx"), "failed", "fidx")
    failed = indexed.filter(F.col("failed"))
    return (
        failed.groupBy("source", (F.col("idx") - F.col("fidx")).alias("island"))
        .agg(
            F.min("cycle_time").alias("started"),
            F.max("cycle_time").alias("ended"),
            F.count(F.lit(1)).alias("cycles"),
        )
        .select("source", "started", "ended", F.col("cycles").cast("bigint"))
    )


def _same_series_and(left: str, right: str, *cols: str) -> Column:
    """Join condition on the series (NULL label matching NULL) and further columns."""
    cond = (F.col(f"{left}.metric") == F.col(f"{right}.metric")) & F.col(f"{left}.label").eqNullSafe(
        F.col(f"{right}.label")
    )
    for c in cols:
        cond = cond & (F.col(f"{left}.{c}") == F.col(f"{right}.{c}"))
    return cond


def hold_last_value(samples: DataFrame) -> DataFrame:
    """Every series at every sample time, holding its last known value.

    The grid is each distinct sample_time crossed with each series from the
    series' first non-NULL value on (that grid is the result). Each active day
    of a series gets that day's sample times as one list and unfolds them where
    it is, so the join itself has a row per series and day. Values are filled forward inside each (series, day); the
    value an earlier day ended with comes from a per-day summary, whose
    window holds one row per day of a series.
    """
    points = _series_points(samples).withColumn("day", F.to_date("sample_time"))
    times = samples.groupBy(F.to_date("sample_time").alias("day")).agg(F.collect_set("sample_time").alias("times"))
    first = points.filter(F.col("value").isNotNull()).groupBy(*SERIES).agg(F.min("sample_time").alias("first_time"))
    last_day = times.agg(F.max("day").alias("last_day"))
    series_days = first.crossJoin(F.broadcast(last_day)).select(
        *SERIES,
        "first_time",
        F.explode(F.sequence(F.to_date("first_time"), F.col("last_day"))).alias("day"),
    )
    grid = series_days.join(times, "day").withColumn("sample_time", F.explode("times")).filter(F.col("sample_time") >= F.col("first_time"))
    joined = (
        grid.alias("g")
        .join(points.alias("p"), _same_series_and("g", "p", "sample_time"), "left")
        .select("g.day", "g.sample_time", "g.metric", "g.label", F.col("p.value").alias("value"))
    )
    in_day = Window.partitionBy(*SERIES, "day").orderBy("sample_time").rowsBetween(Window.unboundedPreceding, 0)
    filled = joined.withColumn("held", F.last("value", ignorenulls=True).over(in_day))

    day_last = (
        points.groupBy(*SERIES, "day")
        .agg(_latest().alias("l"))
        .select(*SERIES, "day", F.col("l.v").alias("day_value"))
    )
    days = (
        series_days.alias("s")
        .join(day_last.alias("d"), _same_series_and("s", "d", "day"), "left")
        .select("s.metric", "s.label", "s.day", "d.day_value")
    )
    earlier = Window.partitionBy(*SERIES).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    starts = days.withColumn("start_value", F.last("day_value", ignorenulls=True).over(earlier))
    out = (
        filled.alias("f")
        .join(starts.alias("s"), _same_series_and("f", "s", "day"), "left")
        .select(
            "f.sample_time",
            "f.metric",
            "f.label",
            F.coalesce(F.col("f.held"), F.col("s.start_value")).alias("value"),
        )
    )
    return out.filter(F.col("value").isNotNull())


def _gauge(df: DataFrame, metric: str, label: Column | None = None) -> DataFrame:
    """Counts ``n`` as values of a metric's series."""
    lab = F.lit(None).cast("string") if label is None else label
    return df.select(F.lit(metric).alias("metric"), lab.alias("label"), F.col("n").cast("double").alias("value"))


def raw_gauges(raw: DataFrame) -> DataFrame:
    """Stored documents, in total and by city text: ``(metric, label, value)``."""
    total = raw.agg(F.count(F.lit(1)).alias("n"))
    by_city = raw.groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    return _gauge(total, RAW_TOTAL).unionByName(_gauge(by_city, RAW_BY_CITY, F.col("city")))


def warehouse_gauges(staging: DataFrame, fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows, in total and by city, and staged rows, in total and unprocessed: ``(metric, label, value)``."""
    fact_total = fact.agg(F.count(F.lit(1)).alias("n"))
    fact_city = (
        fact.filter(F.col("city_id").isNotNull())
        .groupBy("city_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(broadcast_if_small(dim.select("city_id", "city_name")), "city_id")
    )
    staged = staging.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("processed") == F.lit(False)).alias("pending")
    )
    return (
        _gauge(fact_total, PROCESSED_TOTAL)
        .unionByName(_gauge(fact_city, PROCESSED_BY_CITY, F.col("city_name")))
        .unionByName(_gauge(staged, STAGING_TOTAL))
        .unionByName(_gauge(staged.select(F.col("pending").alias("n")), STAGING_UNPROCESSED))
    )


def metric_snapshot(
    raw: DataFrame, staging: DataFrame, fact: DataFrame, dim: DataFrame, sample_time: dt.datetime
) -> DataFrame:
    """One monitoring snapshot: the six volume gauges as labelled samples."""
    gauges = raw_gauges(raw).unionByName(warehouse_gauges(staging, fact, dim))
    return gauges.select(zoneless(sample_time).alias("sample_time"), *SERIES, "value")


def series_state(samples: DataFrame) -> DataFrame:
    """The latest non-NULL value of every series: ``(metric, label, value)``."""
    return samples.filter(F.col("value").isNotNull()).groupBy(*SERIES).agg(_latest().alias("l")).select(*SERIES, F.col("l.v").alias("value"))


def next_state(state: DataFrame, measured: DataFrame | None, cycle_time: dt.datetime, failed: list[str]) -> DataFrame:
    """Every series after one monitoring cycle.

    ``measured`` holds the gauges of the sources that answered, or is None if
    none did. Each failed source adds one to its error count. All other series
    keep the value they had.
    """
    spark = state.sparkSession
    schema = "metric string, label string, value double, rank int"
    is_failed = (F.col("metric") == COLLECTION_ERRORS) & F.coalesce(F.col("label").isin(failed), F.lit(False))
    # Of a series' rows, the one of the highest rank counts: first errors below held values below measured ones.
    rows = state.select(*SERIES, F.when(is_failed, F.col("value") + 1).otherwise(F.col("value")).alias("value"), F.lit(1).alias("rank"))
    rows = rows.unionByName(spark.createDataFrame([(COLLECTION_ERRORS, source, 1.0, 0) for source in failed], schema))
    if measured is not None:
        seconds = (cycle_time - dt.datetime(1970, 1, 1)).total_seconds()
        rows = rows.unionByName(measured.select(*SERIES, "value", F.lit(2).alias("rank")))
        rows = rows.unionByName(spark.createDataFrame([(LAST_COLLECTION, None, seconds, 2)], schema))
    return rows.groupBy(*SERIES).agg(F.max(F.struct("rank", "value")).alias("v")).select(
        zoneless(cycle_time).alias("sample_time"), *SERIES, F.col("v.value").alias("value")
    )


def rollup(samples: DataFrame, step_seconds: int = 60, since: dt.datetime | None = None) -> DataFrame:
    """Per-step summary of every series: samples, values, extremes and last value.

    Windows are epoch-aligned; ``since`` keeps whole windows from the one
    holding it onward, so a rerun from a mark recomputes partial windows
    entirely instead of adding to them.
    """
    rows = samples
    if since is not None:
        start = (since - dt.datetime(1970, 1, 1)).total_seconds() // step_seconds * step_seconds
        rows = rows.filter(F.col("sample_time") >= zoneless(dt.datetime(1970, 1, 1) + dt.timedelta(seconds=start)))
    return rows.groupBy(window_start(F.col("sample_time"), step_seconds).alias("window_start"), *SERIES).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count("value").alias("values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        _latest().alias("l"),
    ).select(
        "window_start", *SERIES, "samples", "values", "min_value", "max_value", F.col("l.v").alias("last_value")
    )
