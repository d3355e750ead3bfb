"""Table-folder entry points of the jobs that write.

Each job writes into a fresh folder below the cluster's shared folder
(``spark.checkpoint.dir``), never into the table folder it reads, and
returns its result read back from what it wrote.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.time import zoneless
from hourcast.operators import forecasts, ingest, monitoring, upkeep
from hourcast.operators import warehouse as ops
from hourcast.plans.load import clock, new_run_id
from hourcast.schemas import COLLECTOR_RUNS_SCHEMA, FETCH_LOG_SCHEMA, METRIC_SAMPLES_SCHEMA
from hourcast.session import new_workspace
from hourcast.sources import fetch
from hourcast.sources import tables as src
from hourcast.sources import warehouse_tables as wt
from hourcast.sources.tables import read_table, table_path
from hourcast.streaming import flows


def append_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every raw document to an empty store by run date; count what landed."""
    store = new_workspace(spark, "raw-store") + "/raw"
    src.append_raw(read_table(spark, tables_dir, "raw_forecasts"), store)
    landed = src.read_raw_store(spark, store)
    return landed.groupBy("execution_date").agg(F.count(F.lit(1)).alias("n"))


class IngestFailed(RuntimeError):
    """Raised when a fetch run stored no document at all."""


def run_ingest(attempts: DataFrame, store: str, fail_on_empty_run: bool = False) -> DataFrame:
    """Store every successful attempt as a raw document and report each run.

    ``attempts`` must be stored (a fetch log), not a live fetch: it is read
    twice, once for the documents and once for the outcomes. Successes are
    appended by run date without deduplication; a failed attempt writes
    nothing and never stops the others. With ``fail_on_empty_run`` a run
    without any success raises after the successes of other runs are stored.
    """
    src.append_raw(ingest.wrap_documents(attempts).drop("attempt_id"), store)
    outcomes = ingest.run_outcomes(attempts)
    if fail_on_empty_run:
        failed = [r[0] for r in outcomes.filter(F.col("failed")).select("dag_run_id").collect()]
        if failed:
            raise IngestFailed(f"runs without any successful fetch: {failed}")
    return outcomes


def fetch_and_store(spark: SparkSession, places: DataFrame, attempts_path: str, store: str,
                    transport: fetch.Transport = fetch.http_transport, now: dt.datetime | None = None) -> DataFrame:
    """Fetch every listed place once, keep all attempts, store the successes and report the run.

    The attempts are written to a folder of their own below ``attempts_path``
    and everything else is derived from them, so no request is made twice. A
    run without any success raises :class:`IngestFailed`; without places there
    is nothing to report.
    """
    now = now or clock()
    run_id = new_run_id("fetch", now)
    attempts = fetch.fetch_forecasts(places, transport).withColumns({
        "attempt_id": F.monotonically_increasing_id(),
        "dag_run_id": F.lit(run_id),
        "execution_date": F.lit(f"{now:%Y-%m-%d}"),
    })
    run_folder = f"{attempts_path}/run={run_id}"
    attempts.select(*FETCH_LOG_SCHEMA.fieldNames()).write.parquet(run_folder)
    return run_ingest(spark.read.schema(FETCH_LOG_SCHEMA).parquet(run_folder), store, fail_on_empty_run=True)


def replayed_attempts(places: DataFrame, log: DataFrame) -> DataFrame:
    """Answer a request for every listed place with the latest recorded one for the same name and coordinates.

    A place that was never asked for gets no answer, as in a network failure.
    """
    request = ["city", "latitude", "longitude"]
    answers = log.groupBy(*request).agg(F.max(F.struct("attempt_id", "requested_at", "http_status", "body", "error", "elapsed_ms")).alias("a"))
    return places.join(answers, request, "left").select(
        *request, F.coalesce("a.requested_at", zoneless(clock())).alias("requested_at"), "a.http_status", "a.body",
        F.when(F.col("a.attempt_id").isNull(), "no recorded answer").otherwise(F.col("a.error")).alias("error"), "a.elapsed_ms",
    )


def ingest_places(attempts: DataFrame, folder: str, run_id: str, run_date: str) -> DataFrame:
    """Keep one live run: all attempts, a raw document for every success, and the run's report.

    ``attempts`` (see :func:`fetch.fetch_forecasts`) are written first and
    everything else is derived from them, so no request is made twice. They go to
    ``<folder>/attempts``, the documents to ``<folder>/raw`` and the report, which
    tells a run without any success as failed, to ``<folder>/runs``. Returns the
    outcome of every listed place, even if all have failed.
    """
    spark = attempts.sparkSession
    path = f"{folder}/attempts/run={run_id}"
    attempts.withColumns({
        "attempt_id": F.monotonically_increasing_id(), "dag_run_id": F.lit(run_id), "execution_date": F.lit(run_date),
    }).select(*FETCH_LOG_SCHEMA.fieldNames()).write.parquet(path)
    kept = spark.read.schema(FETCH_LOG_SCHEMA).parquet(path)
    run_ingest(kept, f"{folder}/raw").coalesce(1).write.mode("append").parquet(f"{folder}/runs")
    outcomes = ingest.fetch_outcomes(kept).drop("city")
    return kept.select("attempt_id", "city", "latitude", "longitude").join(outcomes, "attempt_id").drop("attempt_id")


def live_ingest(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """One ingest of all listed places, answered from the recorded attempts; the outcome of every place."""
    now = clock()
    attempts = replayed_attempts(read_table(spark, tables_dir, "locations"), read_table(spark, tables_dir, "fetch_log"))
    return ingest_places(attempts, folder or new_workspace(spark, "live-ingest"), new_run_id("live", now), f"{now:%Y-%m-%d}")


def ingest_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the recorded fetch attempts as the ingest job, reporting every run."""
    store = new_workspace(spark, "ingest") + "/raw"
    return run_ingest(read_table(spark, tables_dir, "fetch_log"), store)


def collect_metric_snapshot(spark: SparkSession, tables_dir: str, sample_time: dt.datetime | None = None,
                            samples: str | None = None) -> DataFrame:
    """Append one snapshot of the volume gauges to the ``samples`` table (default: a new one) and return it."""
    t = sample_time or clock()
    samples = samples or new_workspace(spark, "metrics") + "/metric_samples"
    snapshot = monitoring.metric_snapshot(
        read_table(spark, tables_dir, "raw_forecasts"),
        read_table(spark, tables_dir, "staging_hourly"),
        read_table(spark, tables_dir, "fact_hourly"),
        read_table(spark, tables_dir, "city_dim"),
        t,
    )
    snapshot.coalesce(1).write.mode("append").parquet(samples)
    stored = spark.read.schema(METRIC_SAMPLES_SCHEMA).parquet(samples)
    return stored.filter(F.col("sample_time") == zoneless(t))


# The stores that a monitoring cycle measures.
RAW_STORE, WAREHOUSE_STORE = "mongodb", "postgresql"


def run_monitoring_cycle(spark: SparkSession, sources: dict[str, Callable[[], DataFrame]], state: DataFrame,
                         cycle_time: dt.datetime, history: str) -> DataFrame:
    """Measure all sources once and append the cycle to the lasting history.

    Each source gives its gauges ``(metric, label, value)`` or raises; one that
    fails never stops the others. ``state`` holds every series as the last cycle
    left it, so a cycle's work doesn't grow with the history. The samples go to
    ``<history>/metric_samples``, one attempt for each source with its error to
    ``<history>/collector_runs``. Returns the cycle's samples, which are the next
    one's state.
    """
    run = new_workspace(spark, "monitoring-cycle")
    attempts, measured = [], None
    for source, measure in sources.items():
        started, error = time.perf_counter(), None
        try:
            measure().coalesce(1).write.parquet(f"{run}/{source}")
            gauges = spark.read.parquet(f"{run}/{source}")
            measured = gauges if measured is None else measured.unionByName(gauges)
        except Exception as e:  # whatever the source's client raises
            error = f"{type(e).__name__}: {e}"[:1000]
        attempts.append((cycle_time, source, error is None, error, (time.perf_counter() - started) * 1000.0))
    failed = [source for _, source, ok, _, _ in attempts if not ok]
    samples = monitoring.next_state(state, measured, cycle_time, failed)
    samples.coalesce(1).write.parquet(f"{run}/samples")
    samples = spark.read.schema(METRIC_SAMPLES_SCHEMA).parquet(f"{run}/samples")
    samples.coalesce(1).write.mode("append").parquet(f"{history}/metric_samples")
    spark.createDataFrame(attempts, COLLECTOR_RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{history}/collector_runs")
    return samples


def monitoring_cycle(spark: SparkSession, tables_dir: str, failures: tuple[tuple[str, ...], ...] = ((), (WAREHOUSE_STORE,)),
                     step: dt.timedelta = dt.timedelta(seconds=15), history: str | None = None) -> DataFrame:
    """Monitoring cycles that go on from the stored samples, one for each entry of ``failures``, and their samples.

    An entry names the sources that can't be reached in that cycle.
    """
    history = history or new_workspace(spark, "monitoring")
    stored = read_table(spark, tables_dir, "metric_samples")
    state, at = monitoring.series_state(stored), monitoring.latest_sample_time(stored) or clock()
    measures = {
        RAW_STORE: lambda: monitoring.raw_gauges(read_table(spark, tables_dir, "raw_forecasts")),
        WAREHOUSE_STORE: lambda: monitoring.warehouse_gauges(
            *[read_table(spark, tables_dir, t) for t in ("staging_hourly", "fact_hourly", "city_dim")]
        ),
    }

    def unreachable() -> DataFrame:
        raise ConnectionError("the source can't be reached")

    cycles = []
    for failing in failures:
        at += step
        sources = {name: unreachable if name in failing else measure for name, measure in measures.items()}
        state = run_monitoring_cycle(spark, sources, state, at, history)
        cycles.append(state)
    return reduce(DataFrame.unionByName, cycles)


def seed_city_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the listed places whose names are new, write the dimension, read it back."""
    path = new_workspace(spark, "dimension") + "/city_dim"
    seeded = ops.seed_dimension(read_table(spark, tables_dir, "city_dim"), read_table(spark, tables_dir, "locations"))
    wt.write_dimension(spark, seeded, path)
    return wt.read_dimension(spark, path)


def stream_city_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-city document counts kept by a stream over the raw documents."""
    ws = new_workspace(spark, "city-volume")
    query = flows.stream_city_volume(
        spark, table_path(tables_dir, "raw_forecasts"), f"{ws}/out", f"{ws}/checkpoint", trigger={"availableNow": True}
    )
    flows.run_to_completion(query)
    return flows.read_snapshot(spark, f"{ws}/out", flows.CITY_VOLUME_SCHEMA)


def stream_latest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest value of every series kept by a stream over the samples."""
    ws = new_workspace(spark, "latest-metrics")
    query = flows.stream_latest_metrics(
        spark, table_path(tables_dir, "metric_samples"), f"{ws}/out", f"{ws}/checkpoint",
        trigger={"availableNow": True},
    )
    flows.run_to_completion(query)
    return flows.read_snapshot(spark, f"{ws}/out", flows.LATEST_METRICS_SCHEMA)


def stream_run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-run fetch outcomes kept by a stream over the fetch log."""
    ws = new_workspace(spark, "run-outcomes")
    query = flows.stream_run_outcomes(
        spark, table_path(tables_dir, "fetch_log"), f"{ws}/out", f"{ws}/checkpoint", trigger={"availableNow": True}
    )
    flows.run_to_completion(query)
    return flows.read_run_outcomes(spark, f"{ws}/out")


ROLLUP_JOB = "metrics_rollup"


def rollup_path(wh: wt.Warehouse) -> str:
    return f"{wh.root}/metric_rollup"


def incremental_metrics_rollup(spark: SparkSession, wh: wt.Warehouse, samples_path: str,
                               job_name: str = ROLLUP_JOB, step_seconds: int = 60,
                               now: dt.datetime | None = None) -> DataFrame:
    """Roll the metric history up by minute from the job's mark, then advance it.

    Windows from the one holding the mark onward are recomputed whole and
    appended with the run time; :func:`read_rollup` keeps the latest version
    of each window. The mark moves to the greatest sample time rolled up,
    after the rollup is written.
    """
    now = now or clock()
    _known, mark = wt.current_mark(spark, wh, job_name)
    samples = spark.read.schema(METRIC_SAMPLES_SCHEMA).parquet(samples_path)
    rolled = monitoring.rollup(samples, step_seconds, mark).withColumn("rolled_at", zoneless(now))
    rolled.write.mode("append").parquet(rollup_path(wh))
    latest = samples if mark is None else samples.filter(F.col("sample_time") >= zoneless(mark))
    new_mark = latest.agg(F.max("sample_time")).first()[0] or mark
    wt.append_mark(spark, wh, job_name, new_mark, now)
    return spark.createDataFrame([(job_name, mark, new_mark)],
                                 "job_name string, previous_mark timestamp_ntz, new_mark timestamp_ntz")


def read_rollup(spark: SparkSession, wh: wt.Warehouse) -> DataFrame:
    """The latest rollup of every window and series."""
    stored = spark.read.parquet(rollup_path(wh))
    latest = stored.groupBy("window_start", "metric", "label").agg(
        F.max(F.struct("rolled_at", "samples", "values", "min_value", "max_value", "last_value")).alias("r")
    )
    return latest.select("window_start", "metric", "label", "r.samples", "r.values", "r.min_value", "r.max_value",
                         "r.last_value")


def store_by_day(rows: DataFrame, time_column: str, target: str) -> DataFrame:
    """Write rows into one partition a day of ``time_column``, sorted by city and hour; returns them as stored."""
    dated = rows.withColumn("stored_day", F.to_date(time_column)).hint("rebalance", "stored_day")
    dated.sortWithinPartitions("stored_day", "city_id", "observation_time").write.partitionBy("stored_day").parquet(target)
    return rows.sparkSession.read.schema(dated.schema).parquet(target).drop("stored_day")


def compact_forecast_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the fact table's forecasts as versions, each with the time from which it held."""
    versions = forecasts.forecast_versions(read_table(spark, tables_dir, "fact_hourly"))
    return store_by_day(versions, "observation_time", new_workspace(spark, "forecast-versions"))


def backfill_soil_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the fact table with soil temperature and moisture added; returns these by row id."""
    fact, docs = (read_table(spark, tables_dir, t) for t in ("fact_hourly", "raw_forecasts"))
    stored = store_by_day(upkeep.with_soil_measures(fact, docs), "ingestion_time", new_workspace(spark, "fact-with-soil"))
    return stored.select("id", *upkeep.SOIL_MEASURES)
