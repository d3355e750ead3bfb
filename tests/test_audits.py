"""Audits, repair loads and monitoring cycles: against plain SQL on the test tables, and on small made-up ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourcast.operators import forecasts, ingest, monitoring
from hourcast.plans import audits, jobs, load
from hourcast.schemas import FACT_SCHEMA, FETCH_LOG_SCHEMA, METRIC_SAMPLES_SCHEMA
from hourcast.session import new_workspace

from .compare import assert_same
from .conftest import data_dir, duckdb_over
from .docs import INGESTED, frame

CASES = [
    (audits.verify_fact_table, audits.VERIFY_FACT_TABLE_SQL),
    (audits.stream_load_lag, audits.STREAM_LOAD_LAG_SQL),
    (audits.rain_spells, audits.RAIN_SPELLS_SQL),
    (audits.forecast_error_by_lead, audits.FORECAST_ERROR_BY_LEAD_SQL),
    (jobs.monitoring_cycle, audits.MONITORING_CYCLE_SQL),
    (jobs.live_ingest, audits.LIVE_INGEST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, folder, query, sql):
    assert_same(query(spark, data_dir(folder)), duckdb_over(data_dir(folder)), sql)


def _raw(spark, docs):
    path = new_workspace(spark, "audited-raw")
    frame(spark, docs).write.parquet(path)
    return path


def _forecast(hour, rain, city=1, fetched=INGESTED):
    values = {"city_id": city, "observation_time": hour, "ingestion_time": fetched, "precipitation": rain}
    return tuple(values.get(c) for c in FACT_SCHEMA.fieldNames())


def test_a_spell_goes_on_over_midnights_and_ends_at_gaps(spark):
    from decimal import Decimal

    start = dt.datetime(2026, 3, 1, 20)
    hours = [start + dt.timedelta(hours=i) for i in range(60)]
    rows = [_forecast(h, Decimal("0.50")) for h in hours if h != start + dt.timedelta(hours=40)]
    rows += [_forecast(start, Decimal("9.00"), fetched=INGESTED - dt.timedelta(hours=1)), _forecast(start, Decimal("1.00"), city=None)]
    rows += [_forecast(start, Decimal("1.00"), city=2), _forecast(start + dt.timedelta(hours=1), None, city=2)]
    got = sorted((r.city_id, r.spell_start, r.hours, float(r.total_precipitation)) for r in forecasts.rain_spells(spark.createDataFrame(rows, FACT_SCHEMA)).collect())
    assert got == [(1, start, 40, 20.0), (1, start + dt.timedelta(hours=41), 19, 9.5), (2, start, 1, 1.0)]


def test_a_failed_source_is_counted_and_the_others_go_on(spark):
    history, at = new_workspace(spark, "history"), dt.datetime(2026, 3, 1)
    state = spark.createDataFrame([(at, "rows", None, 5.0), (at, monitoring.COLLECTION_ERRORS, "b", 3.0)], METRIC_SAMPLES_SCHEMA)

    def works():
        return spark.createDataFrame([("docs", None, 7.0)], "metric string, label string, value double")

    def fails():  # only once its rows are read
        return works().withColumn("value", F.raise_error(F.lit("gone")).cast("double"))

    first = jobs.run_monitoring_cycle(spark, {"b": fails, "a": works}, state, at + dt.timedelta(seconds=15), history)
    second = jobs.run_monitoring_cycle(spark, {"b": fails, "a": fails}, first, at + dt.timedelta(seconds=30), history)
    epoch = (at + dt.timedelta(seconds=15) - dt.datetime(1970, 1, 1)).total_seconds()
    assert {(r.metric, r.label): r.value for r in second.collect()} == {
        ("docs", None): 7.0, ("rows", None): 5.0, (monitoring.COLLECTION_ERRORS, "a"): 1.0, (monitoring.COLLECTION_ERRORS, "b"): 5.0,
        (monitoring.LAST_COLLECTION, None): epoch,
    }
    assert spark.read.parquet(f"{history}/metric_samples").count() == 4 + 5
    runs = spark.read.parquet(f"{history}/collector_runs").orderBy("cycle_time", "source").collect()
    assert [(r.source, r.ok) for r in runs] == [("a", True), ("b", False), ("a", False), ("b", False)] and "gone" in runs[1].error


def test_single_quotes_are_no_json_and_repeated_keys_are(spark):
    bodies = ["{'a': 1}", '{"latitude": 1, "latitude": 2, "hourly": {"time": ["x"], "time": ["2026-03-01T00:00", "2026-03-01T01:00"]}}']
    rows = [tuple({"attempt_id": i, "http_status": 200, "body": b, "dag_run_id": "r", "requested_at": INGESTED}.get(c) for c in FETCH_LOG_SCHEMA.fieldNames())
            for i, b in enumerate(bodies)]
    log = spark.createDataFrame(rows, FETCH_LOG_SCHEMA)
    assert [(r.ok, r.failure, r.n_hours) for r in ingest.fetch_outcomes(log).orderBy("attempt_id").collect()] == [(False, "decode", None), (True, None, 2)]
    profile = ingest.profile_payloads(log).collect()
    assert [(r.latitude, r.variables, r.n_timestamps) for r in profile] == [(2.0, ["time"], 2)]
    assert [(r.position, r.time) for r in ingest.first_hours(log).orderBy("position").collect()] == [(0, "2026-03-01T00:00"), (1, "2026-03-01T01:00")]
    assert [len(r.data.hourly.time) for r in ingest.wrap_documents(log).collect()] == [2]


def test_a_live_run_without_answers_is_kept_as_failed(spark):
    folder = new_workspace(spark, "live")
    places = spark.createDataFrame([("Albi", 43.9, 2.1), ("Albi", 43.9, 2.1)], "city string, latitude double, longitude double")
    attempts = jobs.replayed_attempts(places, spark.createDataFrame([], FETCH_LOG_SCHEMA))
    got = jobs.ingest_places(attempts, folder, "run", "2026-03-01").collect()
    assert [(r.city, r.ok, r.failure, r.n_hours) for r in got] == [("Albi", False, "network", None)] * 2
    assert [(r.failed, r.total_cities) for r in spark.read.parquet(f"{folder}/runs").collect()] == [(True, 2)]
    assert spark.read.parquet(f"{folder}/attempts").count() == 2
