"""Writing jobs: raw store appends, dimension seeding, snapshots, streams, fetches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourcast.operators import ingest, monitoring, volumes
from hourcast.operators import warehouse as ops
from hourcast.plans import jobs
from hourcast.schemas import FETCH_LOG_SCHEMA, METRIC_SAMPLES_SCHEMA
from hourcast.session import new_workspace
from hourcast.sources import fetch, tables as src
from hourcast.sources.tables import read_table, table_path
from .conftest import data_dir
from .docs import doc, frame


def test_append_raw_never_deduplicates(spark):
    store = new_workspace(spark, "raw-store")
    docs = frame(spark, [doc(_id="a"), doc(_id="a"), doc(_id="b", ingested=dt.datetime(2026, 3, 2, 1, 0))])
    src.append_raw(docs, store)
    src.append_raw(docs, store)
    counts = dict(src.read_raw_store(spark, store).groupBy("execution_date").count().collect())
    assert counts == {"2026-03-01": 4, "2026-03-02": 2}
    stored = src.read_raw_store(spark, store).filter(F.col("_id") == "b").first()
    assert stored.data.hourly.time == docs.filter(F.col("_id") == "b").first().data.hourly.time


def test_seeding_twice_adds_nothing(spark):
    tables = data_dir("sf0.001")
    dim, locations = read_table(spark, tables, "city_dim"), read_table(spark, tables, "locations")
    once = ops.seed_dimension(dim, locations)
    twice = ops.seed_dimension(once, locations)
    assert once.count() == twice.count()
    assert once.select("city_name").distinct().count() == once.count()
    new = once.join(dim.select("city_id"), "city_id", "left_anti")
    assert new.filter(F.col("region") != "Occitanie").count() == 0
    assert new.agg(F.min("city_id")).first()[0] > dim.agg(F.max("city_id")).first()[0]


def test_metric_snapshot_counts(spark):
    tables = data_dir("sf0.001")
    t = dt.datetime(2026, 5, 1, 0, 0, 0)
    snap = {(r.metric, r.label): r.value for r in jobs.collect_metric_snapshot(spark, tables, t).collect()}
    raw = read_table(spark, tables, "raw_forecasts")
    assert snap[(monitoring.RAW_TOTAL, None)] == raw.count()
    by_city = {r.city: r.n for r in volumes.raw_count_by_city(raw).collect()}
    assert {k[1]: v for k, v in snap.items() if k[0] == monitoring.RAW_BY_CITY} == by_city
    backlog = volumes.staging_backlog(read_table(spark, tables, "staging_hourly")).first()
    assert snap[(monitoring.STAGING_TOTAL, None)] == backlog.total
    assert snap[(monitoring.STAGING_UNPROCESSED, None)] == backlog.unprocessed


def _split_into_files(spark, df, parts):
    folder = new_workspace(spark, "stream-input")
    for i in range(parts):
        df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i).coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_ingest_keeps_successes_only(spark):
    tables = data_dir("sf0.01")
    outcomes = jobs.ingest_forecasts(spark, tables).collect()
    attempts = read_table(spark, tables, "fetch_log")
    assert sum(r.total_cities for r in outcomes) == attempts.count()
    assert all(r.failed == (r.success_count == 0) for r in outcomes)
    docs = ingest.wrap_documents(attempts)
    assert docs.count() == sum(r.success_count for r in outcomes)
    assert docs.select("_id").distinct().count() == docs.count()
    assert docs.filter(F.length("_id") != 24).count() == 0


def test_fetch_survives_failed_places(spark):
    def transport(url):
        # Made-up responses: one place times out, one answers 502, the rest succeed.
        if "latitude=10.25&" in url:
            return None, None, "timed out"
        if "latitude=20.5&" in url:
            return 502, "<html>bad gateway</html>", "502 Server Error"
        return 200, '{"latitude": 1.0, "hourly": {"time": ["2026-03-01T00:00"]}}', None

    places = spark.createDataFrame(
        [(f"Place {i}", 10.25 * i, 1.5 * i) for i in range(1, 7)],  # made up for the test
        "city string, latitude double, longitude double",
    )
    attempts = fetch.fetch_forecasts(places, transport, partitions=3).withColumns(
        {"attempt_id": F.monotonically_increasing_id(), "dag_run_id": F.lit("run"), "execution_date": F.lit("2026-03-01")}
    ).select(*FETCH_LOG_SCHEMA.fieldNames())
    outcome = ingest.run_outcomes(attempts).first()
    assert (outcome.success_count, outcome.error_count, outcome.total_cities, outcome.failed) == (4, 2, 6, False)
    kinds = sorted(r.failure for r in ingest.fetch_outcomes(attempts).collect() if r.failure)
    assert kinds == ["http", "network"]


def test_snapshot_sample_schema(spark):
    snap = jobs.collect_metric_snapshot(spark, data_dir("sf0.001"))
    assert snap.schema == METRIC_SAMPLES_SCHEMA
    assert table_path("/a/b/", "x") == "/a/b/x.parquet"


def test_fetch_latency_quantiles_within_rank_error(spark):
    import numpy as np

    attempts = read_table(spark, data_dir("sf0.01"), "fetch_log")
    got = {(r.city, r.ok): r for r in ingest.fetch_latency(attempts).collect()}
    rows = ingest.classify_attempts(attempts).select("city", "ok", "elapsed_ms").collect()
    for (city, ok), r in got.items():
        vals = np.sort([x.elapsed_ms for x in rows if x.city == city and x.ok == ok and x.elapsed_ms is not None])
        assert r.attempts == len(vals) and r.max_ms == vals[-1]
        for p, q in ((0.5, r.median_ms), (0.95, r.p95_ms)):
            rank = int(np.searchsorted(vals, q, side="right"))
            assert abs(rank - p * len(vals)) <= 0.0001 * len(vals) + 1


def test_run_without_success_raises_when_asked(spark):
    import pytest

    attempts = read_table(spark, data_dir("sf0.01"), "fetch_log")
    broken = attempts.withColumn("http_status", F.lit(503))
    with pytest.raises(jobs.IngestFailed):
        jobs.run_ingest(broken, new_workspace(spark, "ingest") + "/raw", fail_on_empty_run=True)
    outcomes = jobs.run_ingest(attempts, new_workspace(spark, "ingest") + "/raw")
    assert outcomes.filter(F.col("failed")).count() == 0


def test_name_repair_option_resolves_misencoded_names(spark):
    dim = spark.createDataFrame([(5, "Nîmes")], "city_id bigint, city_name string")
    # Made-up staging rows; the second name is UTF-8 'Nîmes' misread as Latin-1.
    staging = spark.createDataFrame([(1, "Nîmes"), (2, "NÃ®mes"), (3, "Nowhere")], "id bigint, city_name string")
    assert sorted(r.id for r in ops.resolve_city(staging, dim).collect()) == [1]
    repaired = ops.resolve_city(staging, dim, repair_names=True).collect()
    assert sorted((r.id, r.city_name, r.city_id) for r in repaired) == [(1, "Nîmes", 5), (2, "NÃ®mes", 5)]


def test_transform_reports_rows_produced(spark):
    from hourcast.operators.flatten import transform_with_count

    raw = read_table(spark, data_dir("sf0.001"), "raw_forecasts")
    rows, produced = transform_with_count(raw)
    n = rows.count()
    assert produced.get["rows"] == n > 0


def test_location_list_from_a_json_array(spark, tmp_path):
    # A made-up location list: a repeat, a blank-padded name and one entry without longitude.
    path = tmp_path / "places.json"
    path.write_text(
        '[{"city": "Toulouse", "latitude": 43.6047, "longitude": 1.4442},'
        ' {"city": "Toulouse", "latitude": 43.6047, "longitude": 1.4442},'
        ' {"city": "Albi ", "latitude": 43.9298, "longitude": 2.148},'
        ' {"city": "Nowhere", "latitude": 1.0}]',
        encoding="utf-8",
    )
    places, rejected = src.read_locations(spark, str(path))
    assert sorted(r.city for r in places.collect()) == ["Albi ", "Toulouse", "Toulouse"]
    assert [r.city for r in rejected.collect()] == ["Nowhere"]


def test_raw_documents_from_json_lines(spark, tmp_path):
    from .docs import doc as make_doc

    folder = str(tmp_path / "raw-json")
    frame(spark, [make_doc(_id="a"), make_doc(_id="b", hourly_block=None)]).write.json(folder)
    got = {r._id: (r.n_times, r.n_arrays) for r in src.describe_raw(src.read_raw(spark, folder, fmt="json")).collect()}
    assert got == {"a": (3, 9), "b": (None, None)}


def test_live_ingest_keeps_attempts_and_fails_without_any_success(spark):
    def transport(url):
        # Made-up responses: one place times out, the other succeeds.
        if "latitude=10.25&" in url:
            return None, None, "timed out"
        return 200, '{"latitude": 1.0, "hourly": {"time": ["2026-03-01T00:00"]}}', None

    ws = new_workspace(spark, "live-ingest")
    places = spark.createDataFrame([("Here", 10.25, 1.5), ("There", 20.5, 3.0)], "city string, latitude double, longitude double")
    run = jobs.fetch_and_store(spark, places, f"{ws}/attempts", f"{ws}/raw", transport).first()
    assert (run.success_count, run.error_count, run.failed) == (1, 1, False)
    with pytest.raises(jobs.IngestFailed, match="fetch-"):
        jobs.fetch_and_store(spark, places.where("city = 'Here'"), f"{ws}/attempts", f"{ws}/raw", transport)
    assert spark.read.parquet(f"{ws}/attempts").count() == 3
    assert [r.city for r in src.read_raw_store(spark, f"{ws}/raw").collect()] == ["There"]
