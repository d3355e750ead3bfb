"""Upkeep jobs, forecast versions and corrections: against plain SQL on the test tables, and on small made-up ones."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hourcast.operators import forecasts, ingest, upkeep
from hourcast.plans import audits, jobs, load
from hourcast.schemas import FACT_SCHEMA, FETCH_LOG_SCHEMA
from hourcast.sources.tables import read_table

from .compare import assert_same
from .conftest import data_dir, duckdb_over
from .docs import INGESTED, TIMES, doc, frame


def purge_report(spark, folder):
    staging, dim, fact = (read_table(spark, folder, t) for t in ("staging_hourly", "city_dim", "fact_hourly"))
    return upkeep.purge_report(upkeep.staged_fates(staging, dim, fact))


CASES = [
    (jobs.compact_forecast_history, audits.COMPACT_FORECAST_HISTORY_SQL),
    (jobs.backfill_soil_measures, audits.BACKFILL_SOIL_MEASURES_SQL),
    (purge_report, audits.PURGE_STAGING_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, folder, query, sql):
    assert_same(query(spark, data_dir(folder)), duckdb_over(data_dir(folder)), sql)


def rows_of(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def test_a_forecast_that_comes_back_is_a_new_version(spark):
    temperatures = [1, 1, 2, 2, 1, None, None]
    fetches = [
        {"id": i, "city_id": 1, "observation_time": INGESTED, "ingestion_time": INGESTED + dt.timedelta(minutes=i), "temperature_2m": None if t is None else Decimal(t)}
        for i, t in enumerate(temperatures)
    ]
    fetches.append({"id": 9, "observation_time": INGESTED, "ingestion_time": INGESTED})
    got = forecasts.forecast_versions(rows_of(spark, FACT_SCHEMA, fetches).repartition(3)).orderBy("valid_from").collect()
    minute = [None if t is None else (t - INGESTED).seconds // 60 for r in got for t in (r.valid_from, r.valid_to)]
    assert minute == [0, 2, 2, 4, 4, 5, 5, None] and [r.n_fetches for r in got] == [2, 2, 1, 2]


def test_soil_values_come_from_the_first_place_of_an_hour(spark):
    docs = [
        doc(_id="a", time=[TIMES[1], TIMES[1], None], soil_moisture_0_to_7cm=None), doc(_id="a", time=[TIMES[1], TIMES[1], None], soil_moisture_0_to_7cm=None),
        doc(_id="b", soil_temperature_0_to_7cm=[1.25]), doc(_id="c", data=None),
    ]
    hour = dt.datetime(2026, 3, 1, 1)
    fact = rows_of(spark, FACT_SCHEMA, [{"id": i, "source_doc_id": d, "observation_time": hour} for i, d in enumerate(["a", "b", "c", None, "gone"])])
    once = upkeep.with_soil_measures(fact, frame(spark, docs))
    twice = upkeep.with_soil_measures(once, frame(spark, docs))
    want = [(60.0, None), (None, 71.0), (None, None), (None, None), (None, None)]
    for got in (once, twice):
        assert got.columns == [*FACT_SCHEMA.fieldNames(), *upkeep.SOIL_MEASURES]
        assert [tuple(r) for r in got.orderBy("id").select(*upkeep.SOIL_MEASURES).collect()] == want


def test_corrections_come_closer_and_depend_on_the_past_only(spark):
    r = random.Random(1)  # forecasts made up as the usual course of a day with errors that grow with the lead time
    start, rows = dt.datetime(2026, 3, 1), []
    for day in range(20):
        for lead in range(7):
            for hour in range(0, 24, 3):
                value = 10 + hour / 3 + r.gauss(0, 0.3 + 0.4 * lead) if (day, lead) != (19, 3) else 65
                rows.append({"id": len(rows), "city_id": 1, "observation_time": start + dt.timedelta(days=day + lead, hours=hour),
                             "ingestion_time": start + dt.timedelta(days=day, hours=1), "temperature_2m": round(Decimal(value), 2)})
    cutoff = start + dt.timedelta(days=13)
    rows.append(rows[-1] | {"id": -1, "city_id": 2, "temperature_2m": Decimal("-3.50")})

    def corrected(some):
        return {x.id: x.corrected_temperature for x in forecasts.correct_temperatures(rows_of(spark, FACT_SCHEMA, some), cutoff).collect()}

    got = corrected(rows)
    new = [x for x in rows if x["ingestion_time"] >= cutoff]
    assert got.keys() == {x["id"] for x in new} and got[-1] == -3.5
    usual = {x["id"]: 10 + x["observation_time"].hour / 3 for x in new if x["id"] >= 0}
    before = sum(abs(float(x["temperature_2m"]) - usual[x["id"]]) for x in new if x["id"] >= 0)
    assert sum(abs(got[i] - u) for i, u in usual.items()) < 0.5 * before
    fewer = [x for x in rows if x["ingestion_time"] < cutoff or x["id"] % 5 == 0]
    assert all(abs(got[i] - v) < 1e-9 for i, v in corrected(fewer).items())


def test_corrected_forecasts_of_the_tables_are_finite(spark):
    for folder in ("sf0.001", "odd"):
        got = audits.correct_temperature_forecasts(spark, data_dir(folder))
        latest = read_table(spark, data_dir(folder), "fact_hourly").agg(F.max("ingestion_time")).first()[0]
        want = read_table(spark, data_dir(folder), "fact_hourly").filter(
            (F.col("ingestion_time") >= F.lit((latest - dt.timedelta(days=7)).isoformat(sep=" ")).cast("timestamp_ntz"))
            & F.col("city_id").isNotNull() & F.col("temperature_2m").isNotNull()
        )
        assert got.count() == want.count() and got.filter("corrected_temperature is null or isnan(corrected_temperature)").count() == 0


def test_every_field_of_a_response_is_seen(spark):
    bodies = [
        (200, '{"a": [1, {"b": null}, [true]], "a b": "x", "c": 1, "c": {}}', 0), (200, ' { "c" : { } } ', 2), (500, '{"e": 1}', 0),
        (200, "{'f': 1}", 0), (200, "[]", 1), (200, '{"half\\ud800": 1e999}', 1), (None, None, 0),
        (200, '{"g": INF}', 0), (200, '{"g": NaN}', 0),
    ]
    rows = [{"attempt_id": i, "http_status": s, "body": b, "requested_at": INGESTED + dt.timedelta(days=d)} for i, (s, b, d) in enumerate(bodies)]
    got = {(r.path, r.type): (r.n_responses, (r.first_seen - INGESTED).days, (r.last_seen - INGESTED).days)
           for r in ingest.payload_fields(rows_of(spark, FETCH_LOG_SCHEMA, rows)).collect()}
    assert got == {
        ("$", "object"): (3, 0, 2), ("$", "array"): (1, 1, 1), ("$.a", "array"): (1, 0, 0), ("$.a[]", "number"): (1, 0, 0), ("$.a[]", "object"): (1, 0, 0),
        ("$.a[]", "array"): (1, 0, 0), ("$.a[].b", "null"): (1, 0, 0), ("$.a[][]", "boolean"): (1, 0, 0), ("$.a b", "string"): (1, 0, 0),
        ("$.c", "object"): (2, 0, 2), ("$.half?", "number"): (1, 1, 1),
    }
    log = read_table(spark, data_dir("odd"), "fetch_log")
    ok = ingest.fetch_outcomes(log).filter("ok").count()
    assert ingest.payload_fields(log).filter("path = '$'").agg(F.sum("n_responses")).first()[0] == ok
