"""Edge cases of the two flattenings and of hour parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hourcast.functions.time import parse_forecast_hour
from hourcast.operators import flatten

from .docs import doc, frame


def _strict(spark, d):
    return flatten.transform_documents(frame(spark, [d])).collect()


def _flat(spark, d):
    return flatten.flatten_hourly(frame(spark, [d])).collect()


def _lenient(spark, d):
    return flatten.flatten_lenient(frame(spark, [d])).collect()


def test_null_inside_array_keeps_rows(spark):
    d = doc(temperature_2m=[1.0, None, 3.0])
    strict, lenient = _strict(spark, d), _lenient(spark, d)
    assert len(strict) == 3 and [r.temperature_2m for r in strict].count(None) == 1
    assert len(lenient) == 3 and [r.temperature for r in lenient].count(None) == 1


def test_short_array_pads_with_null(spark):
    d = doc(wind_speed_10m=[1.0, 2.0])
    strict, lenient = _strict(spark, d), _lenient(spark, d)
    assert len(strict) == 3 and sorted(strict, key=lambda r: r.observation_time)[-1].wind_speed_10m is None
    assert len(lenient) == 3 and lenient[-1].wind_speed is None


def test_long_array_adds_untimed_row(spark):
    d = doc(temperature_2m=[1.0, 2.0, 3.0, 4.0])
    assert len(_flat(spark, d)) == 4
    assert len(_strict(spark, d)) == 3
    assert len(_lenient(spark, d)) == 3


def test_missing_measure_drops_document_only_in_strict(spark):
    d = doc(precipitation=None)
    assert _strict(spark, d) == []
    assert len(_lenient(spark, d)) == 3
    dropped = flatten.dropped_documents(frame(spark, [d])).collect()
    assert [(r.reason, list(r.missing)) for r in dropped] == [("missing_array", ["precipitation"])]


def test_missing_soil_array_has_no_effect(spark):
    assert len(_strict(spark, doc(soil_moisture_0_to_7cm=None))) == 3


def test_missing_hourly_or_empty_arrays_give_nothing(spark):
    no_hourly = doc(hourly_block=None)
    empty = doc(hourly_block={k: [] for k in doc()["data"]["hourly"]})
    for d in (no_hourly, empty):
        assert _strict(spark, d) == [] and _lenient(spark, d) == []
    reasons = {r._id: r.reason for r in flatten.dropped_documents(
        frame(spark, [doc(_id="a", hourly_block=None), dict(empty, _id="b"), doc(_id="c", data=None)])).collect()}
    assert reasons == {"a": "no_payload", "b": "empty", "c": "no_payload"}


def test_unparseable_time_drops_that_row(spark):
    d = doc(time=["2026-03-01T00:00", "garbage", "2026-03-01T02:00"])
    assert len(_strict(spark, d)) == 2
    lenient = _lenient(spark, d)
    assert len(lenient) == 3 and [r.timestamp for r in lenient].count(None) == 1


def test_integer_measures_truncate(spark):
    rows = _strict(spark, doc(relative_humidity_2m=[12.9, -3.7, None]))
    assert sorted((r.relative_humidity_2m for r in rows), key=lambda v: (v is None, v)) == [-3, 12, None]


def test_hour_parsing_is_exact_and_zoneless(spark):
    texts = ["2026-03-29T02:00", "2026-03-29T03:00", "2026-02-30T01:00", "2026-03-29T24:00",
             "2026-3-29T2:00", "2026-03-29 02:00", "", "2026-03-29T02:00:00", "2026-03-29T23:59"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict(df.select("t", parse_forecast_hour(F.col("t")).alias("p")).collect())
    assert got["2026-03-29T02:00"] == dt.datetime(2026, 3, 29, 2, 0)
    assert got["2026-03-29T03:00"] == dt.datetime(2026, 3, 29, 3, 0)
    assert got["2026-03-29T23:59"] == dt.datetime(2026, 3, 29, 23, 59)
    for bad in texts[2:8]:
        assert got[bad] is None, bad


def test_repeated_documents_repeat_rows(spark):
    d = doc()
    assert len(flatten.transform_documents(frame(spark, [d, d])).collect()) == 6


def test_strict_flatten_plan_has_no_keyed_shuffle(spark):
    plan = flatten.transform_documents(frame(spark, [doc()]))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan


def test_few_splits_are_spread_over_the_cores(spark):
    docs = frame(spark, [doc(_id=f"d{i}") for i in range(20)]).coalesce(1)
    assert flatten.spread(docs).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    many = docs.repartition(spark.sparkContext.defaultParallelism * 2)
    assert flatten.spread(many) is many
