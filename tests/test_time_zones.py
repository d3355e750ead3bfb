"""Zoneless times mean the same whatever the session's time zone; malformed hours and bodies are refused."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourcast.functions.fetch import is_json
from hourcast.functions.time import parse_forecast_hour
from hourcast.operators import monitoring
from hourcast.plans import load, queries
from tests.conftest import data_dir


@pytest.fixture(params=["UTC", "Europe/Paris", "America/New_York"])
def zoned(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_windows_and_epochs(zoned):
    # 2026-03-29 02:30 doesn't exist in Paris, 2026-03-08 02:30 not in New York
    rows = zoned.sql("select timestamp_ntz'2026-03-29 02:30:07.5' t union all select timestamp_ntz'2026-03-08 02:30:07.5'")
    got = rows.select("t", monitoring.window_start(F.col("t"), 60).alias("w"), monitoring.epoch_millis(F.col("t")).alias("ms")).collect()
    for r in got:
        assert r.w == r.t.replace(second=0, microsecond=0)
        assert r.ms == (r.t - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)


def test_trailing_hour_of_samples_has_rows(zoned):
    assert queries.latest_value(zoned, data_dir("sf0.001")).count() > 0
    assert queries.volume_over_time(zoned, data_dir("sf0.001")).count() > 0


def test_malformed_hours_and_bodies(spark):
    hours = spark.createDataFrame([("2026-03-01T00:00",), ("2026-03-01T00:00\n",)], "t string")
    assert [r[0] is None for r in hours.select(parse_forecast_hour(F.col("t"))).collect()] == [False, True]
    bodies = ['{"a":1}', '{"a":1} xyz', '{"a":1,"a":2}', '{"a":', "", None, "[1,2]", "3", '{"a":1},{"b":2}']
    got = spark.createDataFrame([(b,) for b in bodies], "b string").select(is_json(F.col("b"))).collect()
    assert [r[0] for r in got] == [True, False, True, False, False, False, True, True, False]
