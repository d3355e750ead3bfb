"""Scalar expressions: decimals, name repair and normalisation, bands, URLs, ids."""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import functions as F
from pyspark.sql import types as T
from hourcast.operators import ingest, monitoring, warehouse


def test_ratio_and_error_bands(spark):
    df = spark.createDataFrame([(49.9,), (50.0,), (80.0,), (None,)], "v double")
    got = dict(df.select("v", monitoring.threshold_band(F.col("v"), monitoring.RATIO_BANDS).alias("b")).collect())
    assert got == {49.9: "red", 50.0: "yellow", 80.0: "green", None: None}
    df = spark.createDataFrame([(0.0,), (1.0,), (4.0,), (5.0,)], "v double")
    got = dict(df.select("v", monitoring.threshold_band(F.col("v"), monitoring.ERROR_BANDS).alias("b")).collect())
    assert got == {0.0: "green", 1.0: "yellow", 4.0: "yellow", 5.0: "red"}


def test_request_url(spark):
    df = spark.createDataFrame([("Toulouse", 43.6047, 1.4442), ("Edge", 0.0005, -0.25)], "city string, latitude double, longitude double")
    got = dict(ingest.build_requests(df, "https://example.test/v1/forecast").collect())
    assert got["Toulouse"] == (
        "https://example.test/v1/forecast?latitude=43.6047&longitude=1.4442&hourly=temperature_2m%2Cprecipitation"
        "%2Cwind_speed_10m%2Cwind_direction_10m%2Crelative_humidity_2m%2Cpressure_msl%2Csoil_temperature_0_to_7cm"
        "%2Csoil_moisture_0_to_7cm%2Ccloud_cover&timezone=Europe%2FParis"
    )
    assert "latitude=0.0005&longitude=-0.25&" in got["Edge"]


def test_surrogate_ids_are_distinct_across_partitions_and_repeats(spark):
    rows = spark.range(0, 50_000, numPartitions=7).select(F.lit("x").alias("city_name"))
    ids = warehouse.apply_defaults(rows, first_id=300, now=dt.datetime(2026, 1, 1)).select("id", "processed")
    stats = ids.agg(F.count("id"), F.count_distinct("id"), F.min("id"), F.bool_or("processed")).first()
    assert stats[0] == stats[1] == 50_000
    assert stats[2] == 300 and stats[3] is False


def test_surrogate_ids_have_no_bound_on_partitions_or_rows(spark):
    # Partitions and rows around every place where the numbering changes, and far past any cluster's size.
    partitions = [0, 1, 2, 3, 1000, 65_535, 65_536, 1_000_000]
    rows = [0, 1, 1023, 1024, 2047, 2048, 3072, 1_024_000, 67_108_864, 1_024_000_000]
    pairs = spark.createDataFrame([(p, r) for p in partitions for r in rows], "p long, r long")
    ids = [x[0] for x in pairs.select(warehouse.numbered_from(7, F.col("p"), F.col("r"))).collect()]
    assert len(set(ids)) == len(ids) and min(ids) == 7
