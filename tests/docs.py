"""Builders of small raw documents for tests.

All documents here are made up for the tests: three-hour forecasts with
simple values, altered one field at a time.
"""

from __future__ import annotations

import datetime as dt

from hourcast.schemas import RAW_SCHEMA, REQUESTED_VARIABLES

TIMES = ["2026-03-01T00:00", "2026-03-01T01:00", "2026-03-01T02:00"]
INGESTED = dt.datetime(2026, 3, 1, 6, 0, 0)


def hourly(**overrides):
    base = {"time": list(TIMES)}
    for i, v in enumerate(REQUESTED_VARIABLES):
        base[v] = [float(10 * i + k) for k in range(len(TIMES))]
    base.update(overrides)
    return base


def doc(_id="d1", city="Toulouse", ingested=INGESTED, hourly_block="default", data="default", **overrides):
    block = hourly(**overrides) if hourly_block == "default" else hourly_block
    payload = (
        {"latitude": 43.6, "longitude": 1.44, "timezone": "Europe/Paris", "elevation": 150.0, "hourly": block}
        if data == "default"
        else data
    )
    return {
        "_id": _id,
        "city": city,
        "latitude": 43.6047,
        "longitude": 1.4442,
        "timestamp": ingested,
        "ingestion_timestamp": ingested,
        "execution_date": ingested.strftime("%Y-%m-%d"),
        "dag_run_id": f"run_{ingested:%Y-%m-%d}",
        "data": payload,
    }


def frame(spark, docs):
    return spark.createDataFrame(docs, RAW_SCHEMA)
