"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = (
    "raw_forecasts",
    "locations",
    "city_dim",
    "staging_hourly",
    "fact_hourly",
    "load_marks",
    "fetch_log",
    "metric_samples",
    "collector_runs",
    "load_ledger",
)


def data_dir(name: str) -> str:
    """Folder ``name`` (sf0.001, sf0.01, odd, ...) under TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="hourcast-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (
        SparkSession.builder.master("local[8]")
        .appName("hourcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duckdb_over(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
