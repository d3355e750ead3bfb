"""Reading stored tables with their declared schemas, and writing them back.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files). Every read applies the declared schema,
so columns are pruned and filters reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.schemas import LOCATIONS_SCHEMA, RAW_SCHEMA, TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside the table folder ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan raw forecast documents with the declared nested document schema.

    Fields outside the schema are ignored and absent ones read as NULL; the
    schema is never inferred, so a document that lacks a variable cannot
    change the shape of the whole scan. ``fmt`` may be ``parquet`` or
    ``json`` (one document per line).
    """
    return spark.read.schema(RAW_SCHEMA).format(fmt).load(path)


def describe_raw(docs: DataFrame) -> DataFrame:
    """What each stored raw document holds: its time count and present arrays.

    ``n_times`` is the length of ``data.hourly.time`` (NULL when the payload,
    the hourly block or the time array is NULL); ``n_arrays`` counts the nine
    measure arrays that are present (NULL when payload or hourly block is).
    """
    hourly = F.col("data.hourly")
    measures = [f.name for f in RAW_SCHEMA["data"].dataType["hourly"].dataType.fields if f.name != "time"]
    present = sum(F.when(hourly[m].isNotNull(), 1).otherwise(0) for m in measures)
    return docs.select(
        "_id",
        "city",
        "ingestion_timestamp",
        "execution_date",
        F.when(hourly["time"].isNotNull(), F.size(hourly["time"])).cast("int").alias("n_times"),
        F.when(hourly.isNotNull(), present).cast("int").alias("n_arrays"),
    )


def read_locations(spark: SparkSession, path: str, fmt: str = "json") -> tuple[DataFrame, DataFrame]:
    """Read the list of places to fetch with a declared schema.

    Returns ``(locations, rejected)``. JSON input is one array of objects
    (``multiLine``). Entries are kept exactly as listed, repeats and
    mis-encoded or blank-padded names included; an entry missing its city,
    latitude or longitude goes to ``rejected`` instead.
    """
    reader = spark.read.schema(LOCATIONS_SCHEMA)
    if fmt == "json":
        reader = reader.option("multiLine", True).option("mode", "PERMISSIVE")
    rows = reader.format(fmt).load(path)
    complete = F.col("city").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return rows.filter(complete), rows.filter(~complete)


def append_raw(docs: DataFrame, target: str) -> None:
    """Append raw documents to the store, partitioned by run date.

    Nothing is merged or deduplicated: appending a batch twice stores it
    twice. The nested payload is written unchanged. Rows are rebalanced by
    run date first, so each date gets a few well-sized files, and sorted by
    ingestion time within each file, so a high-water-mark filter on that
    column skips whole row groups.
    """
    balanced = docs.hint("rebalance", "execution_date").sortWithinPartitions("execution_date", "ingestion_timestamp")
    balanced.write.mode("append").partitionBy("execution_date").parquet(target)


def read_raw_store(spark: SparkSession, target: str) -> DataFrame:
    """Read a raw store written by :func:`append_raw`."""
    return spark.read.schema(RAW_SCHEMA).parquet(target)


def stream_path(path: str) -> str:
    """A file-stream source path for ``path``.

    A stream source must name a folder or a glob. A single data file is
    turned into a glob that matches only that file.
    """
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path
