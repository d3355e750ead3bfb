"""Flattening of raw forecast documents into hourly rows.

Two flattenings with different rules exist on purpose:

* the strict one of the load job (:func:`flatten_hourly`,
  :func:`transform_documents`) zips the time array with the seven loaded
  measure arrays and drops a document when any of them is NULL;
* the lenient one of the analysis (:func:`flatten_lenient`) walks the time
  array and reads each variable at the same position, so a missing variable
  only gives NULLs.

Both are narrow transformations: no shuffle, one pass over the scan, and
only the arrays they use are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hourcast.functions.measures import truncate_to_int
from hourcast.functions.time import parse_forecast_hour
from hourcast.schemas import ANALYSIS_MEASURES, INTEGER_MEASURES, LOADED_MEASURES

_HOURLY = "data.hourly"


def spread(docs: DataFrame) -> DataFrame:
    """Spread documents over the cluster's cores before they are flattened.

    A Parquet scan yields one task per file split, so a few large files
    (or one row group) would flatten - and multiply every document into
    about 168 rows - in a handful of tasks. When the scan has fewer
    partitions than the cluster has cores, documents are redistributed
    round-robin first; a large table already has more splits than cores and
    is left as it is.
    """
    if docs.isStreaming:
        return docs
    cores = docs.sparkSession.sparkContext.defaultParallelism
    if docs.rdd.getNumPartitions() < cores:
        return docs.repartition(cores)
    return docs


def flatten_hourly(docs: DataFrame, measures: tuple[str, ...] = LOADED_MEASURES) -> DataFrame:
    """Strict flatten: one row per array position, before any time parsing.

    A document whose payload, hourly block, time array or any of
    ``measures`` is NULL yields nothing. Otherwise rows run up to the longest
    of the arrays and a missing element is NULL. Output: ``source_doc_id``,
    ``position`` (0-based), ``time`` text and the measures as doubles.
    """
    arrays = [F.col(f"{_HOURLY}.time")] + [F.col(f"{_HOURLY}.{m}") for m in measures]
    zipped = spread(docs).select(
        F.col("_id").alias("source_doc_id"),
        "city",
        "ingestion_timestamp",
        F.posexplode(F.arrays_zip(*arrays)).alias("position", "z"),
    )
    return zipped.select(
        "source_doc_id",
        "city",
        "ingestion_timestamp",
        F.col("position").cast("int").alias("position"),
        F.col("z.time").alias("time"),
        *[F.col(f"z.{m}").alias(m) for m in measures],
    )


def transform_documents(docs: DataFrame, measures: tuple[str, ...] = LOADED_MEASURES) -> DataFrame:
    """Typed hourly staging rows from raw documents.

    Strict flatten, then the time text parsed as wall clock (rows whose time
    is not valid are dropped, padding included), decimal measures kept as
    doubles and integer measures truncated toward zero.
    """
    flat = flatten_hourly(docs, measures)
    typed = flat.select(
        F.col("city").alias("city_name"),
        parse_forecast_hour(F.col("time")).alias("observation_time"),
        F.col("ingestion_timestamp").alias("ingestion_time"),
        *[
            (truncate_to_int(F.col(m)) if m in INTEGER_MEASURES else F.col(m)).alias(m)
            for m in measures
        ],
        "source_doc_id",
    )
    return typed.filter(F.col("observation_time").isNotNull())


def dropped_documents(docs: DataFrame, measures: tuple[str, ...] = LOADED_MEASURES) -> DataFrame:
    """Documents the strict flatten loses entirely, with the first reason.

    ``no_payload`` (data or hourly NULL), ``missing_array`` (time or a loaded
    measure NULL; ``missing`` lists them by name), ``empty`` (every array
    empty) or ``untimed`` (no valid time). One row per distinct ``_id``:
    stored copies of one id are identical.
    """
    hourly = F.col(_HOURLY)
    names = sorted(("time",) + tuple(measures))
    missing = F.filter(
        F.array(*[F.when(hourly[n].isNull(), F.lit(n)) for n in names]),
        lambda x: x.isNotNull(),
    )
    arrays_all = [hourly[n] for n in ("time",) + tuple(measures)]
    longest = F.greatest(*[F.size(a) for a in arrays_all])
    any_valid_time = F.exists(hourly["time"], lambda t: parse_forecast_hour(t).isNotNull())
    reason = (
        F.when(F.col("data").isNull() | hourly.isNull(), F.lit("no_payload"))
        .when(F.size(missing) > 0, F.lit("missing_array"))
        .when(longest == 0, F.lit("empty"))
        .when(~any_valid_time, F.lit("untimed"))
    )
    out = docs.select("_id", "city", reason.alias("reason"), missing.alias("all_missing")).filter(
        F.col("reason").isNotNull()
    )
    out = out.select(
        "_id",
        "city",
        "reason",
        F.when(F.col("reason") == "missing_array", F.array_sort("all_missing"))
        .otherwise(F.array().cast("array<string>"))
        .alias("missing"),
    )
    # Copies of one _id are identical, so keep one row per id.
    return out.dropDuplicates(["_id"])


def flatten_lenient(docs: DataFrame) -> DataFrame:
    """The analysis frame: one row per entry of the time array.

    Each variable is read at the same position (``get`` gives NULL past the
    end or for a missing array); surplus values are ignored. A NULL or empty
    time array yields no rows. Columns: ``city``, ``doc_timestamp``,
    ``timestamp`` (parsed, NULL when invalid), ``temperature``,
    ``precipitation``, ``humidity`` and ``wind_speed``.
    """
    hourly = F.col(_HOURLY)
    exploded = spread(docs).select(
        "city",
        F.col("timestamp").alias("doc_timestamp"),
        *[hourly[v].alias(v) for v in ANALYSIS_MEASURES.values()],
        F.posexplode(hourly["time"]).alias("pos", "time_text"),
    )
    return exploded.select(
        "city",
        "doc_timestamp",
        parse_forecast_hour(F.col("time_text")).alias("timestamp"),
        *[F.get(F.col(v), F.col("pos")).alias(name) for name, v in ANALYSIS_MEASURES.items()],
    )


def parse_time_strings(docs: DataFrame) -> DataFrame:
    """Every distinct non-NULL forecast-hour text and its parsed value."""
    texts = docs.select(F.explode(F.col(f"{_HOURLY}.time")).alias("time_text"))
    distinct = texts.filter(F.col("time_text").isNotNull()).distinct()
    return distinct.select("time_text", parse_forecast_hour(F.col("time_text")).alias("parsed"))


def transform_with_count(docs: DataFrame, measures: tuple[str, ...] = LOADED_MEASURES):
    """:func:`transform_documents` plus an ``Observation`` of the rows it produces.

    The count is filled in by the first action over the returned frame; the
    transform is narrow, so it is counted in that action's own stage.
    """
    produced = Observation("transformed_rows")
    rows = transform_documents(docs, measures).observe(produced, F.count(F.lit(1)).alias("rows"))
    return rows, produced
