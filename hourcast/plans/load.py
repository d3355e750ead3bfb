"""The load jobs: transform raw documents into staging, promote staging into
the fact table, and load incrementally from a high-water mark.

Every load is insert-if-absent on the fact key and never updates a stored
row, so a replayed or retried load adds nothing. Data files are written
first, then the ledger entry that commits them: a crash in between leaves the
tables as they were, and the next run does the whole load again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.time import zoneless
from hourcast.operators import audit, upkeep
from hourcast.operators import warehouse as ops
from hourcast.operators.flatten import transform_documents
from hourcast.schemas import FACT_KEY, LOADED_MEASURES
from hourcast.sources import warehouse_tables as wt
from hourcast.sources.tables import read_raw
from hourcast.sources.warehouse_tables import Warehouse
from hourcast.session import broadcast_if_small, new_workspace

TRANSFORM_JOB = "forecast_transform"


def new_run_id(prefix: str, now: dt.datetime) -> str:
    return f"{prefix}-{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def clock() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def staged_rows(docs: DataFrame) -> DataFrame:
    """Typed, conformed rows of raw documents with their ``reason`` for rejection."""
    conformed = ops.conform_types(transform_documents(docs))
    return conformed.withColumn("reason", ops.reject_reason(conformed))


def insert_new_rows(spark: SparkSession, wh: Warehouse, resolved: DataFrame, promotion_id: str,
                    now: dt.datetime, span: ops.BatchSpan | None = None) -> tuple[int, int | None]:
    """Append the resolved rows whose fact key is new, one per key; returns their count and greatest id.

    They stay invisible until ``record_promotion`` commits ``promotion_id``.
    """
    new_rows = ops.insert_if_absent(resolved, wt.read_fact(spark, wh), span)
    rows = new_rows.select(*FACT_KEY, *LOADED_MEASURES, "source_doc_id", zoneless(now).alias("created_at"))
    return wt.append_fact(rows, wh, promotion_id, wt.next_id(wt.read_promotions(spark, wh)))[:2]


@dataclass(frozen=True)
class Promotion:
    promotion_id: str
    batches: tuple[str, ...]
    rows_pending: int
    rows_unmatched: int
    rows_inserted: int


def promote_staging(spark: SparkSession, wh: Warehouse, now: dt.datetime | None = None) -> Promotion:
    """Promote every pending staged row: resolve cities, insert absent keys, mark processed.

    The promotion covers the load batches recorded as staged and not yet
    promoted when it starts; batches appended meanwhile stay pending for
    the next one. One ledger entry makes the new fact rows visible and marks
    the batches processed, so the promotion applies whole or not at all.
    """
    now = now or clock()
    promotion_id = new_run_id("promotion", now)
    batches = tuple(wt.pending_batches(spark, wh))
    if not batches:
        return Promotion(promotion_id, (), 0, 0, 0)
    # Only the unpromoted batches' partitions are scanned.
    pending = ops.pending_rows(wt.read_staging(spark, wh, batches))
    ids = broadcast_if_small(wt.read_dimension(spark, wh.dim).select("city_id", "city_name"))
    tagged = pending.join(ids, "city_name", "left")
    matched = F.col("city_id").isNotNull()
    # One exact aggregate gives the report's counts and the range that prunes the fact scan.
    stats = tagged.agg(
        F.count(F.lit(1)).alias("pending"),
        F.count_if(~matched).alias("unmatched"),
        *ops.span_aggregates("ingestion_time", matched),
    ).first()
    resolved = tagged.filter(matched)
    inserted, last_id = insert_new_rows(spark, wh, resolved, promotion_id, now, ops.span_from(stats))
    wt.record_promotion(spark, wh, promotion_id, list(batches), now, last_id, inserted)
    return Promotion(promotion_id, batches, int(stats["pending"]), int(stats["unmatched"]), inserted)


def stage_documents(spark: SparkSession, wh: Warehouse, docs: DataFrame, now: dt.datetime) -> tuple[str, int, int]:
    """Append the documents' rows to staging as one load batch, in one pass.

    Rows with a NULL or over-long city or an overflowing value are stored
    beside the batch as rejected, with their reason, in the same write. Each
    task writes what it unfolds: a document becomes some 168 rows, which would be
    dear to shuffle, and the scan's splits already make well-sized files.
    Returns (load batch, rows staged, rows rejected).
    """
    load_batch = new_run_id("load", now)
    counts = Observation("staged")
    rows = staged_rows(docs).drop("overflow")
    numbered = ops.apply_defaults(rows, wt.next_id(wt.read_load_runs(spark, wh)), now).observe(
        counts,
        F.count_if(F.col("reason").isNull()).alias("staged"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.max("id").alias("last_id"),
    )
    wt.append_staging(numbered, wh, load_batch)
    staged, rejected = int(counts.get["staged"]), int(counts.get["rejected"])
    wt.record_load_run(spark, wh, load_batch, counts.get["last_id"], now, staged, rejected)
    return load_batch, staged, rejected


LOAD_REPORT_COLUMNS = (
    "rows_staged", "rows_rejected", "rows_unmatched", "rows_processed", "total_fact", "remaining_staging"
)


def _table_sizes(spark: SparkSession, wh: Warehouse) -> tuple[int, int]:
    total_fact = wt.read_fact(spark, wh).count()
    batches = wt.pending_batches(spark, wh)
    if not batches:
        return total_fact, 0
    return total_fact, ops.pending_rows(wt.read_staging(spark, wh, batches)).count()


def transform_and_load(spark: SparkSession, wh: Warehouse, raw_path: str, now: dt.datetime | None = None) -> DataFrame:
    """One run of the transform-and-load job, as a one-row report.

    Reads the raw documents with the declared schema, stages their valid
    rows, then promotes every pending staged row. Empty input succeeds and
    loads nothing. A replay stages the rows again but inserts no fact row.
    """
    now = now or clock()
    docs = read_raw(spark, raw_path)
    if docs.isEmpty():
        staged = rejected = 0
        promotion = Promotion("", (), 0, 0, 0)
    else:
        _batch, staged, rejected = stage_documents(spark, wh, docs, now)
        promotion = promote_staging(spark, wh, now)
    total_fact, remaining = _table_sizes(spark, wh)
    values = (staged, rejected, promotion.rows_unmatched, promotion.rows_inserted, total_fact, remaining)
    return spark.createDataFrame([values], ", ".join(f"{c} bigint" for c in LOAD_REPORT_COLUMNS))


def load_report(spark: SparkSession, wh: Warehouse, now: dt.datetime | None = None) -> DataFrame:
    """Promote once and report rows inserted, fact size and rows still pending."""
    promotion = promote_staging(spark, wh, now)
    total_fact, remaining = _table_sizes(spark, wh)
    return spark.createDataFrame(
        [(promotion.rows_inserted, total_fact, remaining)],
        "rows_processed bigint, total_fact bigint, remaining_staging bigint",
    )


def incremental_load(spark: SparkSession, wh: Warehouse, raw_path: str, job_name: str = TRANSFORM_JOB,
                     now: dt.datetime | None = None) -> DataFrame:
    """Load documents fetched at or after the job's high-water mark, then advance it.

    The mark filter reaches the Parquet scan. Rows are made as in the
    transform, loaded straight into the fact table (new keys only), and the
    mark moves to the greatest selected ingestion time only after the fact
    append has committed. Documents at the mark are selected again by the
    next run, where the key check makes them insert nothing.
    """
    now = now or clock()
    _known, previous = wt.current_mark(spark, wh, job_name)
    docs = read_raw(spark, raw_path)
    if previous is not None:
        docs = docs.filter(F.col("ingestion_timestamp") >= zoneless(previous))
    # Selected documents, their span and the next mark: a scan of one pushed-down column.
    selected = docs.agg(F.count(F.lit(1)).alias("n"), *ops.span_aggregates("ingestion_timestamp")).first()
    n, latest = int(selected["n"]), selected["span_hi"]
    rows = staged_rows(docs).filter(F.col("reason").isNull()).drop("reason", "overflow")
    resolved = ops.resolve_city(rows, wt.read_dimension(spark, wh.dim))
    promotion_id = new_run_id("incremental", now)
    inserted, last_id = insert_new_rows(spark, wh, resolved, promotion_id, now, ops.span_from(selected))
    new_mark = latest if latest is not None else previous
    wt.record_promotion(spark, wh, promotion_id, [], now, last_id, inserted)
    wt.append_mark(spark, wh, job_name, new_mark, now)
    return spark.createDataFrame(
        [(job_name, previous, new_mark, n, inserted)],
        "job_name string, previous_mark timestamp_ntz, new_mark timestamp_ntz, "
        "documents_selected bigint, rows_inserted bigint",
    )


def account_for_load(spark: SparkSession, wh: Warehouse, raw_path: str, now: dt.datetime | None = None) -> DataFrame:
    """Load raw documents straight into the fact table and account for each of their rows.

    Rows that don't load are kept with their reason under ``wh.lost_rows``, the
    counts of every document under ``wh.load_accounts``; both are written before
    the load commits. Returns these counts (see :func:`audit.account_for_rows`).
    """
    now = now or clock()
    promotion_id = new_run_id("accounted", now)
    accounts, inserted, last_id = _load_with_accounts(spark, wh, read_raw(spark, raw_path), promotion_id, now)
    wt.record_promotion(spark, wh, promotion_id, [], now, last_id, inserted)
    return accounts


def _load_with_accounts(spark: SparkSession, wh: Warehouse, docs: DataFrame, promotion_id: str,
                        now: dt.datetime) -> tuple[DataFrame, int, int | None]:
    """Write what the load ``promotion_id`` inserts, loses and counts; returns the counts by document, rows inserted and their greatest id."""
    dim, fact = wt.read_dimension(spark, wh.dim), wt.read_fact(spark, wh)
    rows = audit.flattened_with_reason(docs, dim)
    # A document's stored copies yield the same rows.
    lost = rows.filter(F.col("reason").isNotNull()).dropDuplicates(["source_doc_id", "position"])
    lost.write.parquet(f"{wh.lost_rows}/load={promotion_id}")
    accounts = f"{wh.load_accounts}/load={promotion_id}"
    audit.account_for_rows(docs, rows, fact).write.parquet(accounts)
    inserted, last_id = insert_new_rows(spark, wh, rows.filter(F.col("reason").isNull()), promotion_id, now)
    return spark.read.parquet(accounts), inserted, last_id


def resume_load(spark: SparkSession, wh: Warehouse, raw_path: str, now: dt.datetime | None = None) -> DataFrame:
    """Load the documents that no committed load has taken up, and account for their rows.

    The ledger of documents alone decides what is open. The open ids are fixed
    first, so documents that arrive meanwhile are left to the next run. One entry
    written last commits the fact rows and the documents together.
    Returns one row per document: whether a dead load had ``retried`` it before,
    and its rows ``inserted``, ``skipped`` (known or repeated) and ``lost``.
    """
    now = now or clock()
    promotion_id = new_run_id("resumed", now)
    docs, known = read_raw(spark, raw_path), wt.read_documents(spark, wh).withColumnRenamed("source_doc_id", "_id")
    open_ids = docs.select("_id").distinct().join(known, "_id", "left").filter("committed is null or not committed")
    path = new_workspace(spark, "open-documents")
    open_ids.select("_id", F.col("committed").isNotNull().alias("retried")).write.parquet(path)
    taken = spark.read.parquet(path)
    accounts, inserted, last_id = _load_with_accounts(spark, wh, docs.join(taken, "_id", "left_semi"), promotion_id, now)
    wt.record_documents(taken.select(F.col("_id").alias("source_doc_id")), wh, promotion_id)
    wt.record_promotion(spark, wh, promotion_id, [], now, last_id, inserted)
    return accounts.join(taken, "_id").select(
        "_id", "retried", "n_rows", "inserted", (F.col("existing") + F.col("repeated")).alias("skipped"),
        (F.col("untimed") + F.col("rejected") + F.col("unmatched")).alias("lost"),
    )


def purge_staging(spark: SparkSession, wh: Warehouse, now: dt.datetime | None = None) -> DataFrame:
    """Drop staged rows that reached the fact table and repeats; rows that wait or were lost stay.

    The rows that stay are written as a new load batch. One ledger entry then puts
    it in place of the batches that were there at the start: until then staging is
    as before, and what is staged meanwhile is in no replaced batch.
    Returns the counts of each city name (see :func:`upkeep.purge_report`).
    """
    now = now or clock()
    batches = sorted(r[0] for r in wt.staged_batches(spark, wh).distinct().collect())
    load_batch = new_run_id("purged", now)
    staging = wt.read_staging(spark, wh).filter(F.col("load_batch").isin(*batches))
    path = new_workspace(spark, "staged-fates")
    upkeep.staged_fates(staging, wt.read_dimension(spark, wh.dim), wt.read_fact(spark, wh)).write.parquet(path)
    fates = spark.read.parquet(path)
    kept = fates.filter(F.col("fate").isin(upkeep.WAITING, upkeep.LOST))
    wt.append_staging(kept.hint("rebalance"), wh, load_batch)
    size = kept.agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("last_id")).first()
    wt.record_load_run(spark, wh, load_batch, size["last_id"], now, size["n"], 0, batches)
    return upkeep.purge_report(fates)


def recover_lost_rows(spark: SparkSession, wh: Warehouse, now: dt.datetime | None = None) -> DataFrame:
    """Load staged rows that no promotion could match because their city's name was misspelt or mis-encoded.

    Reports, for every city that has such rows, how many there are and how many
    were inserted; rows whose name stands for no city form one more row with a
    NULL city. A second run finds the keys present and recovers nothing.
    """
    now = now or clock()
    promotion_id = new_run_id("recovery", now)
    dim = wt.read_dimension(spark, wh.dim).select("city_id", "city_name")
    lost = ops.unmatched_rows(wt.read_staging(spark, wh), dim)
    named = lost.join(ops.recovered_city(lost, dim), "city_name", "left")
    totals = named.groupBy("city_id").agg(F.count(F.lit(1)).alias("lost_rows"))
    inserted, last_id = insert_new_rows(spark, wh, named.filter(F.col("city_id").isNotNull()), promotion_id, now)
    wt.record_promotion(spark, wh, promotion_id, [], now, last_id, inserted)
    own = wt.read_fact_with_loads(spark, wh).filter(F.col("promotion_id") == promotion_id)
    recovered = own.groupBy("city_id").agg(F.count(F.lit(1)).alias("recovered_rows"))
    return totals.join(recovered, "city_id", "left").join(dim, "city_id", "left").select(
        "city_id", "city_name", "lost_rows", F.coalesce("recovered_rows", F.lit(0).cast("bigint")).alias("recovered_rows")
    )
