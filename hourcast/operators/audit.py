"""Audits of the warehouse: what became of every flattened row, whether stored rows match their documents, and how late loads are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.measures import truncate_to_int
from hourcast.functions.time import parse_forecast_hour, seconds_between
from hourcast.operators.flatten import flatten_hourly, transform_documents
from hourcast.operators.warehouse import conform_types, reject_reason
from hourcast.schemas import DECIMAL_MEASURES, FACT_KEY, INTEGER_MEASURES, LOADED_MEASURES, MEASURE_TYPES

UNTIMED, REJECTED, UNMATCHED = "untimed", "rejected", "unmatched"


def flattened_with_reason(docs: DataFrame, dim: DataFrame) -> DataFrame:
    """Every row of the strict flatten as the load makes it, with the reason if it can't load.

    ``reason`` is ``untimed``, ``rejected`` or ``unmatched``, the first that
    applies, or NULL; ``detail`` says what a row was rejected for. Nothing is
    dropped: an untimed row keeps its ``time`` text and position.
    """
    flat = flatten_hourly(docs).withColumns({m: truncate_to_int(F.col(m)) for m in INTEGER_MEASURES})
    typed = flat.select(
        F.col("source_doc_id"), "position", "time", F.col("city").alias("city_name"),
        parse_forecast_hour(F.col("time")).alias("observation_time"), F.col("ingestion_timestamp").alias("ingestion_time"),
        *[F.col(m).try_cast(MEASURE_TYPES[m]).alias(m) if m in DECIMAL_MEASURES else F.col(m) for m in LOADED_MEASURES],
        F.exists(F.array(*[F.col(m).isNotNull() & F.col(m).try_cast(MEASURE_TYPES[m]).isNull() for m in DECIMAL_MEASURES]), lambda x: x).alias("overflow"),
    )
    named = typed.withColumn("detail", reject_reason(typed)).drop("overflow")
    resolved = named.join(dim.select("city_name", "city_id"), "city_name", "left")
    reason = (
        F.when(F.col("observation_time").isNull(), UNTIMED)
        .when(F.col("detail").isNotNull(), REJECTED)
        .when(F.col("city_id").isNull(), UNMATCHED)
    )
    return resolved.withColumn("reason", reason).withColumn("detail", F.when(reason == REJECTED, F.col("detail")))


def account_for_rows(docs: DataFrame, rows: DataFrame, fact: DataFrame) -> DataFrame:
    """What becomes of each document's rows in a load: one row per ``_id`` with six counts that add up to ``n_rows``.

    ``rows`` are those of :func:`flattened_with_reason`, ``fact`` holds the keys
    stored before the load. Stored copies of a document are identical, so their
    counts are added up with the rest and divided by the number of copies, which
    spares a shuffle of whole documents.
    """
    loads = F.col("reason").isNull()
    keys = {k: F.when(loads, F.col(k)).alias(k) for k in FACT_KEY}
    counted = rows.groupBy("source_doc_id", "reason", *keys.values()).agg(F.count(F.lit(1)).alias("n"))
    lost = counted.filter(~loads).groupBy("source_doc_id").agg(
        *[F.sum(F.when(F.col("reason") == r, F.col("n"))).alias(r) for r in (UNTIMED, REJECTED, UNMATCHED)]
    )
    stored = fact.select(*FACT_KEY, F.lit(True).alias("stored")).distinct()
    of_key = Window.partitionBy(*FACT_KEY)
    new = F.col("stored").isNull()
    loadable = (
        counted.filter(loads).join(stored, list(FACT_KEY), "left")
        .withColumn("first_id", F.min("source_doc_id").over(of_key))
        .groupBy("source_doc_id")
        .agg(
            F.sum(F.when(~new, F.col("n"))).alias("existing"),
            F.sum(F.when(new, F.col("n"))).alias("new_rows"),
            F.count_if(new & (F.col("source_doc_id") == F.col("first_id"))).alias("inserted"),
        )
    )
    documents = docs.groupBy(F.col("_id").alias("source_doc_id")).agg(F.min("city").alias("city"), F.count(F.lit(1)).alias("copies"))
    joined = documents.join(lost, "source_doc_id", "left").join(loadable, "source_doc_id", "left")

    def once(name: str):
        return F.coalesce(F.expr(f"{name} div copies"), F.lit(0).cast("bigint"))

    inserted = F.coalesce("inserted", F.lit(0).cast("bigint"))
    counts = {**{c: once(c) for c in (UNTIMED, REJECTED, UNMATCHED, "existing")}, "repeated": once("new_rows") - inserted, "inserted": inserted}
    out = joined.select(F.col("source_doc_id").alias("_id"), "city", *[v.alias(k) for k, v in counts.items()])
    return out.select("_id", "city", sum(F.col(c) for c in counts).alias("n_rows"), *counts)


def verify_fact(fact: DataFrame, docs: DataFrame, dim: DataFrame) -> DataFrame:
    """How many stored rows of each city their source documents confirm.

    The documents' rows are made anew and grouped by document and fact key, which
    is also how the fact rows are dealt to meet them. Only the rows without a
    partner need to know whether their document exists at all, and they are
    counted by document before they are looked up.
    """
    conformed = conform_types(transform_documents(docs))
    valid = conformed.withColumn("reason", reject_reason(conformed)).filter("reason is null")
    measures = F.struct(*LOADED_MEASURES)
    key = ["source_doc_id", *FACT_KEY]
    yielded = valid.join(dim.select("city_name", "city_id"), "city_name").groupBy(*key).agg(F.collect_set(measures).alias("yielded"))
    met = fact.select(*key, measures.alias("held")).join(yielded, key, "left")
    alone = F.col("yielded").isNull()
    equal = F.exists("yielded", lambda m: m == F.col("held"))
    counted = met.groupBy("city_id", F.when(alone, F.col("source_doc_id")).alias("_id")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(alone).alias("alone"), F.count_if(equal).alias("confirmed")
    )
    known = docs.select("_id").distinct().withColumn("known", F.lit(True))
    return counted.join(known, "_id", "left").groupBy("city_id").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("known").isNull(), F.col("alone")).otherwise(0)).alias("orphaned"),
        F.sum(F.when(F.col("known"), F.col("alone")).otherwise(0)).alias("unfounded"),
        F.sum("confirmed").alias("confirmed"),
        F.sum(F.col("n") - F.col("alone") - F.col("confirmed")).alias("differing"),
    )


def load_lag(batches: DataFrame, docs: DataFrame) -> DataFrame:
    """Delay from fetch to commit of the documents that each committed micro-batch was the first to commit.

    Batches list documents again after a crash or a replay: a document belongs to
    the committed batch with the earliest commit, the lowest id on ties; later
    ones only replay it.
    """
    committed = batches.filter(F.col("committed_at").isNotNull()).select("batch_id", "committed_at", "source_doc_ids")
    fetched = docs.groupBy("_id").agg(F.min("ingestion_timestamp").alias("fetched"))
    listed = committed.select("batch_id", "committed_at", F.explode("source_doc_ids").alias("_id")).distinct()
    known = listed.join(fetched, "_id")
    first = known.groupBy("_id").agg(F.min(F.struct("committed_at", "batch_id", "fetched")).alias("b"))
    lag = seconds_between(F.col("b.fetched"), F.col("b.committed_at")).cast("double")
    own = first.groupBy(F.col("b.batch_id").alias("batch_id")).agg(
        F.count(F.lit(1)).alias("documents"), F.min(lag).alias("min_lag_s"), F.avg(lag).alias("mean_lag_s"), F.max(lag).alias("max_lag_s")
    )
    held = known.groupBy("batch_id").agg(F.count(F.lit(1)).alias("held"))
    none = F.lit(0).cast("bigint")
    return committed.join(held, "batch_id", "left").join(own, "batch_id", "left").select(
        "batch_id", "committed_at", F.coalesce("documents", none).alias("documents"),
        (F.coalesce("held", none) - F.coalesce("documents", none)).alias("replayed"), "min_lag_s", "mean_lag_s", "max_lag_s",
    )
