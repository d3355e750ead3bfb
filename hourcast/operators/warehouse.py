"""Warehouse operators: conform, check, resolve and insert-if-absent.

The fact grain is (city, forecast hour, ingestion time): overlapping
forecasts are all kept, and a load never updates a stored row. Duplicate
detection is an anti-join on the key columns only, restricted to the
ingestion-time range of the batch so that Parquet statistics and
ingestion-date partitions prune the fact scan: the cost follows the batch,
not the whole history.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.functions.measures import conform_decimal, overflowed
from hourcast.functions.text import normalize_city, repair_mojibake
from hourcast.functions.time import zoneless
from hourcast.schemas import (
    CITY_NAME_MAX,
    DECIMAL_MEASURES,
    FACT_KEY,
    LOADED_MEASURES,
    MEASURE_TYPES,
)
from hourcast.session import broadcast_if_small

# Rows of a partition that get consecutive ids.
_RUN_BITS = 10
# Layout of monotonically_increasing_id: partition index above 33 record bits.
_MONOTONIC_SHIFT = 33

STAGED_COLUMNS = (
    "city_name",
    "observation_time",
    "ingestion_time",
    *LOADED_MEASURES,
    "source_doc_id",
)


def conform_types(rows: DataFrame) -> DataFrame:
    """Decimal measures at their warehouse types, with an ``overflow`` flag.

    Each double is rounded half away from zero; a value that does not fit
    becomes NULL and flags the row. Integer measures pass unchanged.
    """
    flags = [overflowed(F.col(m), MEASURE_TYPES[m]) for m in DECIMAL_MEASURES]
    any_overflow = F.lit(False)
    for f in flags:
        any_overflow = any_overflow | f
    return rows.select(
        *[
            conform_decimal(F.col(c), MEASURE_TYPES[c]).alias(c) if c in DECIMAL_MEASURES else F.col(c)
            for c in STAGED_COLUMNS
        ],
        any_overflow.alias("overflow"),
    )


def reject_reason(conformed: DataFrame) -> Column:
    """Why a conformed row cannot be stored, or NULL when it can."""
    city = F.col("city_name")
    return (
        F.when(city.isNull(), F.lit("city_null"))
        .when(F.char_length(city) > CITY_NAME_MAX, F.lit("city_length"))
        .when(F.col("overflow"), F.lit("overflow"))
    )


def check_constraints(rows: DataFrame, dim: DataFrame) -> DataFrame:
    """Violations of the warehouse constraints among typed staging rows.

    One row per rule, zeros included. Rows are first reduced to one row per
    (city_name, observation_time, ingestion_time) key with their counts; every
    rule is then a sum over that key table, which is joined to the
    (size-checked) dimension names for the known-city rule. Keys hardly repeat
    within a task's documents, so rows are dealt out by key before they are
    counted: a task then holds the keys of one partition, not of a whole scan.
    """
    range_rules = {
        "temperature_range": "temperature_2m",
        "precipitation_range": "precipitation",
        "wind_speed_range": "wind_speed_10m",
        "pressure_range": "pressure_msl",
    }
    key = ["city_name", "observation_time", "ingestion_time"]
    flagged = rows.select(*key, *[overflowed(F.col(m), MEASURE_TYPES[m]).alias(r) for r, m in range_rules.items()])
    keys = flagged.repartition(*key).groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(r)).alias(r) for r in range_rules]
    )
    names = broadcast_if_small(dim.select(F.col("city_name").alias("dim_name")).distinct())
    checked = keys.join(names, keys["city_name"] == names["dim_name"], "left")
    city = F.col("city_name")
    n = F.col("rows")

    def total(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0))

    wide = checked.agg(
        total(city.isNull()).alias("city_not_null"),
        total(F.char_length(city) > CITY_NAME_MAX).alias("city_length"),
        *[F.coalesce(F.sum(r), F.lit(0)).alias(r) for r in range_rules],
        total(city.isNotNull() & F.col("dim_name").isNull()).alias("city_known"),
        (total(city.isNotNull()) - F.count_if(city.isNotNull())).alias("fact_key_unique"),
    )
    rules = ["city_not_null", "city_length", *range_rules, "city_known", "fact_key_unique"]
    return wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations")) for r in rules])
        ).alias("r")
    ).select("r.rule", "r.violations")


def numbered_from(first_id: int, partition: Column, row: Column) -> Column:
    """A distinct id from ``first_id`` up for every (partition, row within it), however many of either.

    Each run of 1,024 rows gets consecutive ids; the runs are numbered by a
    pairing function, which gives every pair of natural numbers a number of its
    own: pairs whose greater part is m get those from m² up to (m + 1)² - 1.
    """
    run = F.shiftright(row, _RUN_BITS)
    greater = F.greatest(partition, run)
    pair = greater * greater + greater + partition - run
    return F.lit(first_id).cast("long") + pair * F.lit(1 << _RUN_BITS) + row.bitwiseAND(F.lit((1 << _RUN_BITS) - 1))


def with_surrogate_ids(rows: DataFrame, first_id: int) -> DataFrame:
    """Rows with a unique bigint ``id``, ``first_id`` or above.

    It takes neither a global sort nor a single-task counter. A load starts
    above the greatest id of those before it, so ids are unique across loads.
    """
    # A column of its own: a counter used twice in one expression would count twice.
    counted = rows.withColumn("_place", F.monotonically_increasing_id())
    partition = F.shiftright("_place", _MONOTONIC_SHIFT)
    row = F.col("_place").bitwiseAND(F.lit((1 << _MONOTONIC_SHIFT) - 1))
    return counted.withColumn("id", numbered_from(first_id, partition, row)).drop("_place")


def apply_defaults(rows: DataFrame, first_id: int, now: dt.datetime) -> DataFrame:
    """Generated staging columns: surrogate ``id``, ``created_at`` and ``processed``.

    ``created_at`` is one clock reading of the run, the same on every row.
    """
    return with_surrogate_ids(rows, first_id).select(
        "*",
        zoneless(now).alias("created_at"),
        F.lit(False).alias("processed"),
    )


def pending_rows(staging: DataFrame) -> DataFrame:
    """Staging rows waiting for promotion: ``processed`` FALSE (NULL is not pending)."""
    return staging.filter(F.col("processed") == F.lit(False))


def resolve_city(staging: DataFrame, dim: DataFrame, repair_names: bool = False) -> DataFrame:
    """Staging rows with the dimension's ``city_id``, matched on the exact name.

    Rows whose name matches no city drop out; :func:`unmatched_rows` shows
    them. With ``repair_names`` a name stored as UTF-8 bytes misread as
    Latin-1 is repaired before matching (the stored name is kept).
    """
    ids = broadcast_if_small(dim.select("city_id", F.col("city_name").alias("_match")))
    key = repair_mojibake(F.col("city_name")) if repair_names else F.col("city_name")
    return staging.join(ids, key == F.col("_match")).drop("_match")


def unmatched_rows(staging: DataFrame, dim: DataFrame) -> DataFrame:
    """Staging rows whose name equals no dimension city, which an inner join loses."""
    names = broadcast_if_small(dim.select("city_name"))
    return staging.join(names, "city_name", "left_anti")


def _winner_order(measures: tuple[str, ...]) -> Column:
    """Struct whose minimum is the preferred row: lowest doc id, then measures, NULLs last."""
    parts: list[Column] = []
    for c in ("source_doc_id", *measures):
        parts += [F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c)]
    return F.struct(*parts)


def one_row_per_key(resolved: DataFrame) -> DataFrame:
    """One row per fact key among batch rows: lowest source_doc_id, then measures.

    ``min`` over an ordered struct is a partial aggregation, so repeats are
    collapsed map-side before the shuffle.
    """
    best = resolved.groupBy(*FACT_KEY).agg(F.min(_winner_order(LOADED_MEASURES)).alias("w"))
    return best.select(*FACT_KEY, *[F.col(f"w.{c}").alias(c) for c in (*LOADED_MEASURES, "source_doc_id")])


@dataclass(frozen=True)
class BatchSpan:
    """Where a batch lies in ingestion time: its range and its distinct days."""

    lo: dt.datetime | None
    hi: dt.datetime | None
    days: tuple[dt.date, ...] = ()


# Beyond this many distinct days the fact scan is pruned by the range alone.
MAX_LISTED_DAYS = 1000


def span_aggregates(time_col: str, keep: Column | None = None) -> list[Column]:
    """Aggregates giving a batch's :class:`BatchSpan` (min, max, sorted distinct days)."""
    t = F.col(time_col) if keep is None else F.when(keep, F.col(time_col))
    return [
        F.min(t).alias("span_lo"),
        F.max(t).alias("span_hi"),
        F.array_sort(F.collect_set(F.to_date(t))).alias("span_days"),
    ]


def span_from(row) -> BatchSpan:
    days = tuple(row["span_days"] or ())
    return BatchSpan(row["span_lo"], row["span_hi"], days if len(days) <= MAX_LISTED_DAYS else ())


def batch_span(rows: DataFrame, time_col: str = "ingestion_time") -> BatchSpan:
    """The :class:`BatchSpan` of a batch (one small aggregate; days are few)."""
    return span_from(rows.agg(*span_aggregates(time_col)).first())


def fact_keys_near(fact: DataFrame, span: BatchSpan) -> DataFrame:
    """Key columns of fact rows that a batch with this span could collide with.

    The ingestion-time range becomes a pushed-down Parquet filter; on a
    warehouse partitioned by ingestion date, the batch's own days become a
    partition filter, so a batch holding a late backfill reads those days
    and not every day in between.
    """
    return fact_rows_near(fact, span).select(*FACT_KEY)


def fact_rows_near(fact: DataFrame, span: BatchSpan) -> DataFrame:
    """Fact rows in the range and on the days of a batch."""
    if span.lo is None:
        return fact.limit(0)
    in_range = F.col("ingestion_time").between(zoneless(span.lo), zoneless(span.hi))
    if "ingestion_date" in fact.columns:
        if span.days:
            in_range = in_range & F.col("ingestion_date").isin(*span.days)
        else:
            in_range = in_range & F.col("ingestion_date").between(F.lit(span.lo.date()), F.lit(span.hi.date()))
    return fact.filter(in_range)


def insert_if_absent(resolved: DataFrame, fact: DataFrame, span: BatchSpan | None = None) -> DataFrame:
    """Resolved batch rows the fact table accepts: new keys only, one row per key.

    A key already stored is skipped and the stored row wins; among batch
    rows sharing a new key the winner is chosen by :func:`one_row_per_key`.
    ``span`` is the batch's :class:`BatchSpan` when the caller knows it.
    """
    existing = fact_keys_near(fact, span if span is not None else batch_span(resolved))
    candidates = one_row_per_key(resolved)
    return candidates.join(existing, list(FACT_KEY), "left_anti")


def insert_or_improve(resolved: DataFrame, fact: DataFrame, replaceable: Column, span: BatchSpan | None = None) -> DataFrame:
    """:func:`insert_if_absent` for a load that comes in parts, whose order must not matter.

    Where a key is held by a ``replaceable`` row of ``fact`` (one of an earlier
    part), the row that :func:`one_row_per_key` would choose of the two wins.
    ``fact`` needs ``promotion_id``; that of the row that gives way is returned
    as ``replaced_id``, null for a new key.
    """
    order = _winner_order(LOADED_MEASURES)
    near = fact_rows_near(fact, span if span is not None else batch_span(resolved))
    held = near.select(*FACT_KEY, F.col("promotion_id").alias("replaced_id"), replaceable.alias("replaceable"), order.alias("held"))
    joined = one_row_per_key(resolved).join(held, list(FACT_KEY), "left")
    wins = F.col("replaced_id").isNull() | (F.col("replaceable") & (order < F.col("held")))
    return joined.filter(wins).drop("replaceable", "held")


def promotion_breakdown(staging: DataFrame, dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Account for every pending row: unmatched, existing, repeated or inserted.

    ``pending = unmatched + existing + repeated + inserted`` always holds.
    """
    batch = pending_rows(staging)
    ids = broadcast_if_small(dim.select("city_id", "city_name"))
    tagged = batch.join(ids, "city_name", "left")
    matched = tagged.filter(F.col("city_id").isNotNull())
    existing = fact_keys_near(fact, batch_span(matched)).distinct().withColumn("stored", F.lit(True))
    per_key = (
        matched.groupBy(*FACT_KEY)
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(existing, list(FACT_KEY), "left")
    )
    stored = F.coalesce(F.col("stored"), F.lit(False))
    matched_counts = per_key.agg(
        F.sum(F.when(stored, F.col("rows")).otherwise(0)).alias("existing"),
        F.sum(F.when(~stored, F.col("rows") - 1).otherwise(0)).alias("repeated"),
        F.count_if(~stored).alias("inserted"),
    )
    totals = tagged.agg(
        F.count(F.lit(1)).alias("pending"),
        F.count_if(F.col("city_id").isNull()).alias("unmatched"),
    )
    return totals.crossJoin(matched_counts).select(
        F.col("pending").cast("bigint"),
        F.col("unmatched").cast("bigint"),
        F.coalesce(F.col("existing"), F.lit(0)).cast("bigint").alias("existing"),
        F.coalesce(F.col("repeated"), F.lit(0)).cast("bigint").alias("repeated"),
        F.coalesce(F.col("inserted"), F.lit(0)).cast("bigint").alias("inserted"),
    )


def mark_processed(staging: DataFrame, promoted: Column | None = None) -> DataFrame:
    """``id`` and the ``processed`` flag after a promotion.

    Every pending row becomes TRUE whether it was inserted, a duplicate or
    unmatched; TRUE stays TRUE and NULL stays NULL. ``promoted`` restricts the
    marking to the rows the promotion saw (for instance its load batches).
    """
    covered = F.lit(True) if promoted is None else promoted
    flag = F.when((F.col("processed") == F.lit(False)) & covered, F.lit(True)).otherwise(F.col("processed"))
    return staging.select("id", flag.alias("processed"))


def seed_dimension(dim: DataFrame, locations: DataFrame, region: str = "Occitanie") -> DataFrame:
    """The dimension with every listed name that is new to it added once.

    Names compare exactly. A new name takes the lowest (latitude, longitude)
    among its entries, rounded to ``decimal(8,5)``, the given region and an id
    above every existing one, numbered in name order. Existing rows keep all
    their values, so seeding twice adds nothing the second time.
    """
    names = broadcast_if_small(dim.select(F.col("city_name").alias("city")))
    new = (
        locations.join(names, "city", "left_anti")
        .groupBy("city")
        .agg(F.min(F.struct("latitude", "longitude")).alias("c"))
    )
    top = dim.agg(F.coalesce(F.max("city_id"), F.lit(0)).alias("top"))
    # New names are few (one per listed place); numbering them is a window over that list.
    numbered = new.crossJoin(top).select(
        (F.col("top") + F.row_number().over(Window.orderBy("city"))).cast("bigint").alias("city_id"),
        F.col("city").alias("city_name"),
        F.col("c.latitude").try_cast(T.DecimalType(8, 5)).alias("latitude"),
        F.col("c.longitude").try_cast(T.DecimalType(8, 5)).alias("longitude"),
        F.lit(region).alias("region"),
    )
    return dim.select("city_id", "city_name", "latitude", "longitude", "region").unionByName(numbered)


def repair_city_names(raw: DataFrame, dim: DataFrame) -> DataFrame:
    """Each distinct raw city text, its mis-encoding repair and the resolved id."""
    cities = raw.select("city").filter(F.col("city").isNotNull()).distinct()
    repaired = cities.select("city", repair_mojibake(F.col("city")).alias("repaired"))
    ids = broadcast_if_small(dim.select("city_id", F.col("city_name").alias("repaired")))
    return repaired.join(ids, "repaired", "left").select("city", "repaired", "city_id")


def recovered_city(names: DataFrame, dim: DataFrame) -> DataFrame:
    """The dimension city that each misspelt ``city_name`` stands for: ``city_name`` and ``city_id``, NULL if none.

    Names are compared after repair of their encoding, in Unicode NFC form,
    trimmed and in lower case; of several cities the lowest id is taken.
    """
    cities = dim.groupBy(normalize_city(F.col("city_name")).alias("plain")).agg(F.min("city_id").alias("city_id"))
    return (
        names.select("city_name").distinct()
        .withColumn("plain", normalize_city(repair_mojibake(F.col("city_name"))))
        .join(cities, "plain", "left").select("city_name", "city_id")
    )


def city_name_variants(raw: DataFrame) -> DataFrame:
    """Distinct city texts grouped by normalised form (NFC, trimmed, lower case).

    Normalisation runs once per distinct text, not per document.
    """
    cities = raw.select("city").filter(F.col("city").isNotNull()).distinct()
    normalized = cities.select("city", normalize_city(F.col("city")).alias("normalized"))
    counts = normalized.groupBy("normalized").agg(F.count(F.lit(1)).alias("variants"))
    return normalized.join(counts, "normalized").select("city", "normalized", "variants")


def rejected_by_reason(conformed: DataFrame) -> DataFrame:
    """Rows a load would reject, counted by reason, with the documents they come from."""
    reasons = conformed.withColumn("reason", reject_reason(conformed)).filter(F.col("reason").isNotNull())
    return reasons.groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_doc_id").alias("documents"),
    )
