"""Upkeep of the warehouse tables: which staged rows may go, and measures that were fetched but never loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.schemas import STAGING_SCHEMA

WAITING, PROMOTED, LOST = "waiting", "promoted", "lost"
SOIL_MEASURES = ("soil_temperature_0_to_7cm", "soil_moisture_0_to_7cm")


def staged_fates(staging: DataFrame, dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Staged rows with their ``fate``, those that repeat a processed one folded into its first: ``n_rows`` in all.

    ``waiting`` rows aren't processed yet, ``promoted`` ones are in the fact
    table, ``lost`` ones were processed but never got there. Repeats are folded
    before the shuffle, however many there are.
    """
    content = [c for c in STAGING_SCHEMA.fieldNames() if c not in ("id", "created_at")]
    columns = STAGING_SCHEMA.fieldNames()
    done = F.coalesce("processed", F.lit(False))
    waiting = staging.filter(~done).select(*columns, F.lit(1).cast("bigint").alias("n_rows"), F.lit(WAITING).alias("fate"))
    folded = staging.filter(done).groupBy(*content).agg(F.min(F.struct("id", "created_at")).alias("first"), F.count(F.lit(1)).alias("n_rows"))
    key = ["city_name", "observation_time", "ingestion_time"]
    stored = fact.join(dim.select("city_id", "city_name"), "city_id").select(*key, F.lit(True).alias("stored")).distinct()
    processed = folded.select(*content, "first.*", "n_rows").join(stored, key, "left").select(
        *columns, "n_rows", F.when(F.col("stored"), PROMOTED).otherwise(LOST).alias("fate")
    )
    return waiting.unionByName(processed)


def purge_report(fates: DataFrame) -> DataFrame:
    """Rows of each city name by what a purge does with them: ``waiting`` and ``lost`` stay, ``promoted`` and ``repeated`` go."""
    def rows(fate: str):
        return F.sum(F.when(F.col("fate") == fate, F.col("n_rows")).otherwise(0))

    lost = F.count_if(F.col("fate") == LOST)
    return fates.groupBy("city_name").agg(
        F.sum("n_rows").alias("n_rows"), rows(WAITING).alias(WAITING), rows(PROMOTED).alias(PROMOTED), (rows(LOST) - lost).alias("repeated"), lost.alias(LOST)
    )


def with_soil_measures(fact: DataFrame, docs: DataFrame) -> DataFrame:
    """All fact rows and columns, with soil temperature and moisture as each row's source document holds them.

    Each document's arrays travel once, whole, to its fact rows, which look their
    hour up in them; an hour listed twice counts where it stands first. Stored
    copies of a document are equal, so any of them will do.
    Columns of these names in ``fact`` are replaced, so doing it twice changes nothing.
    """
    hourly = F.col("data.hourly")
    arrays = docs.select(F.col("_id").alias("source_doc_id"), hourly["time"].alias("_times"), *[hourly[m].alias(m) for m in SOIL_MEASURES])
    # dealt out first, so that no task sorts the arrays of a whole scan to find the copies
    known = arrays.repartition("source_doc_id").dropDuplicates(["source_doc_id"])
    kept = fact.drop(*SOIL_MEASURES)
    hour = F.date_format("observation_time", "yyyy-MM-dd'T'HH:mm")
    position = F.nullif(F.array_position("_times", hour), F.lit(0)) - 1
    return kept.join(known, "source_doc_id", "left").select(
        *kept.columns, *[F.get(m, position.cast("int")).alias(m) for m in SOIL_MEASURES]
    )
