"""The corpus operators applied to whole tables: every query takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.decontamination import find_benchmark_text, is_contaminated
from hourcast.llm.html_text import extract_main_text
from hourcast.llm.language_id import identify_languages
from hourcast.llm.line_dedup import remove_repeated_lines
from hourcast.llm.ngram_join import link_documents
from hourcast.llm.packing import pack_pieces, token_pieces
from hourcast.llm.quality_rules import judge_documents
from hourcast.llm.sharding import shard_documents
from hourcast.llm.token_files import read_token_files, write_token_files
from hourcast.llm.token_pairs import align_tokenizers
from hourcast.llm.url_filter import example_urls, judge_urls, train
from hourcast.llm.vector_links import link_vectors
from hourcast.session import new_workspace


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    """A file of the folder of public tokenizers that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ngram_jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a 3-word shingle similarity of 0.9 or more."""
    return link_documents(_table(spark, tables_dir, "documents"), words=3, percent=90)


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document, with a checksum of the items found."""
    found = find_benchmark_text(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), F.expr(is_contaminated()).alias("contaminated"), "spans",
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Token pieces of all documents in sequences of 4096, with a checksum of each piece's ids."""
    pieces = token_pieces(docs, _vocabulary("word_bpe_49k.json")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces, docs.count())


def best_fit_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token-id files and read back, with a checksum of each one's ids."""
    path = new_workspace(spark, "token-ids")
    write_token_files(_table(spark, tables_dir, "documents"), path, _vocabulary("byte_bpe_50k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def url_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by rules for its url, or by its likeness to unwanted urls."""
    return judge_urls(_table(spark, tables_dir, "pages"), train(example_urls(spark)))


def sharding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards, by id alone, and where one more shard would put them."""
    placed = shard_documents(_table(spark, tables_dir, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def html_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(_table(spark, tables_dir, "pages"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document, and whether it is kept given its own failures and its host's."""
    return judge_documents(_table(spark, tables_dir, "documents"))


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones; the rest is held out."""
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 3 == 1
    docs = _table(spark, tables_dir, "documents")
    found = identify_languages(docs, docs.where(~held_out), _vocabulary("piece_bpe_32k.model"))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without lines that repeat an earlier one, exactly or but for a few words."""
    return remove_repeated_lines(_table(spark, tables_dir, "documents")).select("doc_id", "text", "n_removed")


def token_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping tokens of two tokenizers in every document, with corpus counts and a checksum of the groups."""
    found = align_tokenizers(_table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return found.withColumn("groups_sha256", digest).drop("groups")


def vector_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label that are linked by a cosine similarity of 0.98 or more."""
    return link_vectors(_table(spark, tables_dir, "embeddings"))
