"""Token-id files with direct access to any token.

Ids are stored as directly addressable codes: the low 8 bits of every id form
the first level; a bitmap says which ids go on, and only those have a chunk in
the next level. A directory of ranks every 512 bits finds an id's place in the
next level, so one token is read without decoding its block.

A dataset is a folder of Parquet files, each a range of documents in ascending
order; a row is a block of whole documents. Any store that Spark writes works.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.llm.tokens import distribute, encoder

#: A block is closed once it has so many ids; a longer document is a block of its own.
BLOCK_IDS = 1 << 18
#: Bits of an id in each level, and how a level's chunks are stored.
LEVELS = ((8, np.dtype("u1")), (8, np.dtype("u1")), (16, np.dtype("<u2")))
_RANKED = 512
_LEVELS_TYPE = pa.list_(pa.struct([("chunks", pa.binary()), ("goes_on", pa.binary()), ("ranks", pa.binary())]))


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Directly addressable codes of unsigned 32-bit ids."""
    levels, rest = [], ids.astype(np.uint32)
    for bits, kind in LEVELS:
        higher = rest >> np.uint32(bits)
        goes_on = higher > 0
        counts = np.add.reduceat(goes_on, np.arange(0, len(rest), _RANKED), dtype=np.int64) if len(rest) else np.zeros(0, np.int64)
        levels.append({
            "chunks": (rest & np.uint32((1 << bits) - 1)).astype(kind).tobytes(),
            "goes_on": np.packbits(goes_on, bitorder="little").tobytes(),
            "ranks": (np.cumsum(counts) - counts).astype("<u4").tobytes(),
        })
        rest = higher[goes_on]
        if not len(rest):
            break
    return levels


def decode_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a block."""
    ids = None
    for (bits, kind), level in reversed(list(zip(LEVELS, levels))):
        chunks = np.frombuffer(level["chunks"], kind).astype(np.uint32)
        if ids is not None:
            goes_on = np.unpackbits(np.frombuffer(level["goes_on"], np.uint8), count=len(chunks), bitorder="little").astype(bool)
            chunks[goes_on] |= ids << np.uint32(bits)
        ids = chunks
    return ids


def token_at(levels: list[dict[str, bytes]], i: int) -> int:
    """The ``i``-th id of a block, read from one chunk of each level that it has."""
    value = shift = 0
    for (bits, kind), level in zip(LEVELS, levels):
        value |= int.from_bytes(level["chunks"][i * kind.itemsize:(i + 1) * kind.itemsize], "little") << shift
        if not level["goes_on"][i >> 3] >> (i & 7) & 1:
            return value
        first = i // _RANKED
        before = int.from_bytes(level["goes_on"][first * _RANKED // 8:i // 8 + 1], "little") & ((1 << i % _RANKED) - 1)
        i = int.from_bytes(level["ranks"][4 * first:4 * first + 4], "little") + before.bit_count()
        shift += bits
    return value


def _write_blocks(batches: Iterator[pa.RecordBatch], file: str, end: bytes) -> Iterator[pa.RecordBatch]:
    part, first, docs, texts, size = TaskContext.get().partitionId(), 0, [], [], 0

    def block() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int32()), "first_token": pa.array([first], pa.int64()), "n_tokens": pa.array([size], pa.int64()),
            "doc_ids": pa.array([docs], pa.list_(pa.int64())), "doc_lengths": pa.array([[len(x) // 4 for x in texts]], pa.list_(pa.int64())),
            "levels": pa.array([encode_levels(np.frombuffer(b"".join(texts), "<u4"))], _LEVELS_TYPE),
        })

    for batch in batches:
        for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder(file).encode(batch.column("text").to_pylist())):
            ids += end
            if docs and size + len(ids) // 4 > BLOCK_IDS:
                yield block()
                first, docs, texts, size = first + size, [], [], 0
            docs.append(doc)
            texts.append(ids)
            size += len(ids) // 4
    if docs:
        yield block()


_BLOCK = (
    "part int, first_token long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "levels array<struct<chunks: binary, goes_on: binary, ranks: binary>>"
)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every whole text and write the ids to a new dataset at ``path``, in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` (integer) and ``text``; ``end_id`` follows each
    document, so a null or empty text is that id alone. Documents without an id
    come first; repeated rows are written each.
    """
    write = partial(_write_blocks, file=distribute(docs.sparkSession, tokenizer), end=end_id.to_bytes(4, "little"))
    (
        docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
        .mapInArrow(write, _BLOCK).write.parquet(path)
    )


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            ids = decode_levels(block["levels"]).astype("<u4").tobytes()
            stops = np.cumsum([0, *block["doc_lengths"]]).tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(block["doc_ids"], pa.int64()), pa.array([block["start"] + x for x in stops[:-1]], pa.int64()),
                 pa.array([ids[4 * a:4 * b] for a, b in zip(stops, stops[1:])], pa.binary())],
                ["doc_id", "start", "ids"],
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a dataset: ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (unsigned 32-bit)."""
    blocks = spark.read.schema(_BLOCK).parquet(path)
    sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row per file
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    placed = blocks.join(before, "part").withColumn("start", F.col("before") + F.col("first_token"))
    return placed.select("start", "doc_ids", "doc_lengths", "levels").mapInArrow(_read_blocks, "doc_id long, start long, ids binary")
