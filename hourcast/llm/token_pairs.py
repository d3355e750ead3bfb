"""Which tokens of two tokenizers stand for each other, counted over a corpus.

The first pass aligns every document and gathers the distinct pairs of ids that
overlap somewhere. They get numbers from a minimal perfect hash; every task then
adds its documents up in a dense vector indexed by these numbers, and the vectors
are summed as a tree. The second pass aligns the documents again and looks each
pair up, checking that the number found is that pair's own.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.perfect_hash import PerfectHash
from hourcast.llm.storage import written
from hourcast.llm.token_alignment import Aligner, aligner, ragged
from hourcast.llm.tokens import distribute

#: Pairs whose counts are held in memory together: 16 bytes each, in every worker. More are taken in turn.
MOST_PAIRS = 4_000_000
#: Texts are aligned in runs of about this many characters.
RUN_CHARS = 2_000_000
#: Segments whose pairs are looked up together.
AT_ONCE = 100_000
#: Counts of a vector that travel in one row.
CHUNK = 1 << 16
#: Vectors that one task of the tree sums.
FAN_IN = 64
#: Tasks that add pairs up in vectors of their own.
MOST_VECTORS = 1000


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch so that each part holds a bounded number of characters, or one text."""
    chars = np.cumsum(pc.utf8_length(batch.column("text")).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = chars[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(chars, before + RUN_CHARS, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def _distinct(values: np.ndarray) -> np.ndarray:
    """Different values in ascending order; sorting many is faster than hashing them."""
    values = np.sort(values)
    return values[np.diff(values, prepend=values[:1] - 1) > 0]


def _added(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs with their summed counts."""
    values, place = np.unique(np.concatenate(pairs), return_inverse=True)
    return values, np.bincount(place, np.concatenate(counts), len(values)).astype(np.int64)


def _document_counts(batches: Iterator[pa.RecordBatch], files: tuple[str, str, str]) -> Iterator[pa.RecordBatch]:
    """``(pair, n)``: how many of this task's documents hold each pair."""
    align, pairs, counts, held = aligner(*files), [], [], 0
    for batch in batches:
        for run in _runs(batch):
            segments, first = align.segments(run.column("text").to_pylist())
            docs = np.repeat(np.arange(run.num_rows), np.diff(first))
            docs, segments = np.divmod(_distinct(docs * len(align.words) + segments), max(len(align.words), 1))
            at, sizes = ragged(align.tables.first, segments)
            most = align.pair(align.n, 0)
            once = _distinct(np.repeat(docs, sizes) * most + align.tables.pairs[at]) % most
            values, n = np.unique(once, return_counts=True)
            pairs.append(values)
            counts.append(n)
            held += len(values)
            if held > MOST_PAIRS:
                values, n = _added(pairs, counts)
                if len(values) > MOST_PAIRS // 2:
                    yield _batch(pair=values, n=n)
                    values, n = values[:0], n[:0]
                pairs, counts, held = [values], [n], len(values)
    if pairs:
        values, n = _added(pairs, counts)
        yield _batch(pair=values, n=n)


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})


def _vectors(batches: Iterator[pa.RecordBatch], table: Broadcast) -> Iterator[pa.RecordBatch]:
    """This task's counts as a dense vector, in chunks; chunks without any are left out."""
    number, keys = table.value
    vector = np.zeros(-(-len(keys) // CHUNK) * CHUNK, np.int64)
    for batch in batches:
        pairs = batch.column("pair").to_numpy()
        at = _own_numbers(number, keys, pairs)
        if (at < 0).any():
            raise ValueError("a counted pair has no number")
        vector += np.bincount(at, batch.column("n").to_numpy(), len(vector)).astype(np.int64)
    rows = [(i, part.tobytes()) for i, part in enumerate(vector.reshape(-1, CHUNK)) if part.any()]
    yield pa.RecordBatch.from_arrays(
        [pa.array([i for i, _ in rows], pa.int64()), pa.array([TaskContext.get().partitionId()] * len(rows), pa.int64()), pa.array([x for _, x in rows], pa.binary())],
        ["chunk", "task", "counts"],
    )


def _own_numbers(number: PerfectHash, keys: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The number of each pair, or -1 where it is none's or another one's."""
    at = number(pairs.astype(np.uint64))
    at[keys[at] != pairs] = -1
    return at


def _sum(group: pa.Table) -> pa.Table:
    """One chunk's vectors added up."""
    total = np.zeros(CHUNK, np.int64)
    for counts in group.column("counts"):
        total += np.frombuffer(counts.as_py(), np.int64)
    return pa.table({"chunk": group.column("chunk")[:1], "task": pa.array([group.column("task")[0].as_py() // FAN_IN], pa.int64()), "counts": pa.array([total.tobytes()], pa.binary())})


def _summed(partial_counts: DataFrame, table: Broadcast, size: int) -> np.ndarray:
    """How many documents hold each numbered pair."""
    schema, left = "chunk long, task long, counts binary", MOST_VECTORS
    vectors = partial_counts.coalesce(MOST_VECTORS).mapInArrow(partial(_vectors, table=table), schema)
    while left > 1:
        vectors = vectors.groupBy("chunk", F.expr(f"task div {FAN_IN}")).applyInArrow(_sum, schema)
        left = -(-left // FAN_IN)
    counts = np.zeros(-(-size // CHUNK) * CHUNK, np.int64)
    for row in vectors.toLocalIterator():
        counts[row.chunk * CHUNK:(row.chunk + 1) * CHUNK] = np.frombuffer(row.counts, np.int64)
    return counts[:size]


def _slices(pairs: DataFrame, width: int) -> list[tuple[int, int]]:
    """Ranges of ids of the first tokenizer that together have at most ``MOST_PAIRS`` pairs each."""
    sizes = pairs.groupBy(F.expr(f"pair div {width}").alias("a")).agg(F.count("*").alias("n")).orderBy("a").collect()
    starts, held = [0], 0
    for a, n in sizes:  # one row for each id of the vocabulary at most
        if held and held + n > MOST_PAIRS:
            starts.append(a)
            held = 0
        held += n
    return [*zip(starts, [*starts[1:], 1 << 31])]


class _Counts:
    """Corpus counts by segment of an aligner, for the pairs of one range of ids."""

    def __init__(self, align: Aligner, table: tuple[PerfectHash, np.ndarray, np.ndarray], ids: tuple[int, int]) -> None:
        self.align, self.ids = align, ids
        self.number, self.keys, self.counts = table
        self.highest = np.zeros(align.n, np.int64)
        np.maximum.at(self.highest, self.keys // align.pair(1, 0), self.counts)
        self.best = self.sums = np.zeros(0, np.int64)
        self.begun = align.begun

    def of_segments(self) -> tuple[np.ndarray, np.ndarray]:
        """For every segment: overlaps that are the best of their first id, and the summed counts of all."""
        tables = self.align.tables
        if self.begun != self.align.begun:  # the aligner has dropped its segments
            self.begun, self.best, self.sums = self.align.begun, self.best[:0], self.sums[:0]
        while (done := len(self.best)) < len(tables.n_a):
            first = tables.first[done:done + AT_ONCE + 1]
            pairs = tables.pairs[first[0]:first[-1]]
            a = pairs // self.align.pair(1, 0)
            own = (a >= self.ids[0]) & (a < self.ids[1])
            counts = np.zeros(len(pairs) + 1, np.int64)
            if len(self.keys):
                at = _own_numbers(self.number, self.keys, pairs[own])
                # pairs that were never counted are those of documents without tokens, which leave them out here, too
                counts[:-1][own] = np.where(at < 0, 0, self.counts[at])
            best = np.zeros(len(pairs) + 1, np.int64)
            best[:-1] = own & (counts[:-1] == self.highest[a])
            at = first[:-1] - first[0]
            self.best, self.sums = (np.concatenate((x, np.add.reduceat(y, at))) for x, y in ((self.best, best), (self.sums, counts)))
        return self.best, self.sums


def _look_up(batches: Iterator[pa.RecordBatch], files: tuple[str, str, str], table: Broadcast, ids: tuple[int, int], last: bool) -> Iterator[pa.RecordBatch]:
    """Add the counts of one range of ids to every document; with the last range, its tokens' groups, too."""
    align = aligner(*files)
    corpus = _Counts(align, table.value, ids)
    for batch in batches:
        for run in _runs(batch):
            segments, first = align.segments(run.column("text").to_pylist())
            tables = align.tables

            def total(values: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate(([0], np.cumsum(values[segments])))[first])

            best, sums = (total(x) + run.column(c).to_numpy() for x, c in zip(corpus.of_segments(), ("n_best", "count_sum")))
            found = {"doc_id": run.column("doc_id"), "n_best": pa.array(best), "count_sum": pa.array(sums)}
            if last:
                n_a, n_b, n_groups = total(tables.n_a), total(tables.n_b), total(tables.n_groups)
                found |= {"n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(n_groups), "n_links": pa.array(n_a + n_b - n_groups), "groups": align.groups(segments, first)}
            else:
                found["text"] = run.column("text")
            yield pa.RecordBatch.from_pydict(found)


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align the tokens of two tokenizers in every document, weighed by how common each pair is.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    ``byte_level`` is a file of the tokenizers library (A), ``pieces`` one of
    sentencepiece (B); both read the text with one blank before it, and
    special tokens are plain text. Returns one row per input row: ``doc_id``;
    ``n_a``, ``n_b`` tokens; ``n_groups`` between the ends that both share;
    ``n_links``, overlapping tokens; ``n_best``, links that no other link of
    the same A id exceeds in documents that hold it; ``count_sum`` of these
    documents over all links; ``groups``, ids as ``a1,a2|b1;a3|b2``. A text
    that is null, empty or not spelt out by its tokens (such as one with
    U+2581, which B takes for a blank) has no tokens: zeros and an empty
    ``groups``. Repeated rows stay repeated and count as often; an empty table
    gives an empty result.
    """
    spark: SparkSession = docs.sparkSession
    files = (distribute(spark, byte_level), distribute(spark, pieces), uuid.uuid4().hex)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    partial_counts = written(docs.select("text").mapInArrow(partial(_document_counts, files=files), "pair long, n long"), "pair-counts")
    distinct = written(partial_counts.select("pair").distinct(), "distinct-pairs")
    width = Aligner(byte_level, pieces).pair(1, 0)
    slices = _slices(distinct, width)
    rows = docs.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for ids in slices:
        own = f"pair >= {ids[0] * width} and pair < {ids[1] * width}"
        keys = np.sort(distinct.where(own).toArrow().column("pair").to_numpy())
        number = PerfectHash(keys.astype(np.uint64))
        keys[number(keys.astype(np.uint64))] = keys.copy()
        numbered = spark.sparkContext.broadcast((number, keys))
        counts = _summed(partial_counts.where(own), numbered, len(keys))
        last = ids == slices[-1]
        schema = "doc_id long, n_best long, count_sum long, " + ("n_a long, n_b long, n_groups long, n_links long, groups string" if last else "text string")
        table = spark.sparkContext.broadcast((number, keys, counts))
        rows = rows.mapInArrow(partial(_look_up, files=files, table=table, ids=ids, last=last), schema)
        if not last:  # one range at a time in memory
            rows = written(rows, "documents-with-counts")
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
