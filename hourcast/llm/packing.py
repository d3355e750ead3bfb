"""Pack tokenised documents into as few sequences of fixed capacity as possible.

Pieces are dealt into large groups. In a group each piece first goes where it
fits best; then a local search moves and exchanges pieces (one for one, two for
one) so that fuller sequences gain what the emptiest one loses, until it is
empty. The one sequence a group may leave open is packed again with those of
the other groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.storage import written
from hourcast.llm.tokens import distribute, encoder

#: Documents per group: their lengths and rows are in one task's memory together.
GROUP = 20_000


def _cut(batches: Iterator[pa.RecordBatch], file: str, end: bytes, capacity: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, rows = batch.column("doc_id"), []
        for i, ids in enumerate(encoder(file).encode(batch.column("text").to_pylist())):
            ids += end
            rows += [(i, at // (4 * capacity), at // 4, ids[at:at + 4 * capacity]) for at in range(0, len(ids), 4 * capacity)]
        of, piece, start, ids = zip(*rows) if rows else ([], [], [], [])
        yield pa.RecordBatch.from_arrays(
            [docs.take(pa.array(of, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
             pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
            ["doc_id", "piece", "start", "length", "ids"],
        )


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Token ids of every document (``doc_id``, ``text``) with ``end_id`` after them, longer ones cut at ``capacity``.

    ``tokenizer`` is the path of a tokenizers file. Returns ``doc_id``, ``piece``
    (from 0), ``start`` (ids of the document before the piece), ``length`` and
    ``ids`` (little-endian unsigned 32-bit). A null or empty text is just ``end_id``.
    """
    narrow = docs.select("doc_id", "text")
    cut = partial(_cut, file=distribute(docs.sparkSession, tokenizer), end=end_id.to_bytes(4, "little"), capacity=capacity)
    return narrow.mapInArrow(cut, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary")


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Put each piece, longest first, into the sequence that it fills best. Sequences are lists of indexes."""
    sequences: list[list[int]] = []
    with_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    gaps = 0  # bit g is set while some sequence has a gap of g
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        fitting = gaps >> lengths[i]
        if fitting:
            gap = lengths[i] + (fitting & -fitting).bit_length() - 1
            at = with_gap[gap].pop()
            if not with_gap[gap]:
                gaps ^= 1 << gap
        else:
            gap, at = capacity, len(sequences)
            sequences.append([])
        sequences[at].append(i)
        with_gap[gap - lengths[i]].append(at)
        gaps |= 1 << (gap - lengths[i])
    return sequences


def _exchange(giver: list[int], taker: list[int], gap: int, lengths: list[int]) -> tuple[tuple, tuple] | None:
    """What the giver should hand over and get back so that the taker gains most, at most ``gap``."""
    size = lambda pieces: sum(lengths[i] for i in pieces)
    best, most = None, 0
    give = [*((i,) for i in giver), *combinations(giver, 2)]
    back = [(), *((i,) for i in taker), *combinations(taker, 2)]
    for one in give:
        for other in back if len(one) == 1 else back[:1 + len(taker)]:
            gain = size(one) - size(other)
            if most < gain <= gap:
                best, most = (one, other), gain
                if gain == gap:
                    return best
    return best


def empty_sequences(sequences: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Empty one sequence after another by moves and exchanges that raise the sum of squared fills.

    Ends at the least possible number of sequences, or when no exchange helps
    the emptiest one any further.
    """
    sequences = [list(s) for s in sequences]
    fill = [sum(lengths[i] for i in s) for s in sequences]
    least = -(-sum(fill) // capacity)
    while len(sequences) > least:
        at = min(range(len(sequences)), key=fill.__getitem__)
        giver, left = sequences.pop(at), fill.pop(at)
        moved = True
        while giver and moved:
            moved = False
            for i in sorted((i for i in range(len(fill)) if left <= fill[i] < capacity), key=fill.__getitem__):
                if giver and (found := _exchange(giver, sequences[i], capacity - fill[i], lengths)):
                    one, other = found
                    giver = [x for x in giver if x not in one] + list(other)
                    sequences[i] = [x for x in sequences[i] if x not in other] + list(one)
                    gain = sum(lengths[x] for x in one) - sum(lengths[x] for x in other)
                    fill[i], left, moved = fill[i] + gain, left - gain, True
        if giver:
            return [*sequences, giver]
    return sequences


def _pack(batches: Iterator[pa.RecordBatch], capacity: int, stage: int, last: bool) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not sum(len(b) for b in batches):
        return
    rows = pa.Table.from_batches(batches)
    lengths = rows.column("length").to_pylist()
    sequences = empty_sequences(best_fit(lengths, capacity), lengths, capacity)
    fills = [sum(lengths[i] for i in s) for s in sequences]
    emptiest = fills.index(min(fills))
    number, offset, left_open = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), np.zeros(len(lengths), bool)
    base = (stage << 56) + (TaskContext.get().partitionId() << 32)
    for k, sequence in enumerate(sequences):
        at = 0
        for i in sequence:
            number[i], offset[i], left_open[i] = base + k, at, not last and k == emptiest and fills[k] < capacity
            at += lengths[i]
    for name, values in (("sequence_id", number), ("offset", offset), ("left_open", left_open)):
        rows = rows.append_column(name, pa.array(values))
    yield from rows.to_batches(max_chunksize=10_000)


def pack_pieces(pieces: DataFrame, n_docs: int, capacity: int = 4096) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``; all other columns stay.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (at most ``capacity``);
    ``n_docs`` sets the number of groups. A sequence has no gaps between its
    pieces. An empty table gives an empty result.
    """
    names = pieces.columns
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long, left_open boolean"
    done, stage = None, 0
    while True:
        groups = 1 + n_docs // GROUP
        dealt = pieces.repartition(groups, "doc_id", "piece", "length") if groups > 1 else pieces.repartition(1).sortWithinPartitions("doc_id", "piece", "length")
        packed = dealt.mapInArrow(partial(_pack, capacity=capacity, stage=stage, last=groups == 1), columns)
        if groups > 1:
            packed = written(packed, "packed")
        closed = packed.where("not left_open").drop("left_open")
        done = closed if done is None else done.union(closed)
        if groups == 1:
            return done
        pieces = packed.where("left_open").select(names)
        n_docs, stage = min(pieces.count(), n_docs // 2), stage + 1
