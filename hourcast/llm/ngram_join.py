"""Exact Jaccard join of documents on their word n-gram sets.

Every document is the set of its distinct word n-grams, held as sorted 64-bit
hashes, which is one global order. Documents with equal sets are one node.

1. The hash range is cut into so many parts that two similar sets must agree in
   at least one whole part. Nodes that share a part's content are candidates.
   How many parts there are depends on the set's size class; a node also shows
   the parts of the next class, so sets of unlike size meet as well.
2. Each part's holders are compared with one of them only, the most central, so
   large groups of near copies cost one candidate per member, not one per pair.
3. Candidates are verified with a prefix tree: the sets to compare with one
   node are merged into a tree in global order, each shared prefix is
   intersected once, and a subtree is left as soon as what remains of the sets
   is too short to reach the threshold.
4. What those links leave unconnected, although it shares a part, is joined on
   rare n-grams: each set is ordered by how few candidates hold an n-gram, and
   two sets are compared only if they meet early enough in that order for the
   rest to reach the threshold. Common passages come last and pair nothing.

Thus no link is lost, and components equal those of all qualifying pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.components import connected_components
from hourcast.llm.hashing import distinct_sorted, hash_words, mix, shingles, text_runs
from hourcast.llm.storage import written

#: At most so many sets are compared with one node in one task.
BLOCK = 256


@lru_cache(maxsize=8)
def size_classes(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least size of each class, most parts in which similar sets of it may differ, and its number of parts."""
    starts, differing, parts = [1], [], []
    while starts[-1] < 1 << 40:
        start = starts[-1]
        end = max(start + 1, start * 10_000 // (percent * percent) + 1)
        most = (100 - percent) * 2 * (end - 1) // (100 + percent)
        least_size = -(-start * percent // 100)
        n = most + 1
        while n < 8 * most + 8 and n * (1 - exp(-least_size / n)) < 1.1 * (most + 1) + 1:
            n += max(1, most // 50)
        starts.append(end)
        differing.append(most)
        parts.append(n if most else 0)
    return np.array(starts), np.array(differing), np.array(parts, np.uint64)


def _sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each run of texts: first row, the sorted sets end to end, each set's first value, and set keys."""
    for row, offsets, data in text_runs(column):
        values, first = distinct_sorted(*shingles(hash_words(offsets, data), words))
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(mix(values + np.uint64(1)), out=sums[1:])
        sizes = np.diff(first).astype(np.uint64)
        yield row, values, first, mix(sums[first[1:]] - sums[first[:-1]] + sizes).view(np.int64)


def _keys(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = batch.column("text")
        sizes, keys = np.zeros(len(text), np.int64), np.zeros(len(text), np.int64)
        for row, _, first, key in _sets(text, words):
            sizes[row:row + len(key)], keys[row:row + len(key)] = np.diff(first), key
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes), pa.array(keys)],
            ["doc_id", "text_key", "n_shingles", "set_key"],
        )


def _parts(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """``(part, set_key)`` for the parts of every set not seen before in this task."""
    starts, differing, n_parts = size_classes(percent)
    seen: set[int] = set()
    for batch in batches:
        for _, values, first, keys in _sets(batch.column("text"), words):
            sizes = np.diff(first)
            fresh = np.zeros(len(keys), bool)
            for i, key in enumerate(keys.tolist()):
                if sizes[i] and key not in seen:
                    seen.add(key)
                    fresh[i] = True
            own = np.searchsorted(starts, sizes, "right") - 1
            for level, use in ((own, fresh), (own + 1, fresh & (sizes * 100 // percent >= starts[own + 1]))):
                use = use & (n_parts[level] > 0)
                if use.any():
                    yield _part_rows(values, first, keys, sizes, level, use, n_parts, differing)


def _part_rows(values, first, keys, sizes, level, use, n_parts, differing) -> pa.RecordBatch:
    of = np.repeat(np.arange(len(keys)), sizes)
    kept = use[of]
    values, of = values[kept], of[kept]
    part = ((values >> np.uint64(32)) * n_parts[level[of]]) >> np.uint64(32)
    new = np.ones(len(values), bool)
    new[1:] = (of[1:] != of[:-1]) | (part[1:] != part[:-1])
    at = np.flatnonzero(new)
    content, node, part = np.add.reduceat(mix(values + np.uint64(7)), at), of[at], part[at]
    filled = np.bincount(node, minlength=len(keys))
    few = np.flatnonzero(use & (filled <= differing[level]))
    if len(few):  # too few filled parts to be sure of a shared one: the empty parts count as well
        empty = [(i, p) for i in few.tolist() for p in sorted(set(range(int(n_parts[level[i]]))) - set(part[node == i].tolist()))]
        node = np.concatenate((node, np.array([i for i, _ in empty], np.int64)))
        part = np.concatenate((part, np.array([p for _, p in empty], np.uint64)))
        content = np.concatenate((content, np.zeros(len(empty), np.uint64)))
    name = mix(content + mix(part * np.uint64(1 << 20) + level[node].astype(np.uint64)))
    return pa.RecordBatch.from_arrays([pa.array(name.view(np.int64)), pa.array(keys[node])], ["part", "set_key"])


def similar_sets(probe: np.ndarray, sets: list[np.ndarray], percent: int) -> list[int]:
    """Indexes of the sorted ``sets`` whose Jaccard similarity with the sorted ``probe`` is at least ``percent`` %.

    The sets form a prefix tree in sorted order. A path carries the overlap of
    its elements with the probe; it ends where neither the rest of the probe
    nor the rest of the sets could lift the overlap to what the sizes demand.
    """
    order = sorted(range(len(sets)), key=lambda i: sets[i].byteswap().tobytes())
    lengths = np.array([len(sets[i]) for i in order], np.int64)
    found: list[int] = []
    stack = [(0, len(order), 0, 0)] if order and len(probe) else []
    while stack:
        low, high, depth, shared = stack.pop()
        one, other = sets[order[low]], sets[order[high - 1]]
        stop = min(len(one), len(other))
        if high - low > 1:
            differs = one[depth:stop] != other[depth:stop]
            stop = depth + int(differs.argmax()) if differs.any() else stop
        shortest, longest, dead = int(lengths[low:high].min()), int(lengths[low:high].max()), False
        while depth < stop and not dead:
            edge = one[depth:min(stop, depth + 512)]
            at = np.searchsorted(probe, edge)
            shared += int((probe[np.minimum(at, len(probe) - 1)] == edge).sum())
            depth += len(edge)
            left = len(probe) - int(np.searchsorted(probe, edge[-1], "right"))
            size = min(max(depth + left, shortest), longest)  # where the bound is loosest
            dead = (100 + percent) * (shared + min(size - depth, left)) < percent * (len(probe) + size)
        if dead:
            continue
        while low < high and lengths[low] == depth:
            if 100 * shared >= percent * (len(probe) + depth - shared):
                found.append(order[low])
            low += 1
        start = low
        for i in range(low + 1, high + 1):
            if i == high or sets[order[i]][depth] != sets[order[start]][depth]:
                stack.append((start, i, depth, shared))
                start = i
    return found


def _verify(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links of each probe with its block of partners; rows arrive sorted by group."""
    group, probe, partners = None, None, {}
    links: list[tuple[int, int]] = []

    def close() -> None:
        if probe is not None and partners:
            names = list(partners)
            links.extend((group[0], names[i]) for i in similar_sets(probe, [partners[k] for k in names], percent))

    for batch in batches:
        heads = list(zip(*(batch.column(c).to_pylist() for c in ("probe", "block", "set_key"))))
        for row, values, first, keys in _sets(batch.column("text"), words):
            for i in range(len(keys)):
                a, block, key = heads[row + i]
                if (a, block) != group:
                    close()
                    group, probe, partners = (a, block), None, {}
                if key == a:
                    probe = values[first[i]:first[i + 1]].copy()
                else:
                    partners[key] = values[first[i]:first[i + 1]].copy()
        if links:
            yield _links(links)
            links.clear()
    close()
    if links:
        yield _links(links)


def _links(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def _members(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """``(set_key, size, ngram)`` for every element of every set."""
    for batch in batches:
        key = batch.column("set_key").to_numpy()
        for row, values, first, keys in _sets(batch.column("text"), words):
            sizes = np.diff(first)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(key[row:row + len(keys)], sizes)), pa.array(np.repeat(sizes, sizes)), pa.array(values.view(np.int64))],
                ["set_key", "size", "ngram"],
            )


def _verified(pairs: DataFrame, candidates: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``(probe, set_key)`` that are similar, as ``(a, b)``."""
    of_probe = Window.partitionBy("probe")
    blocks = pairs.withColumn("n", F.count("*").over(of_probe)).select(
        "probe", F.expr(f"pmod(xxhash64(set_key), ceil(n / {BLOCK}))").cast("int").alias("block"), "set_key"
    )
    rows = blocks.union(blocks.select("probe", "block", F.col("probe").alias("set_key")).distinct())
    return (
        rows.join(candidates, "set_key").repartition("probe", "block").sortWithinPartitions("probe", "block")
        .mapInArrow(partial(_verify, words=words, percent=percent), "a long, b long")
    )


def link_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by similar word n-gram sets, directly or through others.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    Two documents are linked when their sets of distinct ``words``-word runs
    (A-Z lower-cased; a shorter text is one run) have a Jaccard similarity of
    at least ``percent`` / 100. Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (least doc_id of the group) and
    ``set_key`` (equal for equal sets). A null, empty or blank text has no
    n-grams, is linked with nothing and has its own id as component. Repeated
    rows stay repeated; an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    keys = written(
        texts.mapInArrow(partial(_keys, words=words), "doc_id long, text_key long, n_shingles long, set_key long"),
        "sets",
    )
    holders = keys.where("n_shingles > 0").groupBy("set_key").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_key")).alias("h")).select(
        "set_key", F.col("h.doc_id").alias("holder_id"), F.col("h.text_key").alias("holder_text")
    )
    of_part = Window.partitionBy("part")
    shared = written(
        docs.select("text").mapInArrow(partial(_parts, words=words, percent=percent), "part long, set_key long")
        .withColumns({"least": F.min("set_key").over(of_part), "greatest": F.max("set_key").over(of_part)})
        .where("least <> greatest").select("part", "set_key").distinct(),
        "parts",
    )
    candidates = written(
        texts.join(
            holders.join(shared.select("set_key").distinct(), "set_key"),
            F.expr("doc_id <=> holder_id and text_key = holder_text"),
        ).select("set_key", "text").dropDuplicates(["set_key"]),
        "candidates",
    )
    links = written(_verified(_with_centres(shared), candidates, words, percent), "links")
    groups = connected_components(links)
    apart = _still_apart(shared, groups, candidates, words, percent)
    links = links.union(written(_verified(apart, candidates, words, percent), "links"))
    groups = connected_components(links)

    named = holders.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key")
    )
    least = named.groupBy("component").agg(F.min("holder_id").alias("component_id"))
    named = named.join(least, "component").select("set_key", "component_id")
    return keys.join(named, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        "set_key",
    )


def _with_centres(shared: DataFrame) -> DataFrame:
    """Each set with the centre of every part it shares: the holder whose parts are the most widely held."""
    holders = shared.groupBy("part").agg(F.count("*").alias("n"))
    weight = shared.join(holders, "part").groupBy("set_key").agg(F.sum("n").alias("weight"))
    centres = shared.join(weight, "set_key").groupBy("part").agg(F.max(F.struct("weight", "set_key")).alias("centre"))
    return (
        shared.join(centres, "part").select(F.col("centre.set_key").alias("probe"), "set_key")
        .where("probe <> set_key").distinct()
    )


def _still_apart(shared: DataFrame, groups: DataFrame, candidates: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs of candidates in different groups that share an n-gram early enough to be similar."""
    grouped = shared.select("part", "set_key").join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key")
    )
    mixed = grouped.groupBy("part").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("part")
    open_sets = grouped.join(mixed, "part").select("set_key", "component").distinct()
    rarest_first = Window.partitionBy("set_key").orderBy("holders", "ngram")
    early = (
        candidates.join(open_sets.select("set_key"), "set_key")
        .mapInArrow(partial(_members, words=words), "set_key long, size long, ngram long")
        .withColumn("holders", F.count("*").over(Window.partitionBy("ngram"))).where("holders > 1")
        .withColumns({"place": F.row_number().over(rarest_first), "common": F.count("*").over(Window.partitionBy("set_key"))})
        # so many of the set's n-grams are left from this one on; those that nobody else holds come first
        .withColumn("left", F.expr("common - place + 1"))
        .where(f"100 * left >= {percent} * size").join(open_sets, "set_key")
        .select("ngram", "set_key", "component", "size", "left")
    )
    one, other = early.alias("one"), early.alias("other")
    pairs = one.join(other, F.expr(
        "one.ngram = other.ngram and one.set_key < other.set_key and one.component <> other.component "
        f"and {100 + percent} * least(one.left, other.left) >= {percent} * (one.size + other.size)"
    ))
    return pairs.select(F.col("one.set_key").alias("probe"), F.col("other.set_key").alias("set_key")).distinct()
