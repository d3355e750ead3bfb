"""Near-duplicate vectors by range search on a pruned neighbour graph.

Vectors are dealt to overlapping shards around centres. In each shard, a graph
grows in which every vector keeps only neighbours that lie in different
directions. The neighbour lists of a vector in all its shards are united; a greedy
search then walks from a shard's medoid to each vector and, once there, spreads to
all neighbours in range. Every link is verified in double precision. An audit
compares a sample with all vectors and repeats the search more widely if it
missed too many.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.components import connected_components
from hourcast.llm.storage import written

#: Shards that each vector belongs to.
OVERLAP = 2
#: Vectors that a shard should hold; one of more than twice as many is searched in parts.
SHARD = 2000
#: One of so many vectors of a shard is a place where a search can begin, besides the medoid.
ENTRIES = 16
#: Queries searched for together, and pairs compared together.
QUERIES, PAIRS = 512, 50_000
#: Centres are drawn from the vectors, at most so many in all, and sent to every worker.
MOST_CENTRES = 50_000
#: Neighbours that a vector keeps.
DEGREE = 16
#: A neighbour is left out if a kept one is nearer to it than the vector itself, by this factor.
SLACK = 1.2
#: Sampled vectors that the audit compares with all others, and the share of links to be found.
AUDITED, LEAST_RECALL = 256, 0.95
#: Widths of the search, tried in turn.
BEAMS = (16, 48, 128)
_ROUNDING = 1e-5


def _matrix(column: pa.Array, kind: type = np.float32) -> np.ndarray:
    """Vectors of equal length, scaled to length one in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values /= np.abs(values).max(axis=1, keepdims=True)  # lengths neither overflow nor vanish
    return (values / np.linalg.norm(values, axis=1, keepdims=True)).astype(kind)


def _nearest(batches: Iterator[pa.RecordBatch], centres: dict[tuple[int, int], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Each vector once for every shard it belongs to."""
    for batch in batches:
        groups = np.stack([batch.column(c).to_numpy() for c in ("label", "width")], axis=1)
        rows, shards = [], []
        for group in np.unique(groups, axis=0):
            own = np.flatnonzero((groups == group).all(axis=1))
            best = np.zeros((len(own), 1), np.int64)
            if (near := centres.get(tuple(group.tolist()))) is not None:
                near = _matrix(batch.column("embedding").take(pa.array(own))) @ near.T
                best = np.sort(np.argpartition(-near, OVERLAP - 1, axis=1)[:, :OVERLAP], axis=1)
            rows.append(np.repeat(own, best.shape[1]))
            shards.append(best)
        rows = np.concatenate(rows) if rows else np.zeros(0, np.int64)
        all_shards = pa.array([s for part in shards for s in part.tolist() for _ in s], pa.list_(pa.int64()))
        shard = np.concatenate([s.ravel() for s in shards]) if shards else rows
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c).take(pa.array(rows)) for c in ("key", "label", "width", "embedding")), pa.array(shard, pa.int64()), all_shards],
            ["key", "label", "width", "embedding", "shard", "shards"],
        )


class Graph:
    """A neighbour graph over unit vectors, searched for many queries at once; -1 fills up short lists."""

    def __init__(self, vectors: np.ndarray, neighbours: np.ndarray) -> None:
        self.vectors, self.neighbours = vectors, neighbours
        middle = int(np.argmax(vectors @ vectors.mean(axis=0)))
        order = np.random.default_rng(0).permutation(len(vectors))
        self.order = np.concatenate(([middle], order[order != middle]))
        self.enter(len(vectors))

    def enter(self, size: int) -> None:
        """Begin at the medoid and at a share of the first ``size`` vectors in a fixed random order."""
        self.entries = self.order[:-(-size // ENTRIES)]

    def greedy(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors met on a walk from the entries nearest to each query, and their similarities."""
        n, rows = len(queries), np.arange(len(queries))[:, None]
        ids, near = np.full((n, beam), -1), np.full((n, beam), -np.inf, np.float32)
        similar = queries @ self.vectors[self.entries].T
        start = np.argsort(-similar, axis=1)[:, :beam]
        ids[:, :start.shape[1]], near[:, :start.shape[1]] = self.entries[start], similar[rows, start]
        done, seen = np.zeros((n, beam), bool), np.zeros((n, len(self.vectors) + 1), bool)
        seen[:, -1], seen[:, self.entries] = True, True  # the last place stands for -1
        active = np.arange(n)
        while len(active):
            open_ = ~done[active] & (ids[active] >= 0)
            active = active[open_.any(axis=1)]
            if not len(active):
                break
            at = np.argmax(~done[active] & (ids[active] >= 0), axis=1)
            done[active, at] = True
            met = self.neighbours[ids[active, at]]
            fresh = ~seen[active[:, None], met]
            seen[active[:, None], met] = True
            met = np.where(fresh, met, -1)
            similar = np.where(fresh, np.einsum("qd,qnd->qn", queries[active], self.vectors[met]), -np.inf)
            all_ids, all_near = np.hstack((ids[active], met)), np.hstack((near[active], similar))
            order = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
            r = rows[:len(active)]
            ids[active], near[active] = all_ids[r, order], all_near[r, order]
            done[active] = np.hstack((done[active], np.zeros(met.shape, bool)))[r, order]
        return ids, near

    def both_ways(self) -> tuple[np.ndarray, np.ndarray]:
        """All vectors that name a vector or are named by it, in its order, and where each one's begin."""
        named = self.neighbours[:-1]
        a, b = np.repeat(np.arange(len(named)), named.shape[1])[named.ravel() >= 0], named[named >= 0]
        a, b = np.divmod(np.unique(np.concatenate((a * len(named) + b, b * len(named) + a))), max(len(named), 1))
        return np.searchsorted(a, np.arange(len(named) + 1)), b

    def in_range(self, queries: np.ndarray, own: np.ndarray, least: float, beam: int) -> np.ndarray:
        """Which vectors are at least so similar to each query: a greedy walk, then from one in range to the next.

        ``own`` is the query's own place, from which the search spreads as well, or -1.
        It spreads along links in either direction: in a crowd, most lists name the
        same few central vectors, and these can't name all others.
        """
        first, met_by = self.both_ways()
        ids, near = self.greedy(queries, beam)
        ids, near = np.hstack((ids, own[:, None])), np.hstack((near, np.where(own < 0, -np.inf, 1)[:, None]))
        found = np.zeros((len(queries), len(self.vectors) + 1), bool)
        seen = found.copy()
        query, at = np.nonzero(near >= least)
        node = ids[query, at]
        found[query, node] = seen[query, node] = True
        ahead = [(query[i:i + PAIRS], node[i:i + PAIRS]) for i in range(0, len(query), PAIRS)]
        while ahead:
            query, node = ahead.pop()
            sizes = first[node + 1] - first[node]
            if len(node) > 1 and sizes.sum() > 20 * PAIRS:
                ahead += [(query[::2], node[::2]), (query[1::2], node[1::2])]
                continue
            query, met = np.repeat(query, sizes), met_by[np.arange(sizes.sum()) + np.repeat(first[node] - np.cumsum(sizes) + sizes, sizes)]
            fresh = ~seen[query, met]
            query, met = np.divmod(np.unique(query[fresh] * len(self.vectors) + met[fresh]), len(self.vectors))
            seen[query, met] = True
            for i in range(0, len(query), PAIRS):
                q, m = query[i:i + PAIRS], met[i:i + PAIRS]
                near_enough = np.einsum("pd,pd->p", queries[q], self.vectors[m]) >= least
                if near_enough.any():
                    ahead.append((q[near_enough], m[near_enough]))
                    found[ahead[-1]] = True
        return found[:, :-1]


def _pruned(vectors: np.ndarray, own: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` of each row's candidates, the nearest first, without those that a kept one stands for."""
    rows = np.arange(len(own))
    held = vectors[candidates]
    apart = 1 - np.einsum("qd,qnd->qn", vectors[own], held)
    apart[(candidates < 0) | (candidates == own[:, None])] = np.inf
    out = np.full((len(own), DEGREE), -1)
    for k in range(DEGREE):
        nearest = np.argmin(apart, axis=1)
        left = np.isfinite(apart[rows, nearest])
        if not left.any():
            break
        out[left, k] = candidates[rows, nearest][left]
        between = 1 - np.einsum("qd,qnd->qn", held[rows, nearest], held)
        apart[left[:, None] & (SLACK * between <= apart)] = np.inf
        apart[rows, nearest] = np.inf
    return out


def grow(vectors: np.ndarray, beam: int) -> Graph:
    """Insert vectors into a graph in ever larger groups, each searched for in the graph so far."""
    graph = Graph(vectors, np.full((len(vectors) + 1, DEGREE), -1))
    start = 1
    while start < len(vectors):
        graph.enter(start)
        own = graph.order[start:min(2 * start, start + QUERIES)]
        near, _ = graph.greedy(vectors[own], beam)
        together = own[np.argsort(-(vectors[own] @ vectors[own].T), axis=1)[:, :DEGREE]]  # new ones may be each other's neighbours
        graph.neighbours[own] = _pruned(vectors, own, np.hstack((near, together)))
        # every new neighbour links back, and prunes its list if that is full
        source, target = np.repeat(own, DEGREE), graph.neighbours[own].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by_target = np.argsort(target, kind="stable")
        source, target = source[by_target], target[by_target]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(nodes), counts.max(initial=0)), -1)
        back[np.repeat(np.arange(len(nodes)), counts), np.arange(len(target)) - np.repeat(first, counts)] = source
        for i in range(0, len(nodes), QUERIES):
            some = nodes[i:i + QUERIES]
            graph.neighbours[some] = _pruned(vectors, some, np.hstack((graph.neighbours[some], back[i:i + QUERIES])))
        start += len(own)
    return graph


def _neighbour_lists(group: pa.Table, beam: int) -> pa.Table:
    """``(key, neighbours)`` of one part of a shard."""
    keys = group.column("key").to_numpy()
    lists = grow(_matrix(group.column("embedding")), beam).neighbours[:-1]
    return pa.table({"key": keys, "neighbours": pa.array([keys[x[x >= 0]].tolist() for x in lists], pa.list_(pa.int64()))})


def _links(group: pa.Table, least: float, beam: int) -> pa.Table:
    """Links between one part of a shard and another: each query's number of partners, and its least relative here.

    Rows with neighbours are searched, rows marked as queries are searched for.
    A pair that meets in several shards counts in the first one.
    """
    group = group.combine_chunks()
    role = {c: np.flatnonzero(group.column(c).to_numpy(zero_copy_only=False)) for c in ("indexed", "query")}
    keys, weights = group.column("key").to_numpy(), group.column("n").to_numpy()
    exact = _matrix(group.column("embedding"), np.float64)
    vectors = exact.astype(np.float32)
    shards = np.full((len(keys), OVERLAP), -1)
    for i, own in enumerate(group.column("shards").to_pylist()):
        shards[i, :len(own)] = own
    here = group.column("shard")[0].as_py()
    index, queries = role["indexed"], role["query"]

    order = np.argsort(keys[index])
    index = index[order]
    lists = group.column("neighbours").take(pa.array(index)).combine_chunks()
    sizes, held = lists.value_lengths().fill_null(0).to_numpy(), lists.flatten().to_numpy()
    at = np.minimum(np.searchsorted(keys[index], held), max(len(index) - 1, 0))
    known = keys[index][at] == held  # the others are in another shard or part
    row = np.repeat(np.arange(len(index)), sizes)
    neighbours = np.full((len(index) + 1, max(sizes.max(initial=0), 1)), -1)
    neighbours[row[known], (np.arange(len(held)) - np.repeat(np.cumsum(sizes) - sizes, sizes))[known]] = at[known]
    graph = Graph(vectors[index], neighbours)

    found = np.zeros((len(queries), len(index)), bool)
    blocks = [slice(i, i + QUERIES) for i in range(0, len(queries), QUERIES)]
    for block in blocks:
        own = queries[block]
        at = np.minimum(np.searchsorted(keys[index], keys[own]), len(index) - 1)
        found[block] = graph.in_range(vectors[own], np.where(keys[index][at] == keys[own], at, -1), least - _ROUNDING, beam)
        q, p = np.nonzero(found[block])
        for i in range(0, len(q), PAIRS):
            one, other = own[q[i:i + PAIRS]], index[p[i:i + PAIRS]]
            found[block][q[i:i + PAIRS], p[i:i + PAIRS]] = (np.einsum("pd,pd->p", exact[one], exact[other]) >= least) & (one != other)
    if group.column("of")[0] == group.column("by")[0]:  # the same vectors on both sides: a link holds whichever side found it
        place = np.argsort(np.argsort(keys[queries]))
        found |= found[np.argsort(place)].T[place]
    n_links = np.zeros(len(queries), np.int64)
    for block in blocks:
        q, p = np.nonzero(found[block])
        first = np.full(len(q), np.iinfo(np.int64).max)
        for i in range(OVERLAP):
            own = shards[queries[block]][q, i]
            shared = (own[:, None] == shards[index[p]]).any(axis=1) & (own >= 0)
            first = np.where(shared, np.minimum(first, own), first)
        n_links[block] = np.bincount(q, weights[index[p]] * (first == here), len(n_links[block]))
    a, b = _relatives(found, keys[queries], keys[index])
    return pa.table({
        "key": np.concatenate((keys[queries], a)), "n_links": np.concatenate((n_links, np.zeros(len(a), np.int64))),
        "relative": pa.array([*[None] * len(queries), *b.tolist()], pa.int64()),
    })


def _relatives(found: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every linked key with one key of its component, which takes far fewer rows than all links."""
    a, b, left = [], [], found.any(axis=1)
    while left.any():
        start = int(np.argmax(left))
        mine, others = np.zeros(len(rows), bool), np.zeros(len(columns), bool)
        new = np.array([start])
        while len(new):
            mine[new] = True
            reached = found[new].any(axis=0) & ~others
            others |= reached
            new = np.flatnonzero(found[:, reached].any(axis=1) & ~mine)
        left &= ~mine
        members = np.union1d(rows[mine], columns[others])
        a.append(members[1:])
        b.append(np.full(len(members) - 1, members[0]))
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def _true_links(batches: Iterator[pa.RecordBatch], sample: dict[int, tuple[np.ndarray, np.ndarray]], least: float) -> Iterator[pa.RecordBatch]:
    """Partners of the sampled vectors among these, by comparison with each."""
    for batch in batches:
        groups, keys, weights = (batch.column(c).to_numpy() for c in ("label", "key", "n"))
        widths = batch.column("width").to_numpy()
        for (label, width), (own, vectors) in sample.items():
            rows = np.flatnonzero((groups == label) & (widths == width))
            if len(rows):
                near = _matrix(batch.column("embedding").take(pa.array(rows)), np.float64) @ vectors.T >= least
                near &= keys[rows][:, None] != own
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(weights[rows] @ near)], ["key", "n_true"])


def _by_group(rows: list) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
    """Keys and unit vectors of collected rows by label and length."""
    out = {}
    for group in sorted({(r.label, r.width) for r in rows}):
        own = [r for r in rows if (r.label, r.width) == group]
        out[group] = np.array([r.key for r in own]), _matrix(pa.array([r.embedding for r in own]), np.float64)
    return out


def _centres(vectors: DataFrame, least: float) -> dict[tuple[int, int], np.ndarray]:
    """Vectors drawn as centres of each group that needs several shards.

    Of centres that lie close together only one stays: they stand in a crowd of
    near copies, which would be torn apart.
    """
    per_centre = max(SHARD / OVERLAP, vectors.count() / MOST_CENTRES)
    sizes = vectors.groupBy("label", "width").agg(F.count("*").alias("size")).where(f"size > {2 * OVERLAP * per_centre}")
    chance = F.expr("pmod(xxhash64(key), 1000000007) / 1000000007")
    drawn = vectors.join(sizes, ["label", "width"]).where(chance * per_centre < 1)
    out = {}
    for group, (_, found) in _by_group(drawn.select("key", "label", "width", "embedding").collect()).items():
        crowded = np.zeros(len(found), bool)
        for i in range(0, len(found), QUERIES):
            near = found[i:i + QUERIES] @ found.T >= 2 * least * least - 1  # within twice the angle of a link
            crowded[i:i + QUERIES] = np.tril(near, i - 1).any(axis=1)
        if (~crowded).sum() >= OVERLAP:
            out[group] = found[~crowded].astype(np.float32)
    return out


def link_vectors(embeddings: DataFrame, least: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine similarity is at least ``least``.

    ``embeddings`` needs ``vec_id`` (integer), ``embedding`` (array of numbers)
    and ``label`` (integer); other columns are ignored. Returns one row per input
    row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (least vec_id reachable by links) and ``kept`` (whether
    that is its own). A vector that is null, empty or zero, or holds null or
    non-finite components, or whose label is null, is linked with nothing, as
    is one without an id; vectors of different length are never compared.
    Equal vectors are searched for once and all linked. Links are never wrong,
    but a few may be missed: an audit holds the share found at
    ``LEAST_RECALL`` or more. An empty table gives an empty result.
    """
    sound = F.expr(
        "vec_id is not null and label is not null and size(embedding) > 0 "
        "and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    )
    rows = written(embeddings.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", F.coalesce(sound, F.lit(False)).alias("sound"),
        F.xxhash64("embedding").alias("same1"), F.xxhash64(F.reverse("embedding")).alias("same2"),
    ), "vectors")
    of_copies = ["label", "same1", "same2"]
    vectors = written(
        rows.where("sound").groupBy(*of_copies).agg(F.min("vec_id").alias("key"), F.count("*").alias("n"), F.any_value("embedding").alias("embedding"))
        .withColumn("width", F.size("embedding").cast("long")), "distinct-vectors",
    )
    centres = _centres(vectors, least)
    placed = vectors.select("key", "label", "width", "embedding").mapInArrow(
        partial(_nearest, centres=centres), f"key long, label long, width long, embedding {vectors.schema['embedding'].dataType.simpleString()}, shard long, shards array<long>"
    )
    shard = ["label", "width", "shard"]
    sizes = placed.groupBy(*shard).agg(F.ceil(F.count("*") / (2 * SHARD)).alias("parts"))
    placed = written(placed.join(sizes, shard).withColumn("part", F.expr("pmod(xxhash64(key, 1), parts)")), "shards")

    audited = vectors.orderBy(F.xxhash64("key", F.lit(2)), "key").limit(AUDITED).collect()
    true = vectors.select("key", "label", "width", "embedding", "n").mapInArrow(
        partial(_true_links, sample=_by_group(audited), least=least), "key long, n_true long"
    ).groupBy("key").agg(F.sum("n_true").alias("n_true"))
    true = {r.key: r.n_true for r in true.collect()}
    for beam in BEAMS:
        links = _searched(placed, vectors, shard, least, beam)
        found = links.where(F.col("key").isin([*true]) & F.col("relative").isNull()).groupBy("key").agg(F.sum("n_links").alias("n"))
        if sum(r.n for r in found.collect()) >= LEAST_RECALL * sum(true.values()):
            break

    counts = links.where("relative is null").groupBy("key").agg(F.sum("n_links").alias("links"))
    groups = connected_components(links.where("relative is not null").select(F.col("key").alias("a"), F.col("relative").alias("b")))
    named = vectors.select(*of_copies, "key", "n").join(counts, "key", "left").join(groups.withColumnRenamed("node", "key"), "key", "left")
    named = named.select(*of_copies, F.expr("coalesce(links, 0) + n - 1").alias("n_links"), F.coalesce("component", "key").alias("component_id"))
    linked = rows.where("sound").select("vec_id", *of_copies).join(named, of_copies).select("vec_id", "n_links", "component_id")
    alone = rows.where("not sound").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.expr("coalesce(vec_id = component_id, false)"))


def _searched(placed: DataFrame, vectors: DataFrame, shard: list[str], least: float, beam: int) -> DataFrame:
    """Links of all shards: a row for each vector with its partners' number, and rows that tie relatives together."""
    def build(group: pa.Table) -> pa.Table:
        return _neighbour_lists(group, beam)

    def search(group: pa.Table) -> pa.Table:
        return _links(group, least, beam)

    lists = placed.groupBy(*shard, "part").applyInArrow(build, "key long, neighbours array<long>")
    united = lists.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))
    whole = placed.join(vectors.select("key", "n"), "key").join(united, "key")
    # every part is searched for the vectors of every part; a shard of usual size has one
    pairs = whole.withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    roles = pairs.select("*", F.col("part").alias("of"), F.col("other").alias("by"), F.lit(True).alias("indexed"), (F.col("part") == F.col("other")).alias("query"))
    roles = roles.unionByName(pairs.where("part <> other").select("*", F.col("other").alias("of"), F.col("part").alias("by"), F.lit(False).alias("indexed"), F.lit(True).alias("query")))
    return written(
        roles.groupBy(*shard, "of", "by").applyInArrow(search, "key long, n_links long, relative long"), "vector-links"
    )
