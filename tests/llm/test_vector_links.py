"""Linked vectors against a comparison of all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from hourcast.llm import vector_links
from hourcast.llm.vector_links import link_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, n long"


def made_up_vectors():
    """A crowd of near copies, small groups, chains and lone vectors under three labels."""
    r = np.random.default_rng(6)
    rows = []
    for label, crowd in ((1, 260), (2, 3), (3, 3)):
        for size in (crowd, 5, 5, 2, *[1] * 40):
            centre = r.normal(size=16)
            rows += [((centre + r.normal(size=16) * 0.12).tolist(), label) for _ in range(size)]
        at = r.normal(size=16)
        for _ in range(6):  # each near the one before
            at = at + r.normal(size=16) * 0.15
            rows.append((at.tolist(), label))
    order = r.permutation(len(rows))
    return [(i * 3, *rows[k], 0) for i, k in enumerate(order)]


def expected(rows, least=0.98):
    sound = [r for r in rows if r[0] is not None and r[2] is not None and r[1] and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])]
    links, root = {id(r): 0 for r in rows}, {id(r): id(r) for r in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, one in enumerate(sound):
        for other in sound[:i]:
            if one[2] == other[2] and len(one[1]) == len(other[1]):
                x, y = (np.array(v[1]) / np.abs(v[1]).max() for v in (one, other))
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least:
                    links[id(one)] += 1
                    links[id(other)] += 1
                    root[find(id(one))] = find(id(other))
    lowest = {}
    for r in rows:
        if r[0] is not None:
            lowest[find(id(r))] = min(r[0], lowest.get(find(id(r)), r[0]))
    return sorted(((r[0], links[id(r)], g := lowest.get(find(id(r))), g is not None and g == r[0]) for r in rows), key=str)


@pytest.mark.parametrize("shard", [2000, 40])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, shard):
    monkeypatch.setattr(vector_links, "SHARD", shard)  # the smaller one makes several shards and splits the crowd into parts
    rows = made_up_vectors()
    got = sorted((tuple(r) for r in link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    want = expected(rows)
    assert [r[0] for r in got] == [r[0] for r in want]
    assert all(g[1] <= w[1] for g, w in zip(got, want))
    assert sum(g[1] for g in got) >= 0.97 * sum(w[1] for w in want)
    if shard == 2000:
        assert got == want


def test_odd_rows(spark):
    near = [0.001 * i for i in range(4)]
    rows = [
        (5, [1.0, 2.0, *near], 1, 0), (3, [1.0, 2.0, *near], 1, 0), (4, [2.0, 4.0, *(2 * x for x in near)], 1, 0), (6, [1.0, 2.0], 1, 0),
        (7, [1.0, 2.0, *near], 2, 0), (8, [1.0, 2.0, *near], None, 0), (9, None, 1, 0), (10, [], 1, 0), (11, [0.0] * 6, 1, 0), (12, [1.0, None, *near], 1, 0),
        (13, [float("nan"), 2.0, *near], 1, 0), (14, [float("inf"), 2.0, *near], 1, 0), (15, [1e300, 2e300, 0.0, 0.0, 0.0, 0.0], 1, 0), (None, [1.0, 2.0, *near], 1, 0),
    ]
    got = sorted((tuple(r) for r in link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert got == expected(rows)
    assert (5, 3, 3, False) in got and (None, 0, None, False) in got


def test_no_vectors(spark):
    assert link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
