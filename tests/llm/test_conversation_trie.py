"""The conversation trie against one built turn by turn, on small made-up conversations."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from hourcast.llm.conversation_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, n_convs string"


def expected(rows, listed=()):
    """Every distinct sequence of first turns, by plain Python."""
    turns = defaultdict(list, {c: [] for c in listed})
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, children = defaultdict(list), defaultdict(list)
    for conv, own in turns.items():
        path = [t[2:] for t in sorted(own)]
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[p] for p in children[path]) or 1
        repeated = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        saved[path] = sum(saved[p] for p in children[path]) + repeated
    return sorted(
        (min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p])
        for p, m in members.items()
    )


def found(nodes):
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")
    return sorted(tuple(-1 if r[c] is None else r[c] for c in columns) for r in nodes.collect())


def made_up_conversations(seed: int):
    r = random.Random(seed)
    texts = ["yes", "no", "", "Ça va ?", "tell me more", None]
    rows = []
    for conv in range(60):
        if rows and r.random() < 0.7:  # go on from an earlier conversation's opening
            other = r.randrange(conv)
            opening = [x[2:4] for x in rows if x[0] == other][:r.randrange(12)]
        else:
            opening = []
        more = [(r.choice(["user", "assistant", None]), r.choice(texts)) for _ in range(r.randrange(1, 9))]
        rows += [(conv, turn * 10 - 20, role, text, "x") for turn, (role, text) in enumerate(opening + more)]
    r.shuffle(rows)
    return rows


@pytest.mark.parametrize("block", [1, 3, 4])
def test_nodes_equal_those_built_turn_by_turn(spark, block):
    rows = made_up_conversations(block)
    nodes, ends = prefix_trie(spark.createDataFrame(rows, TURNS), block=block)
    assert found(nodes) == expected(rows)
    assert {r.conv_id: r.depth for r in ends.collect()} == {c: sum(x[0] == c for x in rows) for c in range(60)}


def test_one_long_conversation_and_many_copies(spark):
    rows = [(c, t, "user", f"turn {t}", None) for c in range(40) for t in range(3)]
    rows += [(100, t, "user", f"turn {t}", None) for t in range(500)]
    nodes, _ = prefix_trie(spark.createDataFrame(rows, TURNS))
    assert found(nodes) == expected(rows)


def test_odd_rows(spark):
    rows = [(None, 1, "user", "no id", None), (1, None, None, None, None), (1, 2, "user", "a", None), (1, 2, "user", "a", None), (2, 5, "", "", None)]
    ids = spark.createDataFrame([(7,), (1,), (None,), (7,)], "conv_id long")
    nodes, ends = prefix_trie(spark.createDataFrame(rows, TURNS), ids)
    assert found(nodes) == expected(rows, listed=[7])
    assert sorted(tuple(r) for r in ends.select("conv_id", "depth").collect()) == [(1, 3), (2, 1), (7, 0)]


def test_no_conversations(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], TURNS))
    assert nodes.count() == ends.count() == 0
