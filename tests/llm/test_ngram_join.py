"""The n-gram join against a comparison of all pairs, on small made-up texts."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hourcast.llm.ngram_join import link_documents, similar_sets, size_classes

SCHEMA = StructType([StructField("doc_id", LongType()), StructField("text", StringType()), StructField("set_key", StringType())])


def ngrams(text: str | None, n: int) -> set[tuple[str, ...]]:
    """Word n-grams of a text by plain Python."""
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return set()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))}


def expected(rows, n: int, percent: int):
    sets = [ngrams(text, n) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        both = len(sets[i] & sets[j])
        if sets[i] and sets[j] and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
            root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[find(i)] = min(doc, least.get(find(i), doc))
    return sorted(((d, len(s), least.get(find(i)) if s else d) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=str)


def made_up_documents(seed: int):
    """Texts with exact copies, near copies of varied distance, chains of edits and a shared passage."""
    r = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)] + ["Ünder", "ÉTÉ"]
    passage = [r.choice(vocabulary) for _ in range(25)]
    texts = []
    for _ in range(25):
        base = [r.choice(vocabulary) for _ in range(r.choice([2, 4, 12, 40, 150, 600]))]
        if r.random() < 0.5:
            base = passage + base
        for _ in range(r.choice([1, 1, 3, 8])):
            texts.append(" ".join(base))
            base = list(base)
            for _ in range(r.choice([0, 1, 1, 1 + len(base) // 60])):
                base[r.randrange(len(base))] = r.choice(vocabulary)
    r.shuffle(texts)
    rows = list(enumerate(texts))
    return rows + [(900, None), (901, ""), (902, " \t\n"), (903, "one"), (904, "ONE"), (905, "one two"), rows[0], (None, texts[1])]


@pytest.mark.parametrize(("seed", "words", "percent"), [(1, 3, 90), (2, 5, 80), (3, 3, 90), (4, 5, 80)])
def test_groups_equal_those_of_all_pairs(spark, seed, words, percent):
    rows = made_up_documents(seed)
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    got = link_documents(docs.repartition(3), words, percent).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == expected(rows, words, percent)


def test_empty_table(spark):
    assert link_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_prefix_tree_finds_the_sets_that_comparison_finds():
    r = np.random.default_rng(5)
    for percent in (50, 80, 90):
        base = r.choice(10_000, 200, replace=False)
        sets = []
        for _ in range(80):
            kept = base[r.random(len(base)) > r.choice([0, 0.02, 0.1, 0.3])]
            sets.append(np.unique(np.concatenate((kept, r.choice(10_000, r.integers(0, 30))))).astype(np.uint64))
        probe = np.unique(base).astype(np.uint64)
        want = [i for i, s in enumerate(sets) if 100 * len(np.intersect1d(probe, s)) >= percent * len(np.union1d(probe, s))]
        assert sorted(similar_sets(probe, sets, percent)) == want


def test_similar_sizes_are_in_the_same_or_the_next_class():
    for percent in (80, 90):
        starts, _, _ = size_classes(percent)
        sizes = np.arange(1, 5000)
        own, largest = (np.searchsorted(starts, x, "right") for x in (sizes, sizes * 100 // percent))
        assert ((largest - own) <= 1).all()
