"""Aligned tokens against a comparison of all token pairs, on made-up texts."""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from hourcast.llm import token_alignment, token_pairs
from hourcast.llm.perfect_hash import PerfectHash
from hourcast.llm.token_pairs import align_tokenizers

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
PARTS = [" ", "  ", "\n", "\n\n", "\t", "\r\n", "the", "Été", "▁", "<|endoftext|>", "<s>", "'s", "123", "\xa0", "漢字", "x.y", ",", "\0", "👍🏽", "ing", "unbelievable"]


def tokenizers():
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    return a, b


def spans(pieces):
    ends = np.cumsum([len(raw) for _, raw in pieces]).tolist()
    return [(end - len(raw), end, i) for end, (i, raw) in zip(ends, pieces)]


def aligned(text, a, b):
    """Groups and all overlapping pairs of a text by plain Python, or None without tokens."""
    raw = f" {text or ''}".encode()
    ids = a.encode(f" {text or ''}", add_special_tokens=False)
    visible = {chr(c if 33 <= c < 127 or 161 <= c < 173 or c >= 174 else 0): c for c in range(256)}
    hidden = [c for c in range(256) if chr(c) not in visible or c == 0]
    visible |= {chr(256 + i): c for i, c in enumerate(hidden)}
    one = [(i, bytes(visible[c] for c in t)) for i, t in zip(ids.ids, ids.tokens)]
    other = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i in b.encode(text or "") for p in [b.id_to_piece(i)]]
    if not text or any(b"".join(t for _, t in x) != raw for x in (one, other)):
        return None
    one, other = spans(one), spans(other)
    ends = sorted({s[1] for s in one} & {s[1] for s in other})
    groups = [["|".join(",".join(str(i) for x, y, i in side if start <= x and y <= end) for side in (one, other))] for start, end in zip([0, *ends], ends)]
    return ";".join(g[0] for g in groups), [(i, j) for x, y, i in one for u, v, j in other if x < v and u < y], len(one), len(other), len(ends)


def expected(rows):
    a, b = tokenizers()
    found = [(doc, aligned(text, a, b)) for doc, text in rows]
    held = Counter(pair for _, x in found if x for pair in set(x[1]))
    best = defaultdict(int)
    for (i, _), n in held.items():
        best[i] = max(best[i], n)
    return sorted(
        ((doc, x[2], x[3], x[4], len(x[1]), sum(held[p] == best[p[0]] for p in x[1]), sum(held[p] for p in x[1]), x[0]) if x else (doc, *[0] * 6, "") for doc, x in found),
        key=str,
    )


def made_up_texts():
    r = random.Random(4)
    texts = ["".join(r.choice(PARTS) for _ in range(r.randrange(20))) for _ in range(300)]
    return [*enumerate(texts), (7, texts[7]), (None, "the 123 the"), (900, None), (901, ""), (902, "the thing " * 3000)]


@pytest.mark.parametrize("most_pairs", [4_000_000, 60])
def test_counts_equal_brute_force(spark, monkeypatch, most_pairs):
    monkeypatch.setattr(token_pairs, "MOST_PAIRS", most_pairs)  # the smaller one takes the ids in several ranges
    rows = made_up_texts()
    short = [r for r in rows if r[0] != 902] if most_pairs == 60 else rows
    docs = spark.createDataFrame([(*r, 1) for r in short], "doc_id long, text string, n_a int").repartition(5)
    got = sorted((tuple(r) for r in align_tokenizers(docs, *FILES).collect()), key=str)
    assert got == expected(short)


def test_no_documents_and_no_tokens(spark):
    docs = spark.createDataFrame([(1, None), (2, "▁")], "doc_id long, text string")
    assert align_tokenizers(docs.limit(0), *FILES).count() == 0
    assert {tuple(r)[1:] for r in align_tokenizers(docs, *FILES).collect()} == {(0, 0, 0, 0, 0, 0, "")}


def test_segments_in_use_are_aligned_once(monkeypatch):
    monkeypatch.setattr(token_alignment, "MOST_KEPT", 200)
    align, learned, learn = token_alignment.Aligner(*FILES), [], token_alignment.Aligner._learn
    monkeypatch.setattr(token_alignment.Aligner, "_learn", lambda self, segments: learned.extend(segments) or learn(self, segments))
    for i in range(60):  # made-up words, most of them seen once
        segments, first = align.segments(["some common words", f"rare{i}a rare{i}b rare{i}c"])
        assert first.tolist() == [0, 3, 6]
        plain = align.a.encode(" some common words", add_special_tokens=False)
        assert align.tables.n_a[segments[:3]].sum() == len(plain.ids)
    assert learned.count(" common") == 1


def test_perfect_hash_has_no_gaps():
    keys = np.unique(np.random.default_rng(5).integers(0, 1 << 62, 50_000).astype(np.uint64))
    number = PerfectHash(keys)
    assert sorted(number(keys).tolist()) == list(range(len(keys)))
    assert number(keys[:0]).tolist() == [] and PerfectHash(keys[:0])(keys[:3]).tolist() == [-1] * 3
    with pytest.raises(ValueError):
        PerfectHash(keys[[0, 0]])


def test_kept_segments_take_little_room():
    align = token_alignment.Aligner(*FILES)
    tracemalloc.start()
    try:
        before = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes()
        align.segments([" ".join(f"w{i}x" for i in range(at, at + 1000)) for at in range(0, 50_000, 1000)])
        room = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    finally:
        tracemalloc.stop()
    assert len(align.uses) == 50_000 and room / 50_000 < 300
