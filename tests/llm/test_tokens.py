"""Token ids, packing and token files against plain encoding and exact round trips."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from hourcast.llm.packing import best_fit, empty_sequences, pack_pieces, token_pieces
from hourcast.llm.token_files import decode_levels, encode_levels, read_token_files, token_at, write_token_files
from hourcast.llm.tokens import TextEncoder
from hourcast.session import new_workspace

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")
TEXTS = [
    "Plain words, and some more: don't they're 1234.", "", None, " leading", "trailing ", "two  blanks", "a\nb \n c\n\nd", "\n", " ",
    "tab\there there x", "<|endoftext|> is text", "¶ § a¶b © ®", "\0 zero \0", "ÉTÉ Straße 漢字 🙂🙂 é", "x " * 3000, "a.b 3.14, x,, y.. _. ². ok.", "word\nword\n word",
    "İ. Xİ, क़.", "a\xa0\n b", "tab\t b\xa0c", "a   b\n\n\nc  ", "h\u0331 H\u0331",
]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain(name: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path(name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", FILES)
def test_ids_equal_those_of_the_whole_text(name):
    r = random.Random(1)
    alphabet = ["a", "the", "É", ",", ".", " ", " ", "\n", "'s", "9", "¶", "|", "ß", "\0"]
    texts = TEXTS + ["".join(r.choices(alphabet, k=r.randint(1, 60))) for _ in range(600)]
    encoder = TextEncoder(path(name))
    for _ in range(2):
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == plain(name, texts)


@pytest.mark.parametrize("name", FILES)
def test_words_in_use_are_encoded_once(name, monkeypatch):
    monkeypatch.setattr("hourcast.llm.tokens.MAX_WORDS", 50)
    encoder, given, plain_encode = TextEncoder(path(name)), [], TextEncoder._encode
    monkeypatch.setattr(TextEncoder, "_encode", lambda self, text: given.append(text) or plain_encode(self, text))
    common = "some common words\n\nare here, common words."
    for i in range(40):
        texts = [common, " ".join(f"{common} rare{chr(97 + i % 26)}{chr(97 + k)}{'x' * (i // 26)}" for k in range(5))]
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == plain(name, texts)
    assert sum(text.count("common") for text in given) <= 2  # with and without a blank before it


def test_new_words_are_encoded_in_bounded_lots(monkeypatch):
    monkeypatch.setattr("hourcast.llm.tokens.TOGETHER", 7)
    encoder, given, plain_encode = TextEncoder(path(FILES[0])), [], TextEncoder._encode
    monkeypatch.setattr(TextEncoder, "_encode", lambda self, text: given.append(text) or plain_encode(self, text))
    text = " ".join(f"word{chr(97 + i)}{chr(97 + k)}" for i in range(10) for k in range(10))
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode([text])] == plain(FILES[0], [text])
    assert max(len(x.split()) for x in given) == 7


def test_pieces_fill_sequences_without_gaps(spark):
    r = random.Random(2)
    docs = [(i, " ".join(r.choices(["ab", "cde", "f"], k=r.randint(0, 90)))) for i in range(300)] + [(900, None), (901, ""), (5, "ab"), (None, "x")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, length int")
    pieces = token_pieces(table, path(FILES[1]), capacity=64)
    rows = pack_pieces(pieces, 50_000, capacity=64).collect()
    ids = {}
    for x in rows:
        ids.setdefault((x.doc_id, x.piece, x.start), []).append(x.ids)
    want = [i + [1] for i in plain(FILES[1], [t for _, t in docs])]
    assert len(rows) == sum(-(-len(w) // 64) for w in want)
    for (doc, _), w in zip(docs, want):
        for k in range(0, len(w), 64):
            assert np.array(w[k:k + 64], "<u4").tobytes() in ids[doc, k // 64, k]
    sequences = {}
    for x in rows:
        sequences.setdefault(x.sequence_id, []).append((x.offset, x.length))
    for parts in sequences.values():
        parts.sort()
        assert parts[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and sum(parts[-1]) <= 64
    assert len(sequences) <= 1.02 * sum(map(len, want)) / 64 + 1
    assert pack_pieces(pieces.limit(0), 0).count() == 0


def test_exchanges_empty_a_sequence_that_best_fit_leaves():
    lengths = [6, 2, 5, 3, 4]  # 4 goes for 2 first, which then fits elsewhere
    found = empty_sequences([[0, 1], [2, 3], [4]], lengths, 10)
    assert sorted(sorted(s) for s in found) == [[0, 4], [1, 2, 3]]
    assert sorted(i for s in best_fit(lengths, 10) for i in s) == list(range(5))


def test_codes_give_back_every_id():
    r = np.random.default_rng(3)
    for n in (1, 511, 512, 513, 5000):
        ids = r.choice([0, 5, 255, 256, 50_000, 65_535, 65_536, 2**32 - 1], n).astype(np.uint32)
        levels = encode_levels(ids)
        assert (decode_levels(levels) == ids).all()
        assert [token_at(levels, i) for i in range(n)] == ids.tolist()


def test_files_hold_documents_in_order(spark):
    docs = [(7, "seven words"), (3, None), (5, ""), (-2, "a b c"), (7, "seven again"), (None, "no id"), (11, "long " * 2000)]
    folder = new_workspace(spark, "token-files")
    write_token_files(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, part int").repartition(3), folder, path(FILES[0]))
    got = sorted(read_token_files(spark, folder).collect(), key=lambda x: x.start)
    assert [x.doc_id for x in got] == [None, -2, 3, 5, 7, 7, 11]
    assert all(a.start + len(a.ids) // 4 == b.start for a, b in zip(got, got[1:]))
    want = {zlib.crc32(np.array([*i, 0], "<u4").tobytes()) for i in plain(FILES[0], [t for _, t in docs])}
    assert {zlib.crc32(x.ids) for x in got} == want
