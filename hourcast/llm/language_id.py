"""Identify a text's language by unigrams of pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
The probability of a word is the sum over all ways of cutting it into pieces,
which a forward pass gives; a text's is the product over its words. The piece
probabilities are fitted by expectation maximisation to labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.hashing import mix

#: About so many labelled texts of each language are used for fitting.
SAMPLE = 200
#: Longer words are scored in runs of this many characters.
RUN = 40
#: Words whose scores a worker keeps; beyond that it starts anew.
MAX_WORDS = 300_000
_LETTER = re.compile(r"[^\W\d_]")
_START = "▁"
#: Keeps products of piece probabilities in range: a factor for every character.
_SCALE = 50.0


def vocabulary(path: str) -> list[str]:
    """Lower-case pieces of a sentencepiece model that begin a word or continue it."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    return sorted(p for p in pieces if len(p) <= RUN and _START not in p[1:])


class Segmenter:
    """Forward and backward passes over all segmentations of many words at once.

    Words of equal length are handled together. ``cuts`` holds, for every start
    and end within them, the id of the piece there; the last id means none.
    """

    def __init__(self, pieces: list[str]) -> None:
        self.longest = max(map(len, pieces), default=1)
        self.unknown, self.none = len(pieces), len(pieces) + 1  # any character that is no piece; no piece at all
        keys = np.zeros(len(pieces), np.uint64)
        for length in {len(p) for p in pieces}:
            own = [i for i, p in enumerate(pieces) if len(p) == length]
            codes, key = self._codes([pieces[i] for i in own]), np.uint64(0)
            for i in range(length):
                key = self._longer(key, codes[:, i])
            keys[own] = key
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    @staticmethod
    def _codes(words: list[str]) -> np.ndarray:
        """Code points of words of equal length, one row each."""
        return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), -1).astype(np.uint64)

    @staticmethod
    def _longer(key: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return mix(key + codes + np.uint64(1))

    def cuts(self, words: list[str]) -> dict[tuple[int, int], np.ndarray]:
        codes, out = self._codes(words), {}
        for start in range(codes.shape[1]):
            key = np.zeros(len(words), np.uint64)
            for end in range(start + 1, min(codes.shape[1], start + self.longest) + 1):
                key = self._longer(key, codes[:, end - 1])
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                missing = self.unknown if end == start + 1 else self.none
                out[start, end] = np.where(self.keys[at] == key, self.order[at], missing) if len(self.keys) else np.full(len(words), missing)
        return out

    @staticmethod
    def forward(cuts: dict[tuple[int, int], np.ndarray], chances: np.ndarray) -> list[np.ndarray]:
        """Scaled probability of every beginning of the words, by language."""
        length, n = max(end for _, end in cuts), len(cuts[0, 1])
        sums = [np.ones((n, chances.shape[1])), *(np.zeros((n, chances.shape[1])) for _ in range(length))]
        for (start, end), piece in cuts.items():  # by start: all that ends there has been added
            sums[end] += sums[start] * chances[piece] * _SCALE ** (end - start)
        return sums

    def expected(self, words: list[str], counts: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """How often each piece is used in ``counts`` copies of the words, over all segmentations."""
        used = np.zeros(self.none + 1)
        for own, cuts in self.by_length(words):
            before = self.forward(cuts, chances[:, None])
            after = [np.zeros(len(own)) for _ in before]
            after[-1] = counts[own] / before[-1][:, 0]
            for (start, end), piece in sorted(cuts.items(), key=lambda x: -x[0][1]):
                share = after[end] * chances[piece] * _SCALE ** (end - start)
                after[start] += share
                used += np.bincount(piece, share * before[start][:, 0], len(used))
        return used

    def by_length(self, words: list[str]) -> Iterator[tuple[np.ndarray, dict[tuple[int, int], np.ndarray]]]:
        """Indexes of the words of each length, and their cuts."""
        lengths = np.array([len(w) for w in words])
        for length in np.unique(lengths):
            own = np.flatnonzero(lengths == length)
            for at in range(0, len(own), 20_000):
                some = own[at:at + 20_000]
                yield some, self.cuts([words[i] for i in some])


def _runs(word: str) -> list[str]:
    word = _START + word
    return [word[i:i + RUN] for i in range(0, len(word), RUN)]


def fit(texts: dict[str, list[str]], pieces: list[str], rounds: int = 3) -> np.ndarray:
    """Piece probabilities (piece by language, in the order of ``texts``) by expectation maximisation."""
    segmenter, columns = Segmenter(pieces), []
    for own in texts.values():
        counts = Counter(run for text in own for word in text.lower().split() for run in _runs(word))
        words, weights = list(counts), np.array(list(counts.values()), float)
        chances = np.full(len(pieces) + 2, 1 / (len(pieces) + 1))
        chances[-1] = 0
        for _ in range(rounds if words else 0):
            used = segmenter.expected(words, weights, chances) + 0.01
            used[-1] = 0
            chances = used / used.sum()
        chances[-2] = 1e-6  # an unknown character is as likely in every language
        columns.append(chances)
    return np.array(columns).T.reshape(len(pieces) + 2, len(columns))


class _Scorer:
    """Log probabilities of texts by language, with those of known words kept."""

    def __init__(self, pieces: tuple[str, ...], chances: np.ndarray) -> None:
        self.segmenter, self.chances = Segmenter(list(pieces)), chances
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((0, chances.shape[1]))

    def _add(self, words: list[str]) -> None:
        runs = [(i, run) for i, word in enumerate(words) for run in _runs(word)]
        scores = np.zeros((len(words), self.chances.shape[1]))
        of = np.array([i for i, _ in runs])
        for own, cuts in self.segmenter.by_length([run for _, run in runs]):
            whole = self.segmenter.forward(cuts, self.chances)[-1]
            length = max(end for _, end in cuts)
            np.add.at(scores, of[own], np.log(whole) - np.log(_SCALE) * length)
        self.rows.update(zip(words, range(len(self.scores), len(self.scores) + len(words))))
        self.scores = np.concatenate((self.scores, scores))

    def __call__(self, texts: list[str]) -> np.ndarray:
        split = [text.lower().split() for text in texts]
        new = list({word for words in split for word in words}.difference(self.rows))
        if len(self.rows) + len(new) > MAX_WORDS and self.rows:
            self.rows, self.scores = {}, self.scores[:0]
            new = list({word for words in split for word in words})
        if new:
            self._add(new)
        return np.array([self.scores[[self.rows[w] for w in words]].sum(0) for words in split])


@lru_cache(maxsize=1)
def _scorer(pieces: tuple[str, ...], shape: tuple[int, int], chances: bytes) -> _Scorer:
    return _Scorer(pieces, np.frombuffer(chances).reshape(shape))


def _predict(batches: Iterator[pa.RecordBatch], languages: list[str], pieces, shape, chances) -> Iterator[pa.RecordBatch]:
    scorer = _scorer(pieces, shape, chances) if languages else None
    for batch in batches:
        texts = batch.column("text").to_pylist()
        found, sure = ["und"] * len(texts), np.zeros(len(texts))
        known = [i for i, text in enumerate(texts) if languages and text and _LETTER.search(text)]
        for at in range(0, len(known), 200):
            some = known[at:at + 200]
            logs = scorer([texts[i] for i in some])
            chance = np.exp(logs - logs.max(1, keepdims=True))
            sure[some] = chance.max(1) / chance.sum(1)
            for i, best in zip(some, logs.argmax(1).tolist()):
                found[i] = languages[best]
        kept = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found), pa.array(sure)], [*kept, "lang_pred", "score"])


def identify_languages(docs: DataFrame, labelled: DataFrame, vocabulary_path: str) -> DataFrame:
    """Predict the language of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; ``labelled`` needs ``text`` and
    ``lang``, of which about ``SAMPLE`` texts a language are used. Returns
    ``doc_id``, ``lang_pred`` and ``score`` (the language's probability among
    those learned). A null text or one without a letter is ``und`` with score 0,
    as is every text if nothing is labelled. Repeated rows are judged alike.
    """
    usable = labelled.where("lang is not null and length(text) > 0").select("lang", "text")
    # copies are drawn together, so only different texts count
    counts = usable.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count()
    draw = F.expr(f"pmod(xxhash64(text), 1000000) * count < {SAMPLE} * 1000000L")
    texts: dict[str, list[str]] = {}
    for lang, text in sorted(usable.join(F.broadcast(counts), "lang").where(draw).select("lang", "text").distinct().collect()):
        texts.setdefault(lang, []).append(text)
    pieces = vocabulary(vocabulary_path)
    chances = fit(texts, pieces)
    narrow = docs.select("doc_id", "text")
    predict = partial(_predict, languages=list(texts), pieces=tuple(pieces), shape=chances.shape, chances=chances.tobytes())
    return narrow.mapInArrow(predict, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
