"""Token ids of whole texts, with repeated words encoded only once per worker.

Both kinds of tokenizer used here split a text at its blanks, so the ids of a
text are the ids of its words in order. Most words repeat: the different words
of many texts are looked up together among those already encoded, and only new
ones are given to the tokenizer, as one text with a mark between them. Texts
where that doesn't hold (long runs of blanks, the tokenizer's own markers) are
encoded in one piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from tokenizers import Tokenizer

#: Words kept per worker; beyond that only those of the latest texts stay.
MAX_WORDS = 1_000_000
#: Texts are encoded in runs of about this many characters.
RUN_CHARS = 6_000_000
#: New words that the tokenizer gets as one text; its tokens take far more memory than their ids.
TOGETHER = 20_000
_WHITE = r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: Blanks whose ids depend on more than the next word, the tokenizer's markers, and the sign put between words.
_UNUSUAL = rf"{_WHITE}{{3}}|{_WHITE}{{2}}\z|<\||\x00"
#: A stop after a digit or a letter that stays one when a tokenizer normalises it ("İ" would end in a combining dot).
_STOPPED = r"[0-9A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ώЀ-ҁ][,.]\z"


def _runs(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Split texts so that each part holds a bounded number of characters, or one text."""
    start = chars = 0
    for i, text in enumerate(texts):
        chars += len(text or "")
        if chars > RUN_CHARS and i > start:
            yield texts[start:i]
            start, chars = i, len(text or "")
    yield texts[start:]


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        line_break = self._encode("\n")
        # a mark between words that is one id and changes nothing around it: a line break, or a sign if blanks have no ids
        marks = ["\n"] if line_break else [f" {sign} " for sign in "¶§©®°±"]
        self.mark = next(m for m in marks if len(self._encode(m)) == 4)
        self.cuts = {" ": "\0 ", "\n": "\0\n\0"} if line_break else {" ": "\0", "\n": "\0"}
        self.ignores_case = self._encode("A Z") == self._encode("a z")
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> list[bytes]:
        """Ids of new words, some with a blank before them."""
        sign = self.mark.strip() or "\n"
        ids = {word: self._encode(word) for word in words if sign in word or word.split() != [word.lstrip(" ")]}
        together = [word for word in words if word not in ids]
        mark = np.frombuffer(self._encode(self.mark), "<u4")
        for at in range(0, len(together), TOGETHER):
            some = together[at:at + TOGETHER]
            joined = self._encode(self.mark.join([*some, ""]))
            stops = (4 * np.flatnonzero(np.frombuffer(joined, "<u4") == mark)).tolist()
            starts = [0, *(stop + 4 for stop in stops)][:-1]
            ids |= zip(some, (joined[start:stop] for start, stop in zip(starts, stops)), strict=True)
        return [ids[word] for word in words]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Ids of different words, new ones among them."""
        at = pc.index_in(words, value_set=self.words)
        new = words.filter(at.is_null())
        at = at.fill_null(-1).to_numpy().copy()
        if len(self.words) + len(new) > MAX_WORDS:
            used = at[at >= 0]
            self.words, self.ids = self.words.take(pa.array(used)), self.ids.take(pa.array(used))
            at[at >= 0] = np.arange(len(used))
        at[at < 0] = len(self.words) + np.arange(len(new))
        self.words = pa.concat_arrays([self.words, new])
        self.ids = pa.concat_arrays([self.ids, pa.array(self._learn(new.to_pylist()), pa.binary())])
        return self.ids.take(pa.array(at))

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        """Ids of different words; a stop after a letter or digit has an id of its own."""
        stopped = pc.match_substring_regex(words, _STOPPED)
        plain = pc.if_else(stopped, pc.utf8_slice_codeunits(words, 0, -1), words)
        if self.ignores_case:
            plain = pc.if_else(pc.string_is_ascii(plain), pc.ascii_lower(plain), plain)
        plain = plain.dictionary_encode()
        stops = pc.if_else(stopped, pc.if_else(pc.ends_with(words, "."), self._encode("."), self._encode(",")), b"")
        return pc.binary_join_element_wise(self._look_up(plain.dictionary).take(plain.indices), stops, b"")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text; a null has none."""
        out: list[bytes] = []
        for run in _runs(texts):
            whole = pc.match_substring_regex(pa.array(run, pa.string()), _UNUSUAL).to_pylist()
            cut = ["" if not text or apart else text.replace(" ", self.cuts[" "]).replace("\n", self.cuts["\n"]) for text, apart in zip(run, whole)]
            split = pc.split_pattern(pa.array(cut, pa.string()), "\0")
            words = split.flatten().dictionary_encode()
            ids = pa.ListArray.from_arrays(split.offsets, self._ids_of_words(words.dictionary).take(words.indices))
            joined = pc.binary_join(ids, b"").to_pylist()
            out += [self._encode(text) if apart else found for text, apart, found in zip(run, whole, joined)]
        return out


@lru_cache(maxsize=2)
def encoder(file: str) -> TextEncoder:
    """This worker's encoder for a tokenizer file that the session has distributed (``distribute``)."""
    return TextEncoder(SparkFiles.get(file))


def distribute(spark, path: str) -> str:
    """Send a tokenizer file to all executors once; returns the name by which ``encoder`` finds it."""
    name = path.rsplit("/", 1)[-1]
    if name not in {x.rsplit("/", 1)[-1] for x in spark.sparkContext.listFiles}:
        spark.sparkContext.addFile(path)
    return name
