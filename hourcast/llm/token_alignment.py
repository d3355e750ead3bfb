"""Where the tokens of two tokenizers overlap in a text.

Both tokenizers cut the same bytes. Token ends that they share split a text into
groups; within a group, neighbouring ends of either enclose the overlap of one
pair of tokens. Neither tokenizer has tokens that reach across the start of a
run of blanks, so texts are cut there, and each different segment is tokenised
and aligned only once per worker. Segments are kept in Arrow arrays, as a Python
string for each would take several times the room.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from tokenizers import Tokenizer

#: Characters of all segments kept per worker; beyond that only the most used half stays.
MOST_KEPT = 10_000_000
#: New segments are tokenised in runs of about this many characters.
RUN_CHARS = 500_000
_CUT = re.compile(r"(?<=\S)(?=[ \n])")
_SEVERAL_BLANKS = re.compile(r"\s[ \n]")
_BLANK = "▁"  # how the piece tokenizer writes a blank


def _characters_of_bytes() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones are themselves, the others follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def ragged(first: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all elements of the given rows, and the number of each row's."""
    sizes = first[rows + 1] - first[rows]
    starts = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(first[rows] - starts, sizes), sizes


class Alignment(NamedTuple):
    """Aligned segments; ``pairs[first[i]:first[i + 1]]`` are the overlaps of segment ``i``.

    ``groups`` has its ids with a sign after each, or null if its tokens don't give its bytes back.
    """

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    pairs: np.ndarray
    first: np.ndarray
    groups: pa.LargeStringArray


def _groups(texts: list[str | None]) -> pa.LargeStringArray:
    return pa.array(texts, pa.large_string())


class Aligner:
    """Aligns texts, each with one blank before it, between a byte-level (A) and a piece tokenizer (B)."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        as_byte = _characters_of_bytes()
        tokens = {i: t for t, i in self.a.get_vocab().items()}
        self.bytes_a = [bytes(as_byte.get(c, 0) for c in tokens.get(i, "")) for i in range(max(tokens) + 1)]
        self.bytes_b = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.length_a, self.length_b = (np.array([*map(len, x)]) for x in (self.bytes_a, self.bytes_b))
        n = max(len(self.bytes_a), len(self.bytes_b))
        self.written = [f"{i}{stop}" for stop in ",|;" for i in range(n)]
        self.written_length = np.array([*map(len, self.written)])
        self.n = n
        self.begun = 0  # how often segments were numbered anew
        self.words = pa.array([], pa.string())  # the segments themselves
        self.kept = 0
        self.uses = np.zeros(0, np.int64)  # runs of texts that held each segment, earlier ones counting less
        self.tables = Alignment(*(np.zeros(0, np.int32) for _ in range(3)), np.zeros(0, np.int64), np.zeros(1, np.int64), _groups([]))

    def _piece_bytes(self, i: int) -> bytes:
        if self.b.is_byte(i):
            return bytes([int(self.b.id_to_piece(i)[3:5], 16)])
        if self.b.is_control(i) or self.b.is_unknown(i):
            return b""
        return self.b.id_to_piece(i).replace(_BLANK, " ").encode()

    def _forget(self) -> None:
        """Drop the less used segments, so that half of the room is free."""
        order = np.argsort(-self.uses, kind="stable")
        chars = pc.utf8_length(self.words).to_numpy()
        stay = np.sort(order[np.cumsum(chars[order], dtype=np.int64) <= MOST_KEPT // 2])
        at, sizes = ragged(self.tables.first, stay)
        counts = (x[stay] for x in self.tables[:3])
        self.tables = Alignment(*counts, self.tables.pairs[at], np.concatenate(([0], np.cumsum(sizes))), self.tables.groups.take(pa.array(stay)))
        self.words = self.words.take(pa.array(stay))
        self.kept, self.uses = int(chars[stay].sum()), self.uses[stay] // 2
        self.begun += 1

    def pair(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """One number for a pair of ids."""
        return a * len(self.bytes_b) + b

    def _ids(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both tokenizers, or None if either doesn't give the text's bytes back."""
        a = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids
        b = self.b.encode(text[1:] if text[0] == " " else text, num_threads=1)
        if text[0] != " ":
            b = b[1:]  # the blank that the tokenizer puts before every text
        elif text == " ":  # it puts none before an empty one
            b = [self.b.piece_to_id(_BLANK)]
        raw = text.encode()
        if b"".join(map(self.bytes_a.__getitem__, a)) != raw or b"".join(map(self.bytes_b.__getitem__, b)) != raw:
            return None
        return np.array(a, np.int64), np.array(b, np.int64)

    def _align(self, segments: list[str]) -> Alignment:
        """Align segments that follow each other without changing how each is tokenised."""
        ids = self._ids("".join(segments))
        if ids is None:
            if len(segments) == 1:
                zero = np.zeros(1, np.int32)
                return Alignment(zero, zero, zero, np.zeros(0, np.int64), np.zeros(2, np.int64), _groups([None]))
            middle = len(segments) // 2
            return _joined([self._align(segments[:middle]), self._align(segments[middle:])])
        stops = np.cumsum([len(s.encode()) for s in segments])
        ends_a, ends_b = np.cumsum(self.length_a[ids[0]]), np.cumsum(self.length_b[ids[1]])
        ends = np.sort(np.concatenate((ends_a, ends_b)), kind="stable")
        again = ends[1:] == ends[:-1]
        shared, ends = ends[1:][again], ends[np.concatenate(([True], ~again))]
        pairs = self.pair(ids[0][np.searchsorted(ends_a, ends)], ids[1][np.searchsorted(ends_b, ends)])

        # write the ids group by group, those of A first
        group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        order = np.argsort(np.concatenate((group_a * 2, group_b * 2 + 1)), kind="stable")
        last_a, last_b = shared[group_a] == ends_a, shared[group_b] == ends_b
        codes = np.concatenate((ids[0] + self.n * last_a, ids[1] + 2 * self.n * last_b))[order]
        chars = np.concatenate(([0], np.cumsum(self.written_length[codes])))
        text = "".join(map(self.written.__getitem__, codes.tolist())).encode()
        upto_a, upto_b, upto = (np.searchsorted(x, stops, "right") for x in (ends_a, ends_b, ends))
        cuts = np.concatenate(([0], chars[upto_a + upto_b]))
        counts = [np.diff(x, prepend=0).astype(np.int32) for x in (upto_a, upto_b, np.searchsorted(shared, stops, "right"))]
        groups = pa.LargeStringArray.from_buffers(len(segments), pa.py_buffer(cuts), pa.py_buffer(text))
        return Alignment(*counts, pairs, np.concatenate(([0], upto)), groups)

    def _learn(self, segments: list[str]) -> None:
        """Keep the alignments of new segments."""
        found, run, chars = [self.tables], [], 0
        # a segment that ends in a blank could change with what follows it: it goes last in its run
        for segment in segments:
            run.append(segment)
            chars += len(segment)
            if chars > RUN_CHARS or segment[-1].isspace():
                found.append(self._align(run))
                run, chars = [], 0
        if run:
            found.append(self._align(run))
        self.tables = _joined(found)
        self.words = pa.concat_arrays([self.words, pa.array(segments, pa.string())])
        self.kept += sum(map(len, segments))
        self.uses = np.concatenate((self.uses, np.zeros(len(segments), np.int64)))

    def segments(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all segments of the texts in ``tables``, and each text's first.

        A text that is null, empty or not given back by its tokens has none.
        Numbers hold until the next call.
        """
        if self.kept > MOST_KEPT:
            self._forget()
        mark = next(c for c in map(chr, range(0xD800)) if c not in " \n" and not any(c in text for text in texts if text))
        split = pc.split_pattern(pa.array([_cut(text, mark) if text else None for text in texts], pa.string()), mark)
        coded = split.flatten().dictionary_encode()
        places = pc.index_in(coded.dictionary, value_set=self.words).fill_null(-1).to_numpy().copy()
        new = np.flatnonzero(places < 0)
        if len(new):
            new = new[pc.array_sort_indices(coded.dictionary.take(pa.array(new))).to_numpy()]
            places[new] = len(self.words) + np.arange(len(new))
            self._learn(coded.dictionary.take(pa.array(new)).to_pylist())
        self.uses[places] += 1
        found, first = places[coded.indices.to_numpy()].astype(np.int64), split.offsets.to_numpy().astype(np.int64)
        if self.tables.groups.null_count:
            broken = self.tables.groups.is_null().to_numpy(zero_copy_only=False)[found]
            sizes = np.diff(first)
            whole = np.diff(np.concatenate(([0], np.cumsum(broken)))[first]) == 0
            found, first = found[np.repeat(whole, sizes)], np.concatenate(([0], np.cumsum(sizes * whole)))
        return found, first

    def groups(self, segments: np.ndarray, first: np.ndarray) -> pa.StringArray:
        """The ids of whole texts, group by group, from what ``segments`` returned for them."""
        parts = self.tables.groups.take(pa.array(segments))
        stops = np.concatenate(([0], np.cumsum(pc.binary_length(parts).to_numpy())))
        # the parts lie one after the other already, so only the bounds change
        joined = pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(stops[first]), parts.buffers()[2] or pa.py_buffer(b""))
        return pc.ascii_rtrim(joined, ";").cast(pa.string())


def _cut(text: str, mark: str) -> str:
    """The text after a blank, with a mark wherever a blank or line break follows another character."""
    if _SEVERAL_BLANKS.search(f" {text}"):
        return mark.join(_CUT.split(f" {text}"))
    return f" {text.replace(' ', f'{mark} ').replace('\n', f'{mark}\n')}"


def _joined(parts: list[Alignment]) -> Alignment:
    """Alignments of consecutive runs of segments as one."""
    counts = [np.concatenate([p[i] for p in parts]) for i in range(4)]
    sizes = np.concatenate([np.diff(p.first) for p in parts])
    return Alignment(*counts, np.concatenate(([0], np.cumsum(sizes))), pa.concat_arrays([p.groups for p in parts]))


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: str, corpus: str) -> Aligner:
    """This worker's aligner of a corpus, for two tokenizer files that the session has distributed."""
    return Aligner(SparkFiles.get(byte_level), SparkFiles.get(pieces))
