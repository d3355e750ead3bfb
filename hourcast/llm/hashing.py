"""Vectorised hashing of the words of whole Arrow text columns.

Words are runs of bytes other than the blanks ``\\x20`` and ``\\x09-\\x0D``.
Hashes are 64 bits wide and depend only on the bytes, so every task and every
retry computes the same values.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are hashed in runs of about this many bytes; a longer text is one run.
RUN_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_WIDTHS = np.array([0xD6E8FEB86659FD93, 0xA5A3564E27F8865B, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                    0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63, 0x2545F4914F6CDD1D, 0x9FB21C651E98DF25], np.uint64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_codes(lower: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        codes[65:91] = codes[97:123]
    return codes


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of a fixed odd base, and of its inverse, modulo 2**64."""
    return _powers(max(20, n.bit_length()))


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
        table = np.full(1 << bits, factor, np.uint64)
        table[0] = 1
        out.append(np.multiply.accumulate(table))
    return out[0], out[1]


class Words(NamedTuple):
    """Words of consecutive texts; text ``i`` has words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_runs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of texts: first row, text offsets, bytes. A null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + RUN_BYTES, "right")) - 1)
        yield row, offsets[row:stop + 1] - offsets[row], data[offsets[row]:offsets[stop]]
        row = stop


def hash_words(offsets: np.ndarray, data: np.ndarray, lower: bool = True) -> Words:
    """Find and hash every word. ``lower`` makes A-Z equal to a-z."""
    if len(data) == 0:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64))
    space = SPACE[data]
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    before[offsets[offsets < len(data)]] = True
    after[offsets[offsets > 0] - 1] = True
    starts, ends = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
    power, inverse = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_codes(lower)[data] * power[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words of each text, in order, and each text's first.

    A text with fewer words, but not none, has one shingle: all its words.
    """
    counts = np.diff(words.first)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(sizes)))
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], sizes)
    short = bool((counts < width).any())
    stop = np.repeat(words.first[1:], sizes) if short else None
    values = np.zeros(first[-1], np.uint64)
    for i in range(width):
        factor = _WIDTHS[i % len(_WIDTHS)] + np.uint64(2 * (i // len(_WIDTHS)))
        if short:
            values += np.where(at + i < stop, words.hashes[np.minimum(at + i, len(words.hashes) - 1)] * factor, np.uint64(0))
        else:
            values += words.hashes[at + i] * factor
    return mix(values), first


def distinct_sorted(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's values sorted and without repeats, and each text's first."""
    values = values.copy()
    for a, b in zip(first[:-1], first[1:]):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[first[:-1][first[:-1] < len(values)]] = True
    return values[new], np.concatenate(([0], np.cumsum(new)))[first]
