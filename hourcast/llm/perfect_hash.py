"""A minimal perfect hash of a fixed set of 64-bit keys: each key gets a number of its own, without gaps.

Keys are dealt into a bit array somewhat larger than their number. A key that is
alone in its place stays there; the others go on to the next, smaller array. A
key's number is how many places before its own are taken, over all arrays. That
takes under one byte a key, since no key is kept.
"""

from __future__ import annotations

import numpy as np

from hourcast.llm.hashing import mix

#: Places for every key that an array has to hold.
ROOM = 1.5
#: After so many arrays, keys that are still not alone must be equal.
MOST_LEVELS = 200


class PerfectHash:
    """Numbers the distinct ``keys`` (unsigned 64-bit) from 0 on."""

    def __init__(self, keys: np.ndarray) -> None:
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []  # size, packed bits, taken places before each byte
        self.size = 0
        while len(keys):
            if len(self.levels) == MOST_LEVELS:
                raise ValueError("the keys are not distinct")
            size = int(len(keys) * ROOM) + 8
            places = self._places(keys, len(self.levels), size)
            alone = np.bincount(places, minlength=size) == 1
            packed = np.packbits(alone, bitorder="little")
            ranks = self.size + np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]))
            self.levels.append((size, packed, ranks))
            self.size += int(alone.sum())
            keys = keys[~alone[places]]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1, or that of another key, for one that isn't in the set."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (size, packed, ranks) in enumerate(self.levels):
            places = self._places(keys[left], level, size)
            byte, bit = places >> 3, (places & 7).astype(np.uint8)
            held = packed[byte]
            taken = (held >> bit) & 1 == 1
            before = held & ((np.uint8(1) << bit) - np.uint8(1))
            out[left[taken]] = (ranks[byte] + np.bitwise_count(before))[taken]
            left = left[~taken]
            if not len(left):
                break
        return out
