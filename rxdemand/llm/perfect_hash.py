"""A minimal perfect hash over 64-bit keys, built and probed on whole arrays.

Each level hashes the keys still without a place into a bit array of twice
their number; keys alone on their bit are placed, the others go to the next
level.  A key's index is the number of set bits before its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-spread 64-bit hash of each key."""
    h = keys + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass(frozen=True)
class PerfectHash:
    sizes: tuple[int, ...]
    words: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Index distinct keys 0 to n - 1 in an order of its own."""
        sizes, levels, left = [], [], keys
        while len(left):
            size = max(64, -(-2 * len(left) // 64) * 64)
            at = mix(left, len(sizes)) % np.uint64(size)
            counts = np.bincount(at.astype(np.int64), minlength=size)
            levels.append(np.packbits(counts == 1, bitorder="little").view(np.uint64))
            sizes.append(size)
            left = left[counts[at.astype(np.int64)] > 1]
        words = np.concatenate(levels) if levels else np.zeros(0, np.uint64)
        ranks = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
        return cls(tuple(sizes), words, ranks)

    def index(self, keys: np.ndarray) -> np.ndarray:
        """The index of each key; for a key never indexed, -1 or the index of some other key."""
        found = np.full(len(keys), -1, np.int64)
        left, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            bit = mix(keys[left], level) % np.uint64(size) + np.uint64(start)
            word, shift = (bit >> np.uint64(6)).astype(np.int64), bit & np.uint64(63)
            own = self.words[word] >> shift
            hit = (own & np.uint64(1)).astype(bool)
            below = self.words[word[hit]] & ((np.uint64(1) << shift[hit]) - np.uint64(1))
            found[left[hit]] = self.ranks[word[hit]] + np.bitwise_count(below)
            left, start = left[~hit], start + size
        return found
