"""Static binary-fuse filters: whether a key belongs to a fixed set, in about 9 bits a key.

Each key has three places in three neighbouring segments of a table; the bytes
there, combined by exclusive or, give the key's fingerprint. A key of the set is
always found. Another one is taken for a member once in 256 times.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from reelframe.llm.words import mix


class FuseFilter(NamedTuple):
    seed: int
    segment: int  # places in a segment, a power of two
    table: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "FuseFilter":
        """The filter of a set of distinct 64-bit keys."""
        n = len(keys)
        segment = 1 << max(2, math.floor(math.log(max(n, 2)) / math.log(3.33) + 2.25))
        spare = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
        places = segment * (max(1, math.ceil(n * spare / segment) - 2) + 2)
        seed = 0
        while True:
            self = cls(seed, segment, np.zeros(places, np.uint8))
            if self._fill(keys):
                return self
            seed += 1

    def _spots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The three places and the fingerprint of each key."""
        h = mix(keys + np.uint64(self.seed * 0x9E3779B97F4A7C15 % 2**64))
        first = ((h >> np.uint64(32)) * np.uint64(len(self.table) - 2 * self.segment) >> np.uint64(32)).astype(np.int64)
        low, last = h.astype(np.int64), self.segment - 1
        spots = np.stack([first, first + self.segment ^ low >> 18 & last, first + 2 * self.segment ^ low & last])
        return spots, mix(h).astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Set the table; False if the keys get in each other's way, as for some seeds."""
        spots, prints = self._spots(keys)
        held = np.bincount(spots.ravel(), minlength=len(self.table))
        sums = np.zeros(len(self.table), np.int64)
        np.add.at(sums, spots.ravel(), np.tile(np.arange(len(keys)), 3))  # where one key is left, the sum is its number
        alone, taken = np.flatnonzero(held == 1), []
        while len(alone):
            own, first = np.unique(sums[alone], return_index=True)
            taken.append((own, alone[first]))
            touched = spots[:, own].ravel()
            np.subtract.at(held, touched, 1)
            np.subtract.at(sums, touched, np.tile(own, 3))
            alone = np.unique(touched[held[touched] == 1])
        if sum(len(own) for own, _ in taken) < len(keys):
            return False
        for own, place in reversed(taken):
            a, b, c = self.table[spots[:, own]]
            self.table[place] = prints[own] ^ a ^ b ^ c
        return True

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        spots, prints = self._spots(keys)
        a, b, c = self.table[spots]
        return a ^ b ^ c == prints
