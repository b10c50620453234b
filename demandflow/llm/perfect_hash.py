"""A minimal perfect hash over 64-bit keys, built and read with NumPy."""

from __future__ import annotations

import numpy as np

SPREAD = 1.5  # positions per key and level


def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (keys ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xFF51AFD7ED558CCD)
    mixed ^= mixed >> np.uint64(33)
    mixed *= np.uint64(0xC4CEB9FE1A85EC53)
    return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Maps each of n distinct keys to its own number below n; other keys get any number or -1.

    Every level is a row of bits: a key that falls on a position alone sets it and is settled, the others go on
    to the next level. A key's number is the count of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self._before = []
        total = 0
        for bits in levels:
            counts = np.cumsum(bits, dtype=np.int64)
            self._before.append(counts - bits + total)
            total += int(counts[-1])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, left = [], keys
        while len(left):
            size = int(len(left) * SPREAD) + 1
            slots = _slot(left, len(levels), size)
            alone = np.bincount(slots, minlength=size) == 1
            levels.append(alone)
            left = left[~alone[slots]]
        return cls([bits for bits in levels])

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), -1, np.int64)
        open_keys = np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            slots = _slot(keys[open_keys], level, len(bits))
            hit = bits[slots]
            out[open_keys[hit]] = self._before[level][slots[hit]]
            open_keys = open_keys[~hit]
            if not len(open_keys):
                break
        return out

    def dump(self) -> tuple[bytes, list[int]]:
        """The bits of all levels, packed, and the size of each level."""
        bits = np.concatenate(self.levels) if self.levels else np.empty(0, bool)
        return np.packbits(bits).tobytes(), [len(b) for b in self.levels]

    @classmethod
    def load(cls, packed: bytes, sizes: list[int]) -> PerfectHash:
        bits = np.unpackbits(np.frombuffer(packed, np.uint8), count=sum(sizes)).astype(bool)
        return cls(np.split(bits, np.cumsum(sizes)[:-1]) if sizes else [])
