"""A minimal perfect hash function over digests, using about 3.3 bits per key.

Implements the cascading bitmaps (BBHash) of Limasset et al., "Fast and scalable minimal perfect hashing for
massive key sets" (2017). At each level, keys that hash without a collision set their bit, and colliding keys
fall through to the next level. A key's slot is the rank of its bit, i.e. the number of set bits before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lendlake.llm.words import mix64

_CELLS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps the n keys it was built from to slots 0 to n - 1. Each key is a row of unsigned 64-bit words."""

    level_sizes: list[int]
    bitmap: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        if len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("the keys of a perfect hash must be distinct")
        levels = []
        while len(keys):
            size = _CELLS_PER_KEY * len(keys)
            cells = _hash_to_cells(keys, len(levels), size)
            levels.append(np.bincount(cells, minlength=size) == 1)
            keys = keys[~levels[-1][cells]]
        bits = np.concatenate([np.zeros(0, bool), *levels])
        return cls([len(level) for level in levels], np.packbits(bits).tobytes())

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key gets -1 or another key's slot, so callers must verify the match."""
        bits = np.unpackbits(np.frombuffer(self.bitmap, np.uint8)).view(bool)
        ranks = np.cumsum(bits) - 1
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.level_sizes):
            cells = level_offset + _hash_to_cells(keys[pending], level, size)
            found = bits[cells]
            slots[pending[found]] = ranks[cells[found]]
            pending = pending[~found]
            level_offset = level_offset + size
        return slots


def _hash_to_cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    state = np.full(len(keys), level, np.uint64)
    for word in keys.T:
        state = mix64(state) ^ word
    return (mix64(state) % size).view(np.int64)
