"""Polynomial hashes of all stretches of a byte string."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
MODULUS = 1 << 64  # what 64-bit integers do by themselves


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    inverse = pow(BASE, -1, MODULUS)
    return tuple(
        np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)], dtype=np.uint64)
        for base in (BASE, inverse)
    )


class Prefixes:
    """Prefix hashes of a byte string, from which any stretch's hash follows."""

    def __init__(self, data: bytes):
        size = len(data)
        powers, self.inverse = _powers(1 << max(size, 1 << 16).bit_length())
        codes = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
        self.sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes * powers[:size], out=self.sums[1:])

    def stretches(self, length: int) -> np.ndarray:
        """Hashes of all stretches of ``length`` bytes, in order, well mixed."""
        count = len(self.sums) - length
        codes = (self.sums[length:] - self.sums[:count]) * self.inverse[:count]
        codes ^= codes >> np.uint64(31)
        codes *= np.uint64(0xBF58476D1CE4E5B9)
        codes ^= codes >> np.uint64(29)
        return codes
