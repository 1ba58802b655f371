"""Vectorised 64-bit hashes of byte ranges.

A text's bytes are mapped to fixed random numbers and summed with the powers of an
odd base, so the hash of any range comes from two running sums. All arithmetic wraps
at 64 bits; a final mix spreads the result over all bits.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240601)
BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _grown(table: np.ndarray, factor: int, size: int) -> np.ndarray:
    while len(table) < size:
        step = np.uint64(pow(factor, len(table), 1 << 64))
        table = np.concatenate([table, table * step])
    return table


class RangeHasher:
    """Hashes of ranges of one buffer of bytes, or of 64-bit values that are hashes themselves."""

    def __init__(self, data: np.ndarray):
        global _powers, _inverses
        _powers = _grown(_powers, _BASE, len(data) + 1)
        _inverses = _grown(_inverses, _INVERSE, len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        values = BYTE_VALUES[data] if data.dtype == np.uint8 else data
        np.cumsum(values * _powers[:len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * _inverses[start] + (end - start).astype(np.uint64))

    def sliding(self, width: int) -> np.ndarray:
        """Hash of every range of ``width`` bytes, by start."""
        count = len(self.sums) - width
        return mix((self.sums[width:] - self.sums[:count]) * _inverses[:count])
