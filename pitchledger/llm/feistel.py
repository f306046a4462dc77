"""A keyed permutation of an integer range of any size, computed independently for each value."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

ROUNDS = 8


class FeistelPermutation:
    """A pseudo-random permutation of ``range(size)`` with no lookup table (Black and Rogaway, 2002).

    A balanced Feistel network permutes the integers of the next even bit length, a domain less
    than four times as large. *Cycle walking* reapplies it until the result is below ``size``.
    """

    def __init__(self, size: int, seed: int):
        self.size = size
        self._half_bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
        self._half_mask = (np.uint64(1) << self._half_bits) - np.uint64(1)
        base_key = _splitmix64(np.array([seed % 2**64], np.uint64))
        self._keys = _splitmix64(base_key + np.arange(ROUNDS, dtype=np.uint64))

    def apply(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._encipher)

    def invert(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._decipher)

    def _walk(
        self, indices: np.ndarray, step: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if np.any(values >= self.size):
            raise ValueError(f"Only the numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = step(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._half_mask
        for key in self._keys:
            left, right = right, left ^ (_splitmix64(right + key) & self._half_mask)
        return (left << self._half_bits) | right

    def _decipher(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._half_mask
        for key in self._keys[::-1]:
            left, right = right ^ (_splitmix64(left + key) & self._half_mask), left
        return (left << self._half_bits) | right


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the output function of the SplitMix64 generator."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
