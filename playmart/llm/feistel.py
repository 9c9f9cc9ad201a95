"""A keyed pseudo-random permutation of an integer range of any size, computed element-wise without a lookup table."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np

_ROUNDS = 8


class FeistelPermutation:
    """A permutation of the integers from 0 to ``size`` - 1.

    A balanced Feistel network permutes the smallest power-of-four domain that covers the range. Out-of-range results
    are permuted again until they are in range (cycle-walking), which takes fewer than four passes on average.
    """

    def __init__(self, size: int, key: str):
        self.size = size
        self._half_bits = np.uint64((max(size - 1, 1).bit_length() + 1) // 2)
        self._mask = (np.uint64(1) << self._half_bits) - np.uint64(1)
        self._round_keys = np.frombuffer(
            hashlib.shake_128(key.encode()).digest(8 * _ROUNDS), "<u8"
        )

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, lambda block: self._network(block, self._round_keys))

    def inverse(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(
            indices, lambda block: self._network(block, self._round_keys[::-1])
        )

    def _walk(
        self, indices: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        result = np.asarray(indices).astype(np.uint64)
        if (result >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} can be permuted")
        pending = np.arange(len(result))
        while len(pending):
            result[pending] = permute(result[pending])
            pending = pending[result[pending] >= self.size]
        return result.astype(np.int64)

    def _network(self, block: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        left = block >> self._half_bits
        right = block & self._mask
        for round_key in round_keys:
            left, right = right, left ^ (_mix(right + round_key) & self._mask)
        return (right << self._half_bits) | left


def _mix(state: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return state ^ (state >> np.uint64(31))
