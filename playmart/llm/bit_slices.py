"""Bit-sliced Hamming distance search over 64-bit fingerprints.

Fingerprints are transposed into bit planes: one word of plane ``b`` holds bit ``b`` of a block of 64 fingerprints.
The 64 distances from a query to a block are bit-sliced too, so a few bitwise operations update all of them at once.
"""

from collections.abc import Iterator

import numpy as np

from playmart.llm.ragged import concat_ranges

_LANES = 64
_ALL_LANES = np.int64(-1)
_PLANES_PER_CHECK = 8
_BLOCKS_PER_PASS = 16384


def find_pairs_within_radius(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j < ends[i]`` whose fingerprints are within Hamming distance ``radius``."""
    planes = to_bit_planes(fingerprints)
    queries = np.flatnonzero(ends > np.arange(1, len(ends) + 1))
    first_blocks = (queries + 1) // _LANES
    n_blocks = (ends[queries] - 1) // _LANES - first_blocks + 1
    batch_boundaries = (
        np.flatnonzero(np.diff(np.cumsum(n_blocks) // _BLOCKS_PER_PASS)) + 1
    )
    for batch in np.split(np.arange(len(queries)), batch_boundaries):
        query = np.repeat(queries[batch], n_blocks[batch])
        block = concat_ranges(first_blocks[batch], n_blocks[batch])
        excluded = ~_lane_mask_from(query + 1 - block * _LANES) | _lane_mask_from(
            ends[query] - block * _LANES
        )
        active, match_masks = _find_lanes_within_radius(
            planes, fingerprints[query], block, excluded, radius
        )
        row, lane = np.nonzero(
            np.unpackbits(match_masks.view(np.uint8), bitorder="little").reshape(
                -1, _LANES
            )
        )
        yield query[active[row]], block[active[row]] * _LANES + lane


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose so that bit ``lane`` of ``planes[b, block]`` is bit ``b`` of fingerprint ``64 * block + lane``."""
    padded = np.concatenate(
        [fingerprints, np.zeros(-len(fingerprints) % _LANES, np.int64)]
    )
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 64)
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        np.int64
    )


def _find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    excluded: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block. Return the indices of unpruned comparisons and their matching lane masks."""
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    counters = [
        np.full(len(blocks), -(bias >> digit & 1), np.int64) for digit in range(width)
    ]
    active = np.arange(len(blocks))
    for bit in range(0, 64, 2):
        low_diff, high_diff = (
            planes[b][blocks] ^ (queries << (63 - b) >> 63) for b in (bit, bit + 1)
        )
        counters[0], carry = _carry_save_add(counters[0], low_diff, high_diff)
        for digit in range(1, width):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        excluded = excluded | carry
        if (bit + 2) % _PLANES_PER_CHECK == 0:
            candidates = np.flatnonzero(excluded != _ALL_LANES)
            state = (active, queries, blocks, excluded, *counters)
            active, queries, blocks, excluded, *counters = (
                values[candidates] for values in state
            )
    return active, ~excluded


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bits in every lane and return the sum and carry bits."""
    partial_sum = a ^ b
    return partial_sum ^ c, (a & b) | (partial_sum & c)


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane >= _LANES, 0, _ALL_LANES << np.clip(first_lane, 0, _LANES - 1)
    )
