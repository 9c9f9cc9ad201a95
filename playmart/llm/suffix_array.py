"""A suffix array over integer symbols, with vectorized search for all suffixes of a query."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from playmart.llm.ragged import concat_ranges


class Matches(NamedTuple):
    """Query suffixes whose first ``length`` symbols occur at positions ``order[low:high]``."""

    length: int
    starts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


class SuffixArray:
    """``order`` lists the suffixes of ``symbols`` in lexicographic order. The last symbol must be unique."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = _sort_suffixes(symbols)

    def search(self, query: np.ndarray, complete_to: int) -> Iterator[Matches]:
        """Yield the match ranges of all suffixes of ``query``, narrowed by binary search one symbol at a time.

        Negative symbols never match, and the query must end with one. Beyond ``complete_to`` symbols, a suffix is
        pruned once all its matches are contained in those of the previous suffix, so long matches take linear time.
        """
        starts = np.flatnonzero(query >= 0)
        lows = np.zeros_like(starts)
        highs = np.full_like(starts, len(self.order))
        for depth in count():
            sizes = highs - lows
            lows, highs = self._narrowed(query[starts + depth], lows, highs, depth)
            active = lows < highs
            if depth >= complete_to:
                active[1:] &= (np.diff(starts) > 1) | (sizes[1:] > (highs - lows)[:-1])
            starts = starts[active]
            lows = lows[active]
            highs = highs[active]
            if not len(starts):
                return
            yield Matches(depth + 1, starts, lows, highs)

    def places_between(self, *bounds: np.ndarray) -> np.ndarray:
        """Sort all bounds, pair them into consecutive (low, high) ranges and return the positions in those ranges.

        Given the bounds of two sets of disjoint ranges, this returns the positions in their symmetric difference.
        """
        lows, highs = np.sort(np.concatenate(bounds)).reshape(-1, 2).T
        return self.order[concat_ranges(lows, highs - lows)]

    def _narrowed(
        self, targets: np.ndarray, lows: np.ndarray, highs: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Narrow each range to suffixes with the target symbol at ``depth``. Identical searches are deduplicated."""
        search_keys, inverse = np.unique(
            lows << 32 | np.maximum(targets + 1, 0), return_inverse=True
        )
        targets = (search_keys & 0xFFFFFFFF) - 1
        ends = np.empty_like(search_keys)
        ends[inverse] = highs
        starts = self._first_reaching(targets, search_keys >> 32, ends, depth)
        found = (
            self.symbols[self.order[np.minimum(starts, ends - 1)] + depth] == targets
        )
        ends = self._first_reaching(
            targets + 1, starts, np.where(found, ends, starts), depth
        )
        return starts[inverse], ends[inverse]

    def _first_reaching(
        self, targets: np.ndarray, lows: np.ndarray, highs: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the lower bound in each range: the first suffix whose symbol at ``depth`` is at least the target."""
        lows, highs = lows.copy(), highs.copy()
        active = np.flatnonzero(lows < highs)
        while len(active):
            mids = (lows[active] + highs[active]) >> 1
            below = self.symbols[self.order[mids] + depth] < targets[active]
            lows[active[below]] = mids[below] + 1
            highs[active[~below]] = mids[~below]
            active = active[lows[active] < highs[active]]
        return lows


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    order = np.empty_like(symbols)
    ranks = np.empty_like(symbols)
    positions = suffixes = np.arange(len(symbols))
    keys = symbols << 32 | np.roll(symbols, -1)
    prefix_length = 2
    while len(positions):
        sort_indices = np.argsort(keys)
        suffixes = suffixes[sort_indices]
        keys = keys[sort_indices]
        is_run_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[positions] = suffixes
        ranks[suffixes] = np.maximum.accumulate(positions * is_run_start[:-1])
        tied = ~(is_run_start[:-1] & is_run_start[1:])
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = ranks[suffixes] << 32 | ranks[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return order
