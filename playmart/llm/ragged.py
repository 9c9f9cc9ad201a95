"""Variable-length rows stored in one flat array, so that numpy operations can be vectorized across texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, e.g. UTF-8 bytes or token ids."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Ragged:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, rows: pa.Array, dtype: str = "u1") -> Ragged:
        """Build from an Arrow string or binary array, reading its bytes as ``dtype``. Nulls become empty rows."""
        rows = rows.cast(pa.large_binary()).fill_null(b"")
        if not len(rows):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offset_buffer, data = rows.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64, len(rows) + 1, 8 * rows.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def wrapped(self, prefix: list[int], suffix: list[int]) -> Ragged:
        """Return a copy with ``prefix`` prepended and ``suffix`` appended to every row."""
        positions = np.column_stack(
            [self.offsets[:-1]] * len(prefix) + [self.offsets[1:]] * len(suffix)
        )
        values = np.insert(
            self.values, positions.ravel(), np.tile(prefix + suffix, len(self))
        )
        return Ragged.of_lengths(values, self.lengths + len(prefix) + len(suffix))

    def chunks(self, max_values: int, max_rows: int) -> Iterator[Ragged]:
        """Yield consecutive chunks of whole rows. A row longer than ``max_values`` gets its own chunk."""
        start = 0
        while start < len(self):
            max_end = (
                np.searchsorted(self.offsets, self.offsets[start] + max_values, "right")
                - 1
            )
            end = min(max(max_end, start + 1), start + max_rows)
            offsets = self.offsets[start : end + 1]
            yield Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])
            start = end

    def to_bytes(self) -> pa.Array:
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every (start, length) pair."""
    ends = np.cumsum(lengths)
    return np.arange(lengths.sum()) + np.repeat(starts - (ends - lengths), lengths)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Deduplicates by sorting, which beats hashing on large integer arrays."""
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=sorted_values[:1] - 1) != 0]


def lists_by_row(
    row_indices: np.ndarray, values: pa.Array | np.ndarray, n_rows: int
) -> pa.Array:
    """Group ``values`` into ``n_rows`` lists by ``row_indices``, which must be in ascending order."""
    return pa.LargeListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)), values
    )
