"""Tokenize texts in segments split at guaranteed token boundaries, so frequent words are encoded once and cached."""

from __future__ import annotations

import os
from collections.abc import Callable, Hashable
from pathlib import Path

import numpy as np
import pyarrow as pa

from playmart.llm.ragged import Ragged


class BoundedCache(dict):
    """A memoization cache that bounds its memory use by evicting all entries when it reaches capacity."""

    def __init__(
        self,
        function: Callable,
        capacity: int,
        weight: Callable[[Hashable], int] = lambda key: 1,
    ):
        super().__init__()
        self._function = function
        self._capacity = capacity
        self._weight = weight
        self._load = 0

    def __missing__(self, key: Hashable) -> object:
        if self._load >= self._capacity:
            self.clear()
            self._load = 0
        self._load += self._weight(key)
        self[key] = result = self._function(key)
        return result


class SegmentEncoder:
    """Tokenizes full texts using ``encode``, which maps a segment's bytes to packed token ids of ``dtype``."""

    def __init__(
        self, encode: Callable[[bytes], bytes], dtype: str, cache_bytes: int = 96 << 20
    ):
        self._known = BoundedCache(
            encode, cache_bytes, weight=lambda segment: 120 + 3 * len(segment)
        )
        self._dtype = dtype

    def __call__(self, texts: Ragged, can_split: np.ndarray) -> Ragged:
        """Return each text's token ids. ``can_split[i]`` means that no token spans bytes ``i`` and ``i + 1``."""
        is_boundary = np.ones(len(texts.values) + 1, bool)
        is_boundary[1:-1] = can_split
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = Ragged(texts.values, boundaries).to_bytes().dictionary_encode()
        unique_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(
            list(map(self._known.__getitem__, unique_segments)), pa.large_binary()
        )
        ids = Ragged.of_bytes(encoded.take(segments.indices), self._dtype)
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        )


def vocabulary_file(filename: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(directory, filename)
