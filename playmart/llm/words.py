"""Vectorized word tokenization. Delimiters are ASCII, so UTF-8 text can be processed as raw bytes."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm.ragged import Ragged


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table that maps bytes in a regex character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
LETTER_OR_DIGIT = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
SPACE = ord(" ")


@dataclass(frozen=True)
class Words:
    """A tokenized batch. The words of text ``i`` are rows ``offsets[i]`` to ``offsets[i + 1]`` of ``spelled``."""

    spelled: Ragged
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Ragged, class_table: bytes) -> Words:
        """Split each text into words, defined as maximal runs of bytes matching ``class_table``."""
        in_word = byte_class_mask(texts, class_table)
        continues_word = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
        continues_word[texts.offsets] = False
        start_indices = np.flatnonzero(in_word > continues_word[:-1])
        last_indices = np.flatnonzero(in_word > continues_word[1:])
        return cls(
            Ragged.of_lengths(texts.values[in_word], last_indices + 1 - start_indices),
            np.searchsorted(start_indices, texts.offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def coded(self) -> tuple[Ragged, pa.Array]:
        """Dictionary-encode the words, returning a row of word ids per text and the vocabulary they index."""
        encoded = self.spelled.to_bytes().dictionary_encode()
        return (
            Ragged(encoded.indices.to_numpy().astype(np.int64), self.offsets),
            encoded.dictionary,
        )


def byte_class_mask(texts: Ragged, class_table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``texts`` that match a ``byte_class`` table."""
    return np.frombuffer(texts.values.tobytes().translate(class_table), bool)


def count_class_bytes(texts: Ragged, class_table: bytes) -> np.ndarray:
    """Count the bytes in each text that match a ``byte_class`` table."""
    return np.diff(
        np.searchsorted(
            np.flatnonzero(byte_class_mask(texts, class_table)), texts.offsets
        )
    )


def ascii_lower(texts: Ragged) -> Ragged:
    return Ragged(
        np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.offsets
    )


def normalize_unicode(texts: Ragged) -> Ragged:
    """Lowercase valid UTF-8 and replace non-ASCII runs other than letters, marks and digits with a space."""
    lowercased = pc.utf8_lower(texts.to_bytes().view(pa.large_string()))
    return Ragged.of_bytes(
        pc.replace_substring_regex(lowercased, r"[^\x00-\x7F\pL\pM\pN]+", " ")
    )
