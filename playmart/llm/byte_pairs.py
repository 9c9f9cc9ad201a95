"""Byte-level BPE tokenizer loaded from a file of token ranks."""

from __future__ import annotations

import base64
import struct
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken

from playmart.llm.ragged import Ragged
from playmart.llm.segments import SegmentEncoder
from playmart.llm.words import SPACE, byte_class, byte_class_mask

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization regex of the public 50k vocabularies: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_VISIBLE, _LETTER, _BLANK = map(byte_class, (rb"[!-~]", rb"[A-Za-z]", rb"\s"))


@dataclass(frozen=True)
class BytePairTokenizer:
    """A ``tiktoken``-compatible tokenizer. The end-of-text id is the highest rank plus one."""

    name: str
    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: Path | str) -> BytePairTokenizer:
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            Path(path).name,
            {base64.b64decode(token): int(rank) for token, rank in lines},
        )

    @cached_property
    def end_id(self) -> int:
        return max(self.ranks.values()) + 1

    @property
    def dtype(self) -> str:
        """The smallest little-endian dtype that fits every token id."""
        return "<u2" if self.end_id < 2**16 else "<u4"

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text, followed by the end-of-text id."""
        return self._segments(texts, _find_guaranteed_boundaries(texts)).wrapped(
            [], [self.end_id]
        )

    def __reduce__(self) -> tuple:
        return type(self), (self.name, self.ranks)

    @cached_property
    def _segments(self) -> SegmentEncoder:
        encoding = tiktoken.Encoding(
            self.name,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )
        format_char = "H" if self.dtype == "<u2" else "I"

        def encode_segment(segment: bytes) -> bytes:
            ids = encoding.encode_ordinary(segment.decode(errors="replace"))
            return struct.pack(f"<{len(ids)}{format_char}", *ids)

        return SegmentEncoder(encode_segment, self.dtype)


def _find_guaranteed_boundaries(texts: Ragged) -> np.ndarray:
    """Return a mask of the byte boundaries where ``SPLIT_PATTERN`` always splits, based on ASCII characters only."""
    visible, letter, whitespace = (
        byte_class_mask(texts, char_class) for char_class in (_VISIBLE, _LETTER, _BLANK)
    )
    boundaries = visible[:-1] & (
        whitespace[1:] | (letter[:-1] & visible[1:] & ~letter[1:])
    )
    # The last whitespace before a visible character is split from its run, and only a space joins that character.
    is_last_whitespace = whitespace[:-1] & visible[1:]
    is_last_whitespace[
        texts.offsets[(texts.offsets > 0) & (texts.offsets < len(whitespace))] - 1
    ] = False
    boundaries[:-1] |= is_last_whitespace[1:]
    return boundaries | (is_last_whitespace & (texts.values[:-1] != SPACE))
