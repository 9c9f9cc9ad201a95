"""Encode and decode text with a SentencePiece BPE model, matching the output of the sentencepiece library.

The library is only used to load the model. Tasks encode with ``BacktrackingEncoder``, which runs in linear time even
on long texts without spaces.
"""

from __future__ import annotations

import re
import struct
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.backtracking import BacktrackingEncoder
from playmart.llm.ragged import Ragged
from playmart.llm.segments import SegmentEncoder
from playmart.llm.tasks import Fields, with_computed_columns
from playmart.llm.words import SPACE

DEFAULT_MODEL = "piece_bpe_32k.model"

_ENCODED_SCHEMA = "token_ids binary, n_tokens long"
# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "▁"
# Text that normalization would change: irregular whitespace, a ligature, a full-width letter and a combining accent.
_PROBE_TEXT = "  Two  spaces,\ta tab,\r\n\ufb01 \uff21 e\u0301 \U0010ffff 1234 "


@dataclass(frozen=True)
class SentencePieceModel:
    """A BPE vocabulary with byte fallback, no normalization and a space prepended to the text."""

    # The decoded bytes of each token, indexed by id. Surfaces and pieces use plain spaces instead of _SPACE_MARK.
    surfaces: list[bytes]
    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    begin_id: int
    end_id: int

    @classmethod
    def load(cls, path: Path | str) -> SentencePieceModel:
        """Load a model file. Raise ``ValueError`` for unsupported models, which would encode text incorrectly."""
        processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
        surfaces, ids, scores = [], {}, {}
        for token_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(token_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(token_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                surfaces.append(piece.encode())
                ids[piece], scores[piece] = token_id, processor.get_score(token_id)
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        model = cls(
            surfaces, ids, scores, byte_ids, processor.bos_id(), processor.eos_id()
        )
        probe = _PROBE_TEXT + "".join(list(ids)[::20])
        ids_match = model.encode(Ragged.of_bytes(pa.array([probe]))).values[
            1:-1
        ].tolist() == processor.encode(probe)
        if not (
            ids_match
            and all(map(processor.is_byte, byte_ids))
            and min(model.begin_id, model.end_id) >= 0
        ):
            raise ValueError(
                f"{path} is no BPE model with byte fallback, begin and end ids and no normalization"
            )
        return model

    def encode(self, texts: Ragged) -> Ragged:
        """Encode texts as token ids. Texts must be valid UTF-8, with ``_SPACE_MARK`` already replaced by a space."""
        nonempty = texts.lengths > 0
        prefixed = Ragged.of_lengths(
            np.insert(texts.values, texts.offsets[:-1][nonempty], SPACE),
            texts.lengths + nonempty,
        )
        byte_pairs = prefixed.values[:-1].astype(np.uint16) << 8 | prefixed.values[1:]
        return self._segments(prefixed, self._never_joined.take(byte_pairs)).wrapped(
            [self.begin_id], [self.end_id]
        )

    def decode(self, tokens: Ragged) -> pa.Array:
        if len(
            tokens.values
        ) and not 0 <= tokens.values.min() <= tokens.values.max() < len(self.surfaces):
            raise ValueError(f"token ids must be from 0 to {len(self.surfaces) - 1}")
        surface_table, has_surface, is_byte = self._decoding_tables
        nonempty_positions = np.flatnonzero(has_surface[tokens.values])
        nonempty_offsets = np.searchsorted(nonempty_positions, tokens.offsets)
        surface_indices = tokens.values.copy()
        surface_indices[
            nonempty_positions[nonempty_offsets[:-1][np.diff(nonempty_offsets) > 0]]
        ] += len(self.surfaces)
        token_bytes = Ragged.of_bytes(surface_table.take(surface_indices))
        texts = Ragged(
            token_bytes.values, token_bytes.offsets[tokens.offsets]
        ).to_bytes()
        # A character can span several byte tokens, but only if they are adjacent and in the same text.
        is_boundary = np.diff(is_byte[tokens.values], prepend=False, append=False)
        is_boundary[tokens.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        runs = Ragged(token_bytes.values, token_bytes.offsets[boundaries]).to_bytes()
        try:
            runs.cast(pa.large_string())
        except pa.ArrowInvalid:
            sanitized = Ragged.of_bytes(
                pa.array(
                    map(_decode_with_replacement, runs.to_pylist()), pa.large_string()
                )
            )
            return Ragged(
                sanitized.values,
                sanitized.offsets[np.searchsorted(boundaries, tokens.offsets)],
            ).to_bytes()
        return texts

    def __reduce__(self) -> tuple:
        return type(self), (
            self.surfaces,
            self.ids,
            self.scores,
            self.byte_ids,
            self.begin_id,
            self.end_id,
        )

    @cached_property
    def _never_joined(self) -> np.ndarray:
        """Lookup table of splittable byte pairs: the second byte starts a character and no piece contains the pair."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        pieces = Ragged.of_bytes(pa.array(list(self.ids)))
        same_piece = np.diff(pieces.row_numbers()) == 0
        can_split[pieces.values[:-1][same_piece], pieces.values[1:][same_piece]] = False
        return can_split.ravel()

    @cached_property
    def _segments(self) -> SegmentEncoder:
        encoder = BacktrackingEncoder(self.scores)
        packed_ids = {
            piece: struct.pack("<i", token_id) for piece, token_id in self.ids.items()
        }
        packed_byte_ids = [struct.pack("<i", token_id) for token_id in self.byte_ids]

        def byte_fallback(character: str) -> bytes:
            return b"".join([packed_byte_ids[byte] for byte in character.encode()])

        def encode(segment: bytes) -> bytes:
            return b"".join(
                [
                    packed_ids.get(piece) or byte_fallback(piece)
                    for piece in encoder.encode(segment.decode())
                ]
            )

        return SegmentEncoder(encode, "<i4")

    @cached_property
    def _decoding_tables(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The surfaces followed by their start-of-text variants, a non-empty surface mask and a byte token mask."""
        leading_surfaces = list(self.surfaces)
        for token_id in self.ids.values():
            leading_surfaces[token_id] = leading_surfaces[token_id].removeprefix(b" ")
        has_surface = np.array([bool(surface) for surface in self.surfaces])
        is_byte = np.isin(np.arange(len(self.surfaces)), self.byte_ids)
        return (
            pa.array(self.surfaces + leading_surfaces, pa.large_binary()),
            has_surface,
            is_byte,
        )


def with_token_ids(docs: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Add ``token_ids``, the ids of each full text wrapped in BOS and EOS, and their count ``n_tokens``.

    The ids are packed as little-endian 32-bit integers, which is far cheaper to transfer and store than an array. A
    null or empty text yields only BOS and EOS. Rows are encoded independently, so document ids, duplicate rows and
    other columns have no effect. Invalid UTF-8 is read as U+FFFD.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode(texts: Ragged) -> Fields:
        ids = broadcast_model.value.encode(texts)
        return {"token_ids": ids.to_bytes(), "n_tokens": ids.lengths}

    return with_computed_columns(docs, _sanitized_text(), encode, _ENCODED_SCHEMA)


def with_round_trip(docs: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Combine ``with_token_ids`` and ``with_decoded_text``, using one Python worker per task instead of two."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode_and_decode(texts: Ragged) -> Fields:
        ids = broadcast_model.value.encode(texts)
        return {
            "token_ids": ids.to_bytes(),
            "n_tokens": ids.lengths,
            "decoded": broadcast_model.value.decode(ids),
        }

    return with_computed_columns(
        docs, _sanitized_text(), encode_and_decode, f"{_ENCODED_SCHEMA}, decoded string"
    )


def with_decoded_text(df: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Decode packed ``token_ids`` into a ``decoded`` column. Null yields an empty string; an out-of-range id raises.

    BOS and EOS are dropped, and each byte token that is not part of a valid character becomes U+FFFD.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def decode(packed: Ragged) -> Fields:
        if (packed.lengths % 4).any():
            raise ValueError("token_ids must have four bytes for each id")
        return {
            "decoded": broadcast_model.value.decode(
                Ragged(packed.values.view("<i4"), packed.offsets // 4)
            )
        }

    return with_computed_columns(df, F.col("token_ids"), decode, "decoded string")


def _sanitized_text() -> Column:
    return F.replace(F.make_valid_utf8("text"), F.lit(_SPACE_MARK), F.lit(" "))


def _decode_with_replacement(run: bytes) -> str:
    return re.sub("[\udc80-\udcff]", "\ufffd", run.decode(errors="surrogateescape"))
