"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use one-vs-one linear SVMs over hashed character n-grams. Each second-stage classifier is trained only
on its own family, so it learns the features that distinguish closely related languages.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.ragged import Ragged
from playmart.llm.svm import OneVsOneClassifier
from playmart.llm.tasks import Fields, with_computed_columns
from playmart.llm.words import SPACE, normalize_unicode
from playmart.operators.skew import skew_join
from playmart.storage import materialize

UNDETERMINED = "und"

# ISO 639-1 codes by language family.
_LANGUAGES_BY_FAMILY = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "malayic": "id ms",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
}
FAMILY_BY_LANGUAGE = {
    language: family
    for family, languages in _LANGUAGES_BY_FAMILY.items()
    for language in languages.split()
}

_NGRAM_SIZES = (2, 3, 4)
_BYTES_PER_PASS = 1 << 19
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else SPACE for byte in range(256)
)
# Odd multipliers for feature hashing, one per n-gram size.
_HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)
# Maps a margin to a confidence: 0.5 at the decision boundary and 0.998 at the target training margin.
_SIGMOID_SLOPE = 6.0


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier and one language classifier per family. Has no classifiers if the training set was empty."""

    feature_bits: int
    of_families: OneVsOneClassifier | None
    within: Mapping[str, OneVsOneClassifier]

    def predict(self, texts: Ragged) -> Fields:
        languages = np.full(len(texts), UNDETERMINED, object)
        families = languages.copy()
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(
            texts.to_bytes().view(pa.large_string()), r"\pL"
        )
        rows = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
        if self.of_families and len(rows):
            features = _extract_features(texts, self.feature_bits)[rows]
            families[rows], family_margins = self.of_families.decide(features)
            for family in set(families[rows]):
                in_family = families[rows] == family
                languages[rows[in_family]], margins = self.within[family].decide(
                    features[in_family]
                )
                scores[rows[in_family]] = _confidence(
                    family_margins[in_family]
                ) * _confidence(margins)
        return {"lang_pred": languages, "family": families, "score": scores.round(6)}


def fit_language_model(
    docs: DataFrame,
    max_training_rows: int = 6000,
    families: Mapping[str, str] = FAMILY_BY_LANGUAGE,
    feature_bits: int = 12,
    cost: float = 4.0,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using at most ``max_training_rows`` distinct texts, balanced by language.

    Rows are sampled by text hash, and each takes 4 * 2 ** ``feature_bits`` bytes of memory. Rows with a null or
    undetermined language, or with no letters, are excluded. Languages are looked up in ``families`` without their
    region or script subtags, and an unlisted language is treated as its own family.
    """
    sample = _sample_by_language(docs, max_training_rows)
    featurize = partial(_extract_packed_features, feature_bits)
    featurized = with_computed_columns(
        sample,
        _valid_text(),
        featurize,
        "features binary",
        chunk_bytes=1 << 18,
        chunk_rows=128,
    )
    table = (
        featurized.select("draw", "lang", "features")
        .orderBy("draw", "lang")
        .limit(max_training_rows)
        .toArrow()
    )
    if not len(table):
        return LanguageModel(feature_bits, None, {})
    languages = np.array(table["lang"].to_pylist(), object)
    features = np.empty((len(table), 2**feature_bits), np.float32)
    for row, packed in enumerate(table["features"]):
        features[row] = np.frombuffer(packed.as_buffer(), np.float16)
    family_labels = np.array(
        [
            families.get(lang.lower().replace("_", "-").partition("-")[0], lang)
            for lang in languages
        ],
        object,
    )
    classifiers = {
        name: OneVsOneClassifier.fit(
            features, languages, np.flatnonzero(family_labels == name), cost
        )
        for name in set(family_labels)
    }
    return LanguageModel(
        feature_bits,
        OneVsOneClassifier.fit(
            features, family_labels, np.arange(len(family_labels)), cost
        ),
        classifiers,
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its ``family`` and a ``score`` from 0 to 1, computed only from each row's full text.

    The score is the product of both stages' confidences; it ranks predictions but is not a calibrated probability.
    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the training set was empty.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, family string, score double"
    return with_computed_columns(
        docs,
        _valid_text(),
        lambda texts: broadcast_model.value.predict(texts),
        schema,
        chunk_bytes=1 << 18,
        chunk_rows=128,
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows for which ``with_language`` predicts a language with at least ``min_score``, unchanged.

    A model with an empty training set can't make predictions, so it drops only texts with no letters.
    """
    if model.of_families is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predicted = with_language(docs.select(F.struct("*").alias("row"), "text"), model)
    return predicted.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")


def _valid_text() -> Column:
    return F.make_valid_utf8("text")


def _sample_by_language(docs: DataFrame, size: int) -> DataFrame:
    """Sample about ``size`` rows, stratified by language. ``draw`` estimates a row's rank within its language."""
    labelled = docs.select(F.col("lang").cast("string"), "text").filter(
        F.col("lang") != UNDETERMINED
    )
    counts = materialize(labelled.groupBy("lang").count())
    uniform = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53
    ranked = skew_join(labelled, counts, "lang").select(
        "lang", "text", (uniform * F.col("count")).alias("draw")
    )
    sample = ranked.filter(
        F.when(
            F.col("draw") < size / max(counts.count(), 1), F.col("text").rlike(r"\p{L}")
        )
    )
    return sample.distinct()


def _extract_features(texts: Ragged, bits: int) -> np.ndarray:
    """Return the square roots of each text's hashed n-gram frequencies, a vector with unit L2 norm."""
    padded = normalize_unicode(texts).wrapped([SPACE] * 3, [SPACE])
    letters = padded.values.tobytes().translate(_LETTERS_ONLY) + b"   "
    windows = np.ndarray(len(padded.values), "<u4", letters, strides=(1,))
    counts = np.zeros(len(texts) << bits)
    for start in range(0, len(windows), _BYTES_PER_PASS):
        # All-space n-grams XOR to 0 and hash to feature 0, which is cleared below.
        chunk = windows[start : start + _BYTES_PER_PASS] ^ np.uint32(0x20202020)
        row_offsets = (
            Ragged(chunk, np.clip(padded.offsets - start, 0, len(chunk))).row_numbers()
            << bits
        )
        for n_bytes, multiplier in zip(_NGRAM_SIZES, _HASH_MULTIPLIERS):
            hashes = (chunk & np.uint32(256**n_bytes - 1)) * np.uint32(
                multiplier
            ) >> np.uint32(32 - bits)
            counts += np.bincount(row_offsets + hashes, minlength=len(counts))
    counts = counts.reshape(len(texts), -1)
    counts[:, 0] = 0
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _extract_packed_features(bits: int, texts: Ragged) -> Fields:
    features = _extract_features(texts, bits).astype(np.float16)
    return {
        "features": Ragged(
            features.ravel(), np.arange(len(texts) + 1) << bits
        ).to_bytes()
    }


def _confidence(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(_SIGMOID_SLOPE * margins / 2)) / 2
