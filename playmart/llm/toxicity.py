"""Toxicity scoring with a factorization machine over hashed terms.

A word can be harmless alone but abusive in combination, such as an insult next to a group name. A linear model
can't capture this, but pairwise feature interactions can. Terms are lowercased words and their stems, so
inflections missing from the training data are still recognized. Repeated terms get more weight, since one
offensive-looking stem may be a coincidence but three are unlikely to be.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.factorization_machine import FactorizationMachine
from playmart.llm.ragged import Ragged, distinct, lists_by_row, concat_ranges
from playmart.llm.tasks import Fields, with_computed_columns
from playmart.llm.words import LETTER_OR_DIGIT, Words, normalize_unicode
from playmart.storage import scratch_folder

_STEM_BYTES = np.arange(4, 9)
_STEM_MASKS = np.array([256 ** int(n_bytes) - 1 for n_bytes in _STEM_BYTES], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# The 99th percentile of the chi-squared distribution with one degree of freedom.
_G_TEST_THRESHOLD = 6.63
# Sublinear term frequency values for 0, 1, 2 and 3 or more occurrences.
_DAMPED_COUNTS = np.arange(4) ** 0.7
_PASSAGE_WORDS = 1024
_OVERLAP_WORDS = 128
_CHUNK_OPTIONS = {"chunk_bytes": 4 << 20, "chunk_rows": 1024}


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. ``terms`` holds sorted 32-bit hashes; feature ``i`` is the damped count of ``terms[i]``."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, texts: Ragged) -> Fields:
        words, hashes = _encode_words_and_terms(texts)
        features, (passages, passage_offsets) = _map_words_to_features(
            self.terms, hashes
        ), _split_passages(words)
        chunk_counts = (
            _count_features(chunk, features, len(self.terms))
            for chunk in passages.chunks(1 << 18, 64)
        )
        scores = np.concatenate(
            [
                self.machine.probability(_DAMPED_COUNTS.take(counts))
                for counts in chunk_counts
            ]
        )
        return {"score": np.maximum.reduceat(scores, passage_offsets).round(6)}


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    n_informative_terms: int = 2048,
    n_common_terms: int = 256,
    rank: int = 8,
    steps: int = 1000,
    penalty: float = 0.15,
) -> ToxicityModel:
    """Train a model on a hash-based sample of at most ``max_training_rows`` of the (doc_id, toxic) labels.

    Each class can fill up to half of the sample, and both are weighted equally regardless of class imbalance. The
    features are the most informative terms plus the most common ones, which may matter only in interactions. Two
    bits per sampled text and feature are collected to the driver.

    Texts are deduplicated and count as toxic if any copy is labeled toxic. Null labels and ids are ignored, and null
    text is treated as empty. Unless both classes are present, the model always predicts the smoothed fraction of
    toxic texts, or 0.5 for an empty sample.
    """
    with scratch_folder(docs.sparkSession) as scratch:
        sample_df = scratch.keep(_sample_labeled_docs(docs, labels, max_training_rows))
        n_texts, n_toxic = sample_df.agg(F.count("*"), F.count_if("toxic")).first()
        if n_toxic in (0, n_texts):
            bias = np.log((n_toxic + 0.5) / (n_texts - n_toxic + 0.5))
            return ToxicityModel(
                np.empty(0, np.int64),
                FactorizationMachine(bias, np.empty(0), np.empty((0, rank))),
            )
        counts_df = scratch.keep(_count_terms(sample_df))
        terms, doc_freq, toxic_freq = _select_terms(
            counts_df, n_texts, n_toxic, n_informative_terms, n_common_terms
        ).T
        features_df = with_computed_columns(
            sample_df,
            F.col("text"),
            partial(_pack_counts, terms),
            "bits binary",
            **_CHUNK_OPTIONS,
        )
        keyed_df = features_df.select(F.xxhash64("text").alias("key"), "toxic", "bits")
        table = keyed_df.orderBy("key").limit(max_training_rows).toArrow()
    packed = Ragged.of_bytes(table["bits"].combine_chunks()).values.reshape(
        len(table), -1
    )
    penalties = penalty * _adaptive_lasso_penalties(
        toxic_freq, n_toxic, doc_freq - toxic_freq, n_texts - n_toxic
    )
    load_rows = partial(_unpack_values, packed, len(terms))
    return ToxicityModel(
        terms,
        FactorizationMachine.fit(
            load_rows, table["toxic"].to_numpy(), penalties, rank, steps
        ),
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 that depends only on the full text. Null text is treated as empty.

    Texts over 1,024 words get the maximum score across passages of that length. Passages overlap so that nearby words
    always co-occur in one. This stops long benign text from diluting an insult or accumulating spurious interactions.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs,
        _valid_text(),
        lambda texts: broadcast_model.value.score(texts),
        "score double",
        **_CHUNK_OPTIONS,
    )


def _valid_text() -> Column:
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def _sample_labeled_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample the labels before joining to ``docs``, to bound the broadcast and avoid shuffling unsampled texts."""
    doc_labels_df = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic") == 1).alias("toxic"))
    )
    toxic_df, clean_df = (
        doc_labels_df.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_size // 2)
        for label in (True, False)
    )
    labeled_df = docs.select("doc_id", "text").join(
        F.broadcast(toxic_df.union(clean_df)), "doc_id"
    )
    return labeled_df.groupBy(_valid_text().alias("text")).agg(
        F.max("toxic").alias("toxic")
    )


def _count_terms(sample_df: DataFrame) -> DataFrame:
    terms_df = with_computed_columns(
        sample_df, F.col("text"), _distinct_terms, "terms array<long>", **_CHUNK_OPTIONS
    )
    by_term = terms_df.select("toxic", F.explode("terms").alias("term")).groupBy("term")
    return by_term.agg(
        F.count("*").alias("in_all"), F.count_if("toxic").alias("in_toxic")
    )


def _select_terms(
    counts_df: DataFrame, n_texts: int, n_toxic: int, n_informative: int, n_common: int
) -> np.ndarray:
    """Return the sorted ``_count_terms`` rows for the most informative terms (by G-test) and the most common terms."""

    def log_likelihood(toxic_count: Column, texts: Column) -> Column:
        class_terms = (
            F.when(count > 0, count * F.log(count / texts)).otherwise(0.0)
            for count in (toxic_count, texts - toxic_count)
        )
        return sum(class_terms)

    doc_freq = F.col("in_all")
    toxic_freq = F.col("in_toxic")
    g_stat = 2 * (
        log_likelihood(toxic_freq, doc_freq)
        + log_likelihood(n_toxic - toxic_freq, n_texts - doc_freq)
        - log_likelihood(F.lit(n_toxic), F.lit(n_texts))
    )
    informative_terms = (
        counts_df.filter(g_stat > _G_TEST_THRESHOLD)
        .orderBy(g_stat.desc(), "term")
        .take(n_informative)
    )
    common_terms = counts_df.orderBy(doc_freq.desc(), "term").take(n_common)
    return np.array(sorted({*informative_terms, *common_terms}), np.int64).reshape(
        -1, 3
    )


def _adaptive_lasso_penalties(
    toxic_freq: np.ndarray, n_toxic: int, clean_freq: np.ndarray, n_clean: int
) -> np.ndarray:
    """Return each term's L1 penalty: the gradient expected from sampling noise, reduced for class-specific terms."""
    mean_rate = (toxic_freq / n_toxic + clean_freq / n_clean) / 2
    standard_error = (
        np.sqrt(mean_rate * (1 - mean_rate) * (1 / n_toxic + 1 / n_clean)) / 2
    )
    log_ratio = np.log((toxic_freq + 0.25) / (n_toxic + 0.5)) - np.log(
        (clean_freq + 0.25) / (n_clean + 0.5)
    )
    return standard_error / (1 + log_ratio**2)


def _encode_words_and_terms(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each text's word codes and a row of term hashes per code. A stem spanning the word uses the word's hash."""
    words, vocabulary = Words.of(normalize_unicode(texts), LETTER_OR_DIGIT).coded()
    vocab_words = vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, vocab_words), np.int64, len(vocab_words)
    )[:, None]
    vocab_bytes = Ragged.of_bytes(vocabulary)
    byte_windows = np.ndarray(
        len(vocab_bytes.values),
        "<u8",
        vocab_bytes.values.tobytes() + bytes(8),
        strides=(1,),
    )
    stem_hashes = (
        byte_windows[vocab_bytes.offsets[:-1], None] & _STEM_MASKS
    ) * _GOLDEN_RATIO >> np.uint64(32)
    return words, np.hstack(
        [
            word_hashes,
            np.where(
                vocab_bytes.lengths[:, None] > _STEM_BYTES,
                stem_hashes.astype(np.int64),
                word_hashes,
            ),
        ]
    )


def _distinct_terms(texts: Ragged) -> Fields:
    words, hashes = _encode_words_and_terms(texts)
    row_indices, codes = np.divmod(
        distinct(words.row_numbers() << 32 | words.values), 2**32
    )
    row_indices, terms = np.divmod(
        distinct((row_indices[:, None] << 32 | hashes[codes]).ravel()), 2**32
    )
    return {"terms": lists_by_row(row_indices, terms, len(texts))}


def _map_words_to_features(terms: np.ndarray, hashes: np.ndarray) -> Ragged:
    # Prefilter on the low bits of the term hashes to reject most non-matches before the exact lookup.
    prefilter = np.zeros(2**20, bool)
    prefilter[terms % len(prefilter)] = True
    is_term = prefilter[hashes % len(prefilter)]
    is_term[:, 1:] &= hashes[:, 1:] != hashes[:, :1]
    is_term[is_term] = np.isin(hashes[is_term], terms)
    return Ragged.of_lengths(
        np.searchsorted(terms, hashes[is_term]), is_term.sum(axis=1)
    )


def _count_features(words: Ragged, features: Ragged, n_features: int) -> np.ndarray:
    """Count the occurrences of each feature in each text, capped at three."""
    features_per_word = features.lengths[words.values]
    feature_indices = features.values[
        concat_ranges(features.offsets[words.values], features_per_word)
    ]
    flat_indices = (
        np.repeat(words.row_numbers(), features_per_word) * n_features + feature_indices
    )
    counts = np.bincount(flat_indices, minlength=len(words) * n_features).reshape(
        len(words), n_features
    )
    return np.minimum(counts, len(_DAMPED_COUNTS) - 1)


def _pack_counts(terms: np.ndarray, texts: Ragged) -> Fields:
    words, hashes = _encode_words_and_terms(texts)
    counts = _count_features(
        words, _map_words_to_features(terms, hashes), len(terms)
    ).astype(np.uint8)
    bits = np.packbits(np.hstack(np.divmod(counts, 2)), axis=1)
    return {
        "bits": Ragged(
            bits.ravel(), np.arange(len(texts) + 1) * bits.shape[1]
        ).to_bytes()
    }


def _unpack_values(packed: np.ndarray, n_features: int, rows: np.ndarray) -> np.ndarray:
    high_bits, low_bits = np.hsplit(
        np.unpackbits(packed[rows], axis=1, count=2 * n_features), 2
    )
    return _DAMPED_COUNTS.take(2 * high_bits + low_bits)


def _split_passages(words: Ragged) -> tuple[Ragged, np.ndarray]:
    """Split each text into one or more overlapping passages. Also return the index of each text's first passage."""
    stride = _PASSAGE_WORDS - _OVERLAP_WORDS
    counts = np.maximum(-((_OVERLAP_WORDS - words.lengths) // stride), 1)
    starts = np.repeat(words.offsets[:-1], counts) + stride * concat_ranges(
        np.zeros_like(counts), counts
    )
    lengths = np.minimum(np.repeat(words.offsets[1:], counts) - starts, _PASSAGE_WORDS)
    return (
        Ragged.of_lengths(words.values[concat_ranges(starts, lengths)], lengths),
        np.cumsum(counts) - counts,
    )
