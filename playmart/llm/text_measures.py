"""Document-level text metrics used by the quality rules."""

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.ragged import Ragged, distinct
from playmart.llm.tasks import Fields, with_computed_columns
from playmart.llm.words import NOT_SPACE, Words, byte_class, count_class_bytes

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "text_hash",
)

_SYMBOL = byte_class(rb"[#*$%&|<>]")
_CAPITAL = byte_class(rb"[A-Z]")
_CONTINUATION = byte_class(rb"[\x80-\xBF]")


def with_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the ``METRIC_COLUMNS``. Words are split on ASCII whitespace, and all counts are 0 for null or empty text.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>`` and ``n_capitals`` A-Z.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    """
    schema = ", ".join(f"{name} long" for name in METRIC_COLUMNS[:-1])
    return with_computed_columns(
        docs, F.col("text"), _compute_metrics, schema, chunk_bytes=1 << 20
    ).withColumn("text_hash", F.xxhash64("text"))


def _compute_metrics(texts: Ragged) -> Fields:
    words = Words.of(texts, NOT_SPACE)
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": words.counts,
        "word_chars": np.diff(words.spelled.offsets[words.offsets])
        - count_class_bytes(texts, _CONTINUATION),
        "n_symbols": count_class_bytes(texts, _SYMBOL),
        "n_capitals": count_class_bytes(texts, _CAPITAL),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words.coded()[0]),
    }


def _count_lines(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    lines_by_text = pc.split_pattern(texts.to_bytes(), b"\n")
    lines = lines_by_text.flatten()
    has_word = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]")
    row_indices = pc.list_parent_indices(lines_by_text).filter(has_word).to_numpy()
    codes = lines.filter(has_word).dictionary_encode().indices.to_numpy()
    distinct_line_rows = distinct(row_indices << 32 | codes) >> 32
    return np.bincount(row_indices, minlength=len(texts)), np.bincount(
        distinct_line_rows, minlength=len(texts)
    )


def _count_repeated_words(words: Ragged) -> np.ndarray:
    """Count each text's words in repeated trigrams. Prefilters on repeated bigrams, since only they can start one."""
    row_indices = words.row_numbers()
    codes = words.values
    n_codes = codes.max(initial=0) + 1
    starts = np.flatnonzero(row_indices[:-2] == row_indices[2:])
    starts, bigram_ids = _find_repeated_keys(
        starts,
        (row_indices[starts] * n_codes + codes[starts]) * n_codes + codes[starts + 1],
    )
    starts, _ = _find_repeated_keys(starts, bigram_ids * n_codes + codes[starts + 2])
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[starts] = is_repeated[starts + 1] = is_repeated[starts + 2] = True
    return np.bincount(row_indices[is_repeated], minlength=len(words))


def _find_repeated_keys(
    positions: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions whose key occurs more than once, along with the dense rank of each position's key."""
    order = np.argsort(keys)
    is_boundary = np.diff(keys[order], prepend=-1, append=-1) != 0
    is_duplicate = ~(is_boundary[:-1] & is_boundary[1:])
    return positions[order[is_duplicate]], np.cumsum(is_boundary[:-1])[is_duplicate]
