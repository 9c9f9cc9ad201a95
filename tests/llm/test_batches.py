"""Tests for the helpers shared by all operators."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playmart.llm import spans
from playmart.llm.files import coalesce
from playmart.llm.ragged import Ragged
from playmart.llm.segments import BoundedCache
from playmart.llm.tasks import with_computed_columns
from playmart.llm.words import NOT_SPACE, Words
from tests.llm.corpora import documents, edge_case_rows

texts = st.lists(st.none() | st.text("ab é\n\t\x0b\x1c🙂", max_size=12), max_size=8)


@given(texts)
def test_word_tokenization_matches_regex(rows):
    words = Words.of(Ragged.of_bytes(pa.array(["skipped", *rows])[1:]), NOT_SPACE)
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in rows]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.spelled.to_bytes().to_pylist() == [
        word.encode() for row_words in expected for word in row_words
    ]


@given(texts, st.integers(1, 30), st.integers(1, 4))
def test_chunks_preserve_rows_and_respect_size_limits(rows, max_bytes, max_rows):
    chunks = list(
        Ragged.of_bytes(pa.array(rows, pa.string())).chunks(max_bytes, max_rows)
    )
    assert [row for chunk in chunks for row in chunk.to_bytes().to_pylist()] == [
        (row or "").encode() for row in rows
    ]
    assert all(
        len(chunk) == 1 or (len(chunk.values) <= max_bytes and len(chunk) <= max_rows)
        for chunk in chunks
    )


def test_wrapped_preserves_prefix_and_suffix_order_for_empty_rows():
    wrapped = Ragged.of_lengths(np.array([7, 8]), np.array([0, 2, 0])).wrapped([1], [2])
    assert wrapped.values.tolist() == [1, 2, 1, 7, 8, 2, 1, 2]


def test_bounded_cache_respects_capacity():
    squares = BoundedCache(lambda number: number**2, capacity=10)
    assert [squares[number] for number in range(95)] == [
        number**2 for number in range(95)
    ]
    assert len(squares) <= 10


def test_coalesce_merges_only_nearby_byte_ranges():
    byte_ranges = [
        (0, 10),
        (10, 10),
        (10, 10),
        (25, 5),
        (100, 10),
        (110, 90),
        (200, 300),
        (3, 1),
    ]
    reads = coalesce(
        [{"offset": offset, "length": length} for offset, length in byte_ranges],
        max_gap=5,
        max_read=100,
    )
    assert [(start, end, len(requests)) for start, end, requests in reads] == [
        (0, 30, 4),
        (100, 200, 2),
        (200, 500, 1),
        (3, 4, 1),
    ]


def test_computed_column_is_evaluated_once_and_aligned_with_input_rows(spark):
    docs_df = documents(spark, edge_case_rows())
    with_size_df = with_computed_columns(
        docs_df,
        F.col("text"),
        lambda chunk: {"size": chunk.lengths},
        "size long",
        chunk_bytes=20,
    )
    non_empty_df = with_size_df.filter(F.col("size") > 0)
    assert with_size_df.columns == docs_df.columns
    assert (
        non_empty_df._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert [row["size"] for row in non_empty_df.collect()] == [
        len(text.encode()) for _, text in edge_case_rows() if text
    ]


def test_replace_spans_merges_overlapping_and_adjacent_spans(spark):
    rows = [
        ("🙂bcdefghij", [(6, 8), (1, 3), (1, 2), (3, 4), (7, 10)]),
        ("abc", [(0, 1)]),
        ("abc", []),
    ]
    spans_df = spark.createDataFrame(
        rows, "text string, spans array<struct<start: int, end: int>>"
    )
    replaced_df = spans_df.select(
        spans.replace_spans(F.col("text"), F.col("spans"), "_")
    )
    assert [row[0] for row in replaced_df.collect()] == ["🙂_ef_", "_bc", "abc"]


def test_replace_spans_handles_any_offset_in_long_text(spark):
    text = "a🙂\né" * 256
    offsets = [0, 1, 255, 256, 257, 512, 700, 1023, 1024]
    rows = [
        (text, [(start, end)]) for start in offsets for end in offsets if start < end
    ]
    spans_df = spark.createDataFrame(
        rows, "text string, spans array<struct<start: int, end: int>>"
    )
    replaced_df = spans_df.select(
        spans.replace_spans(F.col("text"), F.col("spans"), "_")
    )
    assert [row[0] for row in replaced_df.collect()] == [
        f"{text[:start]}_{text[end:]}" for _, [(start, end)] in rows
    ]
