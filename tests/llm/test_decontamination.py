import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from playmart.llm.corpus import CorpusFolder
from playmart.llm.decontamination import drop_contaminated, with_benchmark_overlap
from playmart.llm.queries import benchmark_overlap
from playmart.llm.suffix_array import SuffixArray
from tests.compare import assert_rows
from tests.llm.corpora import (
    assert_matches_reference_sql,
    documents,
    edge_case_rows,
    generate_text,
    table,
    write_corpus,
)

RESULT_COLUMNS = [
    "doc_id",
    "n_words",
    "n_hit",
    "item_ids",
    "hit_spans",
    "longest_match",
    "longest_match_start",
]


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_overlap(text, items, window_size):
    words, matches = tokenize_words(text), []
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in items
    ):
        for start in range(len(words)):
            length = max(
                (
                    len(commonprefix([words[start:], item_words[item_start:]]))
                    for item_start in range(len(item_words))
                ),
                default=0,
            )
            if item_words and length >= min(window_size, len(item_words)):
                matches.append((-length, start, item_id))
    hit_positions = {
        position
        for neg_length, start, _ in matches
        for position in range(start, start - neg_length)
    }
    spans = zip(
        sorted(n for n in hit_positions if n - 1 not in hit_positions),
        sorted(n + 1 for n in hit_positions if n + 1 not in hit_positions),
    )
    length, start = min((match[:2] for match in matches), default=(0, None))
    item_ids = sorted({str(item_id) for *_, item_id in matches if item_id is not None})
    return len(words), len(hit_positions), item_ids, list(spans), -length, start


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 3]
    assert SuffixArray(np.array(symbols)).order.tolist() == sorted(
        range(len(symbols)), key=lambda n: symbols[n:]
    )


def test_search_extends_only_one_suffix_for_long_match():
    symbols = np.random.default_rng(0).permutation(3000)
    steps = list(
        SuffixArray(symbols).search(np.append(symbols[500:2500], -1), complete_to=10)
    )
    assert [len(step.starts) for step in steps] == [*range(2000, 1990, -1), *[1] * 1990]


@given(
    st.lists(st.integers(0, 2), max_size=40), st.lists(st.integers(-2, 2), max_size=20)
)
def test_search_returns_exact_match_positions_for_each_query_suffix(symbols, query):
    symbols, query = [*symbols, 3], [*query, -1]
    index = SuffixArray(np.array(symbols))
    actual = {
        (start, position, length)
        for length, *matches in index.search(np.array(query), complete_to=len(query))
        for start, low, high in zip(*matches)
        for position in index.order[low:high]
    }
    assert actual == {
        (start, position, length + 1)
        for start in range(len(query))
        for position in range(len(symbols))
        for length in range(len(commonprefix([query[start:], symbols[position:]])))
    }


def test_long_runs_of_repeated_word_are_fully_matched(spark):
    docs_df = documents(
        spark, [(1, "x " + "0 " * 100_000 + "y"), (2, "0 " * 9 + "y z"), (3, "0 " * 9)]
    )
    overlap_df = with_benchmark_overlap(
        docs_df, table(spark, "benchmark", [(7, "0 " * 1500 + "y")])
    )
    expected = [(1, 100_001, 1501, 98_501), (2, 10, 10, 0), (3, 0, 0, None)]
    assert_rows(
        overlap_df.select("doc_id", "n_hit", "longest_match", "longest_match_start"),
        expected,
    )


@pytest.mark.parametrize(
    ("block_bytes", "shard_bytes"), [(1 << 20, 1 << 20), (500, 150)]
)
def test_overlap_matches_brute_force_across_block_and_shard_sizes(
    spark, block_bytes, shard_bytes
):
    rng = random.Random(block_bytes)

    def random_text(n_words):
        return "".join(
            rng.choice("aAbé") + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    items = [(n, random_text(n)) for n in range(3, 18)] + [
        (None, "c d"),
        (4, "a " * 12),
        (1, None),
        (2, "..."),
        (30, "É"),
    ]
    rows = [(n, random_text(n % 40)) for n in range(120)] + [
        (200, "a " * 30),
        (201, "c"),
        (202, "d c D"),
    ]
    rows += [(None, items[14][1]), (203, None), (204, ""), rows[39]]
    benchmark_df = table(spark, "benchmark", items)
    overlap_df = with_benchmark_overlap(
        documents(spark, rows), benchmark_df, 5, block_bytes, shard_bytes
    )
    assert_rows(
        overlap_df.select(RESULT_COLUMNS),
        [(doc_id, *reference_overlap(text, items, 5)) for doc_id, text in rows],
    )


def test_multi_block_benchmark_scans_documents_once(spark, tmp_path):
    items = [(n, generate_text(n, 20)) for n in range(40)]
    corpus = CorpusFolder(
        spark, write_corpus(tmp_path, documents=items, benchmark=items)
    )
    n_files_before = len(spark.sparkContext.listFiles)
    overlap_df = with_benchmark_overlap(
        corpus.documents(), corpus.benchmark(), block_bytes=1000
    )
    assert len(spark.sparkContext.listFiles) - n_files_before >= 5
    assert overlap_df.inputFiles() == corpus.documents().inputFiles()
    assert (
        overlap_df._jdf.queryExecution().executedPlan().toString().count("EvalPython")
        == 1
    )
    assert_rows(
        overlap_df.select("doc_id", "n_hit", "item_ids"),
        [(n, 20, [str(n)]) for n in range(40)],
    )


@pytest.mark.parametrize("corpus", ["sample_dir", "odd_corpus"])
def test_overlap_matches_reference_sql(spark, request, corpus):
    assert_matches_reference_sql(
        spark, benchmark_overlap, request.getfixturevalue(corpus)
    )


def test_drops_only_contaminated_documents_without_shuffle(spark):
    item_words = generate_text(1, 30).split()
    clean_rows = [
        *edge_case_rows(),
        (1, " ".join(item_words[:9])),
        (2, " ".join(item_words[9:18])),
    ]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            (3, generate_text(-1, 30_000) + " " + "; ".join(item_words[20:]).upper()),
        ],
    )
    clean_df = drop_contaminated(
        docs_df, table(spark, "benchmark", [(1, " ".join(item_words))])
    )
    assert (
        clean_df.dtypes == docs_df.dtypes
        and "Exchange" not in clean_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_rows(clean_df, documents(spark, clean_rows))
    assert_rows(drop_contaminated(docs_df, table(spark, "benchmark", [])), docs_df)
