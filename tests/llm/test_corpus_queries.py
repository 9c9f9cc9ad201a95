"""Tests for invariants shared by all corpus queries."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playmart.llm import queries
from playmart.llm.__main__ import QUERIES, main
from tests.compare import assert_rows
from tests.llm.corpora import read_corpus_rows

PER_DOCUMENT_QUERIES = [
    queries.toxicity_scores,
    queries.quality_verdicts,
    queries.balanced_shards,
    queries.simhash_classes,
    queries.secret_findings,
    queries.language_predictions,
    queries.benchmark_overlap,
    queries.piece_round_trip,
]
ALL_QUERIES = [
    queries.training_sequences,
    queries.archived_pages,
    *PER_DOCUMENT_QUERIES,
]
NULLABLE_COLUMNS = {"doc_id", "component_id", "grown_shard", "longest_match_start"}


@pytest.fixture(scope="module")
def results(spark, odd_corpus, empty_corpus):
    """Run the queries concurrently, since small queries spend most of their time waiting."""
    cases = [(query, odd_corpus) for query in PER_DOCUMENT_QUERIES] + [
        (query, empty_corpus) for query in ALL_QUERIES
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            case: pool.submit(
                lambda query, corpus_dir: query(spark, corpus_dir).collect(), *case
            )
            for case in cases
        }


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_returns_one_row_per_document_without_unexpected_nulls(
    results, odd_corpus, query
):
    rows = results[query, odd_corpus].result()
    assert_rows(
        [row[:1] for row in rows], read_corpus_rows(odd_corpus, "documents", "doc_id")
    )
    assert {
        name for row in rows for name, value in row.asDict().items() if value is None
    } <= NULLABLE_COLUMNS


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_empty_corpus_returns_no_rows(results, empty_corpus, query):
    assert results[query, empty_corpus].result() == []


def test_cli_exposes_all_queries_and_writes_output(spark, odd_corpus, tmp_path):
    assert set(QUERIES.values()) == set(ALL_QUERIES)
    main(["benchmark_overlap", odd_corpus, str(tmp_path / "result")])
    assert_rows(
        spark.read.parquet(str(tmp_path / "result")),
        queries.benchmark_overlap(spark, odd_corpus),
    )
