import random
import zlib
from itertools import combinations

import numpy as np
import pytest

from playmart.llm.factorization_machine import FactorizationMachine
from playmart.llm.queries import toxicity_scores
from playmart.llm.toxicity import fit_toxicity_model, with_toxicity
from tests.compare import assert_rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    read_corpus_rows,
    table,
    write_corpus,
)


def test_factorization_machine_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(0.3, rng.normal(size=6), rng.normal(size=(6, 3)))
    for row in [*rng.integers(0, 2, (20, 6)), *rng.random((20, 6))]:
        vectors = model.factors * row[:, None]
        log_odds = (
            0.3
            + model.weights @ row
            + sum(left @ right for left, right in combinations(vectors, 2))
        )
        assert model.probability(row[None])[0] == pytest.approx(
            1 / (1 + np.exp(-log_odds))
        )


def test_learns_feature_interactions_that_a_linear_model_cannot(spark):
    # Synthetic XOR labels: each word is harmless with one fictional group and toxic with the other.
    rng, rows, label_rows = random.Random(0), [], []
    for doc_id in range(900):
        word, group = rng.randrange(2), rng.randrange(2)
        filler = generate_text(doc_id, 12, "ba de fi")
        rows.append(
            (
                doc_id,
                f"{['Blarg', 'snork'][word]} {filler} “{['zibs', 'yols'][group]}”!",
            )
        )
        label_rows.append((doc_id, 1, word ^ group))
    docs = documents(spark, rows)
    labels = table(spark, "labels", label_rows[:600])

    def held_out_accuracy(rank):
        scored = with_toxicity(
            docs.filter("doc_id >= 600"), fit_toxicity_model(docs, labels, rank=rank)
        )
        return np.mean(
            [
                (row.score >= 0.5) == label_rows[row.doc_id][2]
                for row in scored.collect()
            ]
        )

    assert held_out_accuracy(rank=8) > 0.97
    assert held_out_accuracy(rank=0) < 0.8


def test_repeated_stem_scores_higher_than_single_occurrence(spark):
    # Synthetic toxicity: every text has the stem "blarg", but only toxic ones have it in three words.
    def make_text(seed, n_insults):
        return " ".join(
            [
                generate_text(seed, 30),
                *(
                    f"blarg{suffix}"
                    for suffix in generate_text(-seed, n_insults).split()
                ),
            ]
        )

    docs = documents(spark, [(n, make_text(n, 1 + n % 2 * 2)) for n in range(400)])
    model = fit_toxicity_model(
        docs, table(spark, "labels", [(n, 1, n % 2) for n in range(300)])
    )
    scored = with_toxicity(docs.filter("doc_id >= 300"), model).collect()
    assert np.mean([(row.score >= 0.5) == row.doc_id % 2 for row in scored]) > 0.9


def test_held_out_documents_are_scored_accurately_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scored = toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored
    )
    labels = dict(read_corpus_rows(sample_dir, "labels", "doc_id", "toxic"))
    held_out_ids = {row[0] for row in scored if row.held_out}
    predictions = [
        [
            row.predicted
            for row in scored
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    ]
    assert np.mean(predictions[0]) < 0.02 and np.mean(predictions[1]) > 0.6

    flipped_labels = [
        (doc_id, 1, label ^ (doc_id in held_out_ids))
        for doc_id, label in labels.items()
    ]
    reversed_docs = read_corpus_rows(sample_dir, "documents", "doc_id", "text")[::-1]
    assert_rows(
        toxicity_scores(
            spark,
            write_corpus(tmp_path, documents=reversed_docs, labels=flipped_labels),
        ),
        scored,
    )


def test_scores_edge_case_rows_and_does_not_truncate_long_text(spark):
    # "blarg" is a synthetic insult used for testing.
    rows = [(n, generate_text(n, 30) + " blarg" * (n % 2)) for n in range(200)]
    labels = table(
        spark,
        "labels",
        [
            *[(n, None, n % 2) for n in range(200)],
            (1, 1, 0),
            (2, 1, None),
            (None, 1, 1),
        ],
    )
    docs = documents(
        spark, [*rows, *edge_case_rows(), (-1, generate_text(-1, 30_000) + " BLARG")]
    )
    scored = with_toxicity(
        docs, fit_toxicity_model(docs, labels, max_training_rows=150)
    ).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == docs.count() and all(0 <= row.score <= 1 for row in scored)
    assert (
        scores[9000] == scores[9001] < 0.3 and scores[9011] < 0.3 and scores[-1] > 0.7
    )


@pytest.mark.parametrize(
    ("marks", "expected"), [([], 0.5), ([(0, 1, 0)], 0.25), ([(0, 1, 1)], 0.75)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, marks, expected):
    docs = documents(spark, [(0, "some words"), (1, None)])
    model = fit_toxicity_model(docs, table(spark, "labels", marks))
    assert [row.score for row in with_toxicity(docs, model).collect()] == [expected] * 2
