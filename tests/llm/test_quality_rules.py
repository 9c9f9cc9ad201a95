import json
import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from playmart.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from playmart.llm.quality_rules import apply_cutoffs, calibrate_cutoffs
from playmart.llm.queries import quality_verdicts
from playmart.llm.text_measures import METRIC_COLUMNS, with_text_metrics
from tests.builders import make_df
from tests.compare import assert_rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    read_corpus_rows,
    table,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_metrics(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_labelled_metrics(spark, examples_by_lang):
    """Build metrics and labels DataFrames for 1,000-word documents from (n_symbols, quality) pairs per language."""
    all_examples = [
        (lang, *example)
        for lang, examples in examples_by_lang.items()
        for example in examples
    ]
    rows = [
        (n, lang, 1000, 5000, n_symbols, 0, 1, 0, 0, n)
        for n, (lang, n_symbols, _) in enumerate(all_examples)
    ]
    metrics_df = make_df(
        spark,
        rows,
        doc_id="bigint",
        lang="string",
        **dict.fromkeys(METRIC_COLUMNS, "bigint"),
    )
    return metrics_df, table(
        spark, "labels", [(n, quality) for n, (*_, quality) in enumerate(all_examples)]
    )


def test_text_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "é", "#", " ", " ", "\n", "\r\n", "\t", "\x0b"]
    rows = [
        *edge_case_rows(),
        *[(n, "".join(rng.choices(fragments, k=n))) for n in range(300)],
    ]
    metrics_df = with_text_metrics(documents(spark, rows)).select(
        "doc_id", *BASE_METRIC_COLUMNS
    )
    assert_rows(
        metrics_df, [(doc_id, *reference_metrics(text)) for doc_id, text in rows]
    )


@pytest.mark.parametrize(
    ("events", "trials"), [(0, 1), (0, 90), (3, 200), (40, 900), (700, 900), (9, 9)]
)
def test_binomial_cdf_matches_exact_value(events, trials):
    rate = Fraction(1, 20)
    expected = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )
    assert binomial_cdf(events, trials, 0.05) == pytest.approx(
        float(expected), rel=1e-9
    )


def test_clopper_pearson_upper_bound_matches_known_values():
    assert clopper_pearson_upper_bound(0, 100, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 100)
    )
    assert clopper_pearson_upper_bound(5, 20, 0.025) == pytest.approx(0.4910, abs=1e-4)
    assert clopper_pearson_upper_bound(7, 7, 0.05) == 1
    assert clopper_pearson_upper_bound(10**7, 10**9, 0.05) == pytest.approx(
        0.01 + 1.645 * math.sqrt(0.0099 / 10**9), rel=1e-6
    )


def test_population_false_rejection_rate_is_within_limit_per_stratum(
    spark, as_if_large
):
    rng = random.Random(3)
    means = {f"l{n}": 40 + 15 * n for n in range(11)} | {None: 100}

    def generate_examples(mean, n_good):
        good_examples = [(int(rng.expovariate(1 / mean)), 1) for _ in range(n_good)]
        return good_examples + [(rng.randint(100, 1500), 0) for _ in range(3 * n_good)]

    metrics_df, labels_df = make_labelled_metrics(
        spark, {lang: generate_examples(mean, 800) for lang, mean in means.items()}
    )
    cutoffs_df = calibrate_cutoffs(
        metrics_df, labels_df, max_false_rejection=0.05, risk=0.05
    )
    calibration_by_lang = {
        json.loads(row.stratum)["lang"]: row for row in cutoffs_df.collect()
    }
    for lang, mean in means.items():
        row = calibration_by_lang[lang]
        assert math.exp(-1000 * row.cutoffs["symbols"] / mean) <= 0.05
        assert (
            row.false_rejection_bound
            == clopper_pearson_upper_bound(
                row.n_rejected, row.n_good, 0.05 / len(means)
            )
            <= 0.05
        )
    assert (
        calibration_by_lang["l0"].cutoffs["symbols"]
        < calibration_by_lang["l10"].cutoffs["symbols"]
        < 1.3
    )
    for row in (
        apply_cutoffs(metrics_df, cutoffs_df)
        .groupBy("lang")
        .agg(F.max(F.expr("if(kept, n_symbols, 0)")))
        .collect()
    ):
        assert (
            0 <= 1000 * calibration_by_lang[row.lang].cutoffs["symbols"] - row[1] < 10
        )


def test_more_strata_require_more_labels_per_stratum(spark):
    examples = [(0, 1)] * 88 + [(900, 0)] * 40
    for languages, n_rejected in ((["en"], 40), (["en", "de", "fr"], 0)):
        metrics_df, labels_df = make_labelled_metrics(
            spark, dict.fromkeys(languages, examples)
        )
        assert (
            apply_cutoffs(metrics_df, calibrate_cutoffs(metrics_df, labels_df))
            .filter("NOT kept")
            .count()
            == n_rejected
        )


def test_calibration_ignores_duplicates_and_edge_cases_use_base_rules(spark):
    low_quality_text = " ".join(f"{word}###" for word in generate_text(2, 80).split())
    rows = [
        *edge_case_rows(),
        *[(n, generate_text(1, 80)) for n in range(200)],
        (300, low_quality_text),
        (301, generate_text(3, 49)),
    ]
    docs_df = documents(spark, rows)
    labels_df = table(
        spark,
        "labels",
        [*[(n, 1) for n in range(200)], (300, 0), (300, 0), (301, None), (None, 1)],
    )
    verdicts_df = apply_cutoffs(
        with_text_metrics(docs_df),
        calibrate_cutoffs(with_text_metrics(docs_df), labels_df),
    )
    assert verdicts_df.columns[: len(docs_df.columns)] == docs_df.columns
    expected = [
        (
            doc_id,
            (metrics := reference_metrics(text))[0] >= 50
            and 2 * metrics[4] <= metrics[0],
        )
        for doc_id, text in rows
    ]
    assert_rows(verdicts_df.select("doc_id", "kept"), expected)


def test_keeps_high_quality_and_rejects_low_quality_sample_documents(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    quality_by_doc_id = dict(
        read_corpus_rows(corpus_dir, "labels", "doc_id", "quality")
    )
    verdict_rows = (
        quality_verdicts(spark, corpus_dir).filter("NOT base_failed").collect()
    )
    confusion_matrix = Counter(
        (quality_by_doc_id.get(row.doc_id), row.kept) for row in verdict_rows
    )
    assert (
        confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]
    )
