"""Quality rules with cutoffs calibrated to bound the false rejection rate in every stratum.

Each rule has a grid of cutoff levels. A tuning split (a quarter of the labelled texts) selects and orders the levels,
giving a sequence of increasingly strict rule sets. The remaining labelled texts are the holdout: each stratum advances
through the sequence while an exact binomial bound on its false rejection rate stays within the limit.

Fixed sequence testing needs no multiple-testing correction within a stratum; a Bonferroni correction is applied
across strata. This is "split fixed sequence testing" from Learn then Test (Angelopoulos et al., 2021).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from playmart.llm.tasks import map_groups, temp_column_name
from playmart.operators.skew import skew_join
from playmart.storage import materialize

_N_CUTOFF_LEVELS = 16
_TUNING_SPLIT_MODULUS = 4
# Cost of rejecting a good document relative to keeping a bad one, used when selecting cutoff levels.
_FALSE_REJECTION_COST = 3


@dataclass(frozen=True)
class Rule:
    """Rejects a document if the ratio of two metrics exceeds a cutoff between ``lenient`` and ``strict``."""

    name: str
    measure: str
    per: str
    lenient: float
    strict: float

    def ratio(self) -> Column:
        return F.coalesce(F.try_divide(self.measure, self.per), F.lit(0.0))

    def ladder(self) -> list[float]:
        return (
            np.geomspace(self.lenient, self.strict, _N_CUTOFF_LEVELS).round(4).tolist()
        )

    def rung(self) -> Column:
        """Return the first cutoff level that rejects the document, or the number of levels if none does."""
        return F.size(
            F.filter(F.lit(self.ladder()), lambda cutoff: self.ratio() <= cutoff)
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", 3.0, 0.1),
    Rule("capitals", "n_capitals", "word_chars", 0.9, 0.2),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.9, 0.3),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.5, 0.2),
    Rule("long_words", "word_chars", "n_words", 40.0, 10.0),
    Rule("short_words", "n_words", "word_chars", 0.9, 1 / 3),
)


def fails_base_rules() -> Column:
    """Flag documents that are too short or over 50% repetition. These fixed rules apply before the calibrated ones."""
    return (F.col("n_words") < 50) | (
        100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    max_false_rejection: float = 0.05,
    risk: float = 0.05,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Calibrate cutoffs from ``with_text_metrics`` output and all its (doc_id, quality) labels, where 1 is good.

    With probability at least 1 - ``risk``, no stratum rejects more than ``max_false_rejection`` of the good texts
    that pass the base rules, assuming the labelled texts are a random sample. Returns one row per stratum: its
    ``cutoffs`` by rule, the holdout counts ``n_good`` and ``n_rejected``, and the achieved ``false_rejection_bound``.

    A stratum with too few labels to establish the bound gets no cutoffs. Null is its own stratum. Duplicate texts
    are not independent samples, so they count once, and as good if any label is good. Null labels are ignored.
    """
    if not (0 < max_false_rejection < 1 and 0 < risk < 1):
        raise ValueError("max_false_rejection and risk must lie between 0 and 1")
    examples = materialize(_build_calibration_examples(metrics, labels, strata, rules))
    is_tuning = F.pmod("text_hash", F.lit(_TUNING_SPLIT_MODULUS)) == 0
    sequence = _path(examples.filter(is_tuning), len(rules))
    steps = np.full((len(rules), _N_CUTOFF_LEVELS + 1), len(sequence))
    for step, (rule, level) in enumerate(sequence):
        steps[rule, level] = step
    first_failed_step = F.array_min(
        F.zip_with(
            F.lit(steps.tolist()), "rungs", lambda rule_steps, level: rule_steps[level]
        )
    )
    holdout = examples.filter(~is_tuning & F.col("good"))
    n_strata = max(holdout.select("stratum").distinct().count(), 1)
    tightenings = [
        (rules[rule].name, rules[rule].ladder()[level]) for rule, level in sequence
    ]
    calibrate_stratum = partial(
        _run_fixed_sequence_test, tightenings, max_false_rejection, risk / n_strata
    )
    counts = holdout.groupBy("stratum", first_failed_step.alias("step")).count()
    schema = "stratum string, cutoffs map<string, double>, n_good long, n_rejected long, false_rejection_bound double"
    return materialize(map_groups(counts, F.col("stratum"), calibrate_stratum, schema))


def apply_cutoffs(
    metrics: DataFrame,
    cutoffs: DataFrame,
    strata: Sequence[str] = ("lang",),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` (names of the failed calibrated rules) and the ``kept`` flag to every row.

    A ratio equal to its cutoff passes. In a stratum without cutoffs, only the base rules apply. Null and empty texts
    always fail the base rules.
    """
    join_key = temp_column_name()
    cutoffs_col = temp_column_name()
    lookup = cutoffs.select(
        F.col("stratum").alias(join_key), F.col("cutoffs").alias(cutoffs_col)
    )
    joined = skew_join(
        metrics.withColumn(join_key, _stratum_key(strata)), lookup, join_key, "left"
    )
    failed = [
        F.when(
            rule.ratio() > F.try_element_at(cutoffs_col, F.lit(rule.name)), rule.name
        )
        for rule in rules
    ]
    flagged = joined.withColumns(
        {
            "base_failed": fails_base_rules(),
            "failed_rules": F.array_compact(F.array(*failed)),
        }
    )
    return flagged.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    ).drop(join_key, cutoffs_col)


def _stratum_key(strata: Sequence[str]) -> Column:
    return F.to_json(F.struct(*strata), {"ignoreNullFields": "false"})


def _build_calibration_examples(
    metrics: DataFrame, labels: DataFrame, strata: Sequence[str], rules: Sequence[Rule]
) -> DataFrame:
    doc_id = F.col("doc_id").try_cast(metrics.schema["doc_id"].dataType).alias("doc_id")
    doc_labels = (
        labels.dropna(subset=["quality"])
        .groupBy(doc_id)
        .agg(F.max(F.col("quality") == 1).alias("good"))
    )
    levels = F.array(*(rule.rung() for rule in rules))
    passing = metrics.filter(~fails_base_rules())
    doc_levels = passing.select(
        "doc_id",
        _stratum_key(strata).alias("stratum"),
        "text_hash",
        levels.alias("rungs"),
    )
    labelled = skew_join(doc_levels, doc_labels, "doc_id", like=passing)
    return labelled.groupBy("stratum", "text_hash", "rungs").agg(
        F.max("good").alias("good")
    )


def _path(tuning: DataFrame, n_rules: int) -> list[tuple[int, int]]:
    """Return (rule, level) steps up to each rule's best net gain on the tuning split, fewest false rejections first."""
    counts = np.zeros((2, n_rules, _N_CUTOFF_LEVELS + 1), np.int64)
    by_level = tuning.select(
        "good", F.posexplode("rungs").alias("rule", "rung")
    ).groupBy("good", "rule", "rung")
    for is_good, rule, level, count in by_level.count().collect():
        counts[int(is_good), rule, level] = count
    true_rejections, false_rejections = counts[:, :, :_N_CUTOFF_LEVELS].cumsum(axis=2)
    steps = []
    for rule, gains in enumerate(
        true_rejections - _FALSE_REJECTION_COST * false_rejections
    ):
        n_levels = (
            np.flatnonzero(gains == gains.max())[-1] + 1 if gains.max() >= 0 else 0
        )
        steps += [
            (false_rejections[rule, level], level, rule) for level in range(n_levels)
        ]
    return [(rule, level) for _, level, rule in sorted(steps)]


def _run_fixed_sequence_test(
    tightenings: list[tuple[str, float]], limit: float, risk: float, counts: pa.Table
) -> pa.Table:
    """Test one stratum's steps in order, stopping at the first whose false rejection rate may exceed ``limit``."""
    by_step = np.zeros(len(tightenings) + 1, np.int64)
    by_step[counts["step"].to_numpy()] = counts["count"].to_numpy()
    n_good = int(by_step.sum())
    cutoffs = {}
    n_rejected = 0
    for (name, cutoff), rejected in zip(tightenings, by_step.cumsum().tolist()):
        if binomial_cdf(rejected, n_good, limit) > risk:
            break
        cutoffs[name], n_rejected = cutoff, rejected
    return pa.table(
        {
            "stratum": counts["stratum"][:1],
            "cutoffs": pa.array([cutoffs], pa.map_(pa.string(), pa.float64())),
            "n_good": [n_good],
            "n_rejected": [n_rejected],
            "false_rejection_bound": [
                (
                    clopper_pearson_upper_bound(n_rejected, n_good, risk)
                    if cutoffs
                    else 0.0
                )
            ],
        }
    )
