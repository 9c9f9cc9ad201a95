"""Fuzzy join on edit distance, without comparing all pairs.

This extends the partition filter of Li, Deng, Wang and Feng (Pass-Join, VLDB 2011). If a string is split into d + w
segments, d edits leave at least w of them intact, with a bounded shift. An equi-join on w segments at a time
therefore finds every match, and the distance is computed only for those candidates. A larger w generates more join
keys per string but fewer false positives, such as titles that only share the suffix "(Live)".
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.skew import HotKeys, skew_join

_HOT_KEY_SIGNATURE_SEGMENTS = 3


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    hot: HotKeys,
    left_col: str,
    right_col: str,
    max_distance: int,
) -> DataFrame:
    """Return distinct pairs with equal ``hot.keys`` and strings within ``max_distance``, with their ``distance``.

    An edit inserts, deletes or substitutes one code point. Hot keys use a more selective filter.
    """

    def find_candidates(predicate: Column, n_intact: int) -> DataFrame:
        probes = _with_signatures(
            left.filter(predicate),
            left_col,
            max_distance,
            n_intact,
            length_changes=(-1, 0, 1),
        )
        index = _with_signatures(
            right.filter(predicate),
            right_col,
            max_distance,
            n_intact,
            length_changes=(0,),
        )
        return skew_join(probes, index, [*hot.keys, "_signature"], exploded=True).drop(
            "_signature"
        )

    pairs = find_candidates(~hot.is_hot(), 1)
    if hot.pieces:
        pairs = pairs.unionByName(
            find_candidates(hot.is_hot(), _HOT_KEY_SIGNATURE_SEGMENTS)
        )
    scored = pairs.withColumn(
        "distance", F.levenshtein(left_col, right_col, max_distance)
    )
    return scored.filter(F.col("distance") >= 0).distinct()


def _enumerate_segment_alignments(
    n_edits: int, n_intact: int, length_changes: Sequence[int]
) -> list[tuple[int, ...]]:
    """List all alignments of intact segments, as (net length change, segment, shift, segment, shift, ...).

    Multiple edits in one segment shift the other segments by the same amount as single edits in adjacent segments.
    """
    segments = range(n_edits + n_intact)
    alignments = set()
    for edited, changes in product(
        combinations(segments, n_edits), product(length_changes, repeat=n_edits)
    ):
        alignment = [sum(changes)]
        for segment in sorted(set(segments) - set(edited)):
            alignment += [
                segment,
                sum(
                    change
                    for position, change in zip(edited, changes)
                    if position < segment
                ),
            ]
        alignments.add(tuple(alignment))
    return sorted(alignments)


def _with_signatures(
    df: DataFrame,
    column: str,
    n_edits: int,
    n_intact: int,
    length_changes: Sequence[int],
) -> DataFrame:
    """Explode to one row per alignment, with a hash of the original string length and the intact segments."""
    alignment = F.col("_cut")
    length = F.length(column) - alignment[0]

    def offset(segment: Column) -> Column:
        return F.call_function("div", segment * length, F.lit(n_edits + n_intact)).cast(
            "int"
        )

    parts = [length]
    for i in range(1, 2 * n_intact, 2):
        segment, shift = alignment[i], alignment[i + 1]
        parts += [
            segment,
            F.substr(
                F.col(column),
                offset(segment) + shift + 1,
                offset(segment + 1) - offset(segment),
            ),
        ]
    arrays = ", ".join(
        f"array{values}"
        for values in _enumerate_segment_alignments(n_edits, n_intact, length_changes)
    )
    exploded = df.withColumn("_cut", F.explode(F.expr(f"array({arrays})")))
    return exploded.withColumn("_signature", F.xxhash64(*parts)).drop("_cut")
