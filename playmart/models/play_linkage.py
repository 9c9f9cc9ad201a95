"""Unsupervised probabilistic record linkage of plays to songs (Fellegi and Sunter, 1969).

A play and a record have an agreement level in each of three fields. A level's weight is the ratio of its
probability among true matches (m) to its probability among random pairs (u). The m-probability is estimated from
pairs that agree exactly on the other two fields, and the u-probability from randomly sampled pairs.

Odds depend only on the agreement pattern, so plays are never joined to individual candidates. Agreeing at or above
a level means sharing a blocking key, so songs are counted per key combination and each play looks up a few of
those counts. The lookup costs the same for a title with a million songs as for one with two, and no song is dropped.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, product
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import is_play
from playmart.functions.numbers import finite_positive_or_null
from playmart.functions.text import null_if_empty, normalize_text
from playmart.operators.skew import skew_join
from playmart.session import run_concurrently
from playmart.storage import materialize

FIELDS = ("title", "artist", "duration")
AGREEMENT_LEVELS = ("different", "close", "equal")

# One agreement level per field, or None where a value is missing.
AgreementPattern = tuple[str | None, ...]
PatternCounts = dict[AgreementPattern, int]

_NULLABLE_LEVELS = (None, *AGREEMENT_LEVELS)
_PATTERNS: list[AgreementPattern] = list(product(_NULLABLE_LEVELS, repeat=len(FIELDS)))
_MISSING, _DIFFERENT, _CLOSE, _EQUAL = range(len(_NULLABLE_LEVELS))

# Two values are "close" if they share one of these keys: the title's prefix or suffix (a typo rarely
# changes both), the first credited artist, or the duration rounded to the nearest second.
_FUZZY_MATCH_KEYS: dict[str, Callable[[Column], list[Column]]] = {
    "title": lambda title: [F.left(title, F.lit(5)), F.right(title, F.lit(5))],
    "artist": lambda artist: [
        F.regexp_replace(
            artist, r"(?s)(,| [&(/]| (feat|ft|featuring|with|and|vs)\b).*", ""
        )
    ],
    "duration": lambda seconds: [F.round(seconds)],
}


@dataclass(frozen=True)
class LinkageModel:
    """Fitted linkage parameters. ``weights`` holds a likelihood ratio per field and level, non-decreasing in agreement.

    ``prior_odds`` is the odds of a given song being the match versus the play's song being absent from the catalog.
    """

    weights: dict[str, dict[str, float]]
    prior_odds: float

    def odds(self, pattern: AgreementPattern) -> float:
        """Return the posterior match odds for a pattern. Missing values do not affect the odds."""
        return self.prior_odds * prod(
            self.weights[field][level] for field, level in zip(FIELDS, pattern) if level
        )


def link_plays(events: DataFrame, songs: DataFrame) -> tuple[DataFrame, LinkageModel]:
    """Return every play with its most probable ``song_id`` and ``match_probability``, along with the fitted model.

    Candidates share the play's normalized title, or its artist and rounded duration, so an error in any one field
    is tolerated. Probabilities are normalized over all candidates and the case that the song is not in the catalog.
    A play without candidates gets a null song and probability 0. Each distinct (song, artist, length) is linked once.
    """
    spark = events.sparkSession
    mention = F.struct("song", "artist", "length").alias("mention")
    plays = events.filter(is_play()).select("ts", "userid", "sessionid", mention)
    mentions, records = run_concurrently(
        spark, lambda: _build_mentions(plays), lambda: _distinct_song_records(songs)
    )
    n_mentions = mentions.count()
    n_records = records.count()

    song_counts = materialize(_count_songs_by_pattern(mentions, records))
    cumulative_counts = _collect_pattern_counts(
        song_counts.groupBy("pattern").agg(F.sum("n_songs"))
    )
    candidate_counts = {
        pattern: max(
            sum(
                sign * cumulative_counts.get(term, 0)
                for term, sign in _inclusion_exclusion_terms(pattern)
            ),
            0,
        )
        for pattern in cumulative_counts
    }
    random_counts = _collect_pattern_counts(
        _sample_non_match_patterns(mentions, records, n_records)
        .groupBy("pattern")
        .count()
    )
    model = fit_linkage(candidate_counts, random_counts, n_mentions, n_records)

    links = mentions.select("id", "mention").join(
        _select_best_matches(song_counts, model), "id"
    )
    linked_plays = skew_join(plays, links, "mention", "left").select(
        F.col("ts").alias("start_time"),
        F.col("userid").alias("user_id"),
        F.col("sessionid").alias("session_id"),
        "mention.*",
        "song_id",
        F.coalesce("match_probability", F.lit(0.0)).alias("match_probability"),
    )
    return linked_plays, model


def fit_linkage(
    candidate_counts: PatternCounts,
    random_counts: PatternCounts,
    n_mentions: int,
    n_records: int,
) -> LinkageModel:
    """Estimate the model from counts of candidate pairs and random pairs per agreement pattern (at most 64)."""
    n_pairs = max(n_mentions * n_records, 1)
    weights = {}
    for field_index, field in enumerate(FIELDS):
        match_counts = {
            levels: n
            for levels, n in candidate_counts.items()
            if levels[:field_index] + levels[field_index + 1 :] == ("equal", "equal")
        }
        match_levels, random_levels, candidate_levels = (
            _count_levels(counts, field_index)
            for counts in (match_counts, random_counts, candidate_counts)
        )
        likelihood_ratios = []
        for level in AGREEMENT_LEVELS:
            m_probability = (match_levels[level] + 0.5) / (
                match_levels.total() + 0.5 * len(AGREEMENT_LEVELS)
            )
            # Random pairs rarely share a title, but the candidates include all pairs that do and give a lower bound.
            u_probability = max(
                random_levels[level] / max(random_levels.total(), 1),
                (candidate_levels[level] + 0.5) / n_pairs,
            )
            likelihood_ratios.append(m_probability / u_probability)
        weights[field] = dict(
            zip(
                reversed(AGREEMENT_LEVELS), accumulate(reversed(likelihood_ratios), min)
            )
        )
    n_matched = min(
        sum(n for levels, n in candidate_counts.items() if levels.count("equal") >= 2),
        n_mentions,
    )
    return LinkageModel(
        weights, (n_matched + 1) / (n_mentions - n_matched + 1) / max(n_records, 1)
    )


def _count_levels(counts: PatternCounts, field_index: int) -> Counter:
    return Counter(
        {
            level: sum(
                n for levels, n in counts.items() if levels[field_index] == level
            )
            for level in AGREEMENT_LEVELS
        }
    )


def _collect_pattern_counts(counts: DataFrame) -> PatternCounts:
    return {_PATTERNS[pattern_index]: n for pattern_index, n in counts.collect()}


def _encode_pattern(level_codes: list[Column]) -> Column:
    title, artist, duration = level_codes
    return (
        (title * len(_NULLABLE_LEVELS) + artist) * len(_NULLABLE_LEVELS) + duration
    ).alias("pattern")


def _is_candidate(pattern: AgreementPattern) -> bool:
    title, artist, duration = pattern
    return title == "equal" or (artist == "equal" and duration in ("close", "equal"))


def _inclusion_exclusion_terms(
    pattern: AgreementPattern,
) -> Iterator[tuple[AgreementPattern, int]]:
    """Yield the (pattern, sign) terms that convert cumulative ("at least") counts into this pattern's exact count."""
    level_choices = [
        AGREEMENT_LEVELS[AGREEMENT_LEVELS.index(level) :][:2] if level else [None]
        for level in pattern
    ]
    for term in product(*level_choices):
        yield term, (-1) ** sum(
            level != term_level for level, term_level in zip(pattern, term)
        )


def _comparison_columns(
    title_col: str, artist_col: str, duration_col: str
) -> list[Column]:
    values = [
        *[
            null_if_empty(normalize_text(F.col(text_col)))
            for text_col in (title_col, artist_col)
        ],
        finite_positive_or_null(F.col(duration_col)),
    ]
    return [value.alias(field) for field, value in zip(FIELDS, values)]


def _build_mentions(plays: DataFrame) -> DataFrame:
    fields = _comparison_columns("mention.song", "mention.artist", "mention.length")
    mentions = plays.select("mention").distinct().select("*", *fields)
    return materialize(mentions.withColumn("id", F.monotonically_increasing_id()))


def _distinct_song_records(songs: DataFrame) -> DataFrame:
    fields = _comparison_columns("title", "artist_name", "duration")
    return materialize(
        songs.filter(F.col("song_id").isNotNull()).select("song_id", *fields).distinct()
    )


def _blocking_keys(field: str, of_mention: bool) -> Column:
    """Build a field's blocking keys and agreement levels. A match on either of two keys uses inclusion-exclusion."""

    def build_key(level_code: int, name: str, *parts: Column, sign: int = 1) -> Column:
        key_hash = F.xxhash64(F.lit(name), *parts)
        return F.struct(
            F.lit(level_code).alias("grade"),
            key_hash.alias("key"),
            F.lit(sign).alias("sign"),
        )

    value = F.col(field)
    fuzzy_keys = _FUZZY_MATCH_KEYS[field](value)
    non_null_keys = [build_key(_DIFFERENT, "any"), build_key(_EQUAL, "equal", value)]
    non_null_keys += [
        build_key(_CLOSE, f"close {n}", part) for n, part in enumerate(fuzzy_keys)
    ]
    non_null_keys += (
        [build_key(_CLOSE, "both", *fuzzy_keys, sign=-1)]
        if len(fuzzy_keys) == 2
        else []
    )
    null_keys = [build_key(_MISSING, "none")]
    if of_mention:
        non_null_keys = [*non_null_keys, *null_keys]
        null_keys = [*null_keys, build_key(_MISSING, "any")]
    return F.when(value.isNull(), F.array(*null_keys)).otherwise(
        F.array(*non_null_keys)
    )


def _blocking_key_combinations(
    df: DataFrame, id_col: str, of_mention: bool
) -> DataFrame:
    """Explode each row into the key combinations that define a candidate: at most 17 per record and 26 per mention."""
    combinations = df.select(
        id_col, *[_blocking_keys(field, of_mention).alias(field) for field in FIELDS]
    )
    for field in FIELDS:
        combinations = combinations.withColumn(field, F.explode(field))
    combinations = combinations.select(
        id_col,
        _encode_pattern([F.col(field)["grade"] for field in FIELDS]),
        prod(F.col(field)["sign"] for field in FIELDS).alias("sign"),
        *[F.col(field)["key"].alias(field) for field in FIELDS],
    )
    return combinations.filter(
        F.col("pattern").isin(
            [n for n, pattern in enumerate(_PATTERNS) if _is_candidate(pattern)]
        )
    )


def _count_songs_by_pattern(mentions: DataFrame, records: DataFrame) -> DataFrame:
    """Return signed counts and the minimum id of the songs agreeing at or above each ``pattern``, per mention ``id``."""
    catalog_keys = (
        _blocking_key_combinations(records, "song_id", of_mention=False)
        .select(*FIELDS, "song_id")
        .distinct()
    )
    counts = catalog_keys.groupBy(*FIELDS).agg(
        F.count("*").alias("n_songs"), F.min("song_id").alias("song_id")
    )
    matches = skew_join(
        _blocking_key_combinations(mentions, "id", of_mention=True),
        counts,
        FIELDS,
        exploded=True,
    )
    return matches.select(
        "id", "pattern", (F.col("sign") * F.col("n_songs")).alias("n_songs"), "song_id"
    )


def _select_best_matches(song_counts: DataFrame, model: LinkageModel) -> DataFrame:
    """Select each mention's most probable song. Counts are cumulative, so each adds only its pattern's incremental odds."""
    incremental_odds = dict.fromkeys(_PATTERNS, 0.0)
    for pattern in filter(_is_candidate, _PATTERNS):
        for term, sign in _inclusion_exclusion_terms(pattern):
            incremental_odds[term] += sign * model.odds(pattern)
    odds = F.lit([model.odds(pattern) for pattern in _PATTERNS])[F.col("pattern")]
    total_odds = F.sum(
        F.col("n_songs") * F.lit(list(incremental_odds.values()))[F.col("pattern")]
    )
    return song_counts.groupBy("id").agg(
        F.min(F.struct(-odds, "song_id"))["song_id"].alias("song_id"),
        (F.max(odds) / (F.greatest(total_odds, F.max(odds)) + 1)).alias(
            "match_probability"
        ),
    )


def _sample_non_match_patterns(
    mentions: DataFrame, records: DataFrame, n_records: int
) -> DataFrame:
    """Return patterns for about one random record per mention, paired by hashing both into ``n_records`` buckets."""
    n_buckets = F.lit(max(n_records, 1))
    bucketed_records = records.select(
        F.struct(*FIELDS).alias("record"),
        F.pmod(F.xxhash64(*records.columns), n_buckets).alias("lot"),
    )
    level_codes = []
    for field, get_fuzzy_keys in _FUZZY_MATCH_KEYS.items():
        mention_value, record_value = F.col(field), F.col("record")[field]
        is_close = F.array_contains(
            F.array(
                *[
                    a == b
                    for a, b in zip(
                        get_fuzzy_keys(mention_value), get_fuzzy_keys(record_value)
                    )
                ]
            ),
            True,
        )
        agreement = F.when(mention_value == record_value, _EQUAL).when(is_close, _CLOSE)
        level_codes.append(
            agreement.when(mention_value != record_value, _DIFFERENT).otherwise(
                _MISSING
            )
        )
    random_pairs = mentions.withColumn(
        "lot", F.pmod(F.xxhash64("mention"), n_buckets)
    ).join(bucketed_records, "lot")
    return random_pairs.select(_encode_pattern(level_codes))
