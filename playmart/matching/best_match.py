"""Build a fact table with exactly one row per play, using the best match on title, artist and duration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import is_timestamped_play
from playmart.functions.numbers import finite_or_null
from playmart.matching.candidates import (
    CANDIDATE_LIST_SIZE,
    candidate_record,
    with_candidates,
)
from playmart.plans import star
from playmart.warehouse.layout import SONGPLAY_COLUMNS


def best_match_songplays(
    events: DataFrame, songs: DataFrame, list_size: int = CANDIDATE_LIST_SIZE
) -> DataFrame:
    """Return each timestamped play with its best match, if any, and ``match_kind``: 'title_artist', 'title' or 'none'.

    Candidates are ranked by exact artist name match, then closest duration, then lowest ids. ``list_size`` affects
    only the execution strategy, never the result.
    """
    plays = events.filter(is_timestamped_play()).select(
        *star.play_attributes(),
        "artist",
        finite_or_null(F.col("length")).alias("length")
    )
    records = star.matchable_songs(songs).select("title", candidate_record())
    best_match = F.col("best")
    match_kind = (
        F.when(best_match.isNull(), "none")
        .when(best_match["other_artist"], "title")
        .otherwise("title_artist")
    )
    return (
        with_candidates(plays, records, "title", list_size)
        .withColumn("best", F.array_min(F.transform("candidates", _candidate_sort_key)))
        .select("*", "best.record.song_id", "best.record.artist_id")
        .select(*SONGPLAY_COLUMNS, match_kind.alias("match_kind"))
    )


def _candidate_sort_key(record: Column) -> Column:
    """Build a struct that sorts a play's candidates from best to worst."""
    same_artist = F.coalesce(record["artist_name"] == F.col("artist"), F.lit(False))
    duration_diff = F.abs(record["duration"] - F.col("length"))
    return F.struct(
        (~same_artist).alias("other_artist"),
        duration_diff.isNull(),
        duration_diff,
        record.alias("record"),
    )
