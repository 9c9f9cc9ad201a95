"""Fallback matching for played titles that have no exact match in the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import is_play
from playmart.functions.text import normalize_text
from playmart.operators.edit_distance import edit_distance_join
from playmart.operators.skew import HotKeys, skew_join
from playmart.plans.star import matchable_songs
from playmart.storage import materialize


def normalized_title_match(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Find unmatched titles that equal a catalog title after normalizing case, whitespace and Unicode form."""
    unmatched = _count_unmatched_plays(
        events.filter(is_play() & F.col("song").isNotNull()).select("song"), songs
    )
    records = matchable_songs(songs).select("title", "song_id")
    titles = (
        records.select("title")
        .distinct()
        .withColumn("normal_title", normalize_text(F.col("title")))
    )
    normalized_lookup = (
        skew_join(records, titles.filter(F.col("normal_title") != ""), "title")
        .select("normal_title", "song_id")
        .distinct()
        .groupBy("normal_title")
        .agg(F.count("*").alias("n_songs"), F.min("song_id").alias("song_id"))
    )
    recovered = unmatched.withColumn(
        "normal_title", normalize_text(F.col("song"))
    ).join(normalized_lookup, "normal_title")
    return recovered.select("song", "normal_title", "n_plays", "n_songs", "song_id")


def fuzzy_title_match(
    events: DataFrame, songs: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Match each unmatched (artist, song) to that artist's closest title within ``max_distance`` edits."""
    plays = events.filter(
        is_play() & F.col("artist").isNotNull() & (F.col("song") != "")
    )
    unmatched = materialize(
        _count_unmatched_plays(plays.select("artist", "song"), songs)
    )
    records = matchable_songs(songs).withColumnRenamed("artist_name", "artist")
    titles = records.groupBy("artist", "title").agg(F.min("song_id").alias("song_id"))
    return (
        edit_distance_join(
            unmatched,
            titles,
            HotKeys.of(records, ["artist"]),
            "song",
            "title",
            max_distance,
        )
        .groupBy("artist", "song", "n_plays")
        .agg(F.min(F.struct("distance", "song_id", "title")).alias("best"))
        .select(
            "artist", "song", "best.song_id", "best.title", "best.distance", "n_plays"
        )
    )


def _count_unmatched_plays(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the distinct rows of ``plays`` with no matching catalog title, with their count as ``n_plays``."""
    titles = (
        matchable_songs(songs)
        .select(F.col("title").alias("song"))
        .distinct()
        .withColumn("known", F.lit(True))
    )
    play_counts = plays.groupBy(plays.columns).agg(F.count("*").alias("n_plays"))
    # Avoid an anti join: the optimizer would push it below the aggregation and shuffle every play.
    return (
        skew_join(play_counts, titles, "song", "left", like=plays)
        .filter(F.col("known").isNull())
        .drop("known")
    )
