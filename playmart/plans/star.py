"""Transformations that build the fact and dimension tables of the star schema.

``events`` are parsed log rows or staged plays, and ``songs`` are parsed or staged song records. Nothing here
reads or writes a table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import calendar_fields
from playmart.functions.events import is_play, is_timestamped_play
from playmart.operators.skew import Sample, skew_join
from playmart.warehouse.layout import (
    ARTISTS,
    SONGPLAY_COLUMNS,
    SONGS,
    TIME,
    USERS,
    TableSpec,
)


def staged_plays(events: DataFrame) -> DataFrame:
    """Filter events to plays and add ``start_time`` and its calendar fields."""
    return events.filter(is_play()).withColumns(calendar_fields(F.col("ts")))


def matchable_songs(songs: DataFrame) -> DataFrame:
    """Return the song records that can be joined to a play: those with a non-null ``song_id`` and ``title``."""
    return songs.filter(F.col("song_id").isNotNull() & F.col("title").isNotNull())


def record_counts(songs: DataFrame, *columns: str) -> DataFrame:
    """Count matchable records per title and ``columns``. ``n_records`` is the join fan-out for one play."""
    return (
        matchable_songs(songs)
        .groupBy("title", *columns)
        .agg(F.count("*").alias("n_records"))
    )


def play_attributes() -> list[Column]:
    """Return the play columns aliased to their fact table names, plus the ``title`` join key."""
    return [
        F.col("song").alias("title"),
        F.col("ts").alias("start_time"),
        F.col("userid").alias("user_id"),
        F.col("level"),
        F.col("sessionid").alias("session_id"),
        F.col("location"),
        F.col("useragent").alias("user_agent"),
    ]


def songplays(events: DataFrame, songs: DataFrame, *carried: str) -> DataFrame:
    """Build fact rows without the surrogate key: one per timestamped play and song record with the same title.

    The log has no song id, so the exact title is the only join key. Shared titles and duplicate records cause
    fan-out, and unmatched plays are dropped. ``carried`` names extra event columns to pass through.
    """
    return join_by_title(
        events.filter(is_timestamped_play()).select(*play_attributes(), *carried),
        songs,
        carried=carried,
    )


def songplays_missing_start_time(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the joined rows excluded from the fact table because the required ``start_time`` is null."""
    return join_by_title(
        events.filter(is_play() & F.col("ts").isNull()).select(play_attributes()), songs
    )


def join_by_title(
    plays: DataFrame,
    songs: DataFrame,
    like: Sample | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Join rows of ``play_attributes`` to every matchable song record with the same title."""
    records = matchable_songs(songs).select("title", "song_id", "artist_id")
    return skew_join(plays, records, "title", like=like).select(
        *SONGPLAY_COLUMNS, *carried
    )


def user_attributes() -> list[Column]:
    return [
        F.col("userid").alias("user_id"),
        F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"),
        F.col("gender"),
        F.col("level"),
    ]


def song_attributes() -> list[Column]:
    """Return the song dimension columns. ``year`` is truncated to an integer, or null on overflow."""
    year = F.col("year").try_cast("int").alias("year")
    return [
        F.col("song_id"),
        F.col("title"),
        F.col("artist_id"),
        year,
        F.col("duration"),
    ]


def build_users_dimension(events: DataFrame) -> DataFrame:
    """Return the distinct user records in play events. A change of level or name adds a row."""
    return (
        events.filter(is_play() & F.col("userid").isNotNull())
        .select(user_attributes())
        .distinct()
    )


def build_songs_dimension(songs: DataFrame) -> DataFrame:
    """Return the distinct song records, including songs with no plays."""
    return (
        songs.filter(F.col("song_id").isNotNull()).select(song_attributes()).distinct()
    )


def build_artists_dimension(songs: DataFrame) -> DataFrame:
    """Return the distinct artist records. Each spelling variant adds a row."""
    attributes = [
        F.col(f"artist_{name}").alias(name)
        for name in ("name", "location", "latitude", "longitude")
    ]
    return (
        songs.filter(F.col("artist_id").isNotNull())
        .select("artist_id", *attributes)
        .distinct()
    )


def artist_names(songs: DataFrame) -> DataFrame:
    """Return the minimum ``artist_name`` per ``artist_id``, so that joins to the result never fan out."""
    return songs.groupBy("artist_id").agg(F.min("artist_name").alias("artist_name"))


def build_time_dimension(events: DataFrame) -> DataFrame:
    """Return the distinct play start times. Calendar fields are added last so that only one column is shuffled."""
    timestamps = events.filter(is_timestamped_play()).select("ts").distinct()
    return timestamps.withColumns(calendar_fields(F.col("ts"))).drop("ts")


def build_dimensions(events: DataFrame, songs: DataFrame) -> dict[TableSpec, DataFrame]:
    return {
        USERS: build_users_dimension(events),
        SONGS: build_songs_dimension(songs),
        ARTISTS: build_artists_dimension(songs),
        TIME: build_time_dimension(events),
    }
