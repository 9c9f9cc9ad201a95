"""Current-state dimensions with exactly one row per key, so joins from the fact table don't double count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import is_timestamped_play
from playmart.functions.songs import artist_coordinates
from playmart.functions.text import null_if_empty
from playmart.operators.ranking import greatest_per_key
from playmart.plans import star
from playmart.warehouse.catalog import Warehouse
from playmart.warehouse.layout import ARTISTS, SONGS, USERS, dimension

CURRENT_USERS = dimension("current_users", USERS.columns | {"last_ts": "bigint"})
CURRENT_SONGS = dimension(
    "current_songs",
    SONGS.columns | {"delivered_at": "timestamp_ntz", "file_path": "string"},
)
CURRENT_ARTISTS = dimension(
    "current_artists", ARTISTS.columns | {"n_records": "bigint", "n_names": "bigint"}
)

# Sort order for deduplicating songs. Catalog records have a null delivered_at, so any update takes precedence.
SONG_PRECEDENCE = (
    "delivered_at",
    "file_path",
    "year",
    "duration",
    "title",
    "artist_id",
)
_USER_PRECEDENCE = ("last_ts", "level", "last_name", "first_name", "gender")


def upsert_users(warehouse: Warehouse, events: DataFrame) -> None:
    """Upsert each user's attributes from their latest play. A late-arriving play never overwrites a newer one."""
    table = warehouse.table(CURRENT_USERS)
    plays = events.filter(is_timestamped_play() & F.col("userid").isNotNull())
    updates = (
        plays.select(*star.user_attributes(), "ts")
        .groupBy(*USERS.columns)
        .agg(F.max("ts").alias("last_ts"))
    )
    table.revise(
        greatest_per_key(table.read().unionByName(updates), "user_id", _USER_PRECEDENCE)
    )


def merge_songs(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Merge catalog records, or updates with ``delivered_at`` and ``file_path``, into the current songs.

    The highest-precedence record overwrites all of a song's values, even with nulls. Returns every song with its
    merge ``action``: 'inserted', 'updated' or 'unchanged'. The returned DataFrame is valid until the next merge.
    """
    table = warehouse.table(CURRENT_SONGS)
    existing = table.read()
    lineage_cols = [
        column for column in ("delivered_at", "file_path") if column in records.columns
    ]
    updates = records.filter(F.col("song_id").isNotNull()).select(
        *star.song_attributes(), *lineage_cols
    )
    table.revise(
        greatest_per_key(
            existing.unionByName(updates, allowMissingColumns=True),
            "song_id",
            SONG_PRECEDENCE,
        )
    )

    values = F.struct("title", "artist_id", "year", "duration")
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("old") == values, "unchanged")
        .otherwise("updated")
    )
    compared = table.read().join(
        existing.select("song_id", values.alias("old")), "song_id", "left"
    )
    return compared.select(*SONGS.columns, action.alias("action"))


def consolidate_artists(warehouse: Warehouse, songs: DataFrame) -> None:
    """Write one row per artist, with the most frequent name, location and coordinates across its records.

    Records are weighted equally. Empty strings and invalid coordinates are ignored, and ties go to the smallest value.
    """
    records = songs.filter(F.col("artist_id").isNotNull()).select(
        "artist_id",
        null_if_empty(F.col("artist_name")).alias("name"),
        null_if_empty(F.col("artist_location")).alias("location"),
        artist_coordinates().alias("position"),
    )
    attributes = ("name", "location", "position")
    counts = records.groupingSets(
        [["artist_id", attribute] for attribute in attributes], *records.columns
    ).count()
    modes = [
        F.min(
            F.when(F.col(attribute).isNotNull(), F.struct(-F.col("count"), attribute))
        )[attribute].alias(attribute)
        for attribute in attributes
    ]
    n_records = F.call_function("div", F.sum("count"), F.lit(len(attributes)))
    artists = counts.groupBy("artist_id").agg(
        *modes, n_records.alias("n_records"), F.count("name").alias("n_names")
    )
    warehouse.table(CURRENT_ARTISTS).replace(artists.select("*", "position.*"))
