"""Export the fact table and its dimensions as one denormalized table, for reporting tools that can't join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import utc_date, utc_timestamp
from playmart.functions.events import is_play, is_timestamped_play
from playmart.operators.skew import repartition_with_salt, skew_join
from playmart.plans import star
from playmart.warehouse.catalog import Warehouse
from playmart.warehouse.layout import FACTS, TableSpec

WIDE_SONGPLAYS = TableSpec(
    FACTS,
    "wide_songplays",
    {
        "played_at": "timestamp_ntz",
        "year": "int",
        "month": "int",
        "user_id": "string",
        "gender": "string",
        "level": "string",
        "song_id": "string",
        "title": "string",
        "duration": "double",
        "artist_id": "string",
        "artist_name": "string",
    },
    partition_by=("year", "month"),
)


def wide_songplays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Build the denormalized table, with one row per fact row.

    Dimension keys are not unique, so each attribute is first aggregated to one value per key. Song and artist
    attributes are joined to the catalog, which is much smaller than the plays.
    """
    durations = songs.groupBy("song_id").agg(F.max("duration").alias("duration"))
    catalog = star.matchable_songs(songs).select("title", "song_id", "artist_id")
    songs_with_duration = skew_join(catalog, durations, "song_id")
    enriched_songs = skew_join(
        songs_with_duration, star.artist_names(songs), "artist_id", "left", like=catalog
    )

    genders = (
        events.filter(is_play()).groupBy("userid").agg(F.min("gender").alias("gender"))
    )
    plays = events.filter(is_timestamped_play()).select(
        F.col("song").alias("title"), "ts", "userid", "level"
    )
    wide = skew_join(
        skew_join(plays, genders, "userid", "left"), enriched_songs, "title", like=plays
    )
    time_cols = {"played_at": utc_timestamp(F.col("ts"))} | _partition_columns()
    return (
        wide.withColumns(time_cols)
        .withColumnRenamed("userid", "user_id")
        .select(*WIDE_SONGPLAYS.columns)
    )


def export_wide_songplays(
    warehouse: Warehouse, events: DataFrame, songs: DataFrame
) -> None:
    """Overwrite the denormalized table, writing as few files per year/month partition as its size allows."""
    plays_with_month = events.filter(is_timestamped_play()).withColumns(
        _partition_columns()
    )
    repartitioned = repartition_with_salt(
        wide_songplays(events, songs),
        WIDE_SONGPLAYS.partition_by,
        like=plays_with_month,
    )
    warehouse.table(WIDE_SONGPLAYS).replace(repartitioned)


def _partition_columns() -> dict[str, Column]:
    play_date = utc_date(F.col("ts"))
    return {"year": F.year(play_date), "month": F.month(play_date)}
