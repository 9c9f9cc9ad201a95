"""Distribution of plays across the catalog by release decade, artist origin and artist."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.numbers import total
from playmart.functions.songs import artist_coordinates, release_year
from playmart.reports.facts import Facts

UNKNOWN_DECADE = -1


def release_decade_mix(facts: Facts) -> DataFrame:
    """Count fact rows by level and release decade, using each song's latest known release year."""
    plays = facts.counted(["level"], ["song_id"]).filter(F.col("level").isNotNull())
    decade = F.coalesce(
        (F.floor(F.max(release_year()) / 10) * 10).cast("int"), F.lit(UNKNOWN_DECADE)
    )
    counts = (
        plays.groupBy("level", "song_id")
        .agg(F.sum("weight").alias("weight"))
        .join(facts.songs.groupBy("song_id").agg(decade.alias("decade")), "song_id")
        .groupBy("level", "decade")
        .agg(F.sum("weight").alias("n_plays"), F.count("*").alias("n_songs"))
    )
    return counts.withColumn(
        "share", F.col("n_plays") / F.sum("n_plays").over(Window.partitionBy("level"))
    )


def artist_origin_grid(facts: Facts, degrees: int = 5) -> DataFrame:
    """Count artists and fact rows per grid cell, keyed by its south-west corner. Each artist maps to one cell."""
    geolocated = facts.artists.select(
        "artist_id", artist_coordinates().alias("position")
    ).dropna()
    positions = geolocated.groupBy("artist_id").agg(F.min("position").alias("position"))
    plays = (
        facts.counted([], ["artist_id"])
        .groupBy("artist_id")
        .agg(F.sum("weight").alias("weight"))
    )
    cell_cols = [
        (F.floor(F.col("position")[axis] / degrees) * degrees).cast("int").alias(name)
        for axis, name in (("latitude", "cell_lat"), ("longitude", "cell_lon"))
    ]
    return (
        positions.join(plays, "artist_id", "left")
        .groupBy(cell_cols)
        .agg(
            F.count("*").alias("n_artists"),
            F.count("weight").alias("n_played_artists"),
            total("weight").alias("n_plays"),
        )
    )


def catalog_coverage_by_artist(facts: Facts) -> DataFrame:
    """Return each artist's total and unplayed song counts, share of songs played, and latest play timestamp."""
    by_artist = facts.last_plays().groupBy("artist_id")
    return by_artist.agg(
        F.count("*").alias("n_songs"),
        F.count_if(F.col("ts").isNull()).alias("n_unplayed"),
        (F.count("ts") / F.count("*")).alias("played_share"),
        F.max("ts").alias("last_played_ts"),
    )
