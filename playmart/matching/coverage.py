"""Coverage and fan-out metrics for the exact title join, computed from per-title counts without building fact rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import utc_date
from playmart.functions.events import is_play, is_timestamped_play, signed_in_user_id
from playmart.functions.numbers import total
from playmart.operators.skew import skew_join
from playmart.plans.star import record_counts
from playmart.storage import materialize


def daily_match_rate(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Count the plays per day that match zero, one or multiple records, and the fact rows they produce."""
    plays = events.filter(is_timestamped_play())
    daily_title_counts = plays.groupBy(
        utc_date(F.col("ts")).alias("play_date"), F.col("song").alias("title")
    ).count()
    n_plays = F.col("count")
    n_records = F.coalesce("n_records", F.lit(0))
    return (
        daily_title_counts.join(record_counts(songs), "title", "left")
        .groupBy("play_date")
        .agg(
            F.sum(n_plays).alias("n_plays"),
            total(F.when(n_records == 0, n_plays)).alias("n_unmatched"),
            total(F.when(n_records == 1, n_plays)).alias("n_single"),
            total(F.when(n_records > 1, n_plays)).alias("n_multiple"),
            F.sum(n_plays * n_records).alias("n_fact_rows"),
        )
        .withColumn(
            "match_rate", (F.col("n_plays") - F.col("n_unmatched")) / F.col("n_plays")
        )
    )


def title_fanout(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return played titles that match multiple records, with each title's share of the excess fact rows."""
    duplicate_titles = (
        record_counts(songs, "song_id")
        .groupBy("title")
        .agg(F.sum("n_records").alias("n_records"), F.count("*").alias("n_songs"))
        .filter(F.col("n_records") > 1)
    )
    play_counts = (
        events.filter(is_timestamped_play())
        .groupBy(F.col("song").alias("title"))
        .agg(F.count("*").alias("n_plays"))
    )
    n_fact_rows = F.col("n_plays") * F.col("n_records")
    fanout = materialize(play_counts.join(duplicate_titles, "title")).withColumns(
        {"n_fact_rows": n_fact_rows, "n_excess_rows": n_fact_rows - F.col("n_plays")}
    )
    return fanout.withColumn(
        "excess_share",
        F.col("n_excess_rows") / fanout.agg(F.sum("n_excess_rows")).scalar(),
    )


def unmatched_titles(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return played titles missing from the fact table, with the cause and their play and listener counts."""
    catalog_titles = songs.groupBy(F.col("title").alias("song")).agg(
        F.count("song_id").alias("n_with_id")
    )
    cause = F.when(F.col("n_with_id").isNull(), "not_in_catalog").when(
        F.col("n_with_id") == 0, "no_song_id"
    )
    plays = events.filter(is_play() & F.col("song").isNotNull()).select(
        "song", "userid", "ts"
    )
    return (
        skew_join(plays, catalog_titles, "song", "left")
        .filter(cause.isNotNull())
        .groupBy("song", cause.alias("cause"))
        .agg(
            F.count("*").alias("n_plays"),
            F.count_distinct(signed_in_user_id()).alias("n_listeners"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
