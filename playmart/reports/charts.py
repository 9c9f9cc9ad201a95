"""Rankings of the most played songs and artists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import week_start
from playmart.functions.events import signed_in_user_id
from playmart.operators.ranking import top_k_per_group
from playmart.operators.skew import skew_join
from playmart.plans.star import artist_names
from playmart.reports.facts import Facts
from playmart.storage import materialize


def weekly_song_chart(facts: Facts, size: int = 10) -> DataFrame:
    """Return each week's top songs by fact row count, with distinct listener counts and the previous week's rank.

    To avoid ranking a full week, the previous rank is computed as one plus the number of higher-ranked songs.
    Listeners are counted only for the top songs.
    """
    chart_keys = ["week_start", "song_id"]
    week = week_start(F.col("ts")).alias("week_start")
    counts = materialize(facts.counted([week], ["song_id"]))
    weekly_plays = counts.groupBy(chart_keys).agg(F.sum("weight").alias("n_plays"))
    chart = materialize(
        top_k_per_group(
            weekly_plays,
            ["week_start"],
            [F.desc("n_plays"), "song_id"],
            size,
            "chart_rank",
        )
    )

    listener_counts = (
        facts.plays_behind(
            counts.join(chart, chart_keys, "left_semi"),
            [week, "userid"],
            on=["week_start"],
        )
        .select(*chart_keys, "title", signed_in_user_id().alias("listener"))
        .distinct()
        .groupBy(chart_keys)
        .agg(
            F.min("title").alias("title"),
            F.count_distinct("listener").alias("n_listeners"),
        )
    )

    previous_week_keys = chart.select(
        F.date_sub("week_start", 7).alias("week_start"), "song_id"
    )
    previous_week_plays = materialize(
        weekly_plays.join(previous_week_keys, chart_keys, "left_semi")
    )
    candidates = weekly_plays.select(
        "week_start",
        F.col("song_id").alias("rival_id"),
        F.col("n_plays").alias("rival_plays"),
    )
    ranks_higher = (F.col("rival_plays") > F.col("n_plays")) | (
        (F.col("rival_plays") == F.col("n_plays"))
        & (F.col("rival_id") < F.col("song_id"))
    )
    previous_ranks = (
        skew_join(candidates, previous_week_plays, "week_start", like=counts)
        .groupBy(F.date_add("week_start", 7).alias("week_start"), "song_id")
        .agg((F.count_if(ranks_higher) + 1).cast("int").alias("previous_rank"))
    )
    return (
        chart.join(listener_counts, chart_keys)
        .join(previous_ranks, chart_keys, "left")
        .select(
            "week_start",
            "chart_rank",
            "song_id",
            "title",
            "n_plays",
            "n_listeners",
            "previous_rank",
        )
    )


def top_artists_by_location(facts: Facts, size: int = 5) -> DataFrame:
    """Return the top artists by fact row count per listener location, with their share of the location's total."""
    plays = facts.counted(["location"], ["artist_id"]).dropna(
        subset=["location", "artist_id"]
    )
    counts = plays.groupBy("location", "artist_id").agg(
        F.sum("weight").alias("n_plays")
    )
    location_totals = counts.groupBy("location").agg(F.sum("n_plays").alias("n_local"))
    top_artists = top_k_per_group(
        counts, ["location"], [F.desc("n_plays"), "artist_id"], size, "artist_rank"
    )
    return (
        top_artists.join(location_totals, "location")
        .join(artist_names(facts.artists), "artist_id", "left")
        .withColumn("share", F.col("n_plays") / F.col("n_local"))
        .select(
            "location", "artist_rank", "artist_id", "artist_name", "n_plays", "share"
        )
    )
