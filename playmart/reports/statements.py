"""Reports on a fully loaded star schema. They do not read source or staging tables, or match on titles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.calendar import utc_date
from playmart.functions.events import is_paid
from playmart.functions.numbers import finite_positive_or_null, total
from playmart.functions.text import null_if_empty
from playmart.operators.skew import skew_join
from playmart.plans.incremental import with_batch
from playmart.warehouse.catalog import Warehouse
from playmart.warehouse.layout import ARTISTS, SONGPLAYS, SONGS, USERS

_STATEMENT_KEYS = ["year", "month", "artist_id"]


def monthly_artist_statement(warehouse: Warehouse) -> DataFrame:
    """Return each artist's monthly plays, listening time, and counts of total, new and ever-paid listeners.

    Dimension keys are not unique, so each dimension is deduplicated by key and joined only after the facts are
    aggregated. Year and month are derived from the start time as in the time dimension, avoiding the largest join.
    """
    play_date = utc_date(F.col("start_time"))
    facts = warehouse.read(SONGPLAYS).filter(F.col("artist_id").isNotNull())
    facts = facts.withColumns({"year": F.year(play_date), "month": F.month(play_date)})

    durations = (
        warehouse.read(SONGS)
        .groupBy("song_id")
        .agg(F.max(finite_positive_or_null(F.col("duration"))).alias("seconds"))
    )
    play_counts = skew_join(
        facts.groupBy(*_STATEMENT_KEYS, "song_id").count(),
        durations,
        "song_id",
        "left",
        like=facts,
    )

    paid_users = (
        warehouse.read(USERS)
        .filter(is_paid())
        .select("user_id", F.lit(True).alias("has_paid"))
        .distinct()
    )
    n_prior_months = (
        F.row_number().over(
            Window.partitionBy("user_id", "artist_id").orderBy("year", "month")
        )
        - 1
    )
    # Grouping by the raw user_id column would reuse the table's bucketing and skew a shared account onto one task.
    activity = (
        facts.select(*_STATEMENT_KEYS, null_if_empty(F.col("user_id")).alias("user_id"))
        .dropna(subset=["user_id"])
        .distinct()
    )
    listeners = skew_join(
        activity.withColumn("is_new", n_prior_months == 0),
        paid_users,
        "user_id",
        "left",
        like=facts,
    )

    totals = (
        play_counts.unionByName(listeners, allowMissingColumns=True)
        .groupBy(_STATEMENT_KEYS)
        .agg(
            F.sum("count").alias("n_plays"),
            total(F.col("count") * F.col("seconds")).alias("play_seconds"),
            F.count("user_id").alias("n_listeners"),
            F.count_if("is_new").alias("n_new_listeners"),
            F.count("has_paid").alias("n_ever_paid"),
        )
    )
    artist_names = (
        warehouse.read(ARTISTS)
        .groupBy("artist_id")
        .agg(F.min("name").alias("artist_name"))
    )
    return totals.join(artist_names, "artist_id", "left").select(
        *_STATEMENT_KEYS, "artist_name", *totals.columns[len(_STATEMENT_KEYS) :]
    )


def user_storage(warehouse: Warehouse) -> DataFrame:
    """Count each user's fact rows and the batches and files they span. High file counts call for compaction."""
    facts = warehouse.read(SONGPLAYS).withColumn("file", F.input_file_name())
    return (
        with_batch(warehouse, facts)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("start_time").alias("first_start_time"),
            F.max("start_time").alias("last_start_time"),
            F.count_distinct("batch").alias("n_batches"),
            F.count_distinct("file").alias("n_files"),
        )
    )
