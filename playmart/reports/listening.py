"""Play metrics aggregated by time, level, location and user."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.calendar import hour_of_day, month_start, weekday
from playmart.functions.events import is_paid, signed_in_user_id
from playmart.functions.numbers import total
from playmart.reports.facts import Facts
from playmart.session import partition_count_for
from playmart.storage import materialize

# Each cube task holds up to eight subtotals per input row.
_CUBE_ROWS_PER_TASK = 50_000


def plays_by_weekday_hour(facts: Facts) -> DataFrame:
    """Count fact rows, paid fact rows and listeners for all 168 hours of the week, including hours with no plays."""
    slot_cols = [
        weekday(F.col("ts")).alias("weekday"),
        hour_of_day(F.col("ts")).alias("hour"),
    ]
    plays = facts.weighted([*slot_cols, "level", "userid"])
    all_slots = plays.sparkSession.range(7 * 24, numPartitions=1).select(
        (F.col("id") / 24).cast("int").alias("weekday"),
        (F.col("id") % 24).cast("int").alias("hour"),
    )
    counts = (
        plays.filter(F.col("hour").isNotNull())
        .unionByName(all_slots, allowMissingColumns=True)
        .groupBy("weekday", "hour")
        .agg(
            total("weight").alias("n_plays"),
            total(F.when(is_paid(), F.col("weight"))).alias("n_paid"),
            F.count_distinct(signed_in_user_id()).alias("n_listeners"),
        )
    )
    total_plays = F.sum("n_plays").over(Window.partitionBy())
    return counts.withColumn(
        "share", F.coalesce(F.try_divide("n_plays", total_plays), F.lit(0.0))
    )


def plays_cube(facts: Facts) -> DataFrame:
    """Compute a cube of exact play, listener and song counts over month, level and location.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (month = 4, level = 2, location = 1), which distinguishes
    subtotals from actual nulls. Plays are pre-aggregated to one row per cell and listener or song, then partitioned
    by listener or song. Subtotals are deduplicated within each partition, so the 8x exploded rows are never
    shuffled. The partition count scales with the row count to keep memory use per task stable.
    """
    dimensions = ["play_month", "level", "location"]
    play_cols = [
        month_start(F.col("ts")).alias("play_month"),
        "level",
        "location",
        "userid",
    ]
    members = F.stack(
        F.lit(2), F.lit(False), signed_in_user_id(), F.lit(True), F.col("song_id")
    ).alias("is_song", "member")
    per_cell = materialize(
        facts.weighted(play_cols, ["song_id"])
        .select(*dimensions, "weight", members)
        .groupBy(*dimensions, "is_song", "member")
        .agg(F.sum("weight").alias("weight"))
    )
    n_rows = per_cell.count()
    n_partitions = max(
        partition_count_for(per_cell.sparkSession, n_rows),
        n_rows // _CUBE_ROWS_PER_TASK + 1,
    )
    rolled_up = F.col("rolled_up")
    group_cols = [
        F.when(rolled_up.bitwiseAND(bit) == 0, F.col(name)).alias(name)
        for bit, name in zip((4, 2, 1), dimensions)
    ]
    per_subtotal = (
        per_cell.repartition(n_partitions, "is_song", "member")
        .withColumn("rolled_up", F.explode(F.lit(list(range(8)))))
        .groupBy("is_song", "member", "rolled_up", *group_cols)
        .agg(F.sum("weight").alias("weight"))
    )
    is_song = F.col("is_song")
    return per_subtotal.groupBy("rolled_up", *dimensions).agg(
        F.sum(F.when(is_song, F.col("weight"))).alias("n_plays"),
        F.count(F.when(~is_song, F.col("member"))).alias("n_listeners"),
        F.count_if(is_song).alias("n_songs"),
    )


def user_listening_summary(facts: Facts) -> DataFrame:
    """Return each user's fact row, session, song and artist counts, first and last play times, and top artist."""
    distinct_cols = ("sessionid", "song_id", "artist_id")
    plays = facts.weighted(
        ["userid", "sessionid", "ts"], ["song_id", "artist_id"]
    ).filter(F.col("userid").isNotNull())
    # Each grouping set populates only one of the three columns, so a non-null count is a distinct count.
    per_value = plays.groupingSets(
        [["userid", column] for column in distinct_cols], "userid", *distinct_cols
    ).agg(
        F.sum("weight").alias("weight"),
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
    )
    top_artist = F.min(
        F.when(F.col("artist_id").isNotNull(), F.struct(-F.col("weight"), "artist_id"))
    )
    return per_value.groupBy(F.col("userid").alias("user_id")).agg(
        F.sum(F.when(F.col("song_id").isNotNull(), F.col("weight"))).alias("n_plays"),
        F.count("sessionid").alias("n_sessions"),
        F.count("song_id").alias("n_songs"),
        F.count("artist_id").alias("n_artists"),
        F.min("first").alias("first_start_time"),
        F.max("last").alias("last_start_time"),
        top_artist["artist_id"].alias("top_artist_id"),
    )
