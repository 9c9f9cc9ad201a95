"""Sessionize each user's plays by inactivity gap, independently of the app's session IDs."""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.calendar import DAY_MS, MINUTE_MS
from playmart.functions.events import is_signed_in, is_timestamped_play
from playmart.functions.numbers import floor_div
from playmart.operators.skew import repartition_with_salt
from playmart.storage import scratch_folder
from playmart.streaming import runner
from playmart.warehouse.catalog import Warehouse
from playmart.warehouse.layout import FACTS, TableSpec, sharded

SESSION_GAP_MS = 30 * MINUTE_MS

_SESSION_COLUMNS = {
    "user_id": "string",
    "start_time": "bigint",
    "end_time": "bigint",
    "n_plays": "bigint",
}
_DAY_RANGE_COLUMNS = ("first_day", "last_day")

# Partitioned by the first and last epoch day on which a play could still be merged into the session.
LISTENING_SESSIONS = sharded(
    TableSpec(
        FACTS,
        "listening_sessions",
        _SESSION_COLUMNS | dict.fromkeys(_DAY_RANGE_COLUMNS, "bigint"),
        partition_by=_DAY_RANGE_COLUMNS,
    )
)


def track_listening_sessions(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``LISTENING_SESSIONS``. A late-arriving play may extend a stored session or merge two.

    Each micro-batch reads and rewrites only the partitions in its users' shards whose day range overlaps its
    plays, and merges only those users' sessions.
    """
    table = warehouse.table(LISTENING_SESSIONS)
    shard = warehouse.shard_of("user_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if runner.is_batch_merged(table, batch_id):
            return
        with scratch_folder(warehouse.spark) as scratch:
            fragments = scratch.save(session_fragments(batch_df))
            days = (
                fragments.groupBy(shard)
                .agg(F.collect_set(floor_div(F.col("start_time"), DAY_MS)))
                .collect()
            )
            partition_filter = _day_range_filter(dict(days))
            existing = table.read().filter(partition_filter).select(*_SESSION_COLUMNS)
            affected, unaffected = runner.split_by_keys(existing, fragments, "user_id")
            merged = _with_day_range(
                unaffected.unionByName(merge_sessions(affected.unionByName(fragments)))
            )
            unmerged = _with_day_range(existing.unionByName(fragments)).select(
                "*", shard
            )
            sessions = repartition_with_salt(
                merged.select("*", shard),
                LISTENING_SESSIONS.partition_by,
                like=unmerged,
            )
            table.revise(sessions, partitions=partition_filter, stream_batch=batch_id)

    plays = events.filter(is_timestamped_play() & is_signed_in()).select(
        F.col("userid").alias("user_id"), "ts"
    )
    return runner.start(plays, table, process_batch, every)


def session_fragments(plays: DataFrame) -> DataFrame:
    """Pre-aggregate (user_id, ts) to one row per user and 30-minute window, whose plays always share a session.

    Partial aggregation runs before the shuffle and reduces even the most active user to at most 48 rows per day.
    """
    return (
        plays.groupBy("user_id", floor_div(F.col("ts"), SESSION_GAP_MS))
        .agg(
            F.min("ts").alias("start_time"),
            F.max("ts").alias("end_time"),
            F.count("*").alias("n_plays"),
        )
        .select(*_SESSION_COLUMNS)
    )


def merge_sessions(fragments: DataFrame) -> DataFrame:
    """Merge each user's sessions and fragments that overlap or are at most ``SESSION_GAP_MS`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("start_time")
    max_previous_end = F.max("end_time").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("start_time") > F.try_add(
        max_previous_end, F.lit(SESSION_GAP_MS)
    )
    return (
        fragments.withColumn("opens", is_new_session)
        .withColumn("session_no", F.count_if("opens").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("n_plays").alias("n_plays"),
        )
        .drop("session_no")
    )


def _day_range_filter(days_by_shard: dict[int, list[int]]) -> Column:
    days = F.from_json(F.lit(json.dumps(days_by_shard)), "map<string, array<bigint>>")[
        F.col("shard").cast("string")
    ]
    return F.exists(days, lambda day: day.between(*map(F.col, _DAY_RANGE_COLUMNS)))


def _with_day_range(sessions: DataFrame) -> DataFrame:
    earliest = F.coalesce(
        F.try_subtract("start_time", F.lit(SESSION_GAP_MS)), "start_time"
    )
    latest = F.coalesce(F.try_add("end_time", F.lit(SESSION_GAP_MS)), "end_time")
    return sessions.withColumns(
        {
            "first_day": floor_div(earliest, DAY_MS),
            "last_day": floor_div(latest, DAY_MS),
        }
    )
