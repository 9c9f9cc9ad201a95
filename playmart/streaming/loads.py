"""Streaming loads for the staging, fact and dimension tables. See ``runner.start`` for the ``every`` parameter."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.events import is_play, is_timestamped_play
from playmart.operators.ranking import greatest_per_key
from playmart.plans import staging, star
from playmart.plans.current import CURRENT_SONGS, SONG_PRECEDENCE
from playmart.sources.raw_files import number_split_lines
from playmart.storage import scratch_folder
from playmart.streaming import runner
from playmart.warehouse.catalog import Warehouse
from playmart.warehouse.keyed import SurrogateKeyWriter
from playmart.warehouse.layout import (
    SONGPLAYS,
    STAGING,
    STAGING_EVENTS,
    USERS,
    TableSpec,
    dimension,
    sharded,
)

STREAMED_EVENTS = TableSpec(
    STAGING,
    "streamed_events",
    {"file_path": "string", "line_no": "bigint"}
    | STAGING_EVENTS.columns
    | {"batch_id": "bigint"},
    partition_by=("batch_id",),
)
UPDATED_SONGS = sharded(
    dimension("updated_songs", CURRENT_SONGS.columns | {"n_updates": "bigint"})
)


def stage_events(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stage plays from raw log lines and quarantine rejects. A replayed batch is deduplicated against its partition."""
    table = warehouse.table(STREAMED_EVENTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_folder(warehouse.spark) as scratch:
            numbered_lines = (
                batch_df
                if "line_no" in batch_df.columns
                else number_split_lines(batch_df, scratch)
            )
            with staging.screen_log_lines(numbered_lines) as logs:
                staging.write_rejected_lines(warehouse, logs.rejected)
                plays = star.staged_plays(logs.accepted).withColumn(
                    "batch_id", F.lit(batch_id)
                )
                table.append_missing(
                    plays, ["file_path", "line_no"], among=F.col("batch_id") == batch_id
                )

    return runner.start(lines, table, process_batch, every)


def start_songplays_stream(
    warehouse: Warehouse, events: DataFrame, songs: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Join streamed plays to a static song catalog and append them to the fact table with gapless surrogate keys."""
    table = warehouse.table(SONGPLAYS)
    writer = SurrogateKeyWriter(table)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        writer.append_once(f"stream-{batch_id}", star.join_by_title(batch_df, songs))

    return runner.start(
        events.filter(is_timestamped_play()).select(star.play_attributes()),
        table,
        process_batch,
        every,
    )


def feed_users(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each distinct user record that is not yet in the users dimension."""
    table = warehouse.table(USERS)
    user_records = events.filter(is_play() & F.col("userid").isNotNull()).select(
        star.user_attributes()
    )
    return runner.start(
        user_records,
        table,
        lambda df, _: table.append_missing(df.distinct(), df.columns),
        every,
    )


def track_song_updates(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest record for each updated song, regardless of arrival order, and count its updates.

    Each micro-batch reads and rewrites only the shards containing its songs, and compares only those songs' records.
    """
    table = warehouse.table(UPDATED_SONGS)
    get_latest_records = partial(
        greatest_per_key, key="song_id", order=SONG_PRECEDENCE, sums=["n_updates"]
    )
    metadata_columns = (
        "delivered_at",
        "file_path",
        F.lit(1).alias("n_updates"),
        warehouse.shard_of("song_id"),
    )
    records = updates.filter(F.col("song_id").isNotNull()).select(
        *star.song_attributes(), *metadata_columns
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if runner.is_batch_merged(table, batch_id):
            return
        with scratch_folder(warehouse.spark) as scratch:
            changes = scratch.save(get_latest_records(batch_df))
            partition_filter = F.col("shard").isin(
                changes.agg(F.collect_set("shard")).first()[0]
            )
            affected, unaffected = runner.split_by_keys(
                table.read().filter(partition_filter), changes, "song_id"
            )
            merged = unaffected.unionByName(
                get_latest_records(affected.unionByName(changes))
            )
            table.revise(merged, partitions=partition_filter, stream_batch=batch_id)

    return runner.start(records, table, process_batch, every)
