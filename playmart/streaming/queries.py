"""One-off streaming runs: each loads all available data into a scratch warehouse and returns the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from playmart.schemas import ACTIVITY_COLUMNS, SONG_UPDATE_COLUMNS
from playmart.sources.data_folder import DataFolder
from playmart.streaming import loads, runner
from playmart.streaming.hourly_plays import HOURLY_PLAYS, count_hourly_plays
from playmart.streaming.listening_sessions import (
    LISTENING_SESSIONS,
    track_listening_sessions,
)
from playmart.warehouse.catalog import Warehouse
from playmart.warehouse.layout import SONGPLAYS, USERS


def stream_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays staged from a stream of raw log lines, with their file paths and line numbers."""
    warehouse = Warehouse.scratch(spark)
    lines = runner.stream_log_lines(
        spark, DataFolder(spark, data_dir).table_path("log_lines")
    )
    loads.stage_events(warehouse, lines).awaitTermination()
    return warehouse.read(loads.STREAMED_EVENTS).drop("batch_id")


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the songplays fact table loaded from the activity log stream."""
    warehouse = Warehouse.scratch(spark)
    songs = DataFolder(spark, data_dir).song_catalog()
    loads.start_songplays_stream(
        warehouse, _stream_activity_log(spark, data_dir), songs
    ).awaitTermination()
    return warehouse.read(SONGPLAYS)


def stream_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users dimension loaded from the activity log stream."""
    warehouse = Warehouse.scratch(spark)
    loads.feed_users(
        warehouse, _stream_activity_log(spark, data_dir)
    ).awaitTermination()
    return warehouse.read(USERS)


def stream_current_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each song in the update stream."""
    warehouse = Warehouse.scratch(spark)
    updates = runner.stream_table(
        spark,
        DataFolder(spark, data_dir).table_path("song_updates"),
        SONG_UPDATE_COLUMNS,
    )
    loads.track_song_updates(warehouse, updates).awaitTermination()
    return warehouse.read(loads.UPDATED_SONGS).drop("file_path", "shard")


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly play counts and listening time from the activity log stream, deduplicating resent records."""
    warehouse = Warehouse.scratch(spark)
    count_hourly_plays(
        warehouse, _stream_activity_log(spark, data_dir)
    ).awaitTermination()
    return warehouse.read(HOURLY_PLAYS)


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listening sessions built from the streamed plays with a 30-minute inactivity gap."""
    warehouse = Warehouse.scratch(spark)
    track_listening_sessions(
        warehouse, _stream_activity_log(spark, data_dir)
    ).awaitTermination()
    return warehouse.read(LISTENING_SESSIONS).drop(*LISTENING_SESSIONS.partition_by)


def _stream_activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return runner.stream_table(
        spark, DataFolder(spark, data_dir).table_path("activity_log"), ACTIVITY_COLUMNS
    )
