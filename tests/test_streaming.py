"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, arrival order and restarts."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from playmart.crosscheck import get_crosscheck_sql
from playmart.functions.calendar import DAY_MS, HOUR_MS, WEEK_MS
from playmart.plans.staging import REJECTED_LINES
from playmart.registry import QUERIES
from playmart.schemas import ACTIVITY_COLUMNS
from playmart.sources.data_folder import DataFolder
from playmart.streaming import loads, runner
from playmart.streaming.hourly_plays import HOURLY_PLAYS, SEEN_PLAYS, count_hourly_plays
from playmart.streaming.listening_sessions import (
    SESSION_GAP_MS,
    LISTENING_SESSIONS,
    track_listening_sessions,
)
from playmart.warehouse.journal import Journal
from playmart.warehouse.layout import SONGPLAYS, USERS
from playmart.warehouse.tables import Table
from tests.builders import (
    SOURCE_TABLES,
    arrow_table,
    data_files,
    make_df,
    make_play,
    reopen_warehouse,
    stopping_at,
    unreadable,
    write_files,
)
from tests.compare import assert_matches_sql, assert_rows

NOON_PLAYS = [
    make_play(userid=str(user), ts=day * DAY_MS + 12 * HOUR_MS)
    for user in range(20)
    for day in range(3)
]


@pytest.fixture
def troubled_run(spark, warehouse, awkward_dir, tmp_path):
    """Return a helper that streams a table as three shuffled files, with a mid-batch failure and a batch replay."""

    def run(source, job, failure_point):
        rows = pq.read_table(f"{awkward_dir}/{source}.parquet").to_pylist()
        random.Random(0).shuffle(rows)
        input_dir = tmp_path / "arrivals"
        input_dir.mkdir()

        def write_input_file(part):
            pq.write_table(
                arrow_table(SOURCE_TABLES[source], rows[part::3]),
                input_dir / f"{part}.parquet",
            )

        def process_available():
            stream = runner.stream_table(
                spark, str(input_dir), SOURCE_TABLES[source], files_per_batch=1
            )
            job(reopen_warehouse(warehouse), stream).awaitTermination()

        write_input_file(0)
        process_available()
        write_input_file(1)
        with stopping_at(*failure_point), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            process_available()
        process_available()
        commit_files = list(tmp_path.glob("warehouse/*/*/_state/*/stream/commits/*1*"))
        assert commit_files
        for file in commit_files:
            file.unlink()
        write_input_file(2)
        process_available()
        return reopen_warehouse(warehouse)

    return run


def assert_matches_query(query_name, df, data_dir):
    assert_matches_sql(df, data_dir, get_crosscheck_sql(QUERIES[query_name]))


def test_staged_events(troubled_run, awkward_dir):
    warehouse = troubled_run("log_lines", loads.stage_events, (Table, "append", 2))
    assert_matches_query(
        "stream_stage_events",
        warehouse.read(loads.STREAMED_EVENTS).drop("batch_id"),
        awkward_dir,
    )
    assert_matches_query(
        "quarantine_log_lines", warehouse.read(REJECTED_LINES), awkward_dir
    )


def test_songplays(spark, troubled_run, awkward_dir):
    def job(warehouse, stream):
        return loads.start_songplays_stream(
            warehouse, stream, DataFolder(spark, awkward_dir).song_catalog()
        )

    fact_df = troubled_run("activity_log", job, (Journal, "record", 2)).read(SONGPLAYS)
    assert_matches_query("join_title", fact_df.drop("songplay_id"), awkward_dir)
    assert_rows(fact_df.select("songplay_id"), spark.range(fact_df.count()))


def test_song_updates(troubled_run, awkward_dir):
    table = troubled_run(
        "song_updates", loads.track_song_updates, (Journal, "record")
    ).table(loads.UPDATED_SONGS)
    assert_matches_query(
        "stream_current_songs", table.read().drop("file_path", "shard"), awkward_dir
    )


def test_hourly_plays(troubled_run, awkward_dir):
    warehouse = troubled_run("activity_log", count_hourly_plays, (Journal, "record"))
    assert_matches_query(
        "stream_hourly_plays", warehouse.read(HOURLY_PLAYS), awkward_dir
    )


def test_listening_sessions(troubled_run, awkward_dir):
    sessions = troubled_run(
        "activity_log", track_listening_sessions, (Journal, "record")
    ).read(LISTENING_SESSIONS)
    assert_matches_query(
        "stream_listening_sessions",
        sessions.drop(*LISTENING_SESSIONS.partition_by),
        awkward_dir,
    )


def test_late_plays_merge_sessions_across_partitions_without_rewriting_distant_sessions(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()

    def ingest_plays(*timestamps):
        rows = [make_play(userid="1", ts=ts) for ts in timestamps]
        pq.write_table(
            arrow_table(ACTIVITY_COLUMNS, rows), input_dir / f"{timestamps[0]}.parquet"
        )
        stream = runner.stream_table(spark, str(input_dir), ACTIVITY_COLUMNS)
        track_listening_sessions(warehouse, stream).awaitTermination()
        return (
            reopen_warehouse(warehouse)
            .read(LISTENING_SESSIONS)
            .select("start_time", "end_time", "n_plays")
        )

    early = WEEK_MS - 2 * SESSION_GAP_MS
    late = WEEK_MS + 2 * SESSION_GAP_MS
    distant = 9 * WEEK_MS + 5 * SESSION_GAP_MS
    assert ingest_plays(early, late, distant).count() == 3
    table = warehouse.table(LISTENING_SESSIONS)
    distant_files = {file for file in data_files(table) if "first_day=63" in file.parts}
    assert_rows(
        ingest_plays(WEEK_MS - SESSION_GAP_MS, WEEK_MS, WEEK_MS + SESSION_GAP_MS),
        [(early, late, 5), (distant, distant, 1)],
    )
    assert distant_files and distant_files < data_files(table)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that writes a new input file and runs a job until all available data is processed."""
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()

    def run(job, source, rows):
        pq.write_table(
            arrow_table(SOURCE_TABLES[source], rows),
            input_dir / f"{len(os.listdir(input_dir))}.parquet",
        )
        job(
            warehouse, runner.stream_table(spark, str(input_dir), SOURCE_TABLES[source])
        ).awaitTermination()

    return run


def get_files_outside_partitions(warehouse, spec, key=None, **partition_values):
    """Return a table's data files, excluding those matching all partition values and, if given, ``key``'s shard."""
    if key:
        partition_values["shard"] = (
            make_df(warehouse.spark, [(key,)], key="string")
            .select(warehouse.shard_of("key"))
            .first()[0]
        )
    partition_dirs = {f"{name}={value}" for name, value in partition_values.items()}
    return {
        file
        for file in data_files(warehouse.table(spec))
        if not partition_dirs <= set(file.parts)
    }


def test_late_play_reads_and_rewrites_only_sessions_in_its_day_and_shard(
    warehouse, deliver
):
    deliver(track_listening_sessions, "activity_log", NOON_PLAYS)
    with unreadable(
        get_files_outside_partitions(warehouse, LISTENING_SESSIONS, "7", first_day=1)
    ):
        deliver(
            track_listening_sessions,
            "activity_log",
            [make_play(userid="7", ts=36 * HOUR_MS + 5)],
        )
    assert_rows(
        warehouse.read(LISTENING_SESSIONS).groupBy("n_plays").count(), [(1, 59), (2, 1)]
    )


def test_late_play_deduplication_reads_only_its_day_partition(warehouse, deliver):
    deliver(count_hourly_plays, "activity_log", NOON_PLAYS)
    with unreadable(get_files_outside_partitions(warehouse, SEEN_PLAYS, epoch_day=1)):
        deliver(
            count_hourly_plays,
            "activity_log",
            [make_play(userid=user, ts=36 * HOUR_MS) for user in ("7", "new")],
        )
    assert_rows(warehouse.read(HOURLY_PLAYS).select("n_plays"), [(20,), (21,), (20,)])


def test_song_update_reads_and_rewrites_only_its_shard(warehouse, deliver):
    deliver(
        loads.track_song_updates,
        "song_updates",
        [{"song_id": f"S{n}"} for n in range(30)],
    )
    with unreadable(get_files_outside_partitions(warehouse, loads.UPDATED_SONGS, "S7")):
        deliver(loads.track_song_updates, "song_updates", [{"song_id": "S7"}])
    assert_rows(
        warehouse.read(loads.UPDATED_SONGS).groupBy("n_updates").count(),
        [(1, 29), (2, 1)],
    )


def test_raw_files_are_staged_from_nested_folders_regardless_of_file_age(
    spark, warehouse, tmp_path
):
    line = '{"page": "NextSong", "ts": 5}'
    for name, mtime in (
        ("2025/02/a.json", 1_700_000_000),
        ("2025/01/b.json", 1_600_000_000),
    ):
        folder = write_files(tmp_path / "logs", {name: f"{line}\n\n504\n{line}\n"})
        os.utime(f"{folder}/{name}", (mtime, mtime))
        loads.stage_events(
            warehouse, runner.stream_log_lines(spark, folder)
        ).awaitTermination()
    lineage_cols = F.substring_index("file_path", "/", -1), "line_no"
    expected_staged = [("a.json", 1), ("a.json", 4), ("b.json", 1), ("b.json", 4)]
    assert_rows(
        warehouse.read(loads.STREAMED_EVENTS).select(*lineage_cols), expected_staged
    )
    assert_rows(
        warehouse.read(REJECTED_LINES).select(*lineage_cols),
        [("a.json", 3), ("b.json", 3)],
    )
