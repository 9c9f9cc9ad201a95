"""Tests for warehouse restatement, erasure, compaction and reporting jobs. All users and songs are synthetic."""

from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from playmart.functions.calendar import DAY_MS
from playmart.plans import load, staging
from playmart.plans.erasure import erase_users
from playmart.plans.level_history import LEVEL_HISTORY, merge_level_history
from playmart.plans.restatement import RESTATED_PLAYS, restate_songplays
from playmart.quality.landing import (
    landing_changes,
    landing_inventory,
    scan_landing_folders,
)
from playmart.registry import QUERIES, TABLES
from playmart.reports.statements import monthly_artist_statement
from playmart.warehouse.layout import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS, TIME
from playmart.warehouse.tables import Table
from tests.builders import (
    Stopped,
    data_files,
    make_events_df,
    make_df,
    log_lines,
    make_play,
    reopen_warehouse,
    songs,
    stopping_at,
    stored_files,
    make_updates_df,
    write_files,
)
from tests.compare import assert_rows, run_sql

ALPHA = {"song_id": "S1", "title": "Alpha", "artist_id": "A1"}
BETA = {"song_id": "S2", "title": "Beta", "artist_id": "A1"}


def read_songplays(warehouse):
    rows = warehouse.read(SONGPLAYS).collect()
    return {
        row.songplay_id: (row.start_time, row.song_id, row.artist_id) for row in rows
    }


def find_files_containing_user(warehouse, user_id):
    return {
        file
        for file in stored_files(warehouse)
        if user_id in str(pq.ParquetFile(file).read().to_pylist())
    }


@pytest.mark.usefixtures("as_if_large")
def test_restatement_is_minimal_resumable_and_idempotent(spark, warehouse):
    events = make_events_df(
        spark,
        *[
            make_play(song=title, ts=ts)
            for ts, title in enumerate(["Alpha", "Beta", "Gamma", "Delta"])
        ],
    )
    load.load_fact(
        warehouse,
        events,
        songs(spark, ALPHA, ALPHA, ALPHA, BETA, {"song_id": "S4", "title": "Delta"}),
    )
    before = read_songplays(warehouse)
    records = [
        ALPHA | {"title": "Old"},
        ALPHA,
        BETA | {"artist_id": None},
        {"song_id": "S3", "title": "Gamma"},
    ]
    updates = make_updates_df(
        spark,
        *[
            record | {"delivered_at": datetime(2025, 1, n)}
            for n, record in enumerate(records, 1)
        ],
    )
    with stopping_at(Table, "revise"), pytest.raises(Stopped):
        restate_songplays(warehouse, events, updates)
    assert read_songplays(warehouse) == before

    reopened = reopen_warehouse(warehouse)
    restate_songplays(reopened, events, updates)
    after = read_songplays(reopened)
    files = data_files(reopened.table(SONGPLAYS))
    assert_rows(
        after.values(),
        [(0, "S1", "A1"), (1, "S2", None), (2, "S3", None), (3, "S4", None)],
    )
    assert (
        after.keys() - before.keys() == {5, 6}
        and len(after.items() & before.items()) == 2
    )
    assert Counter(row.action for row in reopened.read(RESTATED_PLAYS).collect()) == {
        "deleted": 3,
        "inserted": 2,
    }
    restate_songplays(reopened, events, updates)
    assert (
        reopened.read(RESTATED_PLAYS).isEmpty()
        and data_files(reopened.table(SONGPLAYS)) == files
    )


def test_restated_rows_match_diff_of_original_and_corrected_loads(spark, awkward_dir):
    corrected_sql = """(SELECT * FROM song_updates WHERE song_id NOT NULL
        QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY delivered_at DESC, file_path DESC) = 1)
        UNION ALL BY NAME FROM song_catalog ANTI JOIN song_updates USING (song_id)"""
    sql = "WITH plays AS (FROM activity_log WHERE page = 'NextSong'), records AS (%s), {{star}} FROM songplays"
    old, new = (
        Counter(row[:-1] for row in run_sql(awkward_dir, sql % catalog_sql).fetchall())
        for catalog_sql in ("FROM song_catalog", corrected_sql)
    )
    changes = QUERIES["restate_songplays"](spark, awkward_dir).collect()
    deleted, inserted = (
        [row for row in changes if row.action == action]
        for action in ("deleted", "inserted")
    )
    assert (
        Counter(row[2:] for row in deleted) == old - new
        and Counter(row[2:] for row in inserted) == new - old
    )
    assert len({row.songplay_id for row in deleted} & set(range(old.total()))) == len(
        deleted
    )
    assert sorted(row.songplay_id - old.total() for row in inserted) == list(
        range(len(inserted))
    )


def test_erasure_purges_user_data_is_resumable_and_reports_stale_paths(
    spark, warehouse
):
    plays = [
        ("leaver", 1),
        ("leaver", 2),
        ("leaver", None),
        ("stayer", 2),
        ("stayer", 3),
        (None, 4),
    ]
    events = make_events_df(
        spark,
        *[
            make_play(userid=user, ts=ts, song="Alpha", level="free")
            for user, ts in plays
        ],
    )
    for _ in range(2):
        load.load_records(warehouse, events, songs(spark, ALPHA))
    staging.quarantine_log_lines(
        warehouse, log_lines(spark, '{"userId": "leaver", "ts', "504")
    )
    retained_rows = (
        warehouse.read(SONGPLAYS).filter("user_id IS DISTINCT FROM 'leaver'").collect()
    )
    users_to_erase = make_df(
        spark, [("leaver",), ("leaver",), (None,)], user_id="string"
    )
    with stopping_at(Table, "revise", 2), pytest.raises(Stopped):
        erase_users(warehouse, users_to_erase, TABLES.values())
    erase_users(warehouse, users_to_erase, TABLES.values())
    assert not find_files_containing_user(warehouse, "leaver")
    assert_rows(warehouse.read(SONGPLAYS), retained_rows)
    assert_rows(warehouse.read(TIME).select("start_time"), [(2,), (3,), (4,)])
    assert warehouse.read(staging.REJECTED_LINES).count() == 1

    merge_level_history(warehouse, events.filter("userid = 'stayer'"))
    stale_paths = erase_users(
        reopen_warehouse(warehouse),
        make_df(spark, [("stayer",)], user_id="string"),
        TABLES.values(),
    )
    residual_files = find_files_containing_user(warehouse, "stayer")
    assert residual_files and all(
        f"file:{file}".startswith(tuple(stale_paths)) for file in residual_files
    )
    assert warehouse.read(LEVEL_HISTORY).isEmpty()
    load.load_fact(
        warehouse,
        make_events_df(spark, make_play(song="Alpha", ts=9)),
        songs(spark, ALPHA),
        append=True,
    )
    assert read_songplays(warehouse)[5][0] == 9


def test_compaction_after_weekly_batches_preserves_user_data_and_reduces_file_count(
    spark, awkward_dir
):
    sql = """WITH {{plays}} SELECT userid, count(*), min(ts), max(ts), count(DISTINCT date_trunc('week', log_date))
        FROM plays JOIN records ON title = song WHERE ts NOT NULL AND song_id NOT NULL GROUP BY 1"""
    rows = QUERIES["compact_fact_table"](spark, awkward_dir).collect()
    assert_rows([row[:5] for row in rows], run_sql(awkward_dir, sql).fetchall())
    assert all(row.files_before >= row.n_batches > row.files_after == 1 for row in rows)


def test_artist_statement_needs_only_star_tables_and_is_read_only(spark, warehouse):
    plays = [
        ("1", "free", "Alpha", 0),
        ("1", "paid", "Beta", 40),
        ("2", "free", "Alpha", 41),
    ]
    plays.append(("", "paid", "Alpha", 42))
    events = make_events_df(
        spark,
        *[
            make_play(userid=user, level=level, song=song, ts=day * DAY_MS)
            for user, level, song, day in plays
        ],
    )
    catalog = [
        ALPHA | {"duration": 100.0, "artist_name": "Bo"},
        ALPHA | {"duration": 90.0, "artist_name": "BO"},
        BETA,
    ]
    load.load_records(warehouse, events, songs(spark, *catalog))
    for spec in (STAGING_EVENTS, STAGING_SONGS):
        warehouse.table(spec).replace(warehouse.read(spec).limit(0))
    files = stored_files(warehouse)
    expected = [
        (1970, 1, "A1", "BO", 2, 200.0, 1, 1, 1),
        (1970, 2, "A1", "BO", 5, 400.0, 2, 1, 1),
    ]
    assert_rows(monthly_artist_statement(reopen_warehouse(warehouse)), expected)
    assert stored_files(warehouse) == files


def test_landing_scan_detects_empty_new_resized_and_deleted_files(warehouse, tmp_path):
    root = write_files(
        tmp_path / "drop zone",
        {"logs/a/b/1.json": "ab", "logs/2 é.json": "c", "logs/3.json": "d"},
    )
    scan_landing_folders(warehouse, f"{root}/logs/", f"{root}/songs")
    (tmp_path / "drop zone/logs/3.json").unlink()
    write_files(
        tmp_path / "drop zone",
        {"logs/a/b/1.json": "", "songs/x/1.json": "", "songs/x/2.json": b"\xff\xfe"},
    )
    reopened = reopen_warehouse(warehouse)
    scan_landing_folders(reopened, f"{root}/logs", f"{root}/songs")
    changes = [
        ("logs", "a/b/1.json", 0, 2, "resized"),
        ("logs", "2 é.json", 1, 1, "same_size"),
    ]
    changes += [
        ("songs", "x/1.json", 0, None, "new"),
        ("songs", "x/2.json", 2, None, "new"),
    ]
    assert_rows(landing_changes(reopened), changes)
    totals = [("logs", "", 1, 0, 1), ("logs", "a/b", 1, 1, 0), ("songs", "x", 2, 1, 2)]
    assert_rows(landing_inventory(reopened).drop("max_bytes", "first_file"), totals)
