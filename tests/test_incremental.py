"""Tests for incremental append and merge jobs: idempotency, late-arriving data and failure recovery."""

from contextlib import suppress
from datetime import date, datetime

import pytest

from playmart.functions.calendar import DAY_MS, WEEK_MS
from playmart.operators.constraints import LoadRejectedError
from playmart.plans import current, export, incremental
from playmart.plans.level_history import (
    LEVEL_HISTORY,
    LEVEL_OBSERVATIONS,
    merge_level_history,
)
from playmart.plans.pending import PENDING_PLAYS, load_or_defer_plays, rematch_pending
from playmart.warehouse.journal import Journal
from playmart.warehouse.layout import SONGPLAYS, TIME
from playmart.warehouse.tables import Table
from tests.builders import (
    Stopped,
    data_files,
    make_events_df,
    make_play,
    reopen_warehouse,
    songs,
    stopping_at,
    stored_files,
    unreadable,
    make_updates_df,
)
from tests.compare import assert_rows

ALPHA = {"song_id": "S1", "title": "Alpha"}


def update(day, **fields):
    return {"file_path": f"{day}.json", "delivered_at": datetime(2025, 1, day)} | fields


def test_monthly_append_skips_already_loaded_month(spark, warehouse):
    november = [
        make_play(song="Alpha", ts=ts, log_date=date(2024, 11, ts)) for ts in (1, 30)
    ]
    december = [make_play(song="Alpha", ts=0, log_date=date(2024, 12, 1))]
    incremental.append_monthly_facts(
        warehouse, make_events_df(spark, *november), songs(spark, ALPHA)
    )
    reopened = reopen_warehouse(warehouse)
    incremental.append_monthly_facts(
        reopened, make_events_df(spark, *november, *december), songs(spark, ALPHA)
    )
    assert_rows(
        incremental.fact_batches(reopened),
        [("2024-11-01", 2, 0, 1, 1, 30), ("2024-12-01", 1, 2, 2, 0, 0)],
    )


@pytest.mark.parametrize("stopped", [False, True])
def test_conflicting_plays_for_loaded_month_are_rejected_before_any_write(
    spark, warehouse, stopped
):
    feb_3_play, feb_4_play = (
        make_play(song="Alpha", ts=day, log_date=date(2025, 2, day)) for day in (3, 4)
    )
    with stopping_at(Table, "append", 1 if stopped else 2), suppress(Stopped):
        incremental.append_monthly_facts(
            warehouse, make_events_df(spark, feb_3_play), songs(spark, ALPHA)
        )
    files = stored_files(warehouse)
    for plays in (
        [feb_4_play],
        [feb_3_play, feb_3_play],
        [feb_3_play, feb_4_play, make_play(song="Alpha", ts=0)],
    ):
        with pytest.raises(LoadRejectedError, match="2025-02-01"):
            incremental.append_monthly_facts(
                warehouse, make_events_df(spark, *plays), songs(spark, ALPHA)
            )
    assert stored_files(warehouse) == files


def test_time_merge_inserts_only_missing_timestamps_across_sparse_dates(
    spark, warehouse
):
    timestamps = [-1] + [
        n * n * DAY_MS + offset for n in range(40) for offset in (0, 7)
    ]
    incremental.merge_instants(
        warehouse, make_events_df(spark, *[make_play(ts=ts) for ts in timestamps[::3]])
    )
    initial_files = stored_files(warehouse)
    for _ in range(2):
        incremental.merge_instants(
            warehouse, make_events_df(spark, *[make_play(ts=ts) for ts in timestamps])
        )
    assert_rows(warehouse.read(TIME).select("start_time"), [(ts,) for ts in timestamps])
    assert initial_files < data_files(warehouse.table(TIME))


def test_late_batch_writes_only_affected_date_partitions_and_is_idempotent(
    spark, warehouse
):
    incremental.add_plays_by_date(
        warehouse, make_events_df(spark, make_play(ts=0), make_play(ts=DAY_MS))
    )
    initial_files = stored_files(warehouse)
    delivery_date = date(2025, 1, 1)
    late_batch = make_events_df(
        spark, *[make_play(ts=ts, log_date=delivery_date) for ts in (0, 0, -1)]
    )
    incremental.add_plays_by_date(warehouse, late_batch)
    added_files = stored_files(warehouse) - initial_files
    assert {file.parent.name for file in added_files} == {
        "play_date=1969-12-31",
        "play_date=1970-01-01",
    }

    uncommitted_file = max(added_files)
    uncommitted_file.unlink()
    reopened = reopen_warehouse(warehouse)
    for _ in range(2):
        incremental.add_plays_by_date(reopened, late_batch)
    expected = [
        (date(1969, 12, 31), 0, 1, 1, True),
        (date(1970, 1, 1), 1, 2, 3, True),
        (date(1970, 1, 2), 1, 0, 1, False),
    ]
    assert_rows(
        incremental.count_delivery_plays_by_date(reopened, delivery_date), expected
    )
    assert initial_files < data_files(reopened.table(incremental.PLAYS_BY_DATE))


def test_late_play_does_not_overwrite_newer_user_record(spark, warehouse):
    newer_batch = make_events_df(
        spark,
        make_play(userid="1", ts=9, level="paid"),
        make_play(userid="1", ts=9, level="free", firstname="Al"),
    )
    late_batch = make_events_df(
        spark,
        make_play(userid="1", ts=3, level="free", firstname="Al"),
        make_play(userid="", ts=1),
    )
    for batch in (newer_batch, late_batch, newer_batch):
        current.upsert_users(warehouse, batch)
    expected = [("1", None, None, None, "paid", 9), ("", None, None, None, None, 1)]
    assert_rows(warehouse.read(current.CURRENT_USERS), expected)


def test_song_merge_replaces_whole_records_and_is_idempotent(spark, warehouse):
    current.merge_songs(
        warehouse,
        songs(spark, ALPHA | {"year": 1999.0}, {"song_id": "S2", "year": 2000.5}),
    )
    updates = make_updates_df(
        spark,
        update(2, **ALPHA),
        update(3, song_id="S2", year=2000.0),
        update(4, song_id="S3"),
    )
    expected = [
        ("S1", None, "updated"),
        ("S2", 2000, "unchanged"),
        ("S3", None, "inserted"),
    ]
    assert_rows(
        current.merge_songs(warehouse, updates).select("song_id", "year", "action"),
        expected,
    )
    with_stale_update = updates.union(
        make_updates_df(spark, update(1, song_id="S1", title="Old"))
    )
    assert {
        row.action
        for row in current.merge_songs(warehouse, with_stale_update).collect()
    } == {"unchanged"}


def test_late_plays_split_and_merge_level_periods(spark, warehouse):
    def merge_and_read_history(*observations):
        plays = [
            make_play(userid="1", ts=ts, level=level) for ts, level in observations
        ]
        merge_level_history(warehouse, make_events_df(spark, *plays))
        return warehouse.read(LEVEL_HISTORY).drop("user_id", "shard")

    assert_rows(
        merge_and_read_history((10, "paid"), (30, "paid")),
        [(1, "paid", 10, None, True)],
    )
    split_periods = [
        (1, "paid", 10, 20, False),
        (2, "free", 20, 30, False),
        (3, "paid", 30, None, True),
    ]
    assert_rows(merge_and_read_history((20, "free")), split_periods)
    assert_rows(
        merge_and_read_history((20, "free"), (20, "paid")),
        [(1, "paid", 10, None, True)],
    )


def test_level_merge_prunes_other_shards_and_earlier_weeks_and_is_idempotent(
    spark, warehouse
):
    initial_plays = [
        make_play(userid=str(user), ts=week * WEEK_MS, level="free")
        for user in range(20)
        for week in range(3)
    ]
    merge_level_history(
        warehouse, make_events_df(spark, *initial_plays, *initial_plays)
    )
    late_batch = make_events_df(
        spark, make_play(userid="7", ts=WEEK_MS + 1, level="paid")
    )
    shard = f"shard={late_batch.select(warehouse.shard_of('userid')).first()[0]}"
    files = data_files(
        warehouse.table(LEVEL_HISTORY), warehouse.table(LEVEL_OBSERVATIONS)
    )
    with unreadable(
        file
        for file in files
        if shard not in file.parts or "epoch_week=0" in file.parts
    ):
        for _ in range(2):
            merge_level_history(warehouse, late_batch)
    assert (
        warehouse.read(LEVEL_OBSERVATIONS).count(),
        warehouse.read(LEVEL_HISTORY).count(),
    ) == (61, 22)


@pytest.mark.parametrize(
    "stop", [(Journal, "record", 1), (Table, "append"), (Table, "revise", 2)]
)
def test_pending_plays_are_loaded_exactly_once_after_interruption(
    spark, warehouse, stop
):
    events = make_events_df(
        spark,
        *[
            make_play(song=title, ts=ts)
            for ts, title in enumerate(["Alpha", "Beta", "Gamma", None])
        ],
    )
    song_updates = make_updates_df(
        spark,
        update(1, song_id="S2", title="Beta"),
        update(2, song_id="S9", title="Alpha"),
    )
    load_or_defer_plays(warehouse, events, songs(spark, ALPHA), "monday")
    with stopping_at(*stop), pytest.raises(Stopped):
        rematch_pending(warehouse, song_updates)

    reopened = reopen_warehouse(warehouse)
    for _ in range(2):
        rematch_pending(reopened, song_updates)
        load_or_defer_plays(reopened, events, songs(spark, ALPHA), "monday")
    assert_rows(
        reopened.read(SONGPLAYS).select("songplay_id", "start_time", "song_id"),
        [(0, 0, "S1"), (1, 1, "S2")],
    )
    assert_rows(reopened.read(PENDING_PLAYS).select("title"), [("Gamma",)])


def test_export_overwrites_all_existing_partitions(spark, warehouse):
    for ts in (0, 40 * DAY_MS):
        export.export_wide_songplays(
            warehouse,
            make_events_df(spark, make_play(song="Alpha", ts=ts)),
            songs(spark, ALPHA),
        )
    partitions = {
        file.parts[-3:-1] for file in data_files(warehouse.table(export.WIDE_SONGPLAYS))
    }
    assert partitions == {("year=1970", "month=2")}
    assert reopen_warehouse(warehouse).read(export.WIDE_SONGPLAYS).count() == 1
