"""Tests for staging and full loads. All users, songs and invalid files are synthetic."""

import json

import pytest

from playmart.crosscheck import get_crosscheck_sql
from playmart.operators.constraints import LoadRejectedError
from playmart.plans import load, staging
from playmart.quality.star_checks import primary_key_violations
from playmart.quality.validation import validate_load
from playmart.registry import QUERIES
from playmart.warehouse.layout import (
    ARTISTS,
    LOAD_ORDER,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
)
from tests.builders import (
    Stopped,
    data_files,
    make_events_df,
    log_lines,
    make_play,
    reopen_warehouse,
    song_files,
    songs,
    stored_files,
    write_files,
)
from tests.compare import assert_matches_sql, assert_rows, run_sql

LOG_RECORDS = [
    dict(zip(("page", "userId", "level", "song", "ts"), values))
    for values in [
        ("NextSong", "1", "free", "Alpha", 1_541_030_400_000),
        ("NextSong", "1", "paid", "Beta", 1_541_376_000_000),
        ("NextSong", "2", "free", "alpha", 1_541_376_000_000),
        ("NextSong", "", "free", "Gamma", 1_546_214_400_000),
        ("NextSong", None, "free", "Delta", 1_609_459_200_000),
        ("NextSong", "3", "free", None, None),
        ("Home", "4", "free", "Alpha", 1_709_251_199_999),
    ]
]
CATALOG = [
    dict(
        zip(
            ("song_id", "title", "artist_id", "artist_name", "year", "duration"), values
        )
    )
    for values in [
        ("S1", "Alpha", "A1", "One", 2001, 218.5),
        ("S2", "Alpha", "A2", "Two", 0, 100.25),
        ("S3", "Beta", "A1", "One feat. Two", 1999, 90.0),
        ("S3", "Beta", "A1", "One feat. Two", 1999, 90.0),
        (None, "Gamma", "A3", "Three", 2010, 60.0),
        ("S4", "Delta", None, None, 2011, 61.0),
        ("S5", None, "A2", "Two", 2012, 62.0),
    ]
]
EXPECTED_ROW_COUNTS = {
    STAGING_EVENTS: 6,
    STAGING_SONGS: 7,
    SONGPLAYS: 5,
    USERS: 5,
    SONGS: 5,
    ARTISTS: 4,
    TIME: 4,
}
PLAY_WITHOUT_TIMESTAMP = '{"page": "NextSong", "song": "Alpha"}'
INVALID_FILES = {
    "logs/cut.json": '{"page": "Next',
    "songs/bad.json": '{"year": "soon"}',
    "logs/untimed.json": PLAY_WITHOUT_TIMESTAMP,
}


def write_raw_folders(base_dir, extra_files=None):
    log_contents = {
        f"logs/2018/{n}/day.json": "\n".join(map(json.dumps, LOG_RECORDS[n::2]))
        for n in range(2)
    }
    song_contents = {
        f"songs/A/{n % 2}/{n}.json": json.dumps(record, indent=n)
        for n, record in enumerate(CATALOG)
    }
    root = write_files(base_dir, log_contents | song_contents | (extra_files or {}))
    return f"{root}/logs", f"{root}/songs"


def make_source_dfs(spark):
    rows = [
        {key.lower(): value for key, value in record.items()} for record in LOG_RECORDS
    ]
    return make_events_df(spark, *rows), songs(spark, *CATALOG)


def get_row_counts(warehouse):
    return {spec: warehouse.read(spec).count() for spec in LOAD_ORDER}


def get_active_data_files(warehouse):
    return data_files(*map(warehouse.table, LOAD_ORDER))


def test_load_files_builds_star_schema_and_reports_duplicate_keys(warehouse, tmp_path):
    load.load_files(warehouse, *write_raw_folders(tmp_path), strict=True)
    assert get_row_counts(warehouse) == EXPECTED_ROW_COUNTS
    expected_plays = [
        ("1", "S1", "A1"),
        ("1", "S2", "A2"),
        ("1", "S3", "A1"),
        ("1", "S3", "A1"),
        (None, "S4", None),
    ]
    assert_rows(
        warehouse.read(SONGPLAYS).select("user_id", "song_id", "artist_id"),
        expected_plays,
    )
    violations = primary_key_violations(
        {spec: warehouse.read(spec) for spec in LOAD_ORDER[2:]}
    )
    assert_rows(violations, [("users", "1", 2, "level"), ("artists", "A1", 2, "name")])

    files = stored_files(warehouse)
    report = validate_load(
        reopen_warehouse(warehouse), {"staging_events_table": 6, "users": 4}
    )
    checked_counts = report.counts.filter("passed IS NOT NULL")
    assert_rows(
        checked_counts, [("staging_events_table", 6, 6, True), ("users", 4, 5, False)]
    )
    assert report.previews.count() == 23
    assert stored_files(warehouse) == files


def test_reload_overwrites_all_tables_including_rejects(warehouse, tmp_path):
    reject_tables = (
        staging.REJECTED_LINES,
        staging.REJECTED_FILES,
        load.REJECTED_SONGPLAYS,
    )
    load.load_files(warehouse, *write_raw_folders(tmp_path / "faulty", INVALID_FILES))
    assert get_row_counts(warehouse) == EXPECTED_ROW_COUNTS | {STAGING_EVENTS: 7}
    assert [warehouse.read(spec).count() for spec in reject_tables] == [1, 1, 2]

    reopened = reopen_warehouse(warehouse)
    load.load_files(
        reopened, *write_raw_folders(tmp_path / "clean"), whole_numbers=True
    )
    assert get_row_counts(reopened) == EXPECTED_ROW_COUNTS
    assert [reopened.read(spec).count() for spec in reject_tables] == [0, 0, 0]
    assert reopened.read(SONGS).filter("song_id = 'S1'").first().duration == 219


@pytest.mark.parametrize("fault", INVALID_FILES)
def test_strict_load_fails_before_any_write(warehouse, tmp_path, fault):
    with pytest.raises(LoadRejectedError):
        load.load_files(
            warehouse,
            *write_raw_folders(tmp_path, {fault: INVALID_FILES[fault]}),
            strict=True,
        )
    assert not stored_files(warehouse)


def test_each_strict_step_fails_before_writing(spark, warehouse):
    with pytest.raises(LoadRejectedError, match="line_no"):
        staging.stage_events(
            warehouse, log_lines(spark, PLAY_WITHOUT_TIMESTAMP, "504"), strict=True
        )
    with pytest.raises(LoadRejectedError, match="not_object"):
        staging.stage_songs(warehouse, song_files(spark, b"{}", b"{"), strict=True)
    with pytest.raises(LoadRejectedError, match="start_time"):
        load.load_fact(
            warehouse,
            make_events_df(spark, make_play(song="Alpha")),
            songs(spark, *CATALOG),
            strict=True,
        )
    assert not stored_files(warehouse)


def test_restaging_overwrites_events_appends_songs_and_does_not_duplicate_rejects(
    spark, warehouse
):
    for _ in range(2):
        staging.stage_events(warehouse, log_lines(spark, PLAY_WITHOUT_TIMESTAMP, "504"))
        staging.quarantine_log_lines(
            warehouse, log_lines(spark, PLAY_WITHOUT_TIMESTAMP, "504")
        )
        staging.stage_songs(warehouse, song_files(spark, b"{}", b"\xff"))
    assert (
        warehouse.read(STAGING_EVENTS).count(),
        warehouse.read(STAGING_SONGS).count(),
    ) == (1, 2)
    assert_rows(
        warehouse.read(staging.REJECTED_LINES),
        [("logs/a.json", 2, "not_object", None, "504")],
    )
    assert_rows(
        warehouse.read(staging.REJECTED_FILES),
        [("1.json", "not_object", None, b"\xff")],
    )


def test_new_error_in_redelivered_file_is_recorded(spark, warehouse):
    staging.stage_events(warehouse, log_lines(spark, "504", file_path="other"))
    for lines, song_content in (
        (['{"cut', "["], b'{"cut'),
        (['{"ts": "x"}'], b'{"year": "x"}'),
    ):
        staging.stage_events(warehouse, log_lines(spark, *lines))
        staging.stage_songs(warehouse, song_files(spark, song_content))
    staging.quarantine_log_lines(warehouse, log_lines(spark, "505", file_path="other"))
    expected = [("other", "504"), ("other", "505"), ("logs/a.json", '{"ts": "x"}')]
    assert_rows(
        warehouse.read(staging.REJECTED_LINES).select("file_path", "line_text"),
        expected,
    )
    assert_rows(
        warehouse.read(staging.REJECTED_FILES).select("reason"),
        [("not_object",), ("bad_type",)],
    )


def test_malformed_file_is_fully_rejected_without_affecting_valid_files(
    spark, warehouse
):
    valid_file = log_lines(spark, json.dumps(LOG_RECORDS[0]), "", file_path="sound")
    malformed_file = log_lines(
        spark, json.dumps(LOG_RECORDS[1]), "{", "}", file_path="damaged"
    )
    staging.stage_valid_log_files(warehouse, valid_file.union(malformed_file))
    assert_rows(
        warehouse.read(STAGING_EVENTS).select("song", "month", "weekday"),
        [("Alpha", 11, 3)],
    )
    assert_rows(warehouse.read(staging.REFUSED_LOG_FILES), [("damaged", 2)])


def test_append_load_preserves_existing_rows_and_continues_key_sequence(
    spark, warehouse
):
    load.load_records(warehouse, *make_source_dfs(spark), append=True)
    preserved_files = get_active_data_files(warehouse) - data_files(
        warehouse.table(STAGING_EVENTS)
    )
    reopened = reopen_warehouse(warehouse)
    batch = make_events_df(spark, make_play(userid="9", song="Delta", ts=5)), songs(
        spark, {"song_id": "S6", "title": "Delta"}
    )
    load.load_records(reopened, *batch, append=True)
    expected = {
        STAGING_EVENTS: 1,
        STAGING_SONGS: 8,
        SONGPLAYS: 7,
        USERS: 6,
        SONGS: 11,
        ARTISTS: 8,
        TIME: 5,
    }
    assert get_row_counts(reopened) == expected
    assert_rows(
        reopened.read(SONGPLAYS).filter("user_id = '9'").select("songplay_id"),
        [(5,), (6,)],
    )
    assert preserved_files <= get_active_data_files(reopened)


def test_resumed_load_reruns_only_incomplete_steps(spark, warehouse):
    def stop_at_users(spec):
        if spec is USERS:
            raise Stopped

    with pytest.raises(Stopped):
        load.resume_load(
            warehouse, "monday", *make_source_dfs(spark), after_write=stop_at_users
        )
    incomplete_files = data_files(warehouse.table(USERS))
    completed_files = get_active_data_files(warehouse) - incomplete_files

    runs = load.resume_load(
        reopen_warehouse(warehouse), "monday", *make_source_dfs(spark)
    )
    assert list(runs.values()) == [1, 1, 1, 2, 2, 2, 2]
    assert get_row_counts(warehouse) == EXPECTED_ROW_COUNTS
    assert (
        completed_files <= get_active_data_files(warehouse)
        and incomplete_files
        and not incomplete_files & get_active_data_files(warehouse)
    )

    files = stored_files(warehouse)
    assert (
        load.resume_load(reopen_warehouse(warehouse), "monday", *make_source_dfs(spark))
        == runs
    )
    assert stored_files(warehouse) == files
    assert set(
        load.resume_load(
            warehouse, "tuesday", make_events_df(spark), songs(spark)
        ).values()
    ) == {1}
    assert set(get_row_counts(warehouse).values()) == {0}


def test_load_files_with_completed_load_id_writes_nothing(warehouse, tmp_path):
    sources = write_raw_folders(tmp_path, INVALID_FILES)
    load.load_files(warehouse, *sources, load_id="monday")
    assert (
        warehouse.read(staging.REJECTED_LINES).count()
        == warehouse.read(staging.REJECTED_FILES).count()
        == 1
    )
    files = stored_files(warehouse)
    load.load_files(reopen_warehouse(warehouse), *sources, load_id="monday")
    assert stored_files(warehouse) == files


@pytest.mark.parametrize("name", ["fact_songplays", "stream_songplays"])
@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_fact_table_matches_title_join_and_has_contiguous_keys(
    spark, request, name, folder
):
    data_dir = request.getfixturevalue(folder)
    fact = QUERIES[name](spark, data_dir)
    assert_matches_sql(
        fact.drop("songplay_id"), data_dir, get_crosscheck_sql(QUERIES["join_title"])
    )
    assert_rows(fact.select("songplay_id"), spark.range(fact.count()))


def test_previews_contain_distinct_rows_from_source_tables(spark, sample_dir):
    previews = QUERIES["preview_star_tables"](spark, sample_dir).collect()
    sources = {name: f"* FROM {name}" for name in ("users", "songs", "artists")}
    sources |= {
        "time": "* FROM instants",
        "songplays": "* EXCLUDE (title) FROM songplays",
    }
    for name, source in (sources | {"song_catalog": "title FROM records"}).items():
        rows = [row for row in previews if row.table_name == name]
        assert sorted(row.row_no for row in rows) == (
            [1, 2, 3, 4, 5] if name in sources else [1]
        )
        assert len({row.row_json for row in rows}) == len(rows)
        table = run_sql(sample_dir, "WITH {{plays}}, {{star}} SELECT " + source)
        source_rows = [dict(zip(table.columns, values)) for values in table.fetchall()]
        for row in rows:
            assert {
                key: value
                for key, value in json.loads(row.row_json).items()
                if key != "songplay_id"
            } in source_rows
