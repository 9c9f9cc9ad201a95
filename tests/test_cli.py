"""End-to-end CLI tests, from an empty directory to a validated warehouse. Input files are synthetic."""

from datetime import date, datetime

import pytest

from playmart.cli import main
from playmart.registry import QUERIES
from playmart.sources.data_folder import DataFolder
from tests.builders import write_files
from tests.compare import assert_rows

RAW_FILES = {
    "logs/a/1.json": '{"page": "NextSong", "song": "Alpha", "ts": 1, "userId": "1"}\n504\n',
    "songs/a/1.json": '{"song_id": "S-42", "title": "Alpha"}',
}


def test_reset_load_validate_and_query(spark, tmp_path, capsys):
    root = write_files(tmp_path, RAW_FILES)
    warehouse_args = [f"{root}/warehouse", "--prefix", "cli_"]
    source_args = ["--logs", f"{root}/logs", "--songs", f"{root}/songs"]

    assert main(["reset", *warehouse_args]) == 0
    assert main(["load", *warehouse_args, *source_args, "--strict"]) == 1
    assert main(["load", *warehouse_args, *source_args, "--load-id", "first"]) == 0
    assert main(["validate", *warehouse_args]) == 0
    assert (
        main(["validate", *warehouse_args, "--expect", "songplays=1", "artists=0"]) == 0
    )
    assert main(["validate", *warehouse_args, "--expect", "songplays=2"]) == 1
    assert main(["stream", *warehouse_args, "events", f"{root}/logs"]) == 0
    assert main(["compact", *warehouse_args, "streamed_events"]) == 0
    assert main(["stream", *warehouse_args, "events", f"{root}/logs"]) == 0
    capsys.readouterr()
    assert (
        main(
            [
                "sql",
                f"{root}/warehouse",
                "--prefix",
                "new_",
                "SELECT song_id FROM new_fact_tables.songplays",
            ]
        )
        == 0
    )
    assert "S-42" in capsys.readouterr().out
    assert spark.table("new_staging_tables.streamed_events").count() == 1


def test_scan_report_and_erase_on_loaded_warehouse(spark, tmp_path, capsys):
    root = write_files(
        tmp_path,
        RAW_FILES
        | {"songs/b.json": '{"song_id": "S", "title": "Alpha", "artist_id": "A-7"}'},
    )
    warehouse_args = [f"{root}/warehouse", "--prefix", "cli_erase_"]
    source_args = ["--logs", f"{root}/logs", "--songs", f"{root}/songs"]
    assert (
        main(["load", *warehouse_args, *source_args])
        == main(["scan", *warehouse_args, *source_args])
        == 0
    )
    capsys.readouterr()
    for report, expected_text in (
        ("artist-statement", "A-7"),
        ("user-summary", "A-7"),
        ("landing-changes", "b.json"),
    ):
        assert main(["report", *warehouse_args, report]) == 0
        assert expected_text in capsys.readouterr().out
    spark.range(1, 2).toDF("user_id").write.parquet(f"{root}/leavers")
    assert main(["erase", *warehouse_args, f"{root}/leavers"]) == 0
    assert spark.table("cli_erase_fact_tables.songplays").isEmpty()
    assert "songplays/version-" in capsys.readouterr().out


def test_stage_loads_individual_tables_from_nested_directories(spark, tmp_path):
    root = write_files(tmp_path, RAW_FILES)
    stage_args = ["stage", f"{root}/warehouse", "--prefix", "cli_stage_"]
    assert main([*stage_args, "events", f"{root}/logs", "--strict"]) == 1
    for job, source, table, n_rows in [
        ("songs", "songs", "staging_songs_table", 1),
        ("events", "logs", "staging_events_table", 1),
        ("whole-log-files", "logs", "staging_events_table", 0),
    ]:
        assert main([*stage_args, job, f"{root}/{source}"]) == 0
        assert spark.table(f"cli_stage_staging_tables.{table}").count() == n_rows


def test_apply_upserts_batches_into_persistent_warehouse(
    spark, awkward_dir, tmp_path, capsys
):
    warehouse_args = [str(tmp_path), "--prefix", "cli_apply_"]
    for table in ("song_catalog", "song_updates"):
        assert (
            main(
                [
                    "apply",
                    *warehouse_args,
                    "current-songs",
                    "--songs",
                    f"{awkward_dir}/{table}.parquet",
                ]
            )
            == 0
        )
    current_songs = spark.table("cli_apply_dimension_tables.current_songs").drop(
        "delivered_at", "file_path"
    )
    assert_rows(
        current_songs, QUERIES["merge_song_updates"](spark, awkward_dir).drop("action")
    )
    with pytest.raises(SystemExit, match="needs --events"):
        main(["apply", *warehouse_args, "current-users"])
    assert main(["stale", *warehouse_args]) == 0
    assert "current_songs/version-" in capsys.readouterr().out


def test_pack_converts_raw_files_to_data_folder(spark, tmp_path):
    root = write_files(tmp_path, RAW_FILES)
    source_args = ["--logs", f"{root}/logs", "--songs", f"{root}/songs"]
    assert (
        main(["pack", f"{root}/data", *source_args, "--delivered", "2025-02-03"]) == 0
    )
    data = DataFolder(spark, f"{root}/data")
    assert_rows(
        data.activity_log().select("song", "log_date"), [("Alpha", date(2025, 2, 3))]
    )
    assert_rows(
        data.song_updates().select("song_id", "delivered_at"),
        [("S-42", datetime(2025, 2, 3))],
    )
    assert_rows(
        QUERIES["join_title"](spark, data.path).select("user_id", "song_id"),
        [("1", "S-42")],
    )
    assert_rows(
        QUERIES["quarantine_log_lines"](spark, data.path).select(
            "line_no", "line_text"
        ),
        [(2, "504")],
    )


def test_named_queries(spark, sample_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert (
        main(
            [
                "query",
                "plays_by_weekday_hour",
                sample_dir,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 168
