"""Create, load, validate and query a music streaming warehouse."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.constraints import LoadRejectedError
from playmart.plans import (
    current,
    erasure,
    export,
    incremental,
    level_history,
    load,
    pending,
    restatement,
    staging,
)
from playmart.quality import landing
from playmart.quality.validation import expected_counts, validate_load
from playmart.registry import QUERIES, TABLES
from playmart.reports import charts, estimates, listening, repertoire, statements
from playmart.reports.facts import StoredFacts
from playmart.schemas import ACTIVITY_COLUMNS, SONG_UPDATE_COLUMNS, to_ddl
from playmart.session import build_session
from playmart.sources.data_folder import DataFolder
from playmart.sources.raw_files import read_log_lines, read_song_files
from playmart.streaming import hourly_plays, listening_sessions, loads, runner
from playmart.warehouse.catalog import Warehouse
from playmart.warehouse.layout import STAGING_EVENTS, STAGING_SONGS

# Jobs that take a warehouse followed by a batch of parsed events, song records, or both.
_EVENT_JOBS = {
    "time": incremental.merge_instants,
    "plays-by-date": incremental.add_plays_by_date,
    "current-users": current.upsert_users,
    "level-history": level_history.merge_level_history,
    "listener-sketches": estimates.add_daily_sketches,
}
_SONG_JOBS = {
    "current-songs": current.merge_songs,
    "current-artists": current.consolidate_artists,
    "rematch": pending.rematch_pending,
}
_EVENT_AND_SONG_JOBS = {
    "monthly-facts": incremental.append_monthly_facts,
    "wide-export": export.export_wide_songplays,
    "restate": restatement.restate_songplays,
}
# Reports that only require a warehouse.
_REPORTS = {
    "artist-statement": statements.monthly_artist_statement,
    "user-storage": statements.user_storage,
    "fact-batches": incremental.fact_batches,
    "landing-changes": landing.landing_changes,
    "landing-inventory": landing.landing_inventory,
}
_FACT_REPORTS = {
    "weekly-chart": charts.weekly_song_chart,
    "local-artists": charts.top_artists_by_location,
    "weekday-hours": listening.plays_by_weekday_hour,
    "cube": listening.plays_cube,
    "user-summary": listening.user_listening_summary,
    "decade-mix": repertoire.release_decade_mix,
    "origin-grid": repertoire.artist_origin_grid,
    "catalog-coverage": repertoire.catalog_coverage_by_artist,
    "artist-listeners": estimates.approx_artist_listeners,
}
_ACTIVITY_STREAMS = {
    "users": loads.feed_users,
    "hourly-plays": hourly_plays.count_hourly_plays,
    "listening-sessions": listening_sessions.track_listening_sessions,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a load is rejected or validation fails."""
    options = _parser().parse_args(argv)
    if options.command is _list_queries:
        return _list_queries()
    try:
        return options.command(build_session(), options) or 0
    except LoadRejectedError as error:
        print(f"Load refused: {error}")
        return 1


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if needs_warehouse:
            subparser.add_argument(
                "warehouse", help="the warehouse's folder on shared storage"
            )
            subparser.add_argument(
                "--prefix",
                default="",
                help="put before the namespace names in the catalog",
            )
            subparser.add_argument(
                "--buckets",
                type=int,
                help="user buckets in the fact table of a new warehouse",
            )
            subparser.add_argument(
                "--shards",
                type=int,
                help="hash partitions in the merged tables of a new warehouse",
            )
        return subparser

    add_command("reset", _reset_tables)
    add_command("stale", _list_stale_folders)

    subparser = add_command("load", _load)
    _add_raw_sources(subparser)
    subparser.add_argument(
        "--strict",
        action="store_true",
        help="fail on faulty input instead of setting it aside",
    )
    subparser.add_argument(
        "--whole-numbers",
        action="store_true",
        help="store song numbers without fractions",
    )
    mode = subparser.add_mutually_exclusive_group()
    mode.add_argument(
        "--append",
        action="store_true",
        help="add to the stored tables instead of replacing them",
    )
    mode.add_argument(
        "--load-id",
        help="name the load, so that running it again continues where it stopped",
    )

    subparser = add_command("stage", _load_staging_table)
    subparser.add_argument("job", choices=["events", "songs", "whole-log-files"])
    subparser.add_argument("source", help="folder, glob or packed table of raw files")
    subparser.add_argument(
        "--strict",
        action="store_true",
        help="for 'events' and 'songs': fail on faulty input",
    )

    subparser = add_command("apply", _apply_batch)
    subparser.add_argument(
        "job", choices=[*_EVENT_JOBS, *_SONG_JOBS, *_EVENT_AND_SONG_JOBS, "facts"]
    )
    subparser.add_argument("--events", help="Parquet with the columns of activity_log")
    subparser.add_argument(
        "--songs", help="Parquet with the columns of song_catalog or song_updates"
    )
    subparser.add_argument(
        "--delivery", help="the delivery's unique name, for the job 'facts'"
    )

    subparser = add_command("validate", _validate_tables)
    subparser.add_argument(
        "--expect",
        nargs="*",
        default=[],
        type=_parse_expected_count,
        metavar="TABLE=ROWS",
    )

    subparser = add_command("compact", _compact_table)
    subparser.add_argument("table", choices=TABLES, metavar="table")

    subparser = add_command("erase", _erase_users)
    subparser.add_argument("users", help="Parquet with the column user_id")

    subparser = add_command("scan", _scan_landing_folders)
    subparser.add_argument(
        "--logs", required=True, help="the folder in which log files land"
    )
    subparser.add_argument(
        "--songs", required=True, help="the folder in which song files land"
    )

    subparser = add_command("report", _run_report)
    subparser.add_argument("name", choices=[*_REPORTS, *_FACT_REPORTS])
    _add_output(subparser)

    subparser = add_command("sql", _run_sql)
    subparser.add_argument("statement")

    subparser = add_command("stream", _run_stream)
    subparser.add_argument(
        "job", choices=["events", "songplays", "song-updates", *_ACTIVITY_STREAMS]
    )
    subparser.add_argument(
        "source", help="where files arrive: raw logs for 'events', otherwise Parquet"
    )
    subparser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    subparser.add_argument("--files-per-batch", type=int)

    subparser = add_command("pack", _pack_raw_files, needs_warehouse=False)
    subparser.add_argument("data", help="the new folder of source tables")
    _add_raw_sources(subparser)
    subparser.add_argument(
        "--delivered", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )

    subparser = add_command("query", _run_query, needs_warehouse=False)
    subparser.add_argument("name", choices=QUERIES, metavar="name")
    subparser.add_argument("data", help="the folder of source tables")
    _add_output(subparser)

    add_command("list", _list_queries, needs_warehouse=False)
    return parser


def _add_raw_sources(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--logs", required=True, help="folder, glob or packed table of JSON-lines logs"
    )
    parser.add_argument(
        "--songs",
        required=True,
        help="folder, glob or packed table of one-song JSON files",
    )


def _add_output(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="write the result as Parquet into this new folder instead of showing it",
    )


def _reset_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """Drop all tables and recreate the seven declared tables with no rows."""
    warehouse = _get_warehouse(spark, options)
    warehouse.reset()
    _show(warehouse.describe())


def _list_stale_folders(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the stale folders left by replaced and dropped tables."""
    for path in _get_warehouse(spark, options).stale_folders():
        print(path)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load raw log and song files into the staging tables and the star schema."""
    warehouse = _get_warehouse(spark, options)
    load.load_files(
        warehouse,
        options.logs,
        options.songs,
        append=options.append,
        load_id=options.load_id,
        strict=options.strict,
        whole_numbers=options.whole_numbers,
    )
    _show(load.table_sizes(warehouse))


def _load_staging_table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load one staging table only. 'whole-log-files' stages events but refuses every file with a bad line."""
    warehouse = _get_warehouse(spark, options)
    if options.job == "songs":
        staging.stage_songs(
            warehouse, read_song_files(spark, options.source), options.strict
        )
    elif options.job == "events":
        staging.stage_events(
            warehouse, read_log_lines(spark, options.source), options.strict
        )
    else:
        staging.stage_valid_log_files(warehouse, read_log_lines(spark, options.source))
        _show(warehouse.read(staging.REFUSED_LOG_FILES))


def _apply_batch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update one table from a batch of parsed records."""

    def require_option(option: str) -> str:
        if getattr(options, option) is None:
            raise SystemExit(f"the job '{options.job}' needs --{option}")
        return getattr(options, option)

    def read_events() -> DataFrame:
        return spark.read.schema(to_ddl(ACTIVITY_COLUMNS)).parquet(
            require_option("events")
        )

    def read_songs() -> DataFrame:
        return spark.read.schema(to_ddl(SONG_UPDATE_COLUMNS)).parquet(
            require_option("songs")
        )

    warehouse = _get_warehouse(spark, options)
    job = options.job
    if job in _EVENT_JOBS:
        _EVENT_JOBS[job](warehouse, read_events())
    elif job in _SONG_JOBS:
        _SONG_JOBS[job](warehouse, read_songs())
    elif job in _EVENT_AND_SONG_JOBS:
        _EVENT_AND_SONG_JOBS[job](warehouse, read_events(), read_songs())
    else:
        pending.load_or_defer_plays(
            warehouse, read_events(), read_songs(), require_option("delivery")
        )


def _validate_tables(spark: SparkSession, options: argparse.Namespace) -> int:
    """Check row counts against expected counts (derived from staging by default) and preview each table."""
    warehouse = _get_warehouse(spark, options)
    expected = dict(options.expect) or expected_counts(
        warehouse.read(STAGING_EVENTS), warehouse.read(STAGING_SONGS)
    )
    report = validate_load(warehouse, expected)
    _show(report.counts)
    _show(report.previews)
    return 0 if report.counts.filter("NOT passed").isEmpty() else 1


def _compact_table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the small files that appends have left in a table. Not safe with concurrent writes to the table."""
    warehouse = _get_warehouse(spark, options)
    warehouse.table(TABLES[options.table]).compact()
    _print_stale_folders(
        "These folders are no longer in use, and can be removed:",
        warehouse.stale_folders(),
    )


def _erase_users(spark: SparkSession, options: argparse.Namespace) -> None:
    """Delete the given users' rows from every stored table. Not safe with concurrent writes."""
    stale = erasure.erase_users(
        _get_warehouse(spark, options),
        spark.read.parquet(options.users),
        TABLES.values(),
    )
    _print_stale_folders(
        "These unused folders may still hold erased rows. Remove them to complete the erasure:",
        stale,
    )


def _scan_landing_folders(spark: SparkSession, options: argparse.Namespace) -> None:
    """Record the paths and sizes of the raw files in the landing folders, and count the changes."""
    warehouse = _get_warehouse(spark, options)
    landing.scan_landing_folders(warehouse, options.logs, options.songs)
    _show(landing.landing_changes(warehouse).groupBy("source", "status").count())


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a report on the stored tables."""
    warehouse = _get_warehouse(spark, options)
    name = options.name
    report_df = (
        _REPORTS[name](warehouse)
        if name in _REPORTS
        else _FACT_REPORTS[name](StoredFacts(warehouse))
    )
    _write_or_show(report_df, options.output)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a Spark SQL statement on the warehouse's tables."""
    warehouse = _get_warehouse(spark, options)
    for spec in filter(warehouse.holds, TABLES.values()):
        warehouse.table(spec).register()
    _show(spark.sql(options.statement))


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from incoming files."""
    warehouse = _get_warehouse(spark, options)
    source = options.source
    max_files = options.files_per_batch
    if options.job == "events":
        query = loads.stage_events(
            warehouse, runner.stream_log_lines(spark, source, max_files), options.every
        )
    elif options.job == "song-updates":
        updates_df = runner.stream_table(spark, source, SONG_UPDATE_COLUMNS, max_files)
        query = loads.track_song_updates(warehouse, updates_df, options.every)
    else:
        events_df = runner.stream_table(spark, source, ACTIVITY_COLUMNS, max_files)
        if options.job == "songplays":
            query = loads.start_songplays_stream(
                warehouse, events_df, warehouse.read(STAGING_SONGS), options.every
            )
        else:
            query = _ACTIVITY_STREAMS[options.job](warehouse, events_df, options.every)
    query.awaitTermination()


def _pack_raw_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Convert a batch of raw files into a folder of source tables for 'query' and 'apply'."""
    DataFolder(spark, options.data).fill(options.logs, options.songs, options.delivered)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a folder of source tables."""
    _write_or_show(QUERIES[options.name](spark, options.data), options.output)


def _list_queries() -> int:
    """List the named queries."""
    for name, query in QUERIES.items():
        print(f"{name:30}{inspect.getdoc(query)}")
    return 0


def _get_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark, options.warehouse, options.prefix, options.buckets, options.shards
    )


def _parse_expected_count(text: str) -> tuple[str, int]:
    table, _, n_rows = text.partition("=")
    return table, int(n_rows)


def _print_stale_folders(message: str, folders: list[str]) -> None:
    if folders:
        print(message, *folders, sep="\n")


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(50, truncate=False)
