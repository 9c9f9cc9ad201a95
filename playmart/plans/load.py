"""Load all seven tables as a full refresh, as an append, or by resuming an interrupted load."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import is_play
from playmart.operators.constraints import raise_if_invalid_rows
from playmart.operators.skew import SAMPLE_FRACTION, Sample
from playmart.operators.union import union_labelled
from playmart.plans import staging, star
from playmart.session import run_concurrently
from playmart.sources.raw_files import read_log_lines, read_song_files
from playmart.storage import scratch_folder
from playmart.warehouse.catalog import Warehouse
from playmart.warehouse.keyed import SurrogateKeyWriter
from playmart.warehouse.layout import (
    LOAD_ORDER,
    SONGPLAY_COLUMNS,
    SONGPLAYS,
    STAGING,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TableSpec,
)

REJECTED_SONGPLAYS = TableSpec(STAGING, "rejected_songplays", SONGPLAY_COLUMNS)

# Callback invoked after a table is written. Raising an exception aborts the load.
TableHook = Callable[[TableSpec], None]


def load_files(
    warehouse: Warehouse,
    log_path: str,
    song_path: str,
    *,
    append: bool = False,
    load_id: str | None = None,
    strict: bool = False,
    whole_numbers: bool = False,
) -> None:
    """Load raw log and song files into the staging, fact and dimension tables.

    Rejected lines, files and matched plays are quarantined. With ``strict``, any reject fails the job before the first
    write. See ``load_records`` for ``append`` and ``resume_load`` for ``load_id``.
    """
    if append and load_id:
        raise ValueError("only a load that replaces the tables can be resumed")
    spark = warehouse.spark
    with (
        staging.screen_log_lines(read_log_lines(spark, log_path)) as logs,
        staging.screen_song_files(
            read_song_files(spark, song_path), whole_numbers
        ) as songs,
    ):
        if strict:
            logs.refuse_rejects()
            songs.refuse_rejects()
            _raise_if_missing_start_time(
                star.songplays_missing_start_time(logs.accepted, songs.accepted)
            )

        def quarantine_rejects(spec: TableSpec) -> None:
            if spec is STAGING_EVENTS:
                staging.write_rejected_lines(
                    warehouse, logs.rejected, keep_earlier=append
                )
            elif spec is STAGING_SONGS:
                staging.write_rejected_files(
                    warehouse, songs.rejected, keep_earlier=append
                )

        if load_id:
            resume_load(
                warehouse,
                load_id,
                logs.accepted,
                songs.accepted,
                after_write=quarantine_rejects,
            )
        else:
            load_records(
                warehouse,
                logs.accepted,
                songs.accepted,
                append=append,
                after_write=quarantine_rejects,
            )


def load_records(
    warehouse: Warehouse,
    events: DataFrame,
    songs: DataFrame,
    *,
    append: bool = False,
    after_write: TableHook = lambda spec: None,
) -> None:
    """Stage parsed events and songs, then build the five star schema tables from the staging tables.

    By default all tables are overwritten, so the load is safe to rerun. With ``append``, only event staging is
    overwritten; the other tables are appended to without deduplicating against existing rows.
    """

    def write(spec: TableSpec) -> None:
        _write_table(warehouse, spec, events, songs, append)
        after_write(spec)

    for independent_tables in ((STAGING_EVENTS, STAGING_SONGS), STAR_TABLES):
        run_concurrently(
            warehouse.spark, *[partial(write, spec) for spec in independent_tables]
        )


def load_star(warehouse: Warehouse, events: DataFrame, songs: DataFrame) -> None:
    """Overwrite the five star schema tables directly from parsed events and songs, without staging them."""
    writes = [
        partial(warehouse.table(spec).replace, df)
        for spec, df in star.build_dimensions(events, songs).items()
    ]
    run_concurrently(
        warehouse.spark, partial(load_fact, warehouse, events, songs), *writes
    )


def load_fact(
    warehouse: Warehouse,
    events: DataFrame,
    songs: DataFrame,
    *,
    append: bool = False,
    strict: bool = False,
) -> None:
    """Write the fact table with surrogate keys. Matches without a start time are quarantined, or raise if ``strict``.

    The log is scanned twice: first for the few plays without a timestamp and a sample to detect hot titles and users,
    then for the join, whose output is written directly to the table.
    """
    plays = events.filter(is_play()).select(star.play_attributes())
    has_start_time = F.col("start_time").isNotNull()
    with scratch_folder(warehouse.spark) as scratch:
        invalid_or_sampled = scratch.save(
            plays.filter(~has_start_time | (F.rand(0) < SAMPLE_FRACTION))
        )
        sample = Sample(invalid_or_sampled.filter(has_start_time), SAMPLE_FRACTION)
        rejected = star.join_by_title(invalid_or_sampled.filter(~has_start_time), songs)
        if strict:
            _raise_if_missing_start_time(rejected)
        writer = SurrogateKeyWriter(warehouse.table(SONGPLAYS))
        valid_plays = plays.filter(has_start_time)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(REJECTED_SONGPLAYS).write(rejected, append=append),
            lambda: writer.write(
                star.join_by_title(valid_plays, songs, like=sample),
                append=append,
                sample=sample,
            ),
        )


def resume_load(
    warehouse: Warehouse,
    load_id: str,
    events: DataFrame,
    songs: DataFrame,
    *,
    after_write: TableHook = lambda spec: None,
) -> dict[TableSpec, int]:
    """Run the load identified by ``load_id`` table by table, skipping tables completed by its earlier runs.

    A table is marked complete once it is written and ``after_write`` has returned. The next run overwrites the first
    incomplete table and all tables after it. Returns the run number in which each table was completed. Numbering
    starts at 1 and counts only runs that completed at least one table.
    """
    completed = {}
    for spec in LOAD_ORDER:
        entry = warehouse.table(spec).journal("finished").get(load_id)
        if entry is None:
            break
        completed[spec] = entry["run"]
    run_no = max(completed.values(), default=0) + 1
    for spec in LOAD_ORDER[len(completed) :]:
        _write_table(warehouse, spec, events, songs, append=False)
        after_write(spec)
        warehouse.table(spec).journal("finished").record(load_id, run=run_no)
        completed[spec] = run_no
    return completed


def table_sizes(warehouse: Warehouse) -> DataFrame:
    """Return (table_name, n_rows, n_keys) for all seven tables, where ``n_keys`` counts distinct non-null keys."""
    counts = {
        spec.name: warehouse.read(spec).agg(
            F.count("*").alias("n_rows"), F.count_distinct(spec.key).alias("n_keys")
        )
        for spec in LOAD_ORDER
    }
    return union_labelled("table_name", counts)


def _write_table(
    warehouse: Warehouse,
    spec: TableSpec,
    events: DataFrame,
    songs: DataFrame,
    append: bool,
) -> None:
    if spec is STAGING_EVENTS:
        warehouse.table(spec).replace(star.staged_plays(events))
    elif spec is STAGING_SONGS:
        warehouse.table(spec).write(songs, append=append)
    else:
        staged = warehouse.read(STAGING_EVENTS), warehouse.read(STAGING_SONGS)
        if spec is SONGPLAYS:
            load_fact(warehouse, *staged, append=append)
        else:
            warehouse.table(spec).write(
                star.build_dimensions(*staged)[spec], append=append
            )


def _raise_if_missing_start_time(rejected: DataFrame) -> None:
    raise_if_invalid_rows(
        rejected.select("session_id", "song_id"),
        "some matched plays lack the required start_time",
    )
