"""Run the load jobs on a data folder against a scratch warehouse and return the results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.calendar import midnight_ms
from playmart.operators.union import union_labelled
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
    star,
)
from playmart.reports.statements import user_storage
from playmart.sources.data_folder import DataFolder
from playmart.sources.records import combine_event_sources
from playmart.storage import materialize
from playmart.warehouse.catalog import Warehouse
from playmart.warehouse.layout import (
    ARTISTS,
    LOAD_ORDER,
    SONGPLAY_COLUMNS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
    TableSpec,
)

# Default cutoff date for jobs that replay the log as two deliveries.
SECOND_DELIVERY = date(2025, 1, 1)


def stage_events(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Load and return the event staging table: the plays in the raw log lines, with calendar fields."""
    warehouse = Warehouse.scratch(spark)
    staging.stage_events(warehouse, DataFolder(spark, data_dir).log_lines(), strict)
    return warehouse.read(STAGING_EVENTS)


def stage_songs(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Load and return the song staging table, with one row per readable raw song file."""
    warehouse = Warehouse.scratch(spark)
    staging.stage_songs(warehouse, DataFolder(spark, data_dir).song_files(), strict)
    return warehouse.read(STAGING_SONGS)


def quarantine_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected raw log lines with their rejection reasons."""
    warehouse = Warehouse.scratch(spark)
    staging.quarantine_log_lines(warehouse, DataFolder(spark, data_dir).log_lines())
    return warehouse.read(staging.REJECTED_LINES)


def quarantine_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected raw song files with their rejection reasons."""
    warehouse = Warehouse.scratch(spark)
    staging.quarantine_song_files(warehouse, DataFolder(spark, data_dir).song_files())
    return warehouse.read(staging.REJECTED_FILES).drop("file_bytes")


def strict_log_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each log file all-or-nothing and report whether it was staged or rejected."""
    warehouse = Warehouse.scratch(spark)
    staging.stage_valid_log_files(warehouse, DataFolder(spark, data_dir).log_lines())
    return warehouse.read(staging.LOG_FILE_REPORT)


def union_event_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the parsed log and the raw log lines into one event table."""
    data = DataFolder(spark, data_dir)
    return combine_event_sources(data.activity_log(), data.log_lines())


def join_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join plays to songs on title and return the fact rows, without assigning surrogate keys or writing them."""
    return star.songplays(*DataFolder(spark, data_dir).events_and_songs())


def fact_songplays(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load and return the fact table: plays joined to songs on title, with surrogate keys."""
    warehouse = Warehouse.scratch(spark)
    load.load_fact(
        warehouse, *DataFolder(spark, data_dir).events_and_songs(), strict=strict
    )
    return warehouse.read(SONGPLAYS)


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the users dimension."""
    return _write_and_read_back(
        USERS, star.build_users_dimension(DataFolder(spark, data_dir).activity_log())
    )


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the songs dimension."""
    return _write_and_read_back(
        SONGS, star.build_songs_dimension(DataFolder(spark, data_dir).song_catalog())
    )


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the artists dimension."""
    return _write_and_read_back(
        ARTISTS,
        star.build_artists_dimension(DataFolder(spark, data_dir).song_catalog()),
    )


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the time dimension."""
    return _write_and_read_back(
        TIME, star.build_time_dimension(DataFolder(spark, data_dir).activity_log())
    )


def full_load(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Run a full load from the raw files and return the sizes of all seven tables."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load.load_files(
        warehouse,
        data.table_path("log_lines"),
        data.table_path("song_files"),
        strict=strict,
    )
    return load.table_sizes(warehouse)


def append_load(
    spark: SparkSession, data_dir: str, cut: date = SECOND_DELIVERY
) -> DataFrame:
    """Return table sizes after each load: events before ``cut`` with the catalog, then the rest with the updates."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    first_delivery, second_delivery = _split_events_by_date(data, cut)
    load.load_records(warehouse, first_delivery, data.song_catalog(), append=True)
    initial_sizes = materialize(load.table_sizes(warehouse))
    load.load_records(warehouse, second_delivery, data.song_updates(), append=True)
    return union_labelled("run_no", {1: initial_sizes, 2: load.table_sizes(warehouse)})


def incremental_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table month by month, reprocess the same log, and return per-batch statistics."""
    events, songs = DataFolder(spark, data_dir).events_and_songs()
    warehouse = Warehouse.scratch(spark)
    incremental.append_monthly_facts(warehouse, events, songs)
    incremental.append_monthly_facts(warehouse, events, songs)
    return (
        incremental.fact_batches(warehouse)
        .select(F.to_date("batch").alias("batch_month"), "*")
        .drop("batch")
    )


def incremental_dim_time(
    spark: SparkSession, data_dir: str, cut: date = SECOND_DELIVERY
) -> DataFrame:
    """Return the time dimension after two deliveries, with the load that inserted each timestamp."""
    warehouse = Warehouse.scratch(spark)
    for load_no, delivery in enumerate(
        _split_events_by_date(DataFolder(spark, data_dir), cut), start=1
    ):
        incremental.merge_instants(warehouse, delivery, load_no)
    return warehouse.read(incremental.TIME_BY_LOAD)


def backfill_late_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest delivery after all earlier ones and count the plays it adds to each date partition."""
    events = DataFolder(spark, data_dir).activity_log()
    warehouse = Warehouse.scratch(spark)
    latest_log_date = events.agg(F.max("log_date")).first()[0]
    incremental.add_plays_by_date(
        warehouse, events.filter(F.col("log_date") < latest_log_date)
    )
    incremental.add_plays_by_date(
        warehouse, events.filter(F.col("log_date") == latest_log_date)
    )
    return incremental.count_delivery_plays_by_date(warehouse, latest_log_date)


def upsert_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log month by month and return the current row for each user."""
    warehouse = Warehouse.scratch(spark)
    for _, delivery in incremental.monthly_deliveries(
        DataFolder(spark, data_dir).activity_log()
    ):
        current.upsert_users(warehouse, delivery)
    return warehouse.read(current.CURRENT_USERS)


def user_level_history(
    spark: SparkSession, data_dir: str, cut: date = SECOND_DELIVERY
) -> DataFrame:
    """Return each user's free and paid periods after merging two deliveries."""
    warehouse = Warehouse.scratch(spark)
    for delivery in _split_events_by_date(DataFolder(spark, data_dir), cut):
        level_history.merge_level_history(warehouse, delivery)
    return warehouse.read(level_history.LEVEL_HISTORY).drop("shard")


def merge_song_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the updates into the catalog and return one row per song with its merge action."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    current.merge_songs(warehouse, data.song_catalog())
    return current.merge_songs(warehouse, data.song_updates())


def consolidate_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per artist, resolving conflicting records by majority vote."""
    warehouse = Warehouse.scratch(spark)
    current.consolidate_artists(warehouse, DataFolder(spark, data_dir).song_catalog())
    return warehouse.read(current.CURRENT_ARTISTS)


def rematch_pending_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows added by matching pending plays against the song updates."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    pending.load_or_defer_plays(warehouse, *data.events_and_songs(), delivery="history")
    pending.rematch_pending(warehouse, data.song_updates())
    return warehouse.read(pending.REMATCHED_PLAYS).select(*SONGPLAY_COLUMNS, "known_at")


def export_wide_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denormalized export of the fact table and its dimensions."""
    warehouse = Warehouse.scratch(spark)
    export.export_wide_songplays(
        warehouse, *DataFolder(spark, data_dir).events_and_songs()
    )
    return warehouse.read(export.WIDE_SONGPLAYS)


def restate_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows deleted and inserted by applying the song updates."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load.load_fact(warehouse, *data.events_and_songs())
    restatement.restate_songplays(warehouse, data.activity_log(), data.song_updates())
    return warehouse.read(restatement.RESTATED_PLAYS)


def compact_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's fact rows, with file counts before and after compacting weekly appends."""
    warehouse = Warehouse.scratch(spark)
    incremental.append_facts_by(
        warehouse, *DataFolder(spark, data_dir).events_and_songs(), "week"
    )
    before = materialize(user_storage(warehouse).select("user_id", "n_files")).toDF(
        "user", "files_before"
    )
    warehouse.table(SONGPLAYS).compact()
    joined = user_storage(warehouse).join(
        before, F.col("user_id").eqNullSafe(F.col("user"))
    )
    return joined.withColumn("files_after", F.col("n_files")).drop("user", "n_files")


def erase_dormant_users(
    spark: SparkSession, data_dir: str, since: date = date(2025, 1, 1)
) -> DataFrame:
    """Erase users inactive since the given date and report each table's before/after row counts and users erased."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load.load_records(warehouse, *data.events_and_songs())
    dormant = materialize(
        erasure.dormant_users(data.activity_log(), midnight_ms(since))
    )
    before = materialize(erasure.count_user_data(warehouse, dormant)).toDF(
        "table_name", "n_before", "n_held"
    )
    erasure.erase_users(warehouse, dormant, [*LOAD_ORDER, load.REJECTED_SONGPLAYS])
    after = erasure.count_user_data(warehouse, dormant).toDF(
        "table_name", "n_after", "n_left"
    )
    n_erased = (F.col("n_held") - F.col("n_left")).alias("n_users_erased")
    return before.join(after, "table_name").select(
        "table_name", "n_before", "n_after", n_erased
    )


def _write_and_read_back(spec: TableSpec, rows: DataFrame) -> DataFrame:
    table = Warehouse.scratch(rows.sparkSession).table(spec)
    table.replace(rows)
    return table.read()


def _split_events_by_date(data: DataFolder, cut: date) -> tuple[DataFrame, DataFrame]:
    events = data.activity_log()
    return events.filter(F.col("log_date") < cut), events.filter(
        F.col("log_date") >= cut
    )
