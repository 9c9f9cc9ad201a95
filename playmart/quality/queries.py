"""Profiling and data quality queries that run on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.union import union_labelled
from playmart.plans import load, star
from playmart.quality import profile, raw_sources, star_checks, validation
from playmart.sources.data_folder import DataFolder
from playmart.warehouse.catalog import Warehouse
from playmart.warehouse.layout import ARTISTS, SONGS, USERS


def source_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize raw file counts and sizes per folder."""
    data = DataFolder(spark, data_dir)
    return raw_sources.source_inventory(data.log_lines(), data.song_files())


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the keys and types in the raw JSON, and flag whether each key is in the declared schema."""
    data = DataFolder(spark, data_dir)
    return raw_sources.schema_drift(data.log_lines(), data.song_files())


def audit_song_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the song files with invalid UTF-8 and the text that a load decodes from them."""
    return raw_sources.find_encoding_errors(DataFolder(spark, data_dir).song_files())


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the parsed log and catalog: shape, null counts, distinct counts and string lengths."""
    events, songs = DataFolder(spark, data_dir).events_and_songs()
    profiles = {
        "activity_log": profile.profile_columns(events),
        "song_catalog": profile.profile_columns(songs),
    }
    return union_labelled("table_name", profiles)


def dedupe_resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered records in the activity log."""
    return profile.dedupe_resent_events(DataFolder(spark, data_dir).activity_log())


def conform_song_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the catalog's numerics to whole numbers, and count the records per resulting distinct row."""
    return profile.round_song_numerics(DataFolder(spark, data_dir).song_catalog())


def preview_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview five rows of each star table and one song title."""
    return star_checks.star_preview(*DataFolder(spark, data_dir).events_and_songs())


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each star table's required column, and report whether those rows are filtered or rejected."""
    return star_checks.count_required_column_nulls(
        *DataFolder(spark, data_dir).events_and_songs()
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in users, songs and artists. The time dimension is unique by construction."""
    dimensions = star.build_dimensions(*DataFolder(spark, data_dir).events_and_songs())
    return star_checks.primary_key_violations(
        {spec: dimensions[spec] for spec in (USERS, SONGS, ARTISTS)}
    )


def audit_star_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows that a join to each dimension would drop or duplicate."""
    events, songs = DataFolder(spark, data_dir).events_and_songs()
    return star_checks.audit_joins(
        star.songplays(events, songs), star.build_dimensions(events, songs)
    )


def validate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and expected row counts after a trial load. Previews are written to ``load_previews``."""
    events, songs = DataFolder(spark, data_dir).events_and_songs()
    warehouse = Warehouse.scratch(spark)
    load.load_records(warehouse, events, songs)
    report = validation.validate_load(
        warehouse, validation.expected_counts(events, songs)
    )
    warehouse.table(validation.LOAD_PREVIEWS).replace(report.previews)
    return report.counts
