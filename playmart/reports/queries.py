"""Entry points for running reports against a data folder."""

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.load import load_star
from playmart.reports import (
    audience,
    charts,
    estimates,
    listening,
    operations,
    repertoire,
    statements,
)
from playmart.reports.facts import MatchedFacts
from playmart.sources.data_folder import DataFolder
from playmart.warehouse.catalog import Warehouse


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played songs per week, with their previous week's rank."""
    return charts.weekly_song_chart(_facts(spark, data_dir))


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played artists in each listener location."""
    return charts.top_artists_by_location(_facts(spark, data_dir))


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays for every weekday and hour."""
    return listening.plays_by_weekday_hour(_facts(spark, data_dir))


def plays_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays, listeners and songs by month, level and location, including all subtotals."""
    return listening.plays_cube(_facts(spark, data_dir))


def user_listening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize listening activity in one row per user."""
    return listening.user_listening_summary(_facts(spark, data_dir))


def release_decade_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down free and paid plays by song release decade."""
    return repertoire.release_decade_mix(_facts(spark, data_dir))


def artist_origin_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count artists and plays per five-degree grid cell."""
    return repertoire.artist_origin_grid(_facts(spark, data_dir))


def catalog_coverage_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each artist's catalog that has been played at least once."""
    return repertoire.catalog_coverage_by_artist(_facts(spark, data_dir))


def monthly_artist_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a scratch warehouse and return each artist's monthly plays, listening time and audience growth."""
    warehouse = Warehouse.scratch(spark)
    load_star(warehouse, *DataFolder(spark, data_dir).events_and_songs())
    return statements.monthly_artist_statement(warehouse)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active listeners over rolling 1-, 7- and 28-day windows for each day."""
    return audience.rolling_active_users(DataFolder(spark, data_dir).activity_log())


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new listeners."""
    return audience.weekly_retention(DataFolder(spark, data_dir).activity_log())


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute free-to-paid conversion counts and time to convert."""
    return audience.upgrade_funnel(DataFolder(spark, data_dir).activity_log())


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent plays per day."""
    return operations.peak_concurrent_plays(DataFolder(spark, data_dir).activity_log())


def device_usage_and_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, plays and errors per log date and device."""
    return operations.device_usage_and_errors(
        DataFolder(spark, data_dir).activity_log()
    )


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners per artist."""
    return estimates.approx_artist_listeners(_facts(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners per day, week and month from stored daily sketches."""
    warehouse = Warehouse.scratch(spark)
    estimates.add_daily_sketches(warehouse, DataFolder(spark, data_dir).activity_log())
    return estimates.approx_active_users(warehouse)


def approx_play_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate play length quantiles per level."""
    return estimates.approx_play_length_quantiles(
        DataFolder(spark, data_dir).activity_log()
    )


def approx_heavy_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter titles that account for at least 0.1% of all plays."""
    return estimates.approx_heavy_titles(DataFolder(spark, data_dir).activity_log())


def _facts(spark: SparkSession, data_dir: str) -> MatchedFacts:
    return MatchedFacts(*DataFolder(spark, data_dir).events_and_songs())
