"""Entry points for running the matching jobs on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from playmart.matching import artist_identity, best_match, coverage, recovery
from playmart.sources.data_folder import DataFolder


def daily_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plays per day that the title join drops, matches once or duplicates."""
    return coverage.daily_match_rate(*DataFolder(spark, data_dir).events_and_songs())


def title_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles that cause fan-out in the fact table because of multiple songs or duplicate records."""
    return coverage.title_fanout(*DataFolder(spark, data_dir).events_and_songs())


def unmatched_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played titles that are missing from the fact table."""
    return coverage.unmatched_titles(*DataFolder(spark, data_dir).events_and_songs())


def songplays_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact row per play, with the song that best matches its artist and length."""
    return best_match.best_match_songplays(
        *DataFolder(spark, data_dir).events_and_songs()
    )


def normalized_title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched titles that differ from a catalog title only in case, whitespace or Unicode form."""
    return recovery.normalized_title_match(
        *DataFolder(spark, data_dir).events_and_songs()
    )


def fuzzy_title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match misspelled titles to catalog songs by edit distance."""
    return recovery.fuzzy_title_match(*DataFolder(spark, data_dir).events_and_songs())


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artist ids that are linked by shared names."""
    return artist_identity.cluster_artist_ids(
        DataFolder(spark, data_dir).song_catalog()
    )
