"""Entry points for training the models on a data folder. The default cutoffs hold out later plays for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playmart.functions.calendar import midnight_ms
from playmart.models import (
    churn,
    embeddings,
    forecast,
    play_linkage,
    recommendations,
    segments,
)
from playmart.sources.data_folder import DataFolder


def recommend_artists(
    spark: SparkSession, data_dir: str, cut: date = date(2025, 1, 20)
) -> DataFrame:
    """Recommend ten new artists per listener, based on plays before the cutoff date."""
    return recommendations.recommend_artists(
        DataFolder(spark, data_dir).activity_log(), midnight_ms(cut)
    )


def predict_listener_churn(
    spark: SparkSession, data_dir: str, cut: date = date(2025, 1, 6)
) -> DataFrame:
    """Predict each active listener's probability of having no plays in the four weeks from the cutoff date."""
    return churn.predict_listener_churn(
        DataFolder(spark, data_dir).activity_log(), midnight_ms(cut)
    )


def segment_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into five segments by how much and when they listen."""
    return segments.segment_listeners(DataFolder(spark, data_dir).activity_log())


def forecast_hourly_plays(
    spark: SparkSession, data_dir: str, cut: date = date(2025, 1, 27)
) -> DataFrame:
    """Return predicted and actual hourly plays for the week starting on the cutoff date."""
    return forecast.forecast_hourly_plays(
        DataFolder(spark, data_dir).activity_log(), midnight_ms(cut)
    )


def song_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an embedding for each title from play sequences."""
    return embeddings.train_song_embeddings(DataFolder(spark, data_dir).activity_log())


def learned_play_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each play to its most probable song using learned weights for title, artist and duration."""
    return play_linkage.link_plays(*DataFolder(spark, data_dir).events_and_songs())[0]
