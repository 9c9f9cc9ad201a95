"""Listener segmentation by play count and time of day."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import hour_of_day
from playmart.functions.events import is_signed_in, is_timestamped_play
from playmart.models.clustering import build_kmeans
from playmart.session import partition_count_for
from playmart.storage import materialize

# Inclusive UTC hour range of each daypart. Night is implied by the remaining hours.
_DAY_PARTS = {
    "morning_share": (6, 11),
    "afternoon_share": (12, 17),
    "evening_share": (18, 23),
}


def segment_listeners(events: DataFrame, n_segments: int = 5) -> DataFrame:
    """Return each listener's play count, share of plays per daypart and zero-based ``segment``.

    Segments are k-means clusters of the log play count and the three shares, standardized to unit variance.
    """
    hour = hour_of_day(F.col("ts"))
    shares = [
        (F.count_if(hour.between(*hours)) / F.count("*")).alias(name)
        for name, hours in _DAY_PARTS.items()
    ]
    listeners = materialize(
        events.filter(is_timestamped_play() & is_signed_in())
        .groupBy(F.col("userid").alias("user_id"))
        .agg(F.count("*").alias("n_plays"), *shares)
    )
    n_listeners = listeners.count()
    if n_listeners == 0:
        return listeners.withColumn("segment", F.lit(0))

    features = listeners.withColumn("log_plays", F.log("n_plays"))
    stages = [
        VectorAssembler(inputCols=["log_plays", *_DAY_PARTS], outputCol="point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        build_kmeans(n_segments, "features", "segment", max_iterations=100),
    ]
    n_partitions = partition_count_for(events.sparkSession, n_listeners)
    # Initial centroids are sampled by row position, so fix the partitioning and sort order for reproducibility.
    training_df = features.repartition(n_partitions, "user_id").sortWithinPartitions(
        "user_id"
    )
    return (
        Pipeline(stages=stages)
        .fit(training_df)
        .transform(features)
        .select(*listeners.columns, "segment")
    )
