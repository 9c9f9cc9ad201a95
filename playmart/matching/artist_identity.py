"""Entity resolution for artist ids that refer to the same artist."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import lower_case
from playmart.operators.components import connected_components
from playmart.operators.skew import skew_join
from playmart.storage import materialize


def cluster_artist_ids(songs: DataFrame) -> DataFrame:
    """Cluster ids that share a name, directly or transitively, returning (artist_id, cluster_id, cluster_size).

    Names are trimmed and lowercased before comparison. Each id is linked only to the minimum id with the same name,
    so a name shared by n ids produces just n edges.
    """
    songs_with_artist_id = songs.filter(F.col("artist_id").isNotNull())
    aliases = materialize(
        songs_with_artist_id.select(
            "artist_id", lower_case(F.trim("artist_name")).alias("name")
        ).distinct()
    )
    valid_aliases = aliases.filter(F.col("name") != "")
    edges = skew_join(
        valid_aliases,
        valid_aliases.groupBy("name").agg(F.min("artist_id").alias("first_id")),
        "name",
    )
    components = connected_components(edges, "artist_id", "first_id").toDF(
        "artist_id", "cluster_id"
    )
    cluster_sizes = components.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    all_ids = aliases.select("artist_id").distinct()
    return all_ids.join(
        skew_join(components, cluster_sizes, "cluster_id"), "artist_id", "left"
    ).select(
        "artist_id",
        F.coalesce("cluster_id", "artist_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )
