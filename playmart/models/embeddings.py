"""Song embeddings for radio and similarity search."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import is_play
from playmart.models.factorization import train_embeddings
from playmart.operators.keys import CompactKeys
from playmart.reports.sessions import consecutive_plays
from playmart.storage import materialize


def train_song_embeddings(events: DataFrame, dimensions: int = 16) -> DataFrame:
    """Return (song, n_plays, vector) for every played title. Titles played in similar contexts get similar vectors.

    A title's context is its own artist and the artists played immediately before and after it. Artists are used
    because title-to-title co-occurrence is too sparse for most titles. If a play has no artist, its title is used
    instead. ``n_plays`` indicates how much data supports a vector. Vectors are L2-normalized, so their dot
    product equals their cosine similarity.
    """
    plays = events.filter(is_play() & F.col("song").isNotNull()).withColumn(
        "context", F.coalesce("artist", "song")
    )
    titles = materialize(plays.groupBy("song").agg(F.count("*").alias("n_plays")))
    song_keys = CompactKeys.of(titles, "song")
    context_keys = CompactKeys.of(
        materialize(plays.select("context").distinct()), "context"
    )
    bidirectional_pairs = F.stack(
        F.lit(2), "song", "next_context", "next_song", "context"
    ).alias("song", "context")
    cooccurrences = materialize(
        consecutive_plays(plays, "context")
        .select(bidirectional_pairs)
        .union(plays.select("song", "context"))
        .groupBy(
            song_keys.key("song").alias("song"),
            context_keys.key("context").alias("context"),
        )
        .agg(F.log1p(F.count("*")).alias("strength"))
    )
    if cooccurrences.isEmpty():
        return titles.withColumn("vector", F.lit(None).cast("array<float>"))
    embeddings = titles.join(
        train_embeddings(
            cooccurrences, "song", "context", dimensions, shortened=song_keys
        ),
        "song",
    )
    return embeddings.select(
        "song", "n_plays", vector_to_array("vector", "float32").alias("vector")
    )


def find_similar_songs(embeddings: DataFrame, song: str, top_k: int = 10) -> DataFrame:
    """Return (song, similarity) for the titles nearest to ``song``, most similar first, ranked in a single scan."""
    query_row = embeddings.filter(F.col("song") == song).first()
    if query_row is None:
        raise KeyError(song)
    similarity = sum(
        F.col("vector")[dim] * value for dim, value in enumerate(query_row.vector)
    )
    candidates = embeddings.filter(F.col("song") != song).select(
        "song", similarity.alias("similarity")
    )
    return candidates.orderBy(F.desc("similarity"), "song").limit(top_k)
