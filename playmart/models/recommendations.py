"""Artist recommendations that exclude artists a listener has already played."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import utc_date
from playmart.functions.events import is_signed_in, is_play
from playmart.models.clustering import build_kmeans
from playmart.models.factorization import train_embeddings
from playmart.operators.ordered import RunningTotal, scan_in_slices
from playmart.operators.ranking import top_k_per_group
from playmart.operators.skew import skew_join
from playmart.storage import materialize

# Smoothing prior: add this many average listeners to each cluster to stabilize the scores of small clusters.
_PRIOR_LISTENERS = 1.0
# Artists with tied scores are hashed into this many shards, so that no single task has to rank them all.
_TIE_SHARDS = 4096
_RANKS_PER_PAGE = 1024


def recommend_artists(
    events: DataFrame, before_ms: int, top_k: int = 10, n_clusters: int = 24
) -> DataFrame:
    """Return the ``top_k`` unplayed artists for each listener, as (user_id, rec_rank, artist, score).

    Only plays before ``before_ms`` are used. Listeners are embedded by the artists they play repeatedly, then
    clustered by taste. The score estimates the fraction of the listener's cluster that plays the artist.

    This avoids a cross join of listeners and artists. Each cluster has one ranking, and a listener who has played
    n artists only needs its first n + ``top_k`` entries as candidates.
    """
    plays = events.filter(
        is_play()
        & is_signed_in()
        & (F.col("ts") < before_ms)
        & F.col("artist").isNotNull()
    )
    interactions = materialize(
        plays.groupBy(F.col("userid").alias("user_id"), "artist").agg(
            F.log1p(F.count_distinct(utc_date(F.col("ts")))).alias("strength")
        )
    )
    if interactions.isEmpty():
        return interactions.select(
            "user_id", F.lit(1).alias("rec_rank"), "artist", F.lit(0.0).alias("score")
        )

    embeddings = train_embeddings(interactions, "user_id", "artist", dimensions=16)
    model = build_kmeans(n_clusters, "vector", "taste", max_iterations=10).fit(
        embeddings
    )
    artist_counts = interactions.groupBy("user_id").agg(F.count("*").alias("n_heard"))
    listeners = materialize(
        model.transform(embeddings).drop("vector").join(artist_counts, "user_id")
    )

    rankings = materialize(_rank_artists(interactions, listeners, top_k))
    rank_positions = _generate_rank_positions(listeners, F.col("n_heard") + top_k)
    candidates = skew_join(rank_positions, rankings, ["taste", "place"], exploded=True)
    unplayed = candidates.join(interactions, ["user_id", "artist"], "left_anti")
    recommendations = top_k_per_group(
        unplayed, ["user_id"], ["place"], top_k, "rec_rank"
    )
    return recommendations.select("user_id", "rec_rank", "artist", "score")


def _generate_rank_positions(listeners: DataFrame, max_rank: Column) -> DataFrame:
    """Generate (user_id, taste, place) for ranks 1 to ``max_rank``, paged to spread large ranges across tasks."""
    pages = listeners.withColumn(
        "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_PAGE)))
    )
    ranks = F.sequence(
        "first", F.least(F.col("first") + (_RANKS_PER_PAGE - 1), max_rank)
    )
    return pages.repartition("user_id", "first").select(
        "user_id", "taste", F.explode(ranks).alias("place")
    )


def _rank_artists(
    interactions: DataFrame, listeners: DataFrame, top_k: int
) -> DataFrame:
    """Rank artists per cluster, as (taste, place, artist, score), up to the maximum rank its listeners need.

    Artists with no listeners in a cluster are ranked by global listener count, so only the most popular can qualify.
    """
    cluster_stats = listeners.groupBy("taste").agg(
        F.count("*"), F.max("n_heard") + top_k
    )
    cluster_ids, sizes, rank_limits = map(list, zip(*sorted(cluster_stats.collect())))
    size_map, limit_map = (
        F.map_from_arrays(F.lit(cluster_ids), F.lit(values))
        for values in (sizes, rank_limits)
    )
    popularity = materialize(
        skew_join(interactions, listeners.select("user_id", "taste"), "user_id")
        .groupBy("artist", "taste")
        .count()
        .groupBy("artist")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("taste", "count"))).alias(
                "fans"
            ),
            F.sum("count").alias("all"),
        )
    )
    eligible_clusters = F.map_keys(
        F.map_filter(limit_map, lambda _, limit: F.col("place") <= limit)
    )
    cluster = F.explode(F.array_union(F.map_keys("fans"), eligible_clusters)).alias(
        "taste"
    )
    n_fans = F.coalesce(F.try_element_at("fans", "taste"), F.lit(0))
    score = (n_fans + _PRIOR_LISTENERS * F.col("all") / sum(sizes)) / (
        size_map[F.col("taste")] + _PRIOR_LISTENERS
    )
    scored = (
        _rank_by_score(popularity, [], "all")
        .select("*", cluster)
        .select("taste", "artist", score.alias("score"))
    )
    return _rank_by_score(materialize(scored), ["taste"], "score").filter(
        F.col("place") <= limit_map[F.col("taste")]
    )


def _rank_by_score(artists: DataFrame, keys: list[str], metric: str) -> DataFrame:
    tier = F.struct(
        (-F.col(metric)).alias("negated"),
        F.pmod(F.xxhash64("artist"), F.lit(_TIE_SHARDS)).alias("shard"),
    )
    tiered = artists.withColumn("tier", tier)
    return scan_in_slices(
        tiered, keys, ["tier", "artist"], F.col("tier"), place=RunningTotal()
    ).drop("tier")
