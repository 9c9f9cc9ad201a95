"""Generate a bounded list of candidate song records per play, regardless of how many share its title."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.numbers import finite_or_null
from playmart.operators.ordered import Following, Previous, scan_in_slices
from playmart.operators.ranking import top_k_per_group
from playmart.operators.skew import skew_join
from playmart.storage import materialize

CANDIDATE_LIST_SIZE = 64


def candidate_record() -> Column:
    """Build a song record struct that sorts by song id, then artist id with nulls last."""
    id_cols = (
        "song_id",
        F.col("artist_id").isNull().alias("lacks_artist_id"),
        "artist_id",
    )
    return F.struct(
        *id_cols, "artist_name", finite_or_null(F.col("duration")).alias("duration")
    ).alias("record")


def with_candidates(
    plays: DataFrame,
    records: DataFrame,
    blocking_key: str,
    list_size: int = CANDIDATE_LIST_SIZE,
) -> DataFrame:
    """Add a ``candidates`` column of records that share the play's ``blocking_key``, or null if there are none.

    ``plays`` needs an ``artist`` and a finite or null ``length``; ``records`` needs a ``candidate_record``. Blocks
    of up to ``list_size`` records are included in full. Larger blocks are narrowed to the best matches by a sorted
    scan, so the candidates always include the record with the same artist and the closest duration.
    """
    top_records = top_k_per_group(records, [blocking_key], ["record"], list_size + 1)
    candidate_lists = materialize(
        top_records.groupBy(blocking_key).agg(
            F.collect_list("record").alias("candidates")
        )
    )
    enriched_plays = skew_join(
        plays,
        candidate_lists.filter(F.size("candidates") <= list_size),
        blocking_key,
        "left",
    )
    large_blocks = candidate_lists.filter(F.size("candidates") > list_size).select(
        blocking_key
    )
    if large_blocks.isEmpty():
        return enriched_plays

    request = F.struct(blocking_key, "artist", "length").alias("request")
    requests = skew_join(
        plays.select(blocking_key, request), large_blocks, blocking_key, "left_semi"
    ).distinct()
    shortlists = materialize(
        _build_shortlists(
            requests,
            skew_join(records, large_blocks, blocking_key, "left_semi"),
            blocking_key,
        )
    )
    enriched_plays = skew_join(
        enriched_plays.select("*", request),
        shortlists,
        "request",
        "left",
        like=plays.select(request),
    )
    return enriched_plays.withColumn(
        "candidates", F.coalesce("candidates", "shortlist")
    ).drop("request", "shortlist")


def _build_shortlists(
    requests: DataFrame, records: DataFrame, blocking_key: str
) -> DataFrame:
    """Return up to six records, including the best match, for each distinct (blocking key, artist, length).

    Two pools are searched: the block's records by that artist, and all of its records. In each, the best match
    has the nearest duration below or above the play's length, or the lowest ids if duration or length is null.
    """
    pool_keys = [blocking_key, "pool"]

    def explode_pools(df: DataFrame, artist_col: str) -> DataFrame:
        pools = F.array_compact(
            F.array(F.lit(""), F.concat(F.lit("by "), F.col(artist_col)))
        )
        return df.withColumn("pool", F.explode(pools))

    best_per_duration = materialize(
        explode_pools(records, "record.artist_name")
        .groupBy(*pool_keys, F.col("record.duration").alias("seconds"))
        .agg(F.min("record").alias("record"))
    )
    probes = explode_pools(requests, "request.artist").withColumn(
        "seconds", F.coalesce("request.length", F.lit(0.0))
    )
    with_neighbors = scan_in_slices(
        best_per_duration.filter(F.col("seconds").isNotNull()).unionByName(
            probes, allowMissingColumns=True
        ),
        pool_keys,
        ["seconds", "request"],
        F.floor("seconds"),
        shorter=Previous("record"),
        longer=Following("record"),
    )
    min_id_records = best_per_duration.groupBy(pool_keys).agg(
        F.min("record").alias("smallest")
    )
    matches = skew_join(
        with_neighbors.filter(F.col("request").isNotNull()),
        min_id_records,
        pool_keys,
        like=probes,
    )
    pool_candidates = F.array_compact(F.array("shorter", "longer", "smallest"))
    return matches.groupBy("request").agg(
        F.flatten(F.collect_list(pool_candidates)).alias("shortlist")
    )
