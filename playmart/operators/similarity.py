"""Exact top-k nearest neighbours of each item, by Jaccard similarity of group memberships.

Counting pairwise co-occurrences is quadratic in group size, which is acceptable for a small group that fits in one
tile. Items that belong to exactly the same oversized groups form an equivalence class, and pairs are counted between
classes, so any number of oversized groups with identical members generates no pairs. A group with many classes is
split into tiles, and its tile pairs are distributed across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.ranking import top_k_per_group
from playmart.operators.skew import skew_join
from playmart.session import shuffle_partitions
from playmart.storage import materialize


def top_k_jaccard_neighbours(
    rows: DataFrame,
    group: Sequence[str],
    item_col: str,
    k: int,
    min_shared: int = 1,
    tile_size: int = 512,
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each item, as (item, rank, partner, n_shared, similarity).

    Neighbours must share at least ``min_shared`` groups. Ties are broken by ascending ``partner``.
    """
    members = materialize(
        rows.select(
            F.struct(*group).alias("group"), F.col(item_col).alias("item")
        ).distinct()
    )
    sizes = members.groupBy("group").agg(F.count("*").alias("size"))
    oversized = materialize(
        sizes.filter(F.col("size") > tile_size).select(
            "group", F.lit(True).alias("is_oversized")
        )
    )
    if oversized.isEmpty():
        items = _assign_item_ids(
            members.groupBy("item").agg(F.count("*").alias("n_groups")), min_shared
        )
        pair_counts = _symmetrize_pairs(
            _count_small_group_pairs(members, items).filter(
                F.col("n_shared") >= min_shared
            )
        )
    else:
        members = skew_join(members, oversized, "group", "left")
        items = _assign_equivalence_classes(members, min_shared)
        overlaps = materialize(
            _class_overlaps(members.filter("is_oversized"), items, tile_size)
        )
        pairs = _count_small_group_pairs(
            members.filter(F.col("is_oversized").isNull()), items
        )
        candidates = _symmetrize_pairs(
            _with_overlap(pairs, items, overlaps, min_shared)
        )
        candidates = candidates.unionByName(
            _candidates_by_class(items, overlaps, k, min_shared)
        )
        pair_counts = candidates.groupBy("id", "partner_id").agg(
            F.max("n_shared").alias("n_shared")
        )

    pair_counts = materialize(pair_counts)
    items = items.select("id", "item", "n_groups")
    neighbours = items.toDF("partner_id", "partner", "partner_n_groups")
    enriched = skew_join(
        skew_join(pair_counts, items, "id"), neighbours, "partner_id", like=pair_counts
    )
    similarity = F.col("n_shared") / (
        F.col("n_groups") + F.col("partner_n_groups") - F.col("n_shared")
    )
    scored = enriched.select(
        "item", "partner", "n_shared", similarity.alias("similarity")
    )
    top_k = top_k_per_group(scored, ["item"], [F.desc("similarity"), "partner"], k)
    return top_k.select("item", "rank", "partner", "n_shared", "similarity")


def _assign_item_ids(items: DataFrame, min_shared: int) -> DataFrame:
    """Assign ids to eligible items. Numeric ids keep pair rows narrow, and materializing them makes them stable."""
    return materialize(
        items.filter(F.col("n_groups") >= min_shared).withColumn(
            "id", F.monotonically_increasing_id()
        )
    )


def _assign_equivalence_classes(members: DataFrame, min_shared: int) -> DataFrame:
    """Assign each item an id and an equivalence ``class``, identified by the smallest id in the class.

    Ids are ordered by group count and then by item, which is the ranking order of neighbours with the same number
    of shared groups. An id is odd if its item is in an oversized group.
    """
    hashes = [
        F.bit_xor(F.when(F.col("is_oversized"), F.xxhash64(F.lit(seed), "group")))
        for seed in range(2)
    ]
    item_stats = members.groupBy("item").agg(
        F.count("*").alias("n_groups"),
        F.count("is_oversized").alias("n_oversized"),
        F.array(*hashes).alias("digest"),
    )
    items = _assign_item_ids(item_stats.orderBy("n_groups", "item"), min_shared)
    items = items.withColumn(
        "id", 2 * F.col("id") + (F.col("n_oversized") > 0).cast("int")
    )
    return materialize(
        skew_join(
            items, items.groupBy("digest").agg(F.min("id").alias("class")), "digest"
        )
    )


def _count_small_group_pairs(members: DataFrame, items: DataFrame) -> DataFrame:
    with_ids = skew_join(members, items.select("item", "id"), "item")
    return _counted(
        _pairs_within_tiles(
            with_ids.groupBy("group").agg(F.collect_list("id").alias("ids"))
        )
    )


def _class_overlaps(members: DataFrame, items: DataFrame, tile_size: int) -> DataFrame:
    """Count the shared oversized groups per pair of classes, including self-pairs, as (low, high, n_shared)."""
    representatives = items.filter(
        (F.col("id") == F.col("class")) & (F.col("n_oversized") > 0)
    )
    group_classes = materialize(
        skew_join(members, representatives.select("item", "id"), "item").select(
            "group", "id"
        )
    )
    tile_counts = group_classes.groupBy("group").agg(
        F.ceil(F.count("*") / tile_size).cast("int").alias("n_tiles")
    )
    tile = F.pmod(F.hash("id"), F.col("n_tiles")).alias("tile")
    tiled = skew_join(group_classes, tile_counts, "group").groupBy(
        "group", "n_tiles", tile
    )
    tiles = materialize(tiled.agg(F.collect_list("id").alias("ids")))
    repartitioned = tiles.repartition(
        shuffle_partitions(tiles.sparkSession), "group", "tile"
    )
    pair_counts = _counted(
        _pairs_within_tiles(repartitioned).unionByName(_pairs_across_tiles(tiles))
    )
    return pair_counts.union(representatives.select("id", "class", "n_oversized"))


def _with_overlap(
    pairs: DataFrame, items: DataFrame, overlaps: DataFrame, min_shared: int
) -> DataFrame:
    """Add oversized-group overlaps to the small-group pair counts and keep pairs that reach ``min_shared``."""
    may_overlap = F.col("low").bitwiseAND(F.col("high")) % 2 == 1
    meets_threshold = F.col("n_shared") >= min_shared
    pairs = materialize(pairs.filter(may_overlap | meets_threshold))
    candidates = pairs.filter(may_overlap)
    for side in ("low", "high"):
        candidates = skew_join(
            candidates,
            items.select("id", "class").toDF(side, f"{side}_class"),
            side,
            like=pairs,
        )
    classes = {
        "first": F.least("low_class", "high_class"),
        "second": F.greatest("low_class", "high_class"),
    }
    joined = skew_join(
        candidates.withColumns(classes),
        overlaps.toDF(*classes, "gain"),
        list(classes),
        "left",
    )
    totals = joined.select(
        "low", "high", F.col("n_shared") + F.coalesce("gain", F.lit(0))
    )
    return pairs.filter(~may_overlap).union(totals).filter(meets_threshold)


def _candidates_by_class(
    items: DataFrame, overlaps: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Return the candidate neighbours that could reach an item's top ``k`` through oversized groups alone.

    Among neighbours that share the same number of groups with a class, only the k + 1 smallest ids are needed, as
    one may be the item itself. These belong to the k + 1 classes with the smallest ids.
    """
    edges = _symmetrize_pairs(overlaps.filter(F.col("n_shared") >= min_shared)).toDF(
        "class", "partner_class", "n_shared"
    )
    top_classes = top_k_per_group(
        edges, ["class", "n_shared"], ["partner_class"], k + 1
    ).drop("rank")
    top_ids = (
        top_k_per_group(items, ["class"], ["id"], k + 1)
        .select("class", "id")
        .toDF("partner_class", "partner_id")
    )
    candidates = skew_join(materialize(top_classes), top_ids, "partner_class")
    top_candidates = top_k_per_group(
        candidates, ["class", "n_shared"], ["partner_id"], k + 1
    )
    pairs = skew_join(items.select("id", "class"), top_candidates, "class")
    return pairs.filter(F.col("id") != F.col("partner_id")).select(
        "id", "partner_id", "n_shared"
    )


def _pairs_within_tiles(tiles: DataFrame) -> DataFrame:
    exploded = tiles.select("ids", F.posexplode("ids").alias("place", "one"))
    return exploded.select(
        "one",
        F.explode(F.slice("ids", F.col("place") + 2, F.size("ids"))).alias("other"),
    )


def _pairs_across_tiles(tiles: DataFrame) -> DataFrame:
    """Generate pairs across different tiles of the same group. Each tile pair has its own shuffle key."""
    tile, n_tiles = F.col("tile"), F.col("n_tiles")
    replicated = tiles.filter(n_tiles > 1).withColumn(
        "facing", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    )
    block = F.struct(
        "group",
        F.least(tile, "facing").alias("row"),
        F.greatest(tile, "facing").alias("column"),
    )
    replicated = replicated.withColumn("block", block).repartition(
        shuffle_partitions(tiles.sparkSession), "block"
    )
    left = replicated.filter(tile < F.col("facing")).select("block", "ids")
    right = replicated.filter(tile > F.col("facing")).select(
        "block", F.col("ids").alias("later_ids")
    )
    exploded = left.join(right.hint("merge"), "block").select(
        F.explode("ids").alias("one"), "later_ids"
    )
    return exploded.select("one", F.explode("later_ids").alias("other"))


def _counted(pairs: DataFrame) -> DataFrame:
    pair_keys = F.least("one", "other").alias("low"), F.greatest("one", "other").alias(
        "high"
    )
    return pairs.groupBy(*pair_keys).agg(F.count("*").alias("n_shared"))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair count in both directions, as (id, partner_id, n_shared)."""
    exploded = pairs.withColumn(
        "id", F.explode(F.array_distinct(F.array("low", "high")))
    )
    return exploded.select(
        "id",
        (F.col("low") + F.col("high") - F.col("id")).alias("partner_id"),
        "n_shared",
    )
