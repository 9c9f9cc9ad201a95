"""Tests for the generic operators against brute-force reference implementations."""

import random
import statistics
from collections import defaultdict
from decimal import Decimal
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.operators import similarity
from playmart.operators.components import connected_components
from playmart.operators.conform import to_whole_decimals
from playmart.operators.edit_distance import edit_distance_join
from playmart.operators.keys import CompactKeys, dictionary, with_surrogate_key
from playmart.operators.median import exact_median
from playmart.operators.ordered import (
    Following,
    Previous,
    RunningTotal,
    scan_groups,
    scan_in_slices,
)
from playmart.operators.ranking import top_k_per_group
from playmart.operators.similarity import top_k_jaccard_neighbours
from playmart.operators.skew import HotKeys, Sample, skew_join
from tests.builders import LARGE_DATA_CONF, make_df
from tests.compare import assert_rows


def skewed(spark):
    """Build a skewed DataFrame: a third of the rows are exact duplicates with key 0, and a sixth have a null key."""
    n = F.col("id")
    df = spark.range(30_000, numPartitions=24)
    return df.select(
        F.when(n % 3 == 0, 0).when(n % 6 != 1, n % 5000).alias("key"),
        (n % 3 * n).alias("value"),
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    right = make_df(
        spark,
        [(0, "a"), (0, "b"), (2, "c"), (None, "d"), (-1, "e")],
        key="bigint",
        label="string",
    )
    assert len(HotKeys.of(skewed(spark), ["key"]).pieces) == 2
    assert_rows(
        skew_join(skewed(spark), right, "key", how),
        skewed(spark).join(right, "key", how),
    )


@pytest.mark.usefixtures("as_if_large", "no_coalescing")
def test_skew_join_distributes_exact_duplicates_across_partitions(spark):
    joined = skew_join(skewed(spark), skewed(spark).groupBy("key").count(), "key")
    partition_counts = (
        joined.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("key") == 0).alias("hot"))
        .collect()
    )
    assert max(row.hot for row in partition_counts) < 5000


def test_all_hot_keys_are_salted_regardless_of_key_count(spark):
    session = spark.newSession()
    for setting in (LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "1000"}).items():
        session.conf.set(*setting)
    df = session.range(150_000, numPartitions=2).withColumn("key", F.col("id") % 1500)
    hot_keys = HotKeys.of(Sample(df, 1), ["key"])
    assert len(hot_keys.pieces) == 1500
    salted_keys = hot_keys.scatter(df).select("key", "_salt").distinct()
    assert_rows(salted_keys, hot_keys.replicate(session.range(1500).toDF("key")))
    assert salted_keys.count() == 4 * 1500


def test_exploded_rows_are_not_broadcast(spark):
    exploded_df = spark.range(1).select(
        F.explode(F.sequence(F.lit(0), F.col("id") + 10**6)).alias("key")
    )
    joined = skew_join(
        skewed(spark).union(skewed(spark)), exploded_df, "key", exploded=True
    )
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan and "Broadcast" not in plan


def test_skew_join_rejects_full_join_and_mismatched_key_types(spark):
    with pytest.raises(ValueError):
        skew_join(skewed(spark), skewed(spark), "key", "full")
    with pytest.raises(TypeError):
        skew_join(skewed(spark), make_df(spark, [(1,)], key="int"), "key")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("slice_width", [1, 7, 10_000])
def test_scan_results_are_independent_of_slice_width(spark, slice_width):
    rng = random.Random(0)
    sizes = {"hot": 900, "single": 1} | {f"small {n}": 6 for n in range(50)}
    groups = {
        key: [
            (pos, rng.choice([None, None, pos]))
            for pos in rng.sample(range(-999, 999), size)
        ]
        for key, size in sizes.items()
    }
    df = make_df(
        spark,
        [(key, *row) for key in groups for row in groups[key]],
        key="string",
        at="int",
        v="int",
    )
    scan_args = ["at"], F.floor(F.col("at") / slice_width)
    scans = {
        "total": RunningTotal("v"),
        "before": Previous("v"),
        "after": Following("v"),
    }
    expected = []
    for key, group in groups.items():
        non_null = [v for _, v in group if v is not None]
        for pos, _ in group:
            before = [v for v in non_null if v < pos]
            after = [v for v in non_null if v > pos]
            expected.append(
                (
                    key,
                    pos,
                    sum(non_null) - sum(after),
                    max(before, default=None),
                    min(after, default=None),
                )
            )
    assert_rows(
        scan_in_slices(df, ["key"], *scan_args, **scans).select("key", "at", *scans),
        expected,
    )

    duplicated_df = df.union(df)
    hot_keys = HotKeys.of(duplicated_df, ["key"])
    assert hot_keys.pieces
    scanned = scan_groups(
        duplicated_df,
        hot_keys,
        *scan_args,
        lambda input_df: input_df.distinct(),
        **scans,
    )
    assert_rows(scanned.select("key", "at", *scans), expected)


def test_top_k_per_group_applies_group_limit_before_shuffle(spark):
    plan = (
        top_k_per_group(skewed(spark), ["key"], ["value"], 3)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "WindowGroupLimit" in plan.split("Exchange")[-1]


def test_exact_median(spark):
    rng = random.Random(0)
    pool = [0, 1, 1, 2, -3, 10**12, 10**12 + 1, -(10**9)]
    groups = {key: rng.choices(pool, k=rng.randint(1, 9)) for key in range(60)}
    df = make_df(
        spark,
        [(key, v) for key in groups for v in [*groups[key], None]],
        key="int",
        v="bigint",
    )
    expected = {
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    }
    assert {tuple(row) for row in exact_median(df, ["key"], "v").collect()} == expected


def test_surrogate_keys_are_contiguous_and_stable(spark):
    df = skewed(spark).filter("value < 3000").repartition(7, "key")
    keyed_df = with_surrogate_key(df, "row_id", first=10)
    assert sorted(row.row_id for row in keyed_df.collect()) == list(
        range(10, 10 + df.count())
    )
    assert_rows(keyed_df.drop("row_id"), df)
    assert_rows(keyed_df.repartition(3), keyed_df)


def test_dictionary_codes_are_contiguous_and_independent_of_partitioning(spark):
    codes = dictionary(skewed(spark), "key", "code")
    assert sorted(row.code for row in codes.collect()) == list(
        range(1, codes.count() + 1)
    )
    assert_rows(dictionary(skewed(spark).repartition(3), "key", "code"), codes)


def test_to_whole_decimals_rounds_half_away_from_zero(spark):
    values = [218.5, -0.5, 0.49999999999999994, 1e18, float("nan"), float("inf"), None]
    rounded = to_whole_decimals(make_df(spark, [(v,) for v in values], v="double"))
    assert [row.v for row in rounded.collect()] == [
        Decimal(219),
        Decimal(-1),
        Decimal(0),
        None,
        None,
        None,
        None,
    ]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_edit_distance_join_finds_all_matches_for_regular_and_hot_keys(
    spark, max_distance
):
    rng = random.Random(max_distance)

    def add_typos(text):
        for _ in range(max_distance):
            pos = rng.randint(0, len(text))
            text = text[:pos] + rng.choice(["", "z"]) + text[pos + rng.randint(0, 1) :]
        return text

    left, right = (
        {
            (rng.choice("xy"), "".join(rng.choices("aaéè😀", k=rng.randrange(10))))
            for _ in range(300)
        }
        for _ in range(2)
    )
    base_rows = [
        (key, "bcdefghijklmnop"[:length]) for key in "xy" for length in range(16)
    ]
    left |= {(key, add_typos(text)) for key, text in base_rows * 25}
    right |= set(base_rows)
    actual = edit_distance_join(
        make_df(spark, left, key="string", one="string"),
        make_df(spark, right, key="string", other="string"),
        HotKeys(["key"], {spark.sql("SELECT xxhash64('x')").first()[0]: 2}),
        "one",
        "other",
        max_distance,
    )
    pairs = [
        (key, a, b, edit_distance(a, b))
        for key, a in left
        for right_key, b in right
        if key == right_key
    ]
    assert_rows(actual, [pair for pair in pairs if pair[3] <= max_distance])


def test_connected_components_handles_long_chains(spark):
    rng = random.Random(0)
    chain = rng.sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(900, 960)],
        (700, 700),
        (1, 0),
        (1, 0),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(130)]
    labels = {node: node for src, dst in edges if src != dst for node in (src, dst)}
    for _ in labels:
        for src, dst in edges:
            if src != dst:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
    assert_rows(
        connected_components(make_df(spark, edges, a="int", b="int"), "a", "b"),
        labels.items(),
    )


@pytest.mark.parametrize(
    ("min_shared", "tile_size"), [(2, 512), (2, 4), (2, 12), (3, 40), (1, 4)]
)
def test_jaccard_neighbours_are_exact_for_any_tile_size(spark, min_shared, tile_size):
    rng = random.Random(0)
    sizes = [80, 60, 45, 30, 13] + [rng.randint(1, 6) for _ in range(50)]
    rows = [
        (group, f"i{item:02d}")
        for group, size in enumerate(sizes)
        for item in rng.sample(range(90), size)
    ]
    groups_by_item = defaultdict(set)
    for group, item in rows:
        groups_by_item[item].add(group)
    neighbours = defaultdict(list)
    for item, other in permutations(groups_by_item, 2):
        if (
            n_shared := len(groups_by_item[item] & groups_by_item[other])
        ) >= min_shared:
            neighbours[item].append(
                (
                    -n_shared / len(groups_by_item[item] | groups_by_item[other]),
                    other,
                    n_shared,
                )
            )
    expected = [
        (item, rank, other, n_shared, -neg_similarity)
        for item in neighbours
        for rank, (neg_similarity, other, n_shared) in enumerate(
            sorted(neighbours[item])[:3], 1
        )
    ]
    memberships = make_df(spark, rows + rows[::5], basket="int", name="string")
    actual = top_k_jaccard_neighbours(
        memberships, ["basket"], "name", 3, min_shared, tile_size
    )
    assert_rows(actual, expected)


@pytest.mark.parametrize("n_groups", [11, 50])
def test_identical_large_groups_generate_no_candidate_pairs(
    spark, monkeypatch, n_groups
):
    pair_counts, original_fn = [], similarity._counted
    monkeypatch.setattr(
        similarity,
        "_counted",
        lambda pairs: pair_counts.append(pairs.count()) or original_fn(pairs),
    )
    memberships = spark.range(3000 * n_groups).selectExpr(
        "id div 3000 AS basket", "id % 3000 AS name"
    )
    top_k = {
        item: [other for other in range(3) if other != item][:2] for item in range(3000)
    }
    expected = [
        (item, rank, other, n_groups, 1.0)
        for item in top_k
        for rank, other in enumerate(top_k[item], 1)
    ]
    assert_rows(
        top_k_jaccard_neighbours(memberships, ["basket"], "name", 2, 2), expected
    )
    assert pair_counts == [0, 0]


def test_compact_keys_use_next_seed_on_hash_collision(spark, monkeypatch):
    values = make_df(spark, [("a",), ("b",), ("",)], name="string")
    xxhash64 = F.xxhash64
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda seed, value: F.when(seed > 0, xxhash64(seed, value)).otherwise(0),
    )
    keys = CompactKeys.of(values, "name")
    assert keys.seed == 1
    assert_rows(keys.restore(values.select(keys.key("name").alias("name"))), values)
