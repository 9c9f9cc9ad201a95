"""Assign documents to shards balanced by bytes, tokens and rows, using vector bin packing.

Each group of identical texts has a three-dimensional load vector. In descending order of load, each group is assigned
to the shard whose remaining capacity has the highest dot product with it, among those that can fit its bytes.

The few large groups are collected to the driver and assigned first. The rest are hash-partitioned into buckets
("lanes"), which tasks pack independently, each into its own share of the remaining capacity.
"""

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.ragged import Ragged
from playmart.llm.tasks import Fields, map_groups, with_computed_columns
from playmart.llm.words import NOT_SPACE, Words
from playmart.operators.ordered import RunningTotal, scan_in_slices
from playmart.operators.skew import skew_join
from playmart.storage import materialize

_LOAD_COLUMNS = ("size", "n_tokens", "n_rows")
_ASSIGNMENT_SCHEMA = "group long, shard int"
# A group is large if it exceeds this fraction of a shard in any dimension, so there are at most 300 per shard.
_LARGE_GROUP_FRACTION = 0.01
# A group is split if its size exceeds this multiple of a shard's byte capacity.
_OVERSIZE_FACTOR = 1.25
_SPLITS_PER_SHARD = 4
# Allowed relative deviation of a shard's bytes from the mean. Without it, the last small groups would all be assigned
# to the only shard with capacity left.
_BALANCE_TOLERANCE = 0.01
_ROWS_PER_SLICE = 100_000


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    keep: Sequence[str] = ("doc_id",),
    n_tokens: Column | None = None,
    row_overhead: int = 16,
    lane_size: int = 10_000,
) -> DataFrame:
    """Return each row's ``keep`` columns with its ``size``, ``n_tokens``, ``shard`` and contiguous 0-based ``slot``.

    The size is the text's UTF-8 byte length plus ``row_overhead``. ``n_tokens`` defaults to the word count.
    Identical texts share a shard, with null treated as empty. A group is split, by ``doc_id``, only if it exceeds
    shard capacity by more than 25%; rows with the same id and text always stay together. Size takes precedence when
    the three dimensions cannot all be balanced. With fewer groups than shards, some shards stay empty.
    The result doesn't depend on how the input is partitioned.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    doc_loads = materialize(_measure_docs(docs, keep, n_tokens, row_overhead))
    totals = np.array(
        [
            max(total or 0, 1)
            for total in doc_loads.agg(*map(F.sum, _LOAD_COLUMNS)).first()
        ],
        float,
    )
    capacity = totals / n_shards
    doc_loads = _split_oversized(
        doc_loads, capacity[0] * _OVERSIZE_FACTOR, n_shards * _SPLITS_PER_SHARD
    )
    groups = materialize(
        doc_loads.groupBy("group").agg(
            *(F.sum(name).alias(name) for name in _LOAD_COLUMNS)
        )
    )
    n_lanes = int(np.ceil(totals[2] / lane_size))
    assigned = skew_join(
        doc_loads,
        materialize(_assign_groups(groups, capacity, n_shards, n_lanes)),
        "group",
    )
    n_slices = max(int(capacity[2] // _ROWS_PER_SLICE), 64)
    sliced = assigned.withColumn("slice", F.pmod("identity", F.lit(n_slices)))
    numbered = scan_in_slices(
        sliced, ["shard"], ["slice", "identity"], F.col("slice"), place=RunningTotal()
    )
    fields = {
        "size": F.col("size"),
        "n_tokens": F.col("n_tokens"),
        "shard": F.col("shard"),
        "slot": F.col("place") - 1,
    }
    result = reduce(
        lambda row, field: row.withField(*field), fields.items(), F.col("kept")
    )
    return numbered.select(result.alias("result")).select("result.*")


def pack(loads: np.ndarray, remaining: np.ndarray) -> np.ndarray:
    """Return the bin index for each row of ``loads``, given each bin's ``remaining`` capacity.

    Both arguments are fractions of a full bin, with bytes in the first column. The first greedy pass assigns items
    without lookahead, so a second pass removes and reassigns each one.
    """
    remaining, tolerance, bins = (
        remaining.copy(),
        _BALANCE_TOLERANCE * remaining[:, 0],
        np.full(len(loads), -1, np.int32),
    )
    unassigned_size = loads[:, 0].sum()
    for item in np.tile(np.argsort(-loads.max(axis=1), kind="stable"), 2):
        load = loads[item]
        if bins[item] >= 0:
            remaining[bins[item]] += load
        unassigned_size = max(unassigned_size - load[0], 0)
        fits = remaining[:, 0] + tolerance >= load[0]
        deficit = np.maximum(remaining[:, 0] - tolerance, 0)
        if deficit.sum() > unassigned_size:
            fits &= deficit > 0
        best_bin = np.where(fits, remaining @ load, -np.inf).argmax()
        bins[item] = best_bin if fits[best_bin] else remaining[:, 0].argmax()
        remaining[bins[item]] -= load
    return bins


def _measure_docs(
    docs: DataFrame, keep: Sequence[str], n_tokens: Column | None, row_overhead: int
) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    token_columns = (
        []
        if n_tokens is None
        else [F.coalesce(n_tokens.cast("long"), F.lit(0)).alias("n_tokens")]
    )
    df = docs.select(
        F.struct(*keep).alias("kept"), "doc_id", text.alias("text"), *token_columns
    )
    if n_tokens is None:
        df = with_computed_columns(df, F.col("text"), _count_words, "n_tokens long")
    # Hash collisions are harmless: the colliding texts are just assigned to the same shard.
    return df.select(
        "kept",
        F.xxhash64("text").alias("group"),
        F.xxhash64(F.xxhash64("text"), "doc_id").alias("identity"),
        (F.octet_length("text").cast("long") + row_overhead).alias("size"),
        "n_tokens",
        F.lit(1).alias("n_rows"),
    )


def _count_words(texts: Ragged) -> Fields:
    return {"n_tokens": Words.of(texts, NOT_SPACE).counts}


def _split_oversized(df: DataFrame, max_bytes: float, n_splits: int) -> DataFrame:
    """Salt the keys of groups over ``max_bytes``. There are fewer of them than shards, so collecting them is safe."""
    sizes = df.groupBy("group").agg(F.sum("size").alias("size"))
    oversized = [
        row["group"] for row in sizes.filter(F.col("size") > float(max_bytes)).collect()
    ]
    salted_key = F.xxhash64("group", F.pmod("identity", F.lit(n_splits)))
    return df.withColumn(
        "group",
        F.when(F.col("group").isin(oversized), salted_key).otherwise(F.col("group")),
    )


def _assign_groups(
    groups: DataFrame, capacity: np.ndarray, n_shards: int, n_lanes: int
) -> DataFrame:
    is_large = reduce(
        or_,
        (
            F.col(name) > float(limit * _LARGE_GROUP_FRACTION)
            for name, limit in zip(_LOAD_COLUMNS, capacity)
        ),
    )
    large_groups = groups.filter(is_large).toArrow().sort_by("group")
    group_loads = _normalized_loads(large_groups, capacity)
    shards = pack(group_loads, np.ones((n_shards, len(_LOAD_COLUMNS))))
    shard_loads = np.zeros((n_shards, len(_LOAD_COLUMNS)))
    np.add.at(shard_loads, shards, group_loads)
    pack_lane = partial(
        _pack_lane,
        capacity,
        np.column_stack([_remaining_load_shares(load) for load in shard_loads.T]),
    )
    assignments = map_groups(
        groups.filter(~is_large),
        F.pmod("group", F.lit(n_lanes)),
        pack_lane,
        _ASSIGNMENT_SCHEMA,
    )
    return assignments.union(
        groups.sparkSession.createDataFrame(
            pa.table({"group": large_groups["group"], "shard": shards})
        )
    )


def _remaining_load_shares(loads: np.ndarray) -> np.ndarray:
    """Return each shard's share of the remaining load, using water-filling to equalize the least loaded shards."""
    remaining_load = max(len(loads) - loads.sum(), 1e-9)
    sorted_loads = np.sort(loads)
    target_load = (
        (remaining_load + np.cumsum(sorted_loads)) / np.arange(1, len(loads) + 1)
    ).min()
    return np.maximum(target_load - loads, 0) / remaining_load


def _pack_lane(capacity: np.ndarray, shares: np.ndarray, lane: pa.Table) -> pa.Table:
    lane = lane.sort_by("group")
    loads = _normalized_loads(lane, capacity)
    # Permute the shard order per lane so that small packing errors cancel out across lanes.
    shards = (
        np.random.default_rng(abs(lane["group"][0].as_py()))
        .permutation(len(shares))
        .astype(np.int32)
    )
    return pa.table(
        {
            "group": lane["group"],
            "shard": shards[pack(loads, shares[shards] * loads.sum(axis=0))],
        }
    )


def _normalized_loads(groups: pa.Table, capacity: np.ndarray) -> np.ndarray:
    return (
        np.column_stack([groups[name].to_numpy() for name in _LOAD_COLUMNS]) / capacity
    )
