"""Exact Hamming-radius search that links fingerprints without an all-pairs comparison.

However the bits are split into fields, two fingerprints that differ in at most ``r`` bits differ in at most ``r``
fields, so they share a bucket for some combination of fields. Comparisons are bit-sliced and run only within buckets.
"""

import json
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.bit_slices import find_pairs_within_radius
from playmart.llm.tasks import map_batches
from playmart.operators.skew import skew_join
from playmart.operators.union import union_all
from playmart.session import shuffle_partitions
from playmart.storage import materialize

PART_SIZE = 8192

_SEARCH_BATCH_ROWS = 65536
_MAX_KEY_FIELDS = 3
_MAX_PARTS = 8


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, part_size: int = PART_SIZE
) -> DataFrame:
    """Return edges (one, other) that span the connected components of distinct fingerprints within ``radius``.

    A bucket with more than ``part_size`` members is split into parts, and each pair of parts forms a tile that one
    task searches. Tiling is quadratic, so a bucket with many parts is instead re-keyed on fields of its remaining
    bits, repeatedly if needed. Tasks reduce their matches to a spanning forest and emit fewer edges than input rows.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must be from 0 to 63")
    masks = F.lit(build_key_masks(fingerprints.count(), radius, part_size)).cast(
        "array<long>"
    )
    members = _with_bucket_keys(fingerprints, masks)
    tiles = []
    while True:
        n_parts = F.ceil(F.count("*") / part_size).alias("n_parts")
        oversized = materialize(
            members.groupBy("bucket", "mask").agg(n_parts).filter(F.col("n_parts") > 1)
        )
        joined = skew_join(members, oversized, ["bucket", "mask"], "left").fillna(
            1, ["n_parts"]
        )
        tiles.append(_tiled(joined.filter(~_needs_finer_keys(radius))))
        coarse_masks = [
            row["mask"]
            for row in oversized.filter(_needs_finer_keys(radius))
            .select("mask")
            .distinct()
            .collect()
        ]
        if not coarse_masks:
            break
        members = materialize(
            _with_bucket_keys(
                joined.filter(_needs_finer_keys(radius)),
                _finer_masks(coarse_masks, radius),
            )
        )
    partitioned = union_all(tiles).repartition(
        shuffle_partitions(fingerprints.sparkSession), "tile"
    )
    return map_batches(
        partitioned.sortWithinPartitions("tile"),
        partial(_search_tiles, radius),
        "one long, other long",
    )


def build_key_masks(n_fingerprints: int, radius: int, bucket_size: int) -> list[int]:
    """Return a signed bitmask for each bucket key. Larger inputs get longer keys, and therefore more masks."""
    for n_key_fields in range(1, _MAX_KEY_FIELDS + 1):
        n_fields = radius + n_key_fields
        if n_fingerprints <= bucket_size * 2 ** (64 * n_key_fields // n_fields):
            break
    return [
        sum(key_fields)
        for key_fields in combinations(_split_bit_fields(-1, n_fields), n_key_fields)
    ]


def _split_bit_fields(bits: int, n_fields: int) -> list[int]:
    """Distribute the set bits of a signed 64-bit integer round-robin across ``n_fields`` masks."""
    values = [
        value
        for value in (*(1 << bit for bit in range(63)), -(1 << 63))
        if bits & value
    ]
    return [sum(values[field::n_fields]) for field in range(n_fields)]


def _needs_finer_keys(radius: int) -> Column:
    """Flag buckets to re-key. Each member gets ``radius`` + 1 keys, which helps only if field cardinality is higher."""
    free_bits = F.bit_count(F.bitwise_not("mask"))
    return (F.col("n_parts") > _MAX_PARTS) & (
        free_bits >= (radius + 1) * (radius.bit_length() + 1)
    )


def _finer_masks(coarse_masks: list[int], radius: int) -> Column:
    refined_masks = {
        mask: [mask | field for field in _split_bit_fields(~mask, radius + 1)]
        for mask in coarse_masks
    }
    return F.from_json(F.lit(json.dumps(refined_masks)), "map<string, array<long>>")[
        F.col("mask").cast("string")
    ]


def _with_bucket_keys(fingerprints: DataFrame, masks: Column) -> DataFrame:
    members = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    return members.withColumn(
        "bucket", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    )


def _tiled(members: DataFrame) -> DataFrame:
    part = F.pmod(F.xxhash64("fingerprint"), "n_parts")
    other_parts = F.array_remove(F.sequence(F.lit(0), F.col("n_parts") - 1), part)
    pair_tiles = F.transform(
        other_parts,
        lambda other: F.xxhash64(
            "bucket", F.least(part, other), F.greatest(part, other)
        ),
    )
    tiles = F.when(F.col("n_parts") == 1, F.array("bucket")).otherwise(pair_tiles)
    return members.select(F.explode(tiles).alias("tile"), "fingerprint")


def _search_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search complete tiles in bulk. The last tile stays buffered because it may continue in the next batch."""
    tiles = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        tiles = np.concatenate([tiles, batch["tile"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        if len(tiles) >= _SEARCH_BATCH_ROWS:
            last_tile_start = np.searchsorted(tiles, tiles[-1])
            yield _build_spanning_forest(
                tiles[:last_tile_start], fingerprints[:last_tile_start], radius
            )
            tiles = tiles[last_tile_start:]
            fingerprints = fingerprints[last_tile_start:]
    if len(tiles):
        yield _build_spanning_forest(tiles, fingerprints, radius)


def _build_spanning_forest(
    tiles: np.ndarray, fingerprints: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Link each fingerprint to the smallest fingerprint in its connected component within these tiles."""
    values, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(values))
    for left, right in find_pairs_within_radius(
        fingerprints, np.searchsorted(tiles, tiles, "right"), radius
    ):
        roots = _union_components(roots, nodes[left], nodes[right])
    non_roots = np.flatnonzero(roots != np.arange(len(values)))
    return pa.record_batch(
        {"one": values[non_roots], "other": values[roots[non_roots]]}
    )


def _union_components(
    roots: np.ndarray, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    while (unmerged := roots[one] != roots[other]).any():
        one = roots[one[unmerged]]
        other = roots[other[unmerged]]
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
