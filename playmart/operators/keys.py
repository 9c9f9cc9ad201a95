"""Gap-free surrogate keys without a global sort, and compact keys for long values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.ordered import RunningTotal, scan_in_slices
from playmart.storage import materialize

# monotonically_increasing_id stores the row's index within its partition in this many low bits.
_ROW_BITS = 33
_SHARDS = 4096
_MAX_SEEDS = 8


def with_surrogate_key(df: DataFrame, column: str, first: int = 0) -> DataFrame:
    """Assign unique keys from ``first`` to ``first`` + n - 1 to the n rows, in arbitrary order."""
    return assign_sequential_keys(materialize(with_row_positions(df)), column, first)[0]


def with_row_positions(df: DataFrame) -> DataFrame:
    """Add each row's partition id (``_task``) and its index within that partition (``_place``).

    A retried task may see its rows in a different order, so the result must be materialized before use.
    """
    row_index = F.monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
    return df.withColumns({"_task": F.spark_partition_id(), "_place": row_index})


def assign_sequential_keys(
    indexed: DataFrame, column: str, first: int
) -> tuple[DataFrame, int]:
    """Convert materialized ``with_row_positions`` output to keys from ``first``. Return the rows and their count.

    Keys are deterministic for the same materialized input. Only one number per partition is collected and broadcast.
    """
    sizes = dict(sorted(indexed.groupBy("_task").count().collect()))
    *offsets, end = accumulate(sizes.values(), initial=first)
    lookup = indexed.sparkSession.createDataFrame(
        pa.table(
            {
                "_task": pa.array(list(sizes), pa.int32()),
                "_offset": pa.array(offsets, pa.int64()),
            }
        )
    )
    keyed = indexed.join(F.broadcast(lookup), "_task").select(
        (F.col("_offset") + F.col("_place")).alias(column), "*"
    )
    return keyed.drop("_task", "_place", "_offset"), end - first


def with_sorted_keys(
    df: DataFrame,
    column: str,
    first: int,
    slice_id: Column,
    n_slices: int,
    order: Sequence[Column | str],
) -> DataFrame:
    """Sort each slice in its own partition and assign sequential keys across slices, starting at ``first``.

    ``slice_id`` must depend only on a row's values. Ties in ``order`` are broken by the remaining columns, so keys
    are stable across task retries without materialization. Slice sizes are counted from the same shuffle that feeds
    the sort, and only one offset per slice is broadcast.
    """
    # Counting a nullable row struct keeps Catalyst from pruning columns, which would add a second, narrower shuffle.
    row_struct = F.when(slice_id >= 0, F.struct("*")).alias("row")
    sliced = df.select(
        F.coalesce(slice_id, F.lit(0)).alias("_slice"), row_struct
    ).repartitionById(n_slices, "_slice")
    sizes = sliced.groupBy("_slice").agg(F.count("row").alias("size"))
    offset = F.sum("size").over(Window.orderBy("_slice")) - F.col("size") + first
    with_offsets = sliced.join(
        F.broadcast(sizes.select("_slice", offset.alias("_offset"))), "_slice"
    )
    indexed = with_row_positions(
        with_offsets.select("_offset", "row.*").sortWithinPartitions(
            *order, *df.columns
        )
    )
    return indexed.select(
        (F.col("_offset") + F.col("_place")).alias(column), *df.columns
    )


def dictionary(df: DataFrame, column: str, code_col: str) -> DataFrame:
    """Dictionary-encode the distinct non-null values of ``column``. Codes start at 1 and depend only on the values."""
    values = (
        df.select(column)
        .dropna()
        .distinct()
        .withColumn("_shard", F.pmod(F.xxhash64(column), F.lit(_SHARDS)))
    )
    encoded = scan_in_slices(
        values, [], ["_shard", column], F.col("_shard"), **{code_col: RunningTotal()}
    )
    return materialize(encoded.select(column, F.col(code_col).cast("int")))


@dataclass(frozen=True)
class CompactKeys:
    """Collision-free 64-bit hash keys that replace long values in shuffles. Computing a key requires no join."""

    values: DataFrame
    column: str
    seed: int

    @classmethod
    def of(cls, values: DataFrame, column: str) -> CompactKeys:
        """Find a hash seed with no collisions on ``values``, which must be materialized and distinct."""
        for seed in range(_MAX_SEEDS):
            keys = cls(values.select(column), column, seed)
            if values.groupBy(keys.key(column)).count().filter("count > 1").isEmpty():
                return keys
        raise ValueError(f"the values of {column} are not distinct")

    def key(self, value: Column | str) -> Column:
        return F.when(F.isnotnull(value), F.xxhash64(F.lit(self.seed), value))

    def restore(self, df: DataFrame) -> DataFrame:
        """Replace the hash keys in ``column`` with their original values."""
        lookup = self.values.withColumn("_key", self.key(self.column))
        return (
            df.withColumnRenamed(self.column, "_key")
            .join(lookup, "_key")
            .select(df.columns)
        )
