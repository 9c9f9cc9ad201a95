"""Salted joins for skewed data, where one key, such as a hit song or a shared account, dominates a table.

Adaptive query execution can split a skewed join only if both sides come directly from a shuffle. That is not the
case when one side has just been aggregated by the join key, as in most lookups in this project.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.numbers import isin_longs
from playmart.session import fits_broadcast, shuffle_partitions

# Session config: a key with fewer rows than this is never treated as hot, regardless of its share of the table.
MIN_HOT_ROWS = "spark.playmart.minHotKeyRows"
SAMPLE_FRACTION = 0.02

_SALT = "_salt"
_SALT_BUCKETS_PER_TASK = 4
_LEFT_PRESERVING_JOINS = ("inner", "left", "left_semi", "left_anti")


@dataclass(frozen=True)
class Sample:
    """A sample of a table's rows and its sampling ``fraction``."""

    rows: DataFrame
    fraction: float

    @classmethod
    def of(cls, data: DataFrame | Sample) -> Sample:
        return (
            data
            if isinstance(data, Sample)
            else cls(data.sample(SAMPLE_FRACTION, seed=0), SAMPLE_FRACTION)
        )


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys that would overload a task. ``pieces`` maps each key's hash to its number of salt buckets."""

    keys: Sequence[str]
    pieces: dict[int, int]

    @classmethod
    def of(cls, data: DataFrame | Sample, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys from a sample. Sampling error can affect load balance but never correctness.

        A key is hot above a quarter of the average partition size, so there are fewer than four per partition.
        """
        sample = Sample.of(data)
        spark = sample.rows.sparkSession
        counts = sample.rows.groupBy(F.xxhash64(*keys).alias("key_hash")).count()
        bucket_size = counts.agg(
            F.sum("count") / (_SALT_BUCKETS_PER_TASK * shuffle_partitions(spark))
        ).scalar()
        threshold = max(int(spark.conf.get(MIN_HOT_ROWS, "10000")) * sample.fraction, 1)
        loads = counts.filter(F.col("count") > threshold).select(
            "key_hash", (F.col("count") / bucket_size).alias("load")
        )
        return cls(
            keys,
            {
                key: 2 ** math.ceil(math.log2(load))
                for key, load in loads.filter("load > 1").collect()
            },
        )

    def is_hot(self) -> Column:
        return self._is_among(self.pieces)

    def piece(self, *salt_cols: Column | str) -> Column:
        """Return a deterministic salt bucket for the row's key by hashing ``salt_cols``, or 0 if the key is not hot."""
        return F.pmod(F.xxhash64(*salt_cols), self._piece_count()).cast("int")

    def scatter(self, df: DataFrame) -> DataFrame:
        """Distribute the rows of each hot key across its salt buckets.

        The salt depends on a row's content and input partition, so exact duplicates are spread too, and a task
        retried after executor loss assigns the same salts. Floating-point values are excluded from the hash, since
        a recomputed sum may differ in its least significant bits.
        """
        stable_cols = [
            name
            for name, dtype in df.dtypes
            if not re.search(r"\b(double|float|map)\b", dtype)
        ]
        salt = F.when(
            self.is_hot(), self.piece(F.spark_partition_id(), *stable_cols)
        ).otherwise(0)
        return df.withColumn(_SALT, salt)

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate the rows of each hot key to all of its salt buckets."""
        return df.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), self._piece_count() - 1))
        )

    def _piece_count(self) -> Column:
        """Return the key's bucket count. Counts are powers of two, so a few set lookups cover any number of keys."""
        n_buckets = F.when(~self.is_hot(), 1)
        for count in set(self.pieces.values()):
            n_buckets = n_buckets.when(
                self._is_among(key for key in self.pieces if self.pieces[key] == count),
                count,
            )
        return n_buckets.otherwise(1)

    def _is_among(self, hashes: Iterable[int]) -> Column:
        return isin_longs(f"xxhash64(`{'`, `'.join(self.keys)}`)", hashes)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    like: DataFrame | Sample | None = None,
    exploded: bool = False,
) -> DataFrame:
    """Compute ``left.join(right, on, how)``, handling key skew on the left side.

    If the right side is within the broadcast threshold, the left side is not shuffled and needs no salting.
    Otherwise, hot keys are detected and salted. ``like`` is a cheaper DataFrame with the left side's key
    distribution, used to avoid computing the left side twice. Spark's size estimates ignore exploded rows, so set
    ``exploded`` if either side has them to prevent a broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in _LEFT_PRESERVING_JOINS:
        raise ValueError(f"how must be one of {_LEFT_PRESERVING_JOINS}, not {how!r}")
    if left.select(keys).dtypes != right.select(keys).dtypes:
        raise TypeError(f"the join keys {keys} must have the same types on both sides")
    if exploded:
        right = right.hint("merge")
    elif fits_broadcast(right):
        return left.join(right, keys, how)
    hot = HotKeys.of(left if like is None else like, keys)
    if not hot.pieces:
        return left.join(right, keys, how)
    return hot.scatter(left).join(hot.replicate(right), [*keys, _SALT], how).drop(_SALT)


def repartition_with_salt(
    df: DataFrame, keys: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``keys``, salting hot keys to spread them across several tasks.

    Before a partitioned write, this keeps the file count low without leaving a large partition to a single task.
    """
    hot = HotKeys.of(df if like is None else like, keys)
    if not hot.pieces:
        return df.hint("rebalance", *keys)
    return hot.scatter(df).hint("rebalance", *keys, _SALT).drop(_SALT)
