"""Exact medians and quantiles of large groups.

Spark's built-in percentiles, exact or approximate, run each group's final aggregation in one task. This module
counts distinct values instead, and finds the target ranks with a cumulative count over narrow value ranges.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.ordered import RunningTotal, scan_in_slices
from playmart.operators.skew import skew_join
from playmart.storage import materialize

_SLICES_PER_DOUBLING = 1024


def exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return ``n_values`` and the ``median`` of each group's non-null values, averaging two middle values if needed."""
    contains_midpoint = (F.col("n_values") / 2).between(
        F.col("_up_to") - F.col("_n"), F.col("_up_to")
    )
    middle_values = _cumulative_counts(df, keys, column).filter(contains_midpoint)
    return middle_values.groupBy(*keys, "n_values").agg(
        F.avg(F.col(column).cast("double")).alias("median")
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return ``n_values`` and the nearest-rank percentile for each group and ``percent``."""
    target_rank = F.greatest(
        F.ceil(F.col("percent") * F.col("n_values") / 100), F.lit(1)
    )
    exploded = _cumulative_counts(df, keys, column).withColumn(
        "percent", F.explode(F.lit(list(percentiles)))
    )
    quantiles = exploded.filter(
        target_rank.between(F.col("_up_to") - F.col("_n") + 1, F.col("_up_to"))
    )
    return quantiles.select(*keys, "percent", "n_values", column)


def _cumulative_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each distinct value with its count ``_n`` and cumulative count ``_up_to`` within its group."""
    counts = materialize(
        df.filter(F.col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(F.count("*").alias("_n"))
    )
    sizes = counts.groupBy(*keys).agg(F.sum("_n").alias("n_values"))
    value = F.col(column).cast("double")
    log_bucket = F.floor(
        F.signum(value) * F.log2(F.abs(value) + 1) * _SLICES_PER_DOUBLING
    )
    return scan_in_slices(
        skew_join(counts, sizes, keys),
        keys,
        [column],
        log_bucket,
        _up_to=RunningTotal("_n"),
    )
