"""Top-k selection and deduplication by key. Both operators reduce each group before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, ranked from 1.

    Spark turns the filter into a window group limit on both sides of the shuffle, so even a large group shuffles at
    most ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_column, rank).filter(F.col(rank_column) <= k)


def greatest_per_key(
    rows: DataFrame, key: str, order: Sequence[str], sums: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by ``key``, keeping the greatest row by ``order`` (nulls lowest) and summing the ``sums`` columns."""
    other_columns = [
        column for column in rows.columns if column not in (key, *order, *sums)
    ]
    deduplicated = rows.groupBy(key).agg(
        F.max(F.struct(*order, *other_columns)).alias("_winner"),
        *[F.sum(column).alias(column) for column in sums]
    )
    return deduplicated.select(key, "_winner.*", *sums).select(rows.columns)
