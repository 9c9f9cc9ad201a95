"""Checks for constraints that Parquet tables don't enforce."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class LoadRejectedError(ValueError):
    """Raised before a write that would have to store or drop invalid rows."""


def raise_if_invalid_rows(invalid_df: DataFrame, message: str) -> None:
    """Raise ``LoadRejectedError`` with an example row if ``invalid_df`` is not empty."""
    example = invalid_df.first()
    if example is not None:
        raise LoadRejectedError(f"{message}, for example {example.asDict()}")


def require_non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a lazy check that fails the job on a null in ``columns``. No extra pass over the data is needed."""
    return df.withColumns(
        {
            column: F.coalesce(
                column, F.raise_error(f"the required column {column} is null")
            )
            for column in columns
        }
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys as (key_value, n_rows, differing_columns). Null differs from any non-null value."""

    def has_conflict(column: str) -> Column:
        return (F.min(column) != F.max(column)) | F.count(column).between(
            1, F.count("*") - 1
        )

    conflicts = F.concat_ws(
        ",",
        *[
            F.when(has_conflict(column), column)
            for column in df.columns
            if column != key
        ],
    )
    return (
        df.groupBy(F.col(key).cast("string").alias("key_value"))
        .agg(F.count("*").alias("n_rows"), conflicts.alias("differing_columns"))
        .filter(F.col("n_rows") > 1)
    )
