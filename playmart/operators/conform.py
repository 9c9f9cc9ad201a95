"""Helpers that conform DataFrames to a declared schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.schemas import Columns

WHOLE_DECIMAL = "decimal(18,0)"


def conform(df: DataFrame, columns: Columns) -> DataFrame:
    """Select ``columns`` by name in schema order and cast them to their declared types for a positional insert."""
    return df.selectExpr(
        *[f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in columns.items()]
    )


def to_whole_decimals(df: DataFrame) -> DataFrame:
    """Cast double columns like SQL's NUMERIC with no scale: round half away from zero, null beyond 18 digits."""
    return df.withColumns(
        {
            name: F.col(name).try_cast(WHOLE_DECIMAL)
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )
