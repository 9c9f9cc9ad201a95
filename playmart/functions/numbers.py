"""Numeric expressions that handle negative, null and non-finite values."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for every 64-bit value."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def finite_positive_or_null(value: Column) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return F.when((value > 0) & (value < float("inf")), value)


def isin_longs(expression: str, values: Iterable[int]) -> Column:
    """Build an IN predicate for thousands of 64-bit integers, avoiding the JVM call per literal of ``isin``."""
    in_list = ", ".join(f"{value}L" for value in values)
    return F.expr(f"{expression} IN ({in_list})") if in_list else F.lit(False)


def total(value: Column | str) -> Column:
    """Sum a column, returning zero instead of null when there are no values."""
    return F.coalesce(F.sum(value), F.lit(0))
