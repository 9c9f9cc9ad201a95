"""Helpers for comparing Spark results with expected rows, ignoring row order."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from playmart.crosscheck import expand_includes
from tests.builders import SOURCE_TABLES


def run_sql(data_dir: Path | str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB with the source tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table in SOURCE_TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(expand_includes(sql))


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return rows as a multiset, rounding floats to ten significant digits because their sums are order-dependent."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(_normalize_value(value) for value in row) for row in rows)


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus: {unexpected[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_matches_sql(actual: DataFrame, data_dir: Path | str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert actual.columns == expected.columns
    assert_rows(actual, expected.fetchall())


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.10g}")
    return tuple(value) if isinstance(value, list) else value
