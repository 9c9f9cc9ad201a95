"""Builders for small test inputs. Unspecified fields default to null."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playmart import schemas
from playmart.operators.skew import MIN_HOT_ROWS
from playmart.warehouse.catalog import Warehouse
from playmart.warehouse.tables import Table

SOURCE_TABLES = {
    "activity_log": schemas.ACTIVITY_COLUMNS,
    "song_catalog": schemas.SONG_COLUMNS,
    "song_updates": schemas.SONG_UPDATE_COLUMNS,
    "log_lines": schemas.LOG_LINE_COLUMNS,
    "song_files": schemas.SONG_FILE_COLUMNS,
}

# Simulate large data: disable automatic broadcast joins and treat every frequent key as a hot key.
LARGE_DATA_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1", MIN_HOT_ROWS: "0"}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}


class Stopped(Exception):
    """Raised to simulate a job crash."""


def arrow_table(columns: schemas.Columns, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], **columns: str
) -> DataFrame:
    return spark.createDataFrame(arrow_table(columns, rows), schemas.to_ddl(columns))


def make_play(**fields: object) -> dict:
    return {"page": "NextSong", "log_date": date(2024, 11, 4)} | fields


def make_events_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, **schemas.ACTIVITY_COLUMNS)


def songs(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, **schemas.SONG_COLUMNS)


def make_updates_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, **schemas.SONG_UPDATE_COLUMNS)


def log_lines(
    spark: SparkSession, *lines: str, file_path: str = "logs/a.json"
) -> DataFrame:
    return make_df(
        spark,
        [(file_path, *numbered_line) for numbered_line in enumerate(lines, 1)],
        **schemas.LOG_LINE_COLUMNS,
    )


def song_files(spark: SparkSession, *contents: bytes) -> DataFrame:
    return make_df(
        spark,
        [(f"{n}.json", content) for n, content in enumerate(contents)],
        **schemas.SONG_FILE_COLUMNS,
    )


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    for name, columns in SOURCE_TABLES.items():
        pq.write_table(
            arrow_table(columns, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, contents: dict[str, str | bytes]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


def open_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Open a warehouse with a fresh table prefix, so its tables are unregistered, as in a new application without a metastore."""
    return Warehouse(spark, location, prefix=f"test_{uuid4().hex[:8]}_", buckets=4)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return open_warehouse(warehouse.spark, warehouse.folder.path)


def data_files(*tables: Table) -> set[Path]:
    """Return the Parquet files that hold the tables' current rows."""
    return {
        Path(urlparse(file).path)
        for table in tables
        for file in table.read().inputFiles()
    }


def stored_files(warehouse: Warehouse) -> set[Path]:
    """Return all Parquet files in the warehouse, including unreferenced ones."""
    return set(Path(urlparse(warehouse.folder.path).path).rglob("*.parquet"))


@contextmanager
def stopping_at(owner: type, method: str, call: int = 1) -> Iterator[None]:
    """Patch a method to raise ``Stopped`` instead of running on the given call (1-based)."""
    original = getattr(owner, method)
    call_counter = iter(range(1, 10**6))

    def fail_or_delegate(*args: object, **kwargs: object) -> object:
        if next(call_counter) == call:
            raise Stopped
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, fail_or_delegate):
        yield


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt files so that any job reading them fails. Assert that they still exist on exit."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        assert file.exists()
        file.write_bytes(content)
