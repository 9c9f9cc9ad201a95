"""Helpers for running Python code in Spark tasks with bounded memory, regardless of the Arrow batch size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import playmart
from playmart.llm.ragged import Ragged
from playmart.storage import scratch_folder

Fields = Mapping[str, np.ndarray | pa.Array]

_BATCH_ROWS = 1024
_BATCH_BYTES = 8 << 20

_contexts_with_library: WeakSet = WeakSet()
_ship_library_lock = Lock()


def with_computed_columns(
    rows: DataFrame,
    source: Column,
    compute_fn: Callable[[Ragged], Fields],
    fields: str,
    *,
    chunk_bytes: int = 2 << 20,
    chunk_rows: int = 2048,
) -> DataFrame:
    """Add the columns in the DDL schema ``fields`` by applying ``compute_fn`` to chunks of a string or binary column.

    Only ``source`` is sent to Python, with nulls treated as empty. Each chunk contains whole rows totaling at most
    ``chunk_bytes``, or a single row that exceeds the limit.
    """
    _ship_library(rows.sparkSession)
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_schema(schema))

    def compute_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for result in map(
                compute_fn, Ragged.of_bytes(batch).chunks(chunk_bytes, chunk_rows)
            ):
                columns = [
                    pa.array(result[field.name]).cast(field.type)
                    for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    # Mark the UDF nondeterministic, or Catalyst would inline it into filters on its result and evaluate it twice.
    compute_udf = F.arrow_udf(compute_in_chunks, schema).asNondeterministic()
    struct_col = temp_column_name()
    computed_df = rows.withColumn(struct_col, compute_udf(source))
    return computed_df.withColumns(
        {name: F.col(struct_col)[name] for name in schema.names}
    ).drop(struct_col)


def map_batches(
    rows: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    fields: str,
) -> DataFrame:
    """Run ``mapInArrow`` with this library available on the executors."""
    _ship_library(rows.sparkSession)
    return rows.mapInArrow(transform, fields)


def map_groups(
    rows: DataFrame, key: Column, transform: Callable[[pa.Table], pa.Table], fields: str
) -> DataFrame:
    """Run ``applyInArrow`` with this library available on the executors. The caller must bound the group size."""
    _ship_library(rows.sparkSession)
    return rows.groupBy(key).applyInArrow(lambda group: transform(group), fields)


def map_records(
    rows: DataFrame, transform: Callable[[Iterator[dict]], Iterator[dict]], fields: str
) -> DataFrame:
    """Stream each partition through ``transform`` as dicts. Intended for reading and writing large records."""
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for offset in range(0, len(batch), _BATCH_ROWS):
                yield from batch.slice(offset, _BATCH_ROWS).to_pylist()

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for record in transform(iter_records(batches)):
            buffer.append(record)
            buffered_bytes += sum(
                len(value) for value in record.values() if isinstance(value, bytes)
            )
            if len(buffer) == _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    return map_batches(rows, transform_batches, fields)


def send_to_executors(rows: DataFrame) -> list[str]:
    """Write each partition as a Parquet file and distribute it to every executor, including replacement executors.

    Returns the file names for ``SparkFiles.get``. Unlike a broadcast, a file uses memory only while a task reads it.
    """
    folder = scratch_folder(rows.sparkSession, "sent")
    folder.save(rows)
    file_names = [name for name in folder.names() if name.endswith(".parquet")]
    for name in file_names:
        rows.sparkSession.sparkContext.addFile(f"{folder.path}/{name}")
    return file_names


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid4().hex}"


def _ship_library(spark: SparkSession) -> None:
    """Ship the library source to the executors once per application, unless it was submitted as an archive."""
    package_dir = Path(playmart.__file__).parent
    with _ship_library_lock:
        if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = scratch_folder(spark, "library")
        folder.write_bytes(f"{folder.name}.zip", zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{folder.name}.zip")
        _contexts_with_library.add(spark.sparkContext)
