"""Streaming file sources with explicit schemas, and helpers for merging their micro-batches into tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from playmart.schemas import LOG_LINE_COLUMNS, Columns, to_ddl
from playmart.sources.raw_files import is_parquet_path, with_split_origin
from playmart.warehouse.tables import Table

BatchHandler = Callable[[DataFrame, int], None]

# Process a backlog in batches of this size so that little work is lost on an interruption.
FILES_PER_BATCH = 1000


def stream_table(
    spark: SparkSession, path: str, columns: Columns, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from existing and newly arriving Parquet files at or below ``path``."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    # The file source treats a plain path as a directory. A glob can also match a single file.
    return (
        _reader(spark, files_per_batch)
        .schema(to_ddl(columns))
        .parquet(f"{parent}{slash}{{{name}}}")
    )


def stream_log_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw log lines from nested folders or a Parquet table. Only Parquet input already has line numbers."""
    if is_parquet_path(path):
        return stream_table(spark, path, LOG_LINE_COLUMNS, files_per_batch)
    return with_split_origin(_reader(spark, files_per_batch).text(path))


def start(
    df: DataFrame, table: Table, batch_handler: BatchHandler, every: str | None
) -> StreamingQuery:
    """Start a streaming query that calls ``batch_handler`` for each micro-batch.

    ``every`` is the trigger interval. If it is unset, the query processes the available files and then stops.
    The checkpoint is stored under ``table``, so the stream resumes where it left off as long as the table keeps
    its rows, and starts over when the table is replaced or reset.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = df.writeStream.queryName(table.name).option(
        "checkpointLocation", table.state_folder("stream").path
    )
    return writer.foreachBatch(batch_handler).trigger(**trigger).start()


def is_batch_merged(table: Table, batch_id: int) -> bool:
    """Return whether a micro-batch was already merged, using the ``stream_batch`` metadata from ``Table.revise``."""
    return batch_id <= table.note.get("stream_batch", -1)


def split_by_keys(
    existing_df: DataFrame, batch_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split existing rows into those whose key is in the micro-batch and the rest, which need no merging."""
    batch_keys = batch_df.select(key).distinct()
    return existing_df.join(batch_keys, key, "left_semi"), existing_df.join(
        batch_keys, key, "left_anti"
    )


def _reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    # By default Spark ignores files over a week older than the newest one, which could skip late-arriving files.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return reader.option("maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH)
