"""Readers for raw log and song files.

Each source may be a folder tree, a glob, or a compacted Parquet table (a path ending in ``.parquet``)
with one row per line or file. Compaction avoids the small files problem. Jobs see the same rows
regardless of the source format.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.operators.skew import skew_join
from playmart.schemas import LOG_LINE_COLUMNS, SONG_FILE_COLUMNS, to_ddl
from playmart.storage import ManagedFolder, scratch_folder


def is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON Lines files at ``path`` as (file_path, line_no, line_text), preserving each line's bytes.

    Files are read once, with large ones split across tasks, and materialized in scratch space for downstream use.
    """
    if is_parquet_path(path):
        return spark.read.schema(to_ddl(LOG_LINE_COLUMNS)).parquet(path)
    lines = with_split_origin(spark.read.text(path, recursiveFileLookup=True))
    return number_split_lines(lines, scratch_folder(spark, "lines"))


def read_song_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the single-song files at ``path`` as (file_path, file_bytes), in binary as some are not valid text."""
    if is_parquet_path(path):
        return spark.read.schema(to_ddl(SONG_FILE_COLUMNS)).parquet(path)
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select(
        F.col("path").alias("file_path"), F.col("content").alias("file_bytes")
    )


def with_split_origin(text_df: DataFrame) -> DataFrame:
    """Add the source file path and the input split's byte offset to each line from Spark's text reader."""
    return text_df.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.col("value").alias("line_text"),
    )


def number_split_lines(lines: DataFrame, scratch: ManagedFolder) -> DataFrame:
    """Assign per-file line numbers to the output of ``with_split_origin``, without sorting the text.

    Lines are materialized with their read order. A line's number is its position within its split plus the
    line counts of all preceding splits.
    """
    materialized = scratch.save(
        lines.withColumn("position", F.monotonically_increasing_id())
    )
    split_keys = ["file_path", "file_block_start"]
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets = (
        materialized.groupBy(split_keys)
        .agg(F.count("*").alias("n_lines"), F.max("position").alias("last_position"))
        .select(*split_keys, (cumulative_lines - F.col("last_position")).alias("shift"))
    )
    line_no = F.col("position") + F.col("shift")
    return skew_join(materialized, offsets, split_keys).select(
        "file_path", line_no.alias("line_no"), "line_text"
    )
