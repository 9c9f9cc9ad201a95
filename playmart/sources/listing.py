"""Distributed recursive file listing, and file system access from executors."""

import posixpath
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.union import union_all
from playmart.session import shuffle_partitions
from playmart.storage import Folder, materialize


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path (unescaped, possibly with an s3a or s3n scheme) to a PyArrow file system and path."""
    if not re.match(r"\w+:/", uri):
        return fs.LocalFileSystem(), posixpath.abspath(uri)
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List all files under ``root`` as (file_path, n_bytes), with relative paths. A missing root returns no rows.

    Spark's built-in listing is collected on the driver, and its readers skip empty files. Here, tasks list folders
    breadth-first without opening any files.
    """
    filesystem, root_path = resolve_filesystem(Folder(spark, root).path)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            if entries := filesystem.get_file_info(
                fs.FileSelector(folder, allow_not_found=True)
            ):
                sizes = pa.array([entry.size for entry in entries], pa.int64())
                file_types = [entry.type.name for entry in entries]
                yield pa.record_batch(
                    {
                        "path": [entry.path for entry in entries],
                        "n_bytes": sizes,
                        "kind": file_types,
                    }
                )

    levels = []
    folders = spark.range(1).select(F.lit(root_path).alias("path"))
    n_folders = 1
    while n_folders:
        repartitioned = folders.repartition(
            min(n_folders, shuffle_partitions(spark)), "path"
        )
        levels.append(
            materialize(
                repartitioned.mapInArrow(
                    list_folders, "path string, n_bytes long, kind string"
                )
            )
        )
        folders = (
            levels[-1]
            .filter(F.col("kind") == fs.FileType.Directory.name)
            .select("path")
        )
        n_folders = folders.count()
    files = union_all(levels).filter(F.col("kind") == fs.FileType.File.name)
    return files.select(
        F.substr("path", F.lit(len(root_path.rstrip("/")) + 2)).alias("file_path"),
        "n_bytes",
    )
