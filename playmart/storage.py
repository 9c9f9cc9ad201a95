"""Folders on the cluster's shared file system, and scratch space for intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Intermediate results are fully scanned once or twice, so dictionary encoding and statistics aren't worth the cost.
_FAST_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


class Folder:
    """A folder on any Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        hadoop_path = self._hadoop.Path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def child(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._path.suffix(f"/{name}"))

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, fetched from the JVM as one string to avoid a Py4J call per entry."""
        if not self.exists():
            return []
        paths = self._hadoop.FileUtil.stat2Paths(self._fs.listStatus(self._path))
        joined_paths = self.spark._jvm.scala.Predef.genericWrapArray(paths).mkString(
            "\0"
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        file_path = self._hadoop.Path(self._path, name)
        if not self._fs.exists(file_path):
            return None
        stream = self._fs.open(file_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        file_path = self._hadoop.Path(self._path, name)
        if self._fs.exists(file_path):
            raise FileExistsError(file_path.toString())
        temp_path = self._hadoop.Path(self._path, f".draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._fs.rename(temp_path, file_path):
            raise OSError(f"could not create {file_path.toString()}")


class ManagedFolder(Folder):
    """A new folder created by this process. The library can only delete folders of this type."""

    def __init__(self, parent: Folder, label: str, suffix: str | None = None):
        self.name = f"{label}-{suffix or uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")
        if suffix and self.exists():
            raise FileExistsError(self.path)
        self.create()

    def save(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to the folder and return a DataFrame backed by its files."""
        rows.write.mode("append").options(**_FAST_PARQUET_OPTIONS).parquet(self.path)
        return self.spark.read.schema(rows.schema).parquet(self.path)

    def pack(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Like ``save``, but zstd-compressed for large, wide data. ``partition_by`` enables partition pruning."""
        rows.write.parquet(
            self.path,
            mode="append",
            partitionBy=list(partition_by) or None,
            compression="zstd",
        )
        return self.spark.read.schema(rows.schema).parquet(self.path)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Like ``save``, but write to a new subfolder so one ``with`` block can store several results."""
        return ManagedFolder(self, "rows").save(rows)

    def remove(self, subfolder: str | None = None) -> None:
        """Remove the folder, or one of its subfolders."""
        target = self.child(subfolder)._path if subfolder else self._path
        self._fs.delete(target, True)
        self._fs.cancelDeleteOnExit(target)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)

    def __enter__(self) -> ManagedFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()


def scratch_folder(spark: SparkSession, label: str = "rows") -> ManagedFolder:
    """A new folder under ``spark.checkpoint.dir`` that lasts until it is removed or the application ends."""
    folder = ManagedFolder(Folder(spark, _checkpoint_dir(spark)), label)
    folder.remove_at_exit()
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and store the result in shared scratch space.

    The result has truncated lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    return scratch_folder(rows.sparkSession).save(rows)


class IterationCheckpointer:
    """Checkpoints the state of each iteration and retains only the latest checkpoint."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._latest: ManagedFolder | None = None

    def advance(self, state: DataFrame) -> DataFrame:
        """Checkpoint ``state`` and delete the previous checkpoint, which must no longer be used."""
        previous, self._latest = self._latest, scratch_folder(self._spark, "state")
        checkpointed = self._latest.save(state)
        if previous:
            previous.remove()
        return checkpointed


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory and on disk within a ``with`` block. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_checkpoint_dir()


@cache
def _local_checkpoint_dir() -> str:
    """Return a temporary folder for local mode, where all tasks share one disk. It is deleted on process exit."""
    path = tempfile.mkdtemp(prefix="playmart-")
    atexit.register(shutil.rmtree, path, ignore_errors=True)
    return f"file:{path}"
