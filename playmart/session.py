"""Spark session setup and helpers for partition sizing, broadcast checks and concurrent actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

_ROWS_PER_TASK = 100_000
_MIN_PARTITIONS = 8
_OPEN_COST_CONF = "spark.sql.files.openCostInBytes"


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Job results do not depend on the session configuration."""
    # Recording the Python call site of every column expression takes longer than planning the query.
    builder = SparkSession.builder.appName("playmart").config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
    builder = builder.config(map=conf or {})
    spark = (builder.master(master) if master else builder).getOrCreate()
    # Song files are a few hundred bytes each. At the default open cost of 4 MB, a task would read only 32 files.
    if spark.conf.get(_OPEN_COST_CONF, None) is None:
        spark.conf.set(_OPEN_COST_CONF, "512k")
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partition_count_for(spark: SparkSession, n_rows: int) -> int:
    """Return an explicit partition count for iterative jobs, so AQE can't coalesce partitions on small data."""
    return min(
        max(n_rows // _ROWS_PER_TASK, _MIN_PARTITIONS), shuffle_partitions(spark)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently, so that straggler tasks don't leave the cluster idle.

    Waits for all actions, then returns their results in order or raises the first exception.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
