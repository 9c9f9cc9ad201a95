"""Collect shuffle and memory metrics for a block of code from the Spark event log."""

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@dataclass
class Stage:
    n_tasks: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    received_rows: int = 0
    task_memory: int = 0

    def add(self, task_metrics: dict) -> None:
        self.n_tasks += 1
        self.shuffled_rows += task_metrics["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        self.shuffled_bytes += task_metrics["Shuffle Write Metrics"][
            "Shuffle Bytes Written"
        ]
        self.received_rows += task_metrics["Shuffle Read Metrics"]["Total Records Read"]
        self.task_memory = max(self.task_memory, task_metrics["Peak Execution Memory"])


@contextmanager
def stages_of(spark: SparkSession) -> Iterator[list[Stage]]:
    """Yield a list that is populated on exit with metrics for each stage run inside the block."""
    stages, stages_by_id = [], defaultdict(Stage)
    with TemporaryDirectory() as folder:
        with _event_log(spark, Path(folder)) as log_path:
            yield stages
        for event in map(json.loads, log_path.read_bytes().splitlines()):
            if "Task Metrics" in event:
                stages_by_id[event["Stage ID"]].add(event["Task Metrics"])
    assert stages_by_id
    stages.extend(stages_by_id.values())


@contextmanager
def _event_log(spark: SparkSession, folder: Path) -> Iterator[Path]:
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield folder / "events"
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
