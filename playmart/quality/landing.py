"""A manifest of the raw files in the landing folders, based only on file paths and sizes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.union import union_labelled
from playmart.quality.raw_sources import folder_totals
from playmart.session import run_concurrently
from playmart.sources.listing import list_files
from playmart.warehouse.catalog import Warehouse
from playmart.warehouse.layout import STAGING, TableSpec

LANDING_FILES = TableSpec(
    STAGING,
    "landing_files",
    {"source": "string", "file_path": "string", "n_bytes": "bigint", "scan_no": "int"},
    partition_by=("scan_no",),
)


def scan_landing_folders(warehouse: Warehouse, log_root: str, song_root: str) -> None:
    """Atomically write the current file listing, including empty files, to the manifest as a new scan."""
    spark = warehouse.spark
    manifest = warehouse.table(LANDING_FILES)
    logs, songs = run_concurrently(
        spark, lambda: list_files(spark, log_root), lambda: list_files(spark, song_root)
    )
    scan_no = manifest.note.get("scans", 0) + 1
    files = union_labelled("source", {"logs": logs, "songs": songs}).withColumn(
        "scan_no", F.lit(scan_no)
    )
    manifest.revise(
        files.hint("rebalance"), partitions=F.col("scan_no") == scan_no, scans=scan_no
    )


def landing_changes(warehouse: Warehouse) -> DataFrame:
    """Return each file in the latest scan with its previous size and a status: 'new', 'resized' or 'same_size'."""
    prev_scan = _read_scan(warehouse, ago=1).withColumnRenamed(
        "n_bytes", "previous_bytes"
    )
    prev_bytes = F.col("previous_bytes")
    status = (
        F.when(prev_bytes.isNull(), "new")
        .when(prev_bytes != F.col("n_bytes"), "resized")
        .otherwise("same_size")
    )
    return (
        _read_scan(warehouse, ago=0)
        .join(prev_scan, ["source", "file_path"], "left")
        .withColumn("status", status)
    )


def landing_inventory(warehouse: Warehouse) -> DataFrame:
    """Return ``folder_totals`` for the latest scan."""
    return folder_totals(_read_scan(warehouse, ago=0))


def _read_scan(warehouse: Warehouse, ago: int) -> DataFrame:
    manifest = warehouse.table(LANDING_FILES)
    return (
        manifest.read()
        .filter(F.col("scan_no") == manifest.note.get("scans", 0) - ago)
        .drop("scan_no")
    )
