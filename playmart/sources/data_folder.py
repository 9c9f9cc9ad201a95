"""Access to a folder containing the service's five Parquet source tables."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.conform import conform
from playmart.schemas import (
    ACTIVITY_COLUMNS,
    SONG_COLUMNS,
    SONG_UPDATE_COLUMNS,
    Columns,
    to_ddl,
)
from playmart.sources.raw_files import read_log_lines, read_song_files
from playmart.sources.records import is_rejected, parse_log_lines, parse_song_files


@dataclass(frozen=True)
class DataFolder:
    """Source tables, each stored as a file or folder named ``<table>.parquet`` and read with an explicit schema."""

    spark: SparkSession
    path: str

    def table_path(self, table: str) -> str:
        return f"{str(self.path).rstrip('/')}/{table}.parquet"

    def activity_log(self) -> DataFrame:
        """Read parsed app requests, each with the date of its source log file."""
        return self._read("activity_log", ACTIVITY_COLUMNS)

    def song_catalog(self) -> DataFrame:
        """Read parsed song metadata records."""
        return self._read("song_catalog", SONG_COLUMNS)

    def song_updates(self) -> DataFrame:
        """Read song records delivered after the catalog: corrections, duplicates and new songs."""
        return self._read("song_updates", SONG_UPDATE_COLUMNS)

    def log_lines(self) -> DataFrame:
        """Read raw, unparsed log lines."""
        return read_log_lines(self.spark, self.table_path("log_lines"))

    def song_files(self) -> DataFrame:
        """Read raw, unparsed song files."""
        return read_song_files(self.spark, self.table_path("song_files"))

    def events_and_songs(self) -> tuple[DataFrame, DataFrame]:
        """Return the star schema's two inputs: the activity log and the song catalog."""
        return self.activity_log(), self.song_catalog()

    def fill(self, log_path: str, song_path: str, delivery_date: date) -> None:
        """Create the five tables from one delivery of raw files. The tables must not already exist.

        The many small files are read once, compacted into raw Parquet tables, and parsed from there. Rejected
        records remain in the raw tables for the quarantine jobs to process.
        """
        read_log_lines(self.spark, log_path).write.parquet(self.table_path("log_lines"))
        read_song_files(self.spark, song_path).hint("rebalance").write.parquet(
            self.table_path("song_files")
        )
        date_col = F.lit(delivery_date.isoformat())
        events = (
            parse_log_lines(self.log_lines())
            .filter(~is_rejected())
            .withColumn("log_date", date_col)
        )
        songs = (
            parse_song_files(self.song_files())
            .filter(~is_rejected())
            .withColumn("delivered_at", date_col)
        )
        conform(events, ACTIVITY_COLUMNS).write.parquet(self.table_path("activity_log"))
        conform(songs, SONG_UPDATE_COLUMNS).write.parquet(
            self.table_path("song_updates")
        )
        conform(self.song_updates(), SONG_COLUMNS).write.parquet(
            self.table_path("song_catalog")
        )

    def _read(self, table: str, columns: Columns) -> DataFrame:
        return self.spark.read.schema(to_ddl(columns)).parquet(self.table_path(table))
