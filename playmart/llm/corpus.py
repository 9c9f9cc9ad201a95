"""Readers for a text corpus and its related tables, stored as Parquet in one folder."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CorpusFolder:
    """A corpus folder in which each table is a file or directory named ``<table>.parquet``."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Read the documents (doc_id, text, lang, source, n_chars)."""
        return self._read("documents")

    def labels(self) -> DataFrame:
        """Read the labels (doc_id, quality, toxic) for a subset of the documents. Both labels are 0 or 1."""
        return self._read("labels")

    def benchmark(self) -> DataFrame:
        """Read the benchmark items (item_id, text) that must not leak into the training data."""
        return self._read("benchmark")

    def pages(self) -> DataFrame:
        """Read the raw web pages (page_id, url, html)."""
        return self._read("pages")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{str(self.path).rstrip('/')}/{table}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
