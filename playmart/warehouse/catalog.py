"""Manage a warehouse of three namespaces under one storage location."""

from __future__ import annotations

import re
from threading import Lock
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.union import union_all
from playmart.session import shuffle_partitions
from playmart.storage import Folder, scratch_folder
from playmart.warehouse.journal import Journal
from playmart.warehouse.layout import LOAD_ORDER, NAMESPACES, TableSpec
from playmart.warehouse.tables import Table, quote_sql_string
from playmart.warehouse.versions import Versions

_DEFAULT_SHARDS = 4


class Warehouse:
    """The tables under ``location``, registered in the Spark catalog as ``<prefix><namespace>.<table>``.

    All durable state is in storage, so a warehouse can be reopened with or without a metastore. Namespaces and
    tables are created on first use. Two settings are fixed when the warehouse is created. ``buckets`` is the
    number of user buckets in the fact table and defaults to the shuffle partition count, which is sized for the data.
    ``shards`` is the number of hash partitions in tables that are updated by incremental merges.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        prefix: str = "",
        buckets: int | None = None,
        shards: int | None = None,
    ):
        if not re.fullmatch(r"([a-z][a-z0-9_]*)?", prefix):
            raise ValueError(
                f"the prefix must be a lower-case identifier, not {prefix!r}"
            )
        self.spark = spark
        self.folder = Folder(spark, str(location))
        self.prefix = prefix
        self.buckets, self.shards = self._settle(buckets=buckets, shards=shards)
        self._namespaces: set[str] = set()
        self._tables: dict[str, Table] = {}
        self._lock = Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty trial warehouse in shared scratch space. Its files are deleted when the application ends."""
        return cls(
            spark,
            scratch_folder(spark, "warehouse").path,
            prefix=f"trial_{uuid4().hex[:12]}_",
        )

    def table(self, spec: TableSpec) -> Table:
        name = self._name_of(spec)
        with self._lock:
            if name not in self._tables:
                self._create_namespace(spec.namespace)
                self._tables[name] = Table(
                    spec, name, self._folder_of(spec), self.buckets
                )
            return self._tables[name]

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def shard_of(self, key: str) -> Column:
        """Return a ``shard`` column that hash-partitions rows by the ``key`` column."""
        return F.pmod(F.xxhash64(key), F.lit(self.shards)).cast("int").alias("shard")

    def holds(self, spec: TableSpec) -> bool:
        """Return whether the table has ever been created in this warehouse."""
        return self._folder_of(spec).exists()

    def reset(self) -> None:
        """Recreate the three namespaces with only the seven declared tables, all empty."""
        self.drop_namespaces()
        self.create_namespaces()
        self.drop_tables()
        self.create_tables()

    def create_namespaces(self) -> None:
        for namespace in NAMESPACES:
            self._create_namespace(namespace)

    def drop_namespaces(self) -> None:
        """Drop the namespaces and all their tables, including those registered only by an earlier application."""
        existing_namespaces = [
            namespace for namespace in NAMESPACES if self._is_in_catalog(namespace)
        ]
        for folder in self._table_folders():
            _truncate_table(folder)
        for namespace in existing_namespaces:
            self.spark.sql(f"DROP SCHEMA IF EXISTS {self.prefix}{namespace} CASCADE")
        self._namespaces.clear()
        self._tables.clear()

    def create_tables(self) -> None:
        for spec in LOAD_ORDER:
            self.table(spec).register()

    def drop_tables(self) -> None:
        """Drop the seven declared tables, if present."""
        for spec in LOAD_ORDER:
            if self._is_in_catalog(spec.namespace):
                self.spark.sql(f"DROP TABLE IF EXISTS {self._name_of(spec)}")
            _truncate_table(self._folder_of(spec))
        self._tables.clear()

    def describe(self) -> DataFrame:
        """Return (namespace, table_name, column_names, n_rows) for each catalog table in the namespaces."""
        self.create_tables()
        summaries = []
        for namespace in NAMESPACES:
            for entry in (
                self.spark.sql(f"SHOW TABLES IN {self.prefix}{namespace}")
                .filter("NOT isTemporary")
                .collect()
            ):
                df = self.spark.table(f"{entry.namespace}.{entry.tableName}")
                metadata = {
                    "namespace": namespace,
                    "table_name": entry.tableName,
                    "column_names": ",".join(df.columns),
                }
                metadata_columns = [
                    F.lit(value).alias(column) for column, value in metadata.items()
                ]
                summaries.append(
                    df.select(*metadata_columns, F.count("*").alias("n_rows"))
                )
        return union_all(summaries)

    def stale_folders(self) -> list[str]:
        """Return the folders that no table references. They are safe to delete while no job is running."""
        return [
            path
            for folder in self._table_folders()
            for path in Versions(folder).stale_folders()
        ]

    def _name_of(self, spec: TableSpec) -> str:
        return f"{self.prefix}{spec.namespace}.{spec.name}"

    def _folder_of(self, spec: TableSpec) -> Folder:
        return self.folder.child(f"{spec.namespace}/{spec.name}")

    def _table_folders(self) -> list[Folder]:
        return [
            parent.child(name)
            for parent in map(self.folder.child, NAMESPACES)
            for name in parent.names()
        ]

    def _namespace_location(self, namespace: str) -> str:
        """Return an empty placeholder location. Spark deletes it with the namespace, so tables are stored elsewhere."""
        return self.folder.child(f"_warehouse/{self.prefix}{namespace}").path

    def _is_in_catalog(self, namespace: str) -> bool:
        """Return whether the namespace is in the catalog. Raise if it exists but doesn't belong to this warehouse."""
        name = self.prefix + namespace
        if not self.spark.catalog.databaseExists(name):
            return False
        location = Folder(
            self.spark, unquote(self.spark.catalog.getDatabase(name).locationUri)
        ).path
        if location != self._namespace_location(namespace):
            raise ValueError(
                f"the namespace {name} already belongs to {location}; choose another prefix"
            )
        return True

    def _create_namespace(self, namespace: str) -> None:
        if namespace not in self._namespaces and not self._is_in_catalog(namespace):
            location = quote_sql_string(self._namespace_location(namespace))
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.prefix}{namespace} LOCATION {location}"
            )
        self._namespaces.add(namespace)

    def _settle(self, **requested: int | None) -> list[int]:
        journal = Journal(self.folder.child("_warehouse"))
        defaults = {
            "buckets": shuffle_partitions(self.spark),
            "shards": _DEFAULT_SHARDS,
        }
        if "settings" not in journal:
            journal.record(
                "settings",
                **{name: value or defaults[name] for name, value in requested.items()},
            )
        settings = defaults | journal.get("settings")
        for name, value in requested.items():
            if value not in (None, settings[name]):
                raise ValueError(
                    f"the warehouse at {self.folder.path} was created with {settings[name]} {name}"
                )
        return [settings[name] for name in requested]


def _truncate_table(table_folder: Folder) -> None:
    """Commit an empty version of a stored table so that its rows don't reappear when it is recreated."""
    versions = Versions(table_folder)
    if versions.stored_folders():
        versions.start_afresh(versions.new_folder())
