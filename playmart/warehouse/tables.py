"""Read and write a Parquet table registered in the Spark catalog."""

from collections.abc import Sequence
from itertools import accumulate
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.conform import conform
from playmart.operators.constraints import require_non_null
from playmart.operators.keys import with_sorted_keys
from playmart.operators.skew import Sample, repartition_with_salt
from playmart.schemas import to_ddl
from playmart.session import partition_count_for
from playmart.storage import Folder, ManagedFolder
from playmart.warehouse.journal import Journal
from playmart.warehouse.layout import TableSpec
from playmart.warehouse.versions import Version, Versions


def quote_sql_string(text: str) -> str:
    """Quote text as a SQL string literal for DDL clauses that don't support parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Table:
    """An external table whose location points to its current version. Supports one writer at a time."""

    def __init__(self, spec: TableSpec, name: str, folder: Folder, buckets: int):
        self.spec = spec
        self.name = name
        self.folder = folder
        self.spark = folder.spark
        self._buckets = buckets
        self._versions = Versions(folder)
        self._registered: Version | None = None
        self._catalog_lock = Lock()

    @property
    def note(self) -> dict:
        """The commit metadata recorded by ``revise`` since the table was last replaced or reset."""
        return self._versions.current().note

    def state_folder(self, name: str) -> Folder:
        """Return a folder for checkpoints and journals. It starts empty after the table is replaced or reset."""
        return self.folder.child(f"_state/{self._versions.current().origin}/{name}")

    def journal(self, name: str) -> Journal:
        return Journal(self.state_folder(name))

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        self.register()
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).select(*self.spec.columns)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files. Columns are matched by name, and extra columns are ignored."""
        self._add_files(self._arranged(df))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` and reset its state. Readers see the old rows until the write completes."""
        self._start_afresh(self._arranged(df))

    def write(self, df: DataFrame, *, append: bool) -> None:
        (self.append if append else self.replace)(df)

    def write_keyed(
        self, df: DataFrame, first_key: int, sample: Sample, *, append: bool
    ) -> None:
        """Write a bucketed table, generating surrogate keys in the shuffle and sort that bucketing already requires.

        ``sample`` estimates the bucket column's distribution so that skewed buckets can be split across tasks.
        """
        spec = self.spec
        counts = dict(sample.rows.groupBy(self._bucket()).count().collect())
        n_sampled = max(sum(counts.values()), 1)
        n_tasks = partition_count_for(df.sparkSession, int(n_sampled / sample.fraction))
        n_salts = [
            max(round(n_tasks * counts.get(bucket, 0) / n_sampled), 1)
            for bucket in range(self._buckets)
        ]
        *offsets, n_slices = accumulate(n_salts, initial=0)
        input_columns = {
            name: data_type
            for name, data_type in spec.columns.items()
            if name != spec.key
        }
        salt = F.pmod(F.xxhash64(*input_columns), F.lit(n_salts)[self._bucket()]).cast(
            "int"
        )
        df = require_non_null(
            conform(df, input_columns),
            [name for name in spec.required if name in input_columns],
        )
        order = [self._bucket(), spec.sort_by]
        keyed_df = with_sorted_keys(
            df,
            spec.key,
            first_key,
            F.lit(offsets)[self._bucket()] + salt,
            n_slices,
            order,
        )
        (self._add_files if append else self._start_afresh)(
            keyed_df.select(*spec.stored_columns)
        )

    def revise(
        self, df: DataFrame, partitions: Column | None = None, **metadata: object
    ) -> None:
        """Atomically commit ``df`` as a new version and merge ``metadata`` into ``note``.

        ``df`` may be derived from the table itself. If ``partitions``, a filter on the partition columns, is given,
        only the matching partitions are replaced.
        """
        base = self._versions.current()
        kept, replaced = (
            ({}, {}) if partitions is None else self._split_partitions(base, partitions)
        )
        folder = self._write_version(self._arranged(df))
        self._versions.publish(
            Version(
                base.number + 1, base.origin, folder.name, kept, base.note | metadata
            ),
            replaced,
        )
        self.register()

    def compact(self) -> None:
        """Compact the table's files in the declared sort order, preserving keys, journals and stream checkpoints."""
        df = self.read()
        if self.spec.partition_by:
            df = repartition_with_salt(df, self.spec.partition_by)
        elif not self.spec.sort_by:
            df = df.hint("rebalance")
        self.revise(df)
        self.remove_superseded()

    def remove_superseded(self) -> None:
        """Delete superseded versions written by this run. Those from earlier runs remain as ``stale_folders``."""
        self._versions.remove_superseded()

    def missing(
        self, df: DataFrame, join_keys: Sequence[str], among: Column | None = None
    ) -> DataFrame:
        """Return the rows of ``df`` that aren't in the table yet, using a null-safe anti join on ``join_keys``.

        ``among`` filters the table to avoid a full scan. Every matching stored row must satisfy it.
        """
        existing_df = self.read() if among is None else self.read().filter(among)
        existing_keys = existing_df.select(
            [F.col(column).alias(f"_stored_{column}") for column in join_keys]
        )
        join_conditions = [
            F.col(column).eqNullSafe(F.col(f"_stored_{column}")) for column in join_keys
        ]
        return df.join(existing_keys, join_conditions, "left_anti")

    def append_missing(
        self, df: DataFrame, join_keys: Sequence[str], among: Column | None = None
    ) -> None:
        """Append the ``missing`` rows. Idempotent, so it is safe to retry after any interruption."""
        self.append(self.missing(df, join_keys, among))

    def register(self) -> None:
        """Point the catalog entry at the current version, creating the entry if it doesn't exist."""
        with self._catalog_lock:
            version = self._versions.current()
            if version == self._registered:
                return
            self._versions.create_first_folder()
            if not self.spark.catalog.tableExists(self.name):
                self._create(self.name, version)
            elif not self.spec.partition_by:
                self.spark.sql(
                    f"ALTER TABLE {self.name} SET LOCATION {self._location(version.folder)}"
                )
            elif self.spark.catalog.getTable(self.name).description != version.folder:
                self.spark.sql(f"DROP TABLE {self.name}")
                self._create(self.name, version)
            self._registered = version

    def _add_files(self, prepared_df: DataFrame) -> None:
        self.register()
        # Hadoop commits all task output found under the application attempt ID, which defaults to 0.
        # A unique ID keeps this append from committing files left behind by a killed one.
        attempt_option = (
            f"'mapreduce.job.application.attempt.id' = '{uuid4().int % 2**31}'"
        )
        session = prepared_df.sparkSession
        session.catalog.refreshTable(self.name)
        session.sql(
            f"INSERT INTO {self.name} WITH ({attempt_option}) TABLE {{rows}}",
            rows=prepared_df,
        )

    def _start_afresh(self, prepared_df: DataFrame) -> None:
        self._versions.start_afresh(self._write_version(prepared_df))
        self.register()

    def _write_version(self, prepared_df: DataFrame) -> ManagedFolder:
        version_folder = self._versions.new_folder()
        writer = prepared_df.write
        if not self.spec.cluster_by:
            writer.parquet(
                version_folder.path,
                mode="append",
                partitionBy=list(self.spec.partition_by) or None,
            )
            return version_folder
        # Spark supports bucketed writes only through the catalog.
        temp_table = f"{self.name}_draft_{uuid4().hex}"
        self._create(temp_table, Version(folder=version_folder.name))
        try:
            writer.insertInto(temp_table)
        finally:
            self.spark.sql(f"DROP TABLE {temp_table}")
        return version_folder

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the stored schema, then bucket and sort it as declared while avoiding task skew."""
        spec = self.spec
        df = require_non_null(conform(df, spec.stored_columns), spec.required)
        if spec.cluster_by:
            # Range partitioning splits a skewed bucket into several files.
            return df.repartitionByRange(self._bucket(), spec.sort_by, spec.key)
        if spec.sort_by:
            return df.orderBy(
                *dict.fromkeys([*spec.partition_by, spec.sort_by, *spec.columns])
            )
        return df

    def _bucket(self) -> Column:
        """Return the bucket ID expression, matching the one Spark's writer uses."""
        return F.pmod(F.hash(self.spec.cluster_by), F.lit(self._buckets))

    def _create(self, name: str, version: Version) -> None:
        spec = self.spec
        self.folder.child(version.folder).create()
        clauses = [f"CREATE TABLE {name} ({to_ddl(spec.stored_columns)}) USING parquet"]
        if spec.partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(spec.partition_by)})")
        if spec.cluster_by:
            clauses.append(
                f"CLUSTERED BY ({spec.cluster_by}) SORTED BY ({spec.sort_by}) INTO {self._buckets} BUCKETS"
            )
            # Song and artist IDs exceed Parquet's dictionary size limit and compress poorly with Snappy.
            clauses.append("OPTIONS (compression 'zstd')")
        clauses.append(
            f"LOCATION {self._location(version.folder)} COMMENT {quote_sql_string(version.folder)}"
        )
        self.spark.sql(" ".join(clauses))
        if spec.partition_by:
            self.spark.catalog.recoverPartitions(name)
        if version.kept:
            kept_clauses = [
                self._partition_clause(partition, folder)
                for partition, folder in version.kept.items()
            ]
            self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(kept_clauses)}")

    def _partition_clause(self, partition: str, folder: str) -> str:
        segments = [segment.split("=") for segment in partition.split("/")]
        partition_spec = ", ".join(
            f"{column} = {quote_sql_string(value)}" for column, value in segments
        )
        return f"PARTITION ({partition_spec}) LOCATION {self._location(f'{folder}/{partition}')}"

    def _split_partitions(
        self, version: Version, condition: Column
    ) -> tuple[dict[str, str], dict[str, str]]:
        """Split partitions by ``condition`` into (unmatched, matched) mappings from partition to folder."""
        self.register()
        values = F.str_to_map("partition", F.lit("/"), F.lit("="))
        typed_columns = {
            column: values[column].cast(self.spec.columns[column])
            for column in self.spec.partition_by
        }
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self.name}").withColumns(
            typed_columns
        )
        unmatched, matched = {}, {}
        for partition, is_match in partitions_df.select(
            "partition", condition
        ).collect():
            (matched if is_match else unmatched)[partition] = version.kept.get(
                partition, version.folder
            )
        return unmatched, matched

    def _location(self, relative_path: str) -> str:
        return quote_sql_string(f"{self.folder.path}/{relative_path}")
