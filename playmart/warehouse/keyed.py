"""Write tables with generated surrogate keys, and append named batches to them exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.keys import assign_sequential_keys, with_row_positions
from playmart.operators.skew import Sample
from playmart.storage import ManagedFolder
from playmart.warehouse.journal import SequentialJournal
from playmart.warehouse.tables import Table


class SurrogateKeyWriter:
    """Assigns gapless surrogate keys, starting at 0 or continuing after the highest key ever stored.

    Every write starts by recording its first key in a journal. A batch is first staged alongside the table, which
    makes its keys deterministic. If the job is interrupted during the append, the next write first recovers the
    batch from the staged copy. Recovery therefore needs only the latest journal entry, regardless of batch count.
    """

    def __init__(self, table: Table):
        self._table = table
        self._key = table.spec.key
        self._own_batch: str | None = None

    def write(
        self, df: DataFrame, *, append: bool, sample: Sample | None = None
    ) -> None:
        """Write the rows and their generated keys in a single write. See ``Table.write_keyed`` for ``sample``."""
        self._table.write_keyed(
            df,
            self.reserve_keys() if append else 0,
            sample or Sample(df, 1),
            append=append,
        )

    def reserve_keys(self) -> int:
        """Record and return the next available key. Lower keys are never reused, even if their rows are deleted."""
        first_key = self._next_key()
        self._starts().add(first_key=first_key)
        return first_key

    def append_once(
        self, batch_name: str, df: DataFrame, source: object = None
    ) -> None:
        """Append a batch unless it is already loaded. Existing rows and keys never change, even after an interruption.

        ``source`` is any JSON-serializable value that identifies the batch's input.
        """
        if self.has_loaded(batch_name):
            return
        first_key = self._next_key()
        if not self.has_loaded(batch_name):
            staging_folder = ManagedFolder(self._table.state_folder("batches"), "batch")
            staged_df = staging_folder.pack(with_row_positions(df))
            entry = {
                "first_key": first_key,
                "batch": batch_name,
                "folder": staging_folder.name,
                "source": source,
            }
            self._starts().add(**entry)
            self._publish(entry, staged_df, resumed=False)
            self._own_batch = staging_folder.name
            staging_folder.remove()

    def has_loaded(self, batch_name: str) -> bool:
        return batch_name in self._table.journal("done")

    def source_of(self, batch_name: str) -> object:
        """Return the ``source`` of a loaded or interrupted batch, or None for any other batch."""
        entry = (
            self._table.journal("done").get(batch_name) or self._starts().latest() or {}
        )
        return entry["source"] if entry.get("batch") == batch_name else None

    def loaded_batches(self) -> dict[str, range]:
        """Return the key range assigned to each loaded batch."""
        commit_log = self._table.journal("done")
        return {
            batch_name: range(*commit_log.get(batch_name)["keys"])
            for batch_name in commit_log.names()
        }

    def complete_stopped_batch(self) -> dict:
        """Recover the latest batch if it was interrupted, and return the latest ``starts`` journal entry."""
        entry = self._starts().latest() or {"first_key": 0}
        if "batch" in entry and not self.has_loaded(entry["batch"]):
            staged_df = self._table.spark.read.parquet(
                self._table.state_folder("batches").child(entry["folder"]).path
            )
            self._publish(entry, staged_df, resumed=True)
        return entry

    def _starts(self) -> SequentialJournal:
        return SequentialJournal(self._table.journal("starts"))

    def _next_key(self) -> int:
        """Return the next key, skipping the table scan if the latest write was this writer's last completed batch."""
        entry = self.complete_stopped_batch()
        min_key = (
            self._table.journal("done").get(entry["batch"])["keys"][1]
            if "batch" in entry
            else entry["first_key"]
        )
        if self._own_batch and entry.get("folder") == self._own_batch:
            return min_key
        newer_df = self._table.read().filter(F.col(self._key) >= min_key)
        return newer_df.agg(F.coalesce(F.max(self._key) + 1, F.lit(min_key))).first()[0]

    def _publish(self, entry: dict, staged_df: DataFrame, resumed: bool) -> None:
        first_key = entry["first_key"]
        keyed_df, n_rows = assign_sequential_keys(staged_df, self._key, first_key)
        if resumed:
            keyed_df = self._table.missing(
                keyed_df, [self._key], among=F.col(self._key) >= first_key
            )
        self._table.append(keyed_df)
        self._table.journal("done").record(
            entry["batch"], **entry, keys=[first_key, first_key + n_rows]
        )
