import re
from collections import defaultdict
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playmart.storage import Folder, scratch_folder
from playmart.warehouse.catalog import Warehouse
from playmart.warehouse.journal import Journal, SequentialJournal
from playmart.warehouse.keyed import SurrogateKeyWriter
from playmart.warehouse.layout import (
    LOAD_ORDER,
    SONGPLAY_COLUMNS,
    SONGPLAYS,
    STAGING_SONGS,
    dimension,
)
from playmart.warehouse.tables import Table
from tests.builders import (
    Stopped,
    data_files,
    make_df,
    open_warehouse,
    reopen_warehouse,
    songs,
    stopping_at,
    stored_files,
    write_files,
)
from tests.compare import assert_rows

NUMBERS = dimension("numbers", {"id": "bigint"})
EMPTY_WAREHOUSE = [
    (spec.namespace, spec.name, ",".join(spec.columns), 0) for spec in LOAD_ORDER
]


def make_fact_rows(spark, start, stop):
    """Build fact rows with start times from ``start`` to ``stop`` - 1, half of them for a single hot user."""
    rows = [
        {"start_time": n, "user_id": "shared" if n % 2 else f"u{n % 50}"}
        for n in reversed(range(start, stop))
    ]
    return make_df(spark, rows, **SONGPLAY_COLUMNS)


def get_start_times_by_key(warehouse):
    return dict(warehouse.read(SONGPLAYS).select("songplay_id", "start_time").collect())


def test_reset_is_idempotent_on_empty_warehouse(warehouse):
    for _ in range(2):
        warehouse.reset()
        assert_rows(warehouse.describe(), EMPTY_WAREHOUSE)


def test_reset_after_reopen_empties_only_its_own_tables(spark, warehouse, tmp_path):
    warehouse.table(STAGING_SONGS).append(songs(spark, {"song_id": "S1"}))
    warehouse.table(NUMBERS).replace(spark.range(3))
    write_files(tmp_path, {"warehouse/fact_tables/keep.txt": "mine"})
    other_warehouse = open_warehouse(spark, str(tmp_path / "neighbour"))
    other_warehouse.table(NUMBERS).append(spark.range(2))

    reopened = reopen_warehouse(warehouse)
    assert reopened.read(STAGING_SONGS).count() == 1
    files = stored_files(reopened)
    reopened.reset()
    assert stored_files(reopened) == files
    assert {f"file:{file.parent}" for file in files} <= set(reopened.stale_folders())
    assert_rows(reopened.describe(), EMPTY_WAREHOUSE)
    assert reopened.read(NUMBERS).isEmpty()
    assert (tmp_path / "warehouse/fact_tables/keep.txt").read_text() == "mine"
    assert other_warehouse.read(NUMBERS).count() == 2


def test_dropped_tables_are_recreated_empty(spark, warehouse):
    table = warehouse.table(STAGING_SONGS)
    table.append(songs(spark, {"song_id": "S1"}))
    warehouse.drop_tables()
    assert not spark.catalog.tableExists(table.name)
    assert warehouse.read(STAGING_SONGS).isEmpty()


def test_rejects_namespace_conflict_and_bucket_count_mismatch(
    spark, warehouse, tmp_path
):
    warehouse.create_tables()
    with pytest.raises(ValueError, match="already belongs"):
        Warehouse(spark, str(tmp_path / "second"), warehouse.prefix).reset()
    with pytest.raises(ValueError, match="4 buckets"):
        Warehouse(spark, warehouse.folder.path, warehouse.prefix, buckets=5)


def test_warehouse_path_supports_spaces_and_quotes(spark, tmp_path):
    warehouse = open_warehouse(spark, str(tmp_path / "the band's data"))
    warehouse.table(STAGING_SONGS).append(songs(spark, {"song_id": "S1"}))
    warehouse.table(NUMBERS).replace(spark.range(3))
    assert reopen_warehouse(warehouse).read(STAGING_SONGS).count() == 1
    assert reopen_warehouse(warehouse).read(NUMBERS).count() == 3


def test_columns_are_resolved_by_name(spark, warehouse):
    song_df = songs(spark, {"song_id": "S1", "title": "Alpha", "year": 1999.0})
    warehouse.table(STAGING_SONGS).append(
        song_df.select(F.lit(1).alias("extra"), *reversed(song_df.columns))
    )
    assert_rows(warehouse.read(STAGING_SONGS), song_df)


@pytest.mark.usefixtures("no_coalescing")
@pytest.mark.parametrize("append", [False, True])
def test_dimensions_are_globally_sorted_across_files(spark, warehouse, append):
    table = warehouse.table(NUMBERS)
    table.write(spark.range(500).repartition(5), append=append)
    files = sorted(data_files(table))
    assert len(files) > 1
    assert [n for file in files for n in pq.read_table(file)["id"].to_pylist()] == list(
        range(500)
    )


@pytest.mark.usefixtures("no_coalescing")
@pytest.mark.parametrize("append", [False, True])
def test_fact_table_is_bucketed_by_user_and_sorted_with_hot_user_split_across_files(
    spark, warehouse, append
):
    table = warehouse.table(SONGPLAYS)
    SurrogateKeyWriter(table).write(make_fact_rows(spark, 0, 4000), append=append)
    buckets_by_user = defaultdict(set)
    for file in data_files(table):
        content = pq.read_table(file).to_pydict()
        assert content["start_time"] == sorted(content["start_time"])
        assert len(content["user_id"]) < 1000
        for user in content["user_id"]:
            buckets_by_user[user].add(re.search(r"_(\d+)\.c", file.name)[1])
    assert all(len(buckets) == 1 for buckets in buckets_by_user.values())
    assert (
        "Exchange"
        not in table.read()
        .groupBy("user_id")
        .count()
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_surrogate_keys_continue_on_append_and_restart_on_overwrite(spark, warehouse):
    SurrogateKeyWriter(warehouse.table(SONGPLAYS)).append_once(
        "a", make_fact_rows(spark, 0, 5)
    )
    writer = SurrogateKeyWriter(warehouse.table(SONGPLAYS))
    writer.write(make_fact_rows(spark, 5, 8), append=True)
    assert sorted(get_start_times_by_key(warehouse)) == list(range(8))
    writer.write(make_fact_rows(spark, 0, 2), append=False)
    assert writer.loaded_batches() == {}
    writer.append_once("a", make_fact_rows(spark, 2, 3))
    assert sorted(get_start_times_by_key(warehouse)) == [0, 1, 2]


@pytest.mark.parametrize(
    ("owner", "method", "call"),
    [(Journal, "record", 1), (Table, "append", 1), (Journal, "record", 2)],
    ids=["before_it_is_prepared", "before_it_is_appended", "while_its_files_appear"],
)
def test_interrupted_batch_recovers_without_duplicates_gaps_or_key_changes(
    spark, warehouse, owner, method, call
):
    table = warehouse.table(SONGPLAYS)
    SurrogateKeyWriter(table).append_once("a", make_fact_rows(spark, 0, 100))
    batch_a_files = data_files(table)
    with stopping_at(owner, method, call), pytest.raises(Stopped):
        SurrogateKeyWriter(table).append_once("b", make_fact_rows(spark, 100, 200))
    for uncommitted_file in sorted(data_files(table) - batch_a_files)[::2]:
        uncommitted_file.unlink()
    before_recovery = get_start_times_by_key(warehouse)

    reopened = reopen_warehouse(warehouse)
    writer = SurrogateKeyWriter(reopened.table(SONGPLAYS))
    for batch_id, start in [("c", 200), ("b", 100), ("a", 0), ("b", 100)]:
        writer.append_once(batch_id, make_fact_rows(spark, start, start + 100))
    after_recovery = get_start_times_by_key(reopened)
    assert reopened.read(SONGPLAYS).count() == 300
    assert sorted(after_recovery) == sorted(after_recovery.values()) == list(range(300))
    assert before_recovery.items() <= after_recovery.items()


def test_surrogate_keys_continue_after_externally_appended_rows(spark, warehouse):
    table = warehouse.table(SONGPLAYS)
    SurrogateKeyWriter(table).write(make_fact_rows(spark, 0, 2), append=False)
    table.append(make_fact_rows(spark, 2, 3).withColumn("songplay_id", F.lit(40)))
    SurrogateKeyWriter(table).append_once("a", make_fact_rows(spark, 3, 4))
    assert sorted(get_start_times_by_key(warehouse)) == [0, 1, 40, 41]


def test_alternating_writers_assign_unique_keys(spark, warehouse):
    writers = SurrogateKeyWriter(warehouse.table(SONGPLAYS)), SurrogateKeyWriter(
        reopen_warehouse(warehouse).table(SONGPLAYS)
    )
    for i in range(3):
        writers[i % 2].append_once(f"turn-{i}", make_fact_rows(spark, i, i + 1))
    assert get_start_times_by_key(warehouse) == {0: 0, 1: 1, 2: 2}


def test_compaction_preserves_rows_keys_and_batch_history(spark, warehouse):
    table = warehouse.table(SONGPLAYS)
    for batch_id, start in [("a", 0), ("b", 100)]:
        SurrogateKeyWriter(table).append_once(
            batch_id, make_fact_rows(spark, start, start + 100)
        )
    before = get_start_times_by_key(warehouse)
    n_files = len(data_files(table))
    table.compact()
    SurrogateKeyWriter(table).append_once("b", make_fact_rows(spark, 100, 200))
    assert get_start_times_by_key(warehouse) == before
    assert len(data_files(table)) == warehouse.buckets < n_files


def test_append_ignores_temporary_files_from_killed_job(spark, warehouse):
    table = warehouse.table(NUMBERS)
    table.append(spark.range(1))
    file = max(data_files(table), key=lambda path: path.stat().st_size)
    write_files(
        file.parent,
        {
            "_temporary/0/task_202501010000_0001_m_000000/part-left.parquet": file.read_bytes()
        },
    )
    table.append(spark.range(1, 3))
    assert_rows(table.read(), spark.range(3))


@pytest.mark.parametrize(
    ("owner", "method", "n_rows"), [(Journal, "record", 2), (Table, "register", 5)]
)
def test_interrupted_revision_is_atomic(spark, warehouse, owner, method, n_rows):
    table = warehouse.table(NUMBERS)
    table.revise(spark.range(2), size=2)
    updated_df = table.read().union(spark.range(2, 5))
    with stopping_at(owner, method), pytest.raises(Stopped):
        table.revise(updated_df, size=5)
    for instance in (reopen_warehouse(warehouse), warehouse):
        assert_rows(instance.read(NUMBERS), spark.range(n_rows))
        assert instance.table(NUMBERS).note == {"size": n_rows}


@pytest.mark.parametrize("append", [False, True])
def test_null_in_required_column_fails_write_and_preserves_existing_rows(
    spark, warehouse, append
):
    table = warehouse.table(NUMBERS)
    table.append(spark.range(2))
    with pytest.raises(Exception, match="the required column id is null"):
        table.write(
            spark.range(9).select(F.nullif("id", F.lit(7)).alias("id")), append=append
        )
    assert_rows(spark.table(table.name), spark.range(2))


def test_writer_removes_only_its_own_superseded_versions(spark, warehouse):
    warehouse.table(NUMBERS).replace(spark.range(1))
    existing_files = stored_files(warehouse)
    table = reopen_warehouse(warehouse).table(NUMBERS)
    for size in range(2, 6):
        table.replace(spark.range(size))
    assert existing_files < stored_files(warehouse)
    assert len({file.parent for file in stored_files(warehouse)}) == 3


def test_partition_overwrite_preserves_files_in_other_partitions(spark, warehouse):
    spec = replace(
        NUMBERS,
        columns={"id": "bigint", "part": "int"},
        sort_by=None,
        partition_by=("part",),
    )
    table = warehouse.table(spec)
    table.revise(make_df(spark, [(0, -1), (1, 1), (2, 2)], **spec.columns))
    untouched_files = {file for file in data_files(table) if "part=-1" in file.parts}
    for value in (7, 8, 9):
        table.revise(
            make_df(spark, [(value, 1)], **spec.columns), partitions=F.col("part") > 0
        )
    assert_rows(reopen_warehouse(warehouse).read(spec), [(0, -1), (9, 1)])
    assert untouched_files < data_files(table)
    assert len(stored_files(warehouse)) == 3


def test_sequential_journal_finds_latest_entry_without_listing(spark, tmp_path):
    journal = SequentialJournal(Journal(Folder(spark, str(tmp_path))))
    assert journal.latest() is None
    for number in range(1, 19):
        journal.add(number=number)
        assert (len(journal), journal.latest()) == (number, {"number": number})


def test_batch_append_avoids_directory_listing(spark, warehouse):
    SurrogateKeyWriter(warehouse.table(SONGPLAYS)).append_once(
        "a", make_fact_rows(spark, 0, 1)
    )
    with mock.patch.object(Folder, "names", side_effect=AssertionError):
        SurrogateKeyWriter(reopen_warehouse(warehouse).table(SONGPLAYS)).append_once(
            "b", make_fact_rows(spark, 1, 2)
        )
    assert get_start_times_by_key(warehouse) == {0: 0, 1: 1}


def test_surrogate_keys_are_deterministic_regardless_of_row_order(spark, warehouse):
    df = make_fact_rows(spark, 0, 300).union(make_fact_rows(spark, 0, 100))
    key_mappings = []
    for input_df in (df, df.repartition(5).sortWithinPartitions("start_time")):
        SurrogateKeyWriter(warehouse.table(SONGPLAYS)).write(input_df, append=False)
        key_mappings.append(get_start_times_by_key(warehouse))
    assert key_mappings[0] == key_mappings[1] and sorted(key_mappings[0]) == list(
        range(400)
    )


def test_intermediate_results_are_written_to_session_checkpoint_dir(spark, tmp_path):
    with mock.patch.object(
        type(spark.conf), "get", side_effect={"spark.checkpoint.dir": str(tmp_path)}.get
    ):
        folder = scratch_folder(spark)
    [file] = folder.save(spark.range(1, numPartitions=1)).inputFiles()
    assert Path(file.removeprefix("file:")).is_relative_to(tmp_path)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_spark)
