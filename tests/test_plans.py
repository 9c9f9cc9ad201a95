"""Tests for the physical plan properties that determine performance on large tables."""

import re

import pytest
from pyspark.sql import DataFrame

from playmart.plans import star
from playmart.plans.load import load_fact
from playmart.registry import QUERIES
from playmart.sources.data_folder import DataFolder
from playmart.storage import ManagedFolder

ANALYSIS_QUERIES = [
    name
    for name, query in QUERIES.items()
    if re.search("matching|reports", query.__module__)
]


def explain_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"\(\d+\) Exchange", explain_plan(df)))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", ANALYSIS_QUERIES)
def test_large_table_plans_avoid_cross_joins_broadcasts_and_python_udfs(
    spark, awkward_dir, monkeypatch, name
):
    plans, original_save = [], ManagedFolder.save

    def save_and_capture_plan(folder, df):
        plans.append(explain_plan(df))
        return original_save(folder, df)

    monkeypatch.setattr(ManagedFolder, "save", save_and_capture_plan)
    plans.append(explain_plan(QUERIES[name](spark, awkward_dir)))
    assert not re.findall(
        "CartesianProduct|NestedLoop|Broadcast|EvalPython", "".join(plans)
    )


def test_title_join_pushes_down_filters_and_prunes_columns(spark, sample_dir):
    plan = explain_plan(
        star.songplays(*DataFolder(spark, sample_dir).events_and_songs())
    )
    assert all(
        predicate in plan
        for predicate in (
            "EqualTo(page,NextSong)",
            "IsNotNull(ts)",
            "IsNotNull(song_id)",
        )
    )
    assert "firstname" not in plan and "artist_name" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_fact_load_scans_events_twice_and_materializes_only_a_sample(
    spark, warehouse, sample_dir, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    saved_counts = []
    original_save = ManagedFolder.save

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def save_and_count(folder, df):
        saved_counts.append((saved_df := original_save(folder, df)).count())
        return saved_df

    monkeypatch.setattr(ManagedFolder, "save", save_and_count)
    events, catalog = DataFolder(spark, sample_dir).events_and_songs()
    load_fact(warehouse, events.mapInArrow(count_rows, events.schema), catalog)
    assert rows_read.value == 2 * events.count()
    assert sum(saved_counts) < 0.05 * events.count()
