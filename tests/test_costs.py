"""Tests for the shuffle volume and per-task memory of expensive jobs. All users and songs are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.models.embeddings import train_song_embeddings
from playmart.operators import sieve
from playmart.plans.incremental import append_facts_by, fact_batches
from playmart.plans.load import load_fact
from playmart.plans.restatement import restate_songplays
from playmart.quality.star_checks import audit_joins
from playmart.reports.facts import MatchedFacts
from playmart.reports.listening import plays_cube
from playmart.warehouse.layout import SONGPLAYS, USERS
from tests.builders import data_files, make_events_df, make_df, songs, make_updates_df
from tests.costs import stages_of

N_PLAYS = 20_000
N_TITLES = 200
LONG_NAME_BYTES = 1024


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def make_plays(
    spark: SparkSession, n_plays: int = N_PLAYS, **columns: str
) -> DataFrame:
    """Generate plays of random titles in sessions of 20. ``columns`` are SQL expressions over the row index ``id``."""
    defaults = {
        "page": "'NextSong'",
        "ts": "id",
        "userid": "string(id div 20)",
        "sessionid": "id div 20",
        "song": f"string(pmod(hash(id), {N_TITLES}))",
        "log_date": "date'2024-11-04'",
    }
    plays = spark.range(n_plays, numPartitions=2).selectExpr(
        *[f"{v} AS {k}" for k, v in (defaults | columns).items()]
    )
    return plays.unionByName(make_events_df(spark), allowMissingColumns=True)


def catalog(spark: SparkSession, n_songs: int = N_TITLES) -> DataFrame:
    return songs(
        spark,
        *[
            {"song_id": f"S{n}", "title": str(n), "artist_id": "A1"}
            for n in range(n_songs)
        ],
    )


def with_long_titles(plays: DataFrame) -> DataFrame:
    parts = [
        F.sha2(F.concat("song", F.lit(f"-{part}")), 512)
        for part in range(LONG_NAME_BYTES // 128)
    ]
    return plays.withColumn("song", F.concat(*parts))


def count_long_name_shuffles(stages) -> int:
    return sum(stage.shuffled_bytes > N_PLAYS * LONG_NAME_BYTES / 5 for stage in stages)


def test_embeddings_shuffle_play_titles_only_once_to_sort_sessions(spark):
    with stages_of(spark) as stages:
        embeddings = train_song_embeddings(
            with_long_titles(make_plays(spark))
        ).collect()
    assert (
        len({row.song for row in embeddings}) == N_TITLES
        and sum(row.n_plays for row in embeddings) == N_PLAYS
    )
    assert count_long_name_shuffles(stages) == 1


def test_join_audit_memory_is_comparable_to_count_by_key(spark):
    fact = make_df(
        spark,
        [(key,) for key in (None, "lost", "", "", "twice", "twice", "twice")],
        user_id="string",
    )
    users = make_df(
        spark,
        [(key,) for key in (None, "", "twice", "twice", "idle")],
        user_id="string",
    )
    matching_keys = spark.range(N_PLAYS, numPartitions=2).selectExpr(
        "string(id) AS user_id"
    )
    with stages_of(spark) as count_stages:
        matching_keys.groupBy("user_id").count().groupBy("count").agg(
            F.count("*")
        ).collect()
    with stages_of(spark) as audit_stages:
        audit = audit_joins(
            fact.union(matching_keys), {USERS: users.union(matching_keys)}
        ).collect()
    assert audit == [("users", N_PLAYS + 7, 1, 1, N_PLAYS + 2, 3, N_PLAYS + 8)]
    count_memory, audit_memory = (
        max(stage.task_memory for stage in stages)
        for stages in (count_stages, audit_stages)
    )
    assert audit_memory < 1.5 * count_memory


def test_cube_parallelism_scales_with_listeners_regardless_of_shuffle_partitions(spark):
    n_plays = 600_000
    with stages_of(spark) as stages:
        cube = plays_cube(
            MatchedFacts(
                make_plays(spark, n_plays, userid="string(id)"), catalog(spark)
            )
        ).collect()
    assert [row[-3:] for row in cube] == [(n_plays, n_plays, N_TITLES)] * 8
    [subtotal_stage] = [
        stage
        for stage in stages
        if stage.received_rows >= n_plays and 0 < stage.shuffled_rows < 1000
    ]
    assert subtotal_stage.received_rows / subtotal_stage.n_tasks <= 50_000


def test_weekly_batches_shuffle_catalog_once_and_use_zstd_compression(spark, warehouse):
    n_songs = 5000
    log = make_plays(
        spark, 400, log_date="date_add(date'2024-11-04', int(id div 100) * 7)"
    )
    append_facts_by(
        warehouse, log.filter("ts div 100 = 1"), catalog(spark, n_songs), "week"
    )
    with stages_of(spark) as stages:
        append_facts_by(warehouse, log, catalog(spark, n_songs), "week")
    batches = [
        (row.n_rows, row.min_id, row.min_start_time)
        for row in sorted(fact_batches(warehouse).collect())
    ]
    assert batches == [(100, 100, 0), (100, 0, 100), (100, 200, 200), (100, 300, 300)]
    assert sum(stage.shuffled_rows for stage in stages) < 2 * n_songs
    footers = [
        pq.read_metadata(file) for file in data_files(warehouse.table(SONGPLAYS))
    ]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_restatement_shuffles_unaffected_rows_only_on_write(spark, warehouse):
    log = make_plays(spark)
    load_fact(warehouse, log, catalog(spark))
    with stages_of(spark) as stages:
        restate_songplays(
            warehouse,
            log,
            make_updates_df(spark, {"song_id": "S7", "title": "7", "artist_id": "A2"}),
        )
    n_changed = log.filter("song = '7'").count()
    plays_by_artist = dict(
        warehouse.read(SONGPLAYS).groupBy("artist_id").count().collect()
    )
    assert plays_by_artist == {"A1": N_PLAYS - n_changed, "A2": n_changed}
    assert sum(stage.shuffled_rows for stage in stages) < 1.2 * N_PLAYS


def test_undersized_bloom_filter_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "_WORDS", 2)
    df = spark.range(-1, 1000).selectExpr("nullif(id, -1) AS key")
    candidates, unmatched = (
        [key for (key,) in part.collect()]
        for part in sieve.split_by_bloom_filter(df, "key", spark.range(100))
    )
    assert set(candidates) > set(range(100)) and unmatched
    assert len(candidates + unmatched) == 1001 and set(candidates + unmatched) == {
        None,
        *range(1000),
    }
