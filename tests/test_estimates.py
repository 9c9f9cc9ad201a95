"""Tests for sketch error bounds, using enough rows to force the sketches into estimation mode."""

import bisect
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from playmart.functions.calendar import DAY_MS
from playmart.registry import QUERIES
from playmart.reports import estimates
from tests.compare import run_sql

N_PLAYS = 400_000


def make_plays(spark, **columns):
    """Generate plays whose columns are SQL expressions over the row index ``id``."""
    exprs = {name: F.expr(sql) for name, sql in columns.items()}
    return spark.range(N_PLAYS, numPartitions=6).withColumns(
        exprs | {"page": F.lit("NextSong")}
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_approx_artist_listeners_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = """WITH {{plays}}, {{star}} SELECT artist_id, count(*), count(DISTINCT nullif(user_id, ''))
        FROM songplays WHERE artist_id IS NOT NULL GROUP BY 1"""
    exact = {row[:2]: row[2] for row in run_sql(data_dir, sql).fetchall()}
    estimated = {
        row[:2]: row[2]
        for row in QUERIES["approx_artist_listeners"](spark, data_dir).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.03, abs=1)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_approx_active_users_per_period_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = """WITH {{plays}},
        days AS (SELECT userid, epoch_ms(ts)::DATE AS d FROM plays WHERE userid <> '' AND ts NOT NULL)
        SELECT grain, date_trunc(grain, d)::DATE, count(DISTINCT userid)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM days) GROUP BY 1, 2
        UNION ALL SELECT 'all', min(d), count(DISTINCT userid) FROM days"""
    exact = {row[:2]: row[2] for row in run_sql(data_dir, sql).fetchall()}
    estimated = {
        row[:2]: row[2]
        for row in QUERIES["approx_active_users"](spark, data_dir).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.03, abs=1)


def test_daily_sketches_have_bounded_size_and_merge_overlapping_batches(
    spark, warehouse
):
    plays = make_plays(spark, userid="string(id % 150001)", ts=f"id % 3 * {DAY_MS}")
    estimates.add_daily_sketches(warehouse, plays.filter("id < 100000"))
    estimates.add_daily_sketches(warehouse, plays)
    overall = estimates.approx_active_users(warehouse).filter("grain = 'all'").first()
    assert overall.approx_listeners == pytest.approx(150_001, rel=0.03)
    sketches = warehouse.read(estimates.DAILY_LISTENER_SKETCHES).collect()
    assert len(sketches) == 3 and all(len(row.sketch) < 17_000 for row in sketches)


@pytest.mark.parametrize("folder", ["data_root", "awkward_dir"])
def test_length_quantiles_are_observed_values_within_rank_error(spark, request, folder):
    data_dir = (
        f"{request.getfixturevalue(folder)}/{'sf0.1' if folder == 'data_root' else ''}"
    )
    sql = "WITH {{plays}} SELECT level, length FROM plays WHERE level NOT NULL AND isfinite(length) AND length > 0"
    lengths = defaultdict(list)
    for level, length in sorted(run_sql(data_dir, sql).fetchall()):
        lengths[level].append(length)
    quantiles = QUERIES["approx_play_length_quantiles"](spark, data_dir).collect()
    assert len(quantiles) == 6 * len(lengths)
    for level, percent, n_plays, length in quantiles:
        min_rank = bisect.bisect_left(lengths[level], length) + 1
        max_rank = bisect.bisect_right(lengths[level], length)
        tolerance = 0.001 * n_plays + 1
        assert n_plays == len(lengths[level])
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= percent / 100 * n_plays <= max_rank + tolerance
        )


@pytest.mark.usefixtures("no_coalescing")
def test_finds_heavy_hitters_when_title_cardinality_exceeds_sketch_capacity(spark):
    song_expr = """CASE WHEN id % 1000 = 1 THEN '' WHEN id % 2500 = 2 THEN 'light' WHEN id % 4 = 0 THEN 'hit'
        ELSE string(id) END"""
    estimated = dict(
        estimates.approx_heavy_titles(make_plays(spark, song=song_expr)).collect()
    )
    assert estimated == pytest.approx(
        {"hit": N_PLAYS / 4, "": N_PLAYS / 1000}, abs=0.0002 * N_PLAYS
    )
