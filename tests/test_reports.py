"""Tests for report results that cannot be expressed in SQL, plus hand-computed cases."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from playmart.functions.calendar import DAY_MS, midnight_ms
from playmart.reports.audience import (
    rolling_active_users,
    upgrade_funnel,
    weekly_retention,
)
from playmart.reports.charts import weekly_song_chart
from playmart.reports.facts import MatchedFacts
from playmart.reports.listening import plays_cube
from playmart.reports.operations import peak_concurrent_plays
from tests.builders import make_events_df, make_play, songs
from tests.compare import assert_rows

MONDAY_MS = midnight_ms(date(2024, 12, 30))


def test_play_intervals_are_end_exclusive_and_can_span_midnight(spark):
    events = make_events_df(
        spark,
        make_play(ts=0, length=1e300),
        make_play(ts=DAY_MS - 1000, length=1.2),
        make_play(ts=DAY_MS + 999, length=1.0),
        make_play(ts=DAY_MS + 1000, length=1.0),
        make_play(ts=DAY_MS + 1000, length=float("inf")),
    )
    expected = [
        (date(1970, 1, 1), 2, 2, DAY_MS - 1000),
        (date(1970, 1, 2), 2, 3, DAY_MS + 999),
    ]
    assert_rows(peak_concurrent_plays(events), expected)


def test_funnel_steps_require_strictly_increasing_timestamps(spark):
    free_plays = [make_play(userid=user, ts=10, level="free") for user in "abc"]
    upgrades = [
        make_play(userid=user, ts=ts, page="Upgrade")
        for user, ts in [("a", 10), ("b", 11), ("b", 50), ("c", 14)]
    ]
    expected = [
        (1, 3, None, None),
        (2, 2, 2 / 3, 2.5),
        (3, 0, 0.0, None),
        (4, 0, None, None),
    ]
    assert_rows(upgrade_funnel(make_events_df(spark, *free_plays, *upgrades)), expected)


def test_weekly_chart_counts_fact_rows_and_reports_previous_rank_outside_top_k(spark):
    plays = [(0, "A", "1")] * 3 + [(0, "B", "1"), (6, "C", "2")]
    plays += [(7, "C", "1"), (7, "C", ""), (8, "C", "2"), (9, "D", "")]
    events = make_events_df(
        spark,
        *[
            make_play(ts=MONDAY_MS + day * DAY_MS, song=title, userid=user)
            for day, title, user in plays
        ],
    )
    catalog = songs(
        spark, *[{"song_id": f"S{title}", "title": title} for title in "ABBCD"]
    )
    week1 = date(2024, 12, 30)
    week2 = date(2025, 1, 6)
    expected = [(week1, 1, "SA", "A", 3, 1, None), (week1, 2, "SB", "B", 2, 1, None)]
    expected += [(week2, 1, "SC", "C", 3, 2, 3), (week2, 2, "SD", "D", 1, 0, None)]
    assert_rows(weekly_song_chart(MatchedFacts(events, catalog), size=2), expected)


def test_cube_subtotals_use_distinct_counts_and_are_separate_from_null_groups(spark):
    plays = [("1", "free", "A"), ("1", "paid", "A"), ("", None, "B")]
    events = make_events_df(
        spark,
        *[
            make_play(ts=MONDAY_MS, userid=user, level=level, song=title)
            for user, level, title in plays
        ],
    )
    catalog = songs(
        spark, *[{"song_id": f"S{n}", "title": title} for n, title in enumerate("AAB")]
    )
    cube = (
        plays_cube(MatchedFacts(events, catalog))
        .where("rolled_up IN (5, 7)")
        .drop("play_month", "location")
    )
    assert_rows(
        cube,
        [
            (5, "free", 2, 1, 2),
            (5, "paid", 2, 1, 2),
            (5, None, 1, 0, 1),
            (7, None, 5, 1, 3),
        ],
    )


def test_rolling_window_and_weekly_cohort_boundaries(spark):
    activity = [
        ("a", 0),
        ("b", 6),
        ("c", 7),
        ("b", 7),
        ("c", 27),
        ("b", 28),
        ("b", 28),
        ("", 3),
    ]
    events = make_events_df(
        spark,
        *[
            make_play(userid=user, ts=MONDAY_MS + day * DAY_MS)
            for user, day in activity
        ],
    )
    daily_counts = rolling_active_users(events).withColumn(
        "play_date", F.datediff("play_date", F.lit("2024-12-30"))
    )
    assert_rows(
        daily_counts,
        [
            (0, 1, 1, 1, 1),
            (6, 1, 2, 2, 1),
            (7, 2, 2, 3, 1),
            (27, 1, 1, 3, 0),
            (28, 1, 2, 2, 0),
        ],
    )
    week1 = date(2024, 12, 30)
    week2 = date(2025, 1, 6)
    expected = [(week1, 0, 2, 2, 1.0), (week1, 1, 1, 2, 0.5), (week1, 4, 1, 2, 0.5)]
    assert_rows(
        weekly_retention(events),
        [*expected, (week2, 0, 1, 1, 1.0), (week2, 2, 1, 1, 1.0)],
    )
