"""Tests that fact reports return the same rows from a loaded warehouse as from the source data."""

import pytest

from playmart.plans.load import load_star
from playmart.registry import QUERIES
from playmart.reports import charts, estimates, listening, repertoire
from playmart.reports.facts import StoredFacts
from playmart.sources.data_folder import DataFolder
from playmart.warehouse.catalog import Warehouse
from tests.compare import assert_rows

REPORTS = [
    charts.top_artists_by_location,
    listening.plays_by_weekday_hour,
    listening.plays_cube,
    listening.user_listening_summary,
    repertoire.release_decade_mix,
    repertoire.artist_origin_grid,
    repertoire.catalog_coverage_by_artist,
    estimates.approx_artist_listeners,
]


@pytest.fixture(scope="module")
def stored(spark, awkward_dir):
    warehouse = Warehouse.scratch(spark)
    load_star(warehouse, *DataFolder(spark, awkward_dir).events_and_songs())
    return StoredFacts(warehouse)


@pytest.mark.parametrize("report", REPORTS)
def test_warehouse_report_matches_source_query_without_reading_sources(
    spark, awkward_dir, stored, report
):
    report_df = report(stored)
    assert report_df.inputFiles() and not any(
        awkward_dir in file for file in report_df.inputFiles()
    )
    assert_rows(report_df, QUERIES[report.__name__](spark, awkward_dir))


def test_warehouse_chart_matches_source_query_and_uses_min_title_per_song(
    spark, awkward_dir, stored
):
    chart = charts.weekly_song_chart(stored)
    assert_rows(
        chart.drop("title"),
        QUERIES["weekly_song_chart"](spark, awkward_dir).drop("title"),
    )
    min_titles = dict(
        sorted(stored.songs.select("song_id", "title").dropna().collect(), reverse=True)
    )
    entries = chart.collect()
    assert entries and all(
        entry.title == min_titles[entry.song_id] for entry in entries
    )
