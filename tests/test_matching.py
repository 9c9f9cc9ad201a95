import pytest

from playmart.crosscheck import get_crosscheck_sql
from playmart.matching.best_match import best_match_songplays
from playmart.registry import QUERIES
from playmart.sources.data_folder import DataFolder
from tests.builders import make_events_df, make_play, songs
from tests.compare import assert_matches_sql, assert_rows


@pytest.mark.parametrize(
    ("folder", "list_size"), [("awkward_dir", 0), ("awkward_dir", 5), ("sample_dir", 1)]
)
def test_skewed_title_search_matches_crosscheck_sql(spark, request, folder, list_size):
    data_dir = request.getfixturevalue(folder)
    matched = best_match_songplays(
        *DataFolder(spark, data_dir).events_and_songs(), list_size
    )
    assert_matches_sql(
        matched, data_dir, get_crosscheck_sql(QUERIES["songplays_best_match"])
    )


def test_best_match_ranks_by_artist_then_duration_then_song_id(spark):
    candidates = [
        {
            "song_id": f"S{n:03d}",
            "title": "Intro",
            "artist_name": f"Band {n}",
            "duration": n,
        }
        for n in range(300)
    ]
    events = make_events_df(
        spark,
        make_play(ts=1, song="Intro", artist="Band 7", length=250.0),
        make_play(ts=2, song="Intro", artist="Nobody", length=249.6),
        make_play(ts=3, song="Intro", length=249.5),
        make_play(ts=4, song="Intro"),
        make_play(ts=5, song="intro", artist="Band 7"),
    )
    expected = [
        (1, "S007", "title_artist"),
        (2, "S250", "title"),
        (3, "S249", "title"),
        (4, "S000", "title"),
    ]
    matched = best_match_songplays(events, songs(spark, *candidates)).select(
        "start_time", "song_id", "match_kind"
    )
    assert_rows(matched, [*expected, (5, None, "none")])
