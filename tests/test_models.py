"""Tests that evaluate the models on held-out plays."""

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from playmart.functions.calendar import DAY_MS, HOUR_MS, WEEK_MS, midnight_ms
from playmart.models.churn import predict_listener_churn
from playmart.models.embeddings import train_song_embeddings, find_similar_songs
from playmart.models.factorization import train_embeddings, split_skewed_interactions
from playmart.models.forecast import forecast_hourly_plays
from playmart.models.play_linkage import link_plays
from playmart.models.recommendations import recommend_artists
from playmart.models.segments import segment_listeners
from playmart.sources.data_folder import DataFolder
from tests.builders import make_events_df, make_play, songs
from tests.compare import assert_rows, run_sql

JANUARY_6, JANUARY_20, JANUARY_27 = (
    midnight_ms(date(2025, 1, day)) for day in (6, 20, 27)
)


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


def area_under_roc(scores, is_positive) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = np.asarray(is_positive)
    n_positive = is_positive.sum()
    return (ranks[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~is_positive).sum()
    )


def get_artists_by_user(data_dir, time_filter: str) -> dict[str, set[str]]:
    sql = "WITH {{plays}} SELECT userid, list(artist) FROM plays WHERE userid <> '' AND artist NOT NULL AND "
    return {
        user: set(artists)
        for user, artists in run_sql(
            data_dir, f"{sql} {time_filter} GROUP BY 1"
        ).fetchall()
    }


def validate_recommendations(recommendations, artists_by_user) -> dict[str, set[str]]:
    """Assert that recommendations are complete, ranked and exclude played artists, then return the artists per user."""
    known_artists = set().union(*artists_by_user.values())
    recs_by_user = defaultdict(list)
    for row in sorted(recommendations.collect()):
        recs_by_user[row.user_id].append(row)
    assert set(recs_by_user) <= set(artists_by_user)
    for user, played in artists_by_user.items():
        artists = {row.artist for row in recs_by_user[user]}
        scores = [row.score for row in recs_by_user[user]]
        assert artists <= known_artists - played and len(artists) == min(
            10, len(known_artists - played)
        )
        assert [row.rec_rank for row in recs_by_user[user]] == list(
            range(1, len(artists) + 1)
        )
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)
    return {user: {row.artist for row in rows} for user, rows in recs_by_user.items()}


def test_recommendations_beat_popularity_baseline_without_data_leakage(
    spark, sample_dir
):
    events = DataFolder(spark, sample_dir).activity_log()
    train = get_artists_by_user(sample_dir, f"ts < {JANUARY_20}")
    holdout = get_artists_by_user(sample_dir, f"ts >= {JANUARY_20}")
    recommendations = recommend_artists(events, JANUARY_20)
    model_recs = validate_recommendations(recommendations, train)

    listener_counts = Counter(
        artist for artists in train.values() for artist in artists
    )
    by_popularity = sorted(
        listener_counts, key=lambda artist: (-listener_counts[artist], artist)
    )
    baseline_recs = {
        user: set([artist for artist in by_popularity if artist not in played][:10])
        for user, played in train.items()
    }

    def count_hits(recs_by_user):
        return sum(len(recs_by_user[user] & holdout.get(user, set())) for user in train)

    assert count_hits(model_recs) > 1.5 * count_hits(baseline_recs)
    assert_rows(
        recommend_artists(
            events.where(F.col("ts") < JANUARY_20).repartition(3), JANUARY_20
        ),
        recommendations,
    )


def test_recommendations_with_fewer_artists_than_top_k(spark, awkward_dir):
    recommendations = recommend_artists(
        DataFolder(spark, awkward_dir).activity_log(), JANUARY_20
    )
    validate_recommendations(
        recommendations, get_artists_by_user(awkward_dir, f"ts < {JANUARY_20}")
    )


@pytest.mark.usefixtures("as_if_large")
def test_factorization_splits_skewed_artist_key(spark):
    interactions = spark.range(3000).selectExpr(
        "id div 3 AS user", "if(id % 3 = 0, -1, id % 400) AS artist", "1 AS strength"
    )
    sizes = (
        split_skewed_interactions(interactions, "user", "artist")
        .groupBy("column")
        .count()
        .collect()
    )
    assert (
        max(size for _, size in sizes) < 100 and sum(size for _, size in sizes) == 3000
    )
    assert {column.artist for column, _ in sizes if column.piece} == {-1}
    vectors = train_embeddings(
        interactions, "artist", "user", dimensions=4, iterations=1
    ).collect()
    assert sorted(artist for artist, _ in vectors) == list(range(-1, 400))


def test_churn_is_calibrated_and_beats_play_count_baseline_without_data_leakage(
    spark, large_dir
):
    events = DataFolder(spark, large_dir).activity_log()
    predicted = (
        predict_listener_churn(events, JANUARY_6).toPandas().set_index("user_id")
    )
    assert predicted.churn_probability.between(0, 1).all()
    assert predicted.churn_probability.mean() == pytest.approx(
        predicted.churned.mean(), abs=0.05
    )
    baseline_auc = area_under_roc(-predicted.n_recent_plays, predicted.churned)
    assert (
        area_under_roc(predicted.churn_probability, predicted.churned)
        > baseline_auc + 0.03
    )

    predicted_from_history = (
        predict_listener_churn(events.where(F.col("ts") < JANUARY_6), JANUARY_6)
        .toPandas()
        .set_index("user_id")
    )
    assert predicted_from_history.churn_probability.to_dict() == pytest.approx(
        predicted.churn_probability.to_dict()
    )


def test_churn_labels_respect_window_boundaries(spark, awkward_dir):
    sql = f"""SELECT userid, count(*) FILTER (ts - {JANUARY_6} BETWEEN {-28 * DAY_MS} AND -1) AS n,
        count(*) FILTER (ts - {JANUARY_6} BETWEEN 0 AND {28 * DAY_MS - 1}) = 0
        FROM activity_log WHERE page = 'NextSong' AND userid <> '' GROUP BY 1 HAVING n > 0"""
    predicted = predict_listener_churn(
        DataFolder(spark, awkward_dir).activity_log(), JANUARY_6
    )
    assert_rows(
        predicted.drop("churn_probability"), run_sql(awkward_dir, sql).fetchall()
    )

    events = make_events_df(
        spark,
        make_play(userid="1", ts=-28 * DAY_MS),
        make_play(userid="1", ts=28 * DAY_MS),
        make_play(userid="2", ts=0),
    )
    assert_rows(predict_listener_churn(events, 0), [("1", 1, True, 0.5)])


def test_segmentation_computes_exact_features_and_compact_clusters(spark, sample_dir):
    segmented = segment_listeners(DataFolder(spark, sample_dir).activity_log())
    share_exprs = ", ".join(
        f"avg((hour(epoch_ms(ts)) // 6 = {daypart})::INTEGER)" for daypart in (1, 2, 3)
    )
    sql = f"SELECT userid, count(*), {share_exprs} FROM activity_log WHERE page = 'NextSong' AND userid <> ''"
    assert_rows(
        segmented.drop("segment"),
        run_sql(sample_dir, f"{sql} AND ts NOT NULL GROUP BY 1").fetchall(),
    )

    listeners = segmented.toPandas()
    features = np.c_[np.log(listeners.n_plays), listeners.filter(like="share")]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(listeners.segment) == set(range(5))
    centroids = np.array(
        [features[listeners.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == listeners.segment).mean() >= 0.98
    assert ((features - centroids[listeners.segment]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()


def test_identical_listeners_share_a_segment(spark):
    events = make_events_df(
        spark,
        make_play(userid="1", ts=0),
        make_play(userid="2", ts=0),
        make_play(userid="", ts=0),
        make_play(userid="3"),
    )
    assert_rows(
        segment_listeners(events).select("user_id", "segment"), [("1", 0), ("2", 0)]
    )


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    forecast = forecast_hourly_plays(
        DataFolder(spark, large_dir).activity_log(), JANUARY_27
    )
    forecast = forecast.orderBy("hour_start").toPandas()
    sql = f"SELECT floor((ts - {JANUARY_27}) / {HOUR_MS}), count(*) FROM activity_log WHERE page = 'NextSong'"
    counts = Counter(dict(run_sql(large_dir, f"{sql} GROUP BY 1").fetchall()))
    actual, last_week = (
        np.array([counts[hour + shift] for hour in range(168)]) for shift in (0, -168)
    )
    assert forecast.actual_plays.tolist() == actual.tolist()
    assert (forecast.predicted_plays >= 0).all()
    assert (
        abs(forecast.predicted_plays - actual).mean()
        < 0.9 * abs(last_week - actual).mean()
    )


def test_forecast_is_robust_to_old_outlier_timestamps(spark, large_dir):
    events = DataFolder(spark, large_dir).activity_log()

    def predict_with_outliers(*ages_in_weeks):
        outliers = make_events_df(
            spark,
            *[make_play(ts=JANUARY_27 - weeks * WEEK_MS) for weeks in ages_in_weeks],
        )
        return [
            row.predicted_plays
            for row in sorted(
                forecast_hourly_plays(events.union(outliers), JANUARY_27).collect()
            )
        ]

    baseline = predict_with_outliers()
    for weeks in (26, 52, 160, 2800):
        assert predict_with_outliers(weeks) == pytest.approx(baseline, rel=0.002)


def test_forecast_preserves_weekly_peak_and_ignores_invalid_and_future_timestamps(
    spark,
):
    peak_plays = [
        make_play(ts=JANUARY_27 - weeks * WEEK_MS + 30 * HOUR_MS) for weeks in (1, 2, 3)
    ] * 4
    events = make_events_df(
        spark,
        *peak_plays,
        make_play(ts=0),
        make_play(ts=None),
        *[make_play(ts=JANUARY_27)] * 9,
    )
    forecast = forecast_hourly_plays(events, JANUARY_27).orderBy("hour_start").collect()
    expected = [4 * (hour == 30) for hour in range(168)]
    assert [row.predicted_plays for row in forecast] == pytest.approx(
        expected, abs=1e-6
    )
    assert forecast[0].actual_plays == 9


def test_embeddings_rank_held_out_consecutive_songs_above_random_pairs(
    spark, sample_dir
):
    embeddings = train_song_embeddings(
        DataFolder(spark, sample_dir).activity_log().where(F.col("ts") < JANUARY_20)
    )
    vectors = {row.song: np.array(row.vector) for row in embeddings.collect()}
    titles_sql = f"SELECT DISTINCT song FROM activity_log WHERE page = 'NextSong' AND song NOT NULL AND ts < {JANUARY_20}"
    assert set(vectors) == {
        title for (title,) in run_sql(sample_dir, titles_sql).fetchall()
    }
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1, abs=1e-5)

    sql = "WITH {{consecutive_plays}} SELECT least(song, next_song) AS a, greatest(song, next_song) AS b"
    holdout_sql = f"{sql} FROM consecutive_plays WHERE a < b GROUP BY a, b HAVING min(ts) >= {JANUARY_20}"
    pairs = sorted(
        pair
        for pair in run_sql(sample_dir, holdout_sql).fetchall()
        if set(pair) <= set(vectors)
    )
    random_pairs = list(
        zip(
            [left for left, _ in pairs],
            random.Random(0).sample([right for _, right in pairs], len(pairs)),
        )
    )
    similarities = [
        vectors[left] @ vectors[right] for left, right in pairs + random_pairs
    ]
    assert (
        area_under_roc(similarities, [True] * len(pairs) + [False] * len(pairs)) > 0.65
    )

    title = pairs[0][0]
    top_similarities = sorted(
        (vectors[other] @ vectors[title] for other in vectors if other != title),
        reverse=True,
    )[:3]
    assert [
        row.similarity for row in find_similar_songs(embeddings, title, 3).collect()
    ] == pytest.approx(top_similarities)


def test_linkage_matches_noisy_plays_and_gives_unknown_songs_low_probability(spark):
    # The songs and the typos in their plays are synthetic.
    rng = random.Random(0)
    titles = ["".join(rng.choices("abcdefghij ", k=12)).title() for _ in range(500)]
    all_songs = [
        dict(
            song_id=f"S{n}",
            title=rng.choice(titles),
            artist_name=f"The {n % 90}s",
            duration=rng.uniform(99, 400),
        )
        for n in range(700)
    ]
    catalog, plays = all_songs[:600], []
    for n, song in enumerate(all_songs):
        title = song["title"]
        artist = song["artist_name"]
        duration = song["duration"]
        corruptions = [
            {"song": title.upper()},
            {"song": "x" + title[1:]},
            {"song": None},
            {"artist": artist + " feat. Cy"},
        ]
        corruptions += [
            {"artist": None},
            {"length": float(round(duration))},
            {"length": -1.0},
            {},
            {},
        ]
        plays.append(
            make_play(ts=n, song=title, artist=artist, length=duration)
            | rng.choice(corruptions)
        )

    linked, model = link_plays(
        make_events_df(spark, *plays, plays[0], make_play(ts=-1)),
        songs(spark, *catalog, catalog[0], {}),
    )
    rows = linked.collect()
    assert len(rows) == len(plays) + 2 and all(
        0 <= row.match_probability <= 1 for row in rows
    )
    confident_matches = {
        row.start_time: row.song_id for row in rows if row.match_probability > 0.5
    }
    n_correct = sum(song_id == f"S{n}" for n, song_id in confident_matches.items())
    assert n_correct >= 0.98 * len(catalog) and n_correct >= 0.98 * len(
        confident_matches
    )
    assert all(
        levels["equal"] > 1 > levels["different"] for levels in model.weights.values()
    )


def test_match_probability_accounts_for_all_songs_sharing_a_title(spark):
    # The songs are synthetic. Each has one play with all match fields, and each shared title has a title-only play.
    title_counts = {"Sixty-four": 64, "One more": 65, "Very many": 500}
    titles = [f"{n} solo {n}" for n in range(400)] + [
        title for title, size in title_counts.items() for _ in range(size)
    ]
    catalog = [
        dict(
            song_id=f"S{n}",
            title=title,
            artist_name=f"Act {n % 97}",
            duration=100 + n / 7,
        )
        for n, title in enumerate(titles)
    ]
    exact_plays = [
        make_play(
            song=song["title"], artist=song["artist_name"], length=song["duration"]
        )
        for song in catalog
    ]
    title_only_plays = [
        make_play(ts=size, song=title) for title, size in title_counts.items()
    ]
    fuzzy_play = make_play(
        ts=0, song="Very many", artist="Act 5 feat. Cy", length=200.0
    )
    linked, model = link_plays(
        make_events_df(spark, *exact_plays, *title_only_plays, fuzzy_play),
        songs(spark, *catalog),
    )
    probabilities = {
        row.start_time: row.match_probability
        for row in linked.where("start_time IS NOT NULL").collect()
    }

    def compute_odds(song):
        duration_level = (
            "equal"
            if song["duration"] == 200
            else "close" if abs(song["duration"] - 200) < 0.5 else "different"
        )
        return model.odds(
            (
                "equal",
                "close" if song["artist_name"] == "Act 5" else "different",
                duration_level,
            )
        )

    candidate_odds = [
        compute_odds(song) for song in catalog if song["title"] == "Very many"
    ]
    assert probabilities.pop(0) == pytest.approx(
        max(candidate_odds) / (sum(candidate_odds) + 1)
    )
    assert probabilities == pytest.approx(
        {size: 1 / size for size in title_counts.values()}, rel=0.02
    )


@pytest.mark.usefixtures("as_if_large")
def test_linkage_returns_every_play_once_on_edge_case_data(spark, awkward_dir):
    linked, _ = link_plays(*DataFolder(spark, awkward_dir).events_and_songs())
    plays = run_sql(
        awkward_dir,
        "WITH {{plays}} SELECT ts, userid, sessionid, song, artist, length FROM plays",
    )
    rows = linked.collect()
    assert_rows([row[:6] for row in rows], plays.fetchall())
    assert all(0 < row.match_probability < 1 for row in rows if row.song_id is not None)
