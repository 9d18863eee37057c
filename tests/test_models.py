"""Test model accuracy on held-out data, absence of data leakage, and behavior on small datasets."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tallyline.plans import predictions
from tallyline.plans.viewing.reports import detect_abnormal_viewers
from tallyline.sources.snapshots import SnapshotStore
from tests.builders import at, booking, event
from tests.support import (
    assert_same_rows,
    index_by_key,
    make_data,
    read_rows,
    collect_rows,
    run_sql,
)


def report(spark, output_dir, name: str) -> list[dict]:
    return collect_rows(SnapshotStore(spark, output_dir).read(name))


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def split_last_week(events: list[dict]) -> tuple[list[dict], list[dict]]:
    cutoff_date = max(row["event_time"] for row in events).date() - timedelta(days=6)
    return [row for row in events if row["event_time"].date() < cutoff_date], [
        row for row in events if row["event_time"].date() >= cutoff_date
    ]


def started(events: list[dict]) -> dict[str, set[str]]:
    movies_by_user = defaultdict(set)
    for row in events:
        if row["event_type"] == "VIEW_STARTED":
            movies_by_user[row["user_id"]].add(row["movie_id"])
    return movies_by_user


def test_recommendations_beat_popularity_baseline(spark, large_sample_dir, tmp_path):
    train_views, test_views = map(
        started, split_last_week(read_rows(large_sample_dir, "movie_events"))
    )
    viewer_counts = Counter(
        movie for movies in train_views.values() for movie in movies
    )
    ranked_movies = sorted(
        viewer_counts, key=lambda movie: (-viewer_counts[movie], movie)
    )
    recs_by_user = (
        predictions.recommend_movies(spark, large_sample_dir, tmp_path)
        .toPandas()
        .sort_values("movie_rank")
        .groupby("user_id")
    )

    assert recs_by_user.groups.keys() == train_views.keys()
    metrics = Counter()
    for user, recs in recs_by_user:
        assert (
            list(recs.movie_rank) == list(range(1, 11))
            and recs.score.is_monotonic_decreasing
        )
        assert (
            len(
                {movie for movie in recs.movie_id if movie in viewer_counts}
                - train_views[user]
            )
            == 10
        )
        relevant = {
            movie for movie in test_views[user] if movie in viewer_counts
        } - train_views[user]
        popular = [
            movie
            for movie in ranked_movies[: len(train_views[user]) + 10]
            if movie not in train_views[user]
        ][:10]
        metrics.update(
            test_users=bool(relevant),
            model_hits=not relevant.isdisjoint(recs.movie_id),
            popularity_hits=not relevant.isdisjoint(popular),
        )
    assert report(spark, tmp_path, "recommendation_report") == [metrics]
    assert metrics["model_hits"] > 1.2 * metrics["popularity_hits"]


def test_recommends_all_unseen_movies_when_catalog_is_small(spark, tmp_path):
    history = [
        event(user, "VIEW_STARTED", "2025-01-01", movie)
        for user, movies in {"all": "abc", "one": "a"}.items()
        for movie in movies
    ]
    data_dir = make_data(
        tmp_path,
        movie_events=[*history, event("newcomer", "VIEW_STARTED", "2025-01-08", "d")],
    )
    assert index_by_key(
        predictions.recommend_movies(spark, data_dir), "movie_id", "user_id"
    ) == {"b": "one", "c": "one"}


@pytest.mark.parametrize(
    "job, shown",
    [
        (predictions.recommend_movies, None),
        (
            predictions.forecast_daily_users,
            ["device_type", "event_date", "forecast_users"],
        ),
    ],
)
def test_holdout_week_does_not_leak_into_training(
    spark, sample_dir, tmp_path, job, shown
):
    history, last_week = split_last_week(read_rows(sample_dir, "movie_events"))
    masked_dir = make_data(
        tmp_path,
        movie_events=[*history, max(last_week, key=lambda row: row["event_time"])],
    )
    assert_same_rows(job(spark, masked_dir), job(spark, sample_dir), shown)


def test_cancellation_model_meets_auc_without_label_leakage(
    spark, large_sample_dir, tmp_path
):
    predictions_df = predictions.predict_booking_cancellation(
        spark, large_sample_dir, tmp_path / "out"
    )
    labels_sql = """SELECT id AS booking_id, status = 'CANCELLED' AS cancelled FROM bookings
               WHERE created_at::DATE > (SELECT max(created_at)::DATE - 7 FROM bookings)"""
    assert_same_rows(
        predictions_df.drop("cancel_probability"), run_sql(large_sample_dir, labels_sql)
    )
    pdf = predictions_df.toPandas()
    assert (
        pdf.cancel_probability.between(0, 1).all()
        and area_under_roc(pdf.cancelled, pdf.cancel_probability) >= 0.62
    )

    probabilities = index_by_key(predictions_df, "booking_id", "cancel_probability")
    masked_bookings = [
        (
            {**row, "status": "CANCELLED", "updated_at": at(0)}
            if row["id"] in probabilities
            else row
        )
        for row in read_rows(large_sample_dir, "bookings")
    ]
    flights = [
        {**row, "status": "CANCELLED", "available_seats": 0}
        for row in read_rows(large_sample_dir, "flights")
    ]
    masked_predictions_df = predictions.predict_booking_cancellation(
        spark, make_data(tmp_path / "data", bookings=masked_bookings, flights=flights)
    )
    assert index_by_key(
        masked_predictions_df, "booking_id", "cancel_probability"
    ) == pytest.approx(probabilities)


@pytest.mark.parametrize(
    "training, expected",
    [([], 0.5), ([booking("old", status="CANCELLED")], 1.0), ([booking("old")], 0.0)],
)
def test_empty_or_single_class_training_set_falls_back_to_prior(
    spark, tmp_path, training, expected
):
    data_dir = make_data(
        tmp_path, bookings=[*training, booking("new", created_at=at(0))]
    )
    assert index_by_key(
        predictions.predict_booking_cancellation(spark, data_dir),
        "booking_id",
        "cancel_probability",
    ) == {"new": expected}


def test_segments_form_compact_clusters(spark, sample_dir, tmp_path):
    segments_df = predictions.segment_viewers(spark, sample_dir, tmp_path)
    features_sql = """SELECT user_id, avg((event_type = 'VIEW_FINISHED')::INT) AS finish_share,
                       avg((event_type = 'LIKED')::INT) AS like_share,
                       avg((event_type = 'SEARCHED')::INT) AS search_share,
                       count(DISTINCT event_time::DATE) AS active_days
                FROM (SELECT DISTINCT * FROM movie_events) GROUP BY user_id"""
    assert_same_rows(segments_df.drop("segment"), run_sql(sample_dir, features_sql))

    pdf = segments_df.toPandas()
    features = pdf[["finish_share", "like_share", "search_share"]].assign(
        days=np.log(pdf.active_days)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    distances = (
        (features.to_numpy()[:, None] - features.groupby(pdf.segment).mean().to_numpy())
        ** 2
    ).sum(axis=2)
    assert sorted(pdf.segment.unique()) == [0, 1, 2, 3]
    assert (
        distances[pdf.index, pdf.segment].sum() <= 0.55 * (features**2).to_numpy().sum()
    )
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.97
    assert index_by_key(
        report(spark, tmp_path, "segment_report"), "segment", "users"
    ) == Counter(pdf.segment)


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_few_distinct_feature_vectors_each_get_own_segment(spark, tmp_path, kinds):
    event_types = ["VIEW_STARTED", "VIEW_FINISHED", "LIKED", "SEARCHED"][:kinds]
    data_dir = make_data(
        tmp_path,
        movie_events=[
            event(f"{kind} {i}", kind, "2025-01-01")
            for kind in event_types
            for i in (1, 2)
        ],
    )
    segments = index_by_key(
        predictions.segment_viewers(spark, data_dir), "user_id", "segment"
    )
    assert (
        all(segments[f"{kind} 1"] == segments[f"{kind} 2"] for kind in event_types)
        and len(set(segments.values())) == kinds
    )


def test_forecast_error_is_within_tolerance(spark, large_sample_dir, tmp_path):
    forecast_df = predictions.forecast_daily_users(spark, large_sample_dir, tmp_path)
    actuals_sql = """SELECT *, users AS actual_users FROM {{engagement_by_device}}
                QUALIFY event_date > max(event_date) OVER () - 7"""
    assert_same_rows(
        forecast_df.drop("forecast_users"), run_sql(large_sample_dir, actuals_sql)
    )
    overall_pdf = forecast_df.where("device_type = 'ALL'").toPandas()
    error = (
        overall_pdf.forecast_users - overall_pdf.actual_users
    ).abs().sum() / overall_pdf.actual_users.sum()
    assert error <= 0.12
    assert index_by_key(
        report(spark, tmp_path, "forecast_report"), "device_type", "relative_error"
    )["ALL"] == pytest.approx(error)


def test_forecast_ignores_full_and_partial_outages_and_predicts_zero_for_new_devices(
    spark, tmp_path
):
    history = [
        event(user, "LIKED", datetime(2025, 1, day))
        for user in "abcd"
        for day in range(1, 25)
        if day not in (12, 20)
    ]
    history.append(event("a", "LIKED", datetime(2025, 1, 12)))
    data_dir = make_data(
        tmp_path,
        movie_events=[
            *history,
            event("a", "LIKED", "2025-01-31", device_type="TABLET"),
        ],
    )
    forecast_counts = Counter(
        (row["device_type"], round(row["forecast_users"], 9))
        for row in collect_rows(predictions.forecast_daily_users(spark, data_dir))
    )
    assert forecast_counts == {("TV", 4): 7, ("ALL", 4): 7, ("TABLET", 0): 7}


def test_forecast_uses_history_regardless_of_age(spark, tmp_path):
    old_events = [
        event(user, "LIKED", datetime(2025, 1, day))
        for user in "abc"
        for day in range(1, 15)
    ]
    data_dir = make_data(
        tmp_path, movie_events=[*old_events, event("a", "LIKED", "2025-04-01")]
    )
    forecast = collect_rows(predictions.forecast_daily_users(spark, data_dir))
    assert [row["forecast_users"] for row in forecast] == pytest.approx([3] * 14)


def test_flags_abnormal_viewers(spark, tmp_path):
    normal = [
        event(f"u{user}", "VIEW_STARTED", at(86_400 * day))
        for user in range(50)
        for day in range(5 + user % 7)
    ]
    duplicates = [event("resent", "VIEW_STARTED", at(0))] * 500
    multi_device = [
        event("shared", "LIKED", at(3600 * hour), device_type=device)
        for hour in range(3)
        for device in ("TV", "MOBILE", "TABLET")
    ]
    all_day = [event("sleepless", "LIKED", at(3600 * hour)) for hour in range(22)]
    bot = [event("script", "VIEW_STARTED", at(second)) for second in range(400)]
    midnight_burst = [
        event("burst", "VIEW_STARTED", at(60 * minute), f"m{minute}")
        for minute in range(-5, 5)
    ]
    replays = [event("loop", "VIEW_STARTED", at(7200 * i)) for i in range(-3, 4)]
    concurrent = [
        event("lent", kind, at(1200 * viewer + offset), f"m{viewer}")
        for viewer in range(5)
        for kind, offset in (("VIEW_STARTED", 0), ("VIEW_FINISHED", 7200))
    ]
    events = normal + duplicates + multi_device + all_day + bot
    partner_events = midnight_burst + replays + concurrent
    flagged_df = detect_abnormal_viewers(
        spark, make_data(tmp_path, movie_events=events, partner_events=partner_events)
    )
    assert index_by_key(flagged_df, "user_id", "reasons", "events") == {
        "shared": ("SHARED", 9),
        "sleepless": ("NEVER_SLEEPS", 22),
        "script": ("HIGH_VOLUME,ONE_MOVIE_LOOP,RAPID_STARTS", 400),
        "burst": ("RAPID_STARTS", 10),
        "loop": ("ONE_MOVIE_LOOP", 7),
        "lent": ("SHARED", 10),
    }
