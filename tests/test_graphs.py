"""Tests that compare account linking, movie PageRank, route search and basket analysis with brute-force results."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from tallyline.operators.shop.baskets import products_bought_together
from tallyline.plans.flights import audits, searches
from tallyline.plans.viewing.reports import rank_movies_by_flow
from tallyline.sources.tables import read_tables
from tallyline.statements import load_statement
from tests.builders import (
    all_searches,
    booking,
    event,
    sequence_requests,
    item,
    order,
    random_events,
    random_timetable,
)
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    index_by_key,
    make_data,
    read_rows,
    run_sql,
)


def test_linked_accounts(spark, sample_dir, tmp_path):
    # Synthetic emails: a 60-link chain of accounts, plus variants that should and should not match once normalized.
    user_emails = [
        (f"chain {i + offset:02d}", f"link{i}@example.test")
        for i in range(60)
        for offset in (0, 1)
    ]
    user_emails += [
        ("a", " Same@Example.test "),
        ("b", "same@example.test"),
        ("c", "É@x"),
        ("d", "é@x"),
        ("e", "  "),
        ("f", ""),
        ("", "\tsame@example.test"),
    ]
    bookings = read_rows(sample_dir, "bookings") + [
        booking(str(i), user_id=user, passenger_email=email)
        for i, (user, email) in enumerate(user_emails)
    ]

    groups = {row["user_id"]: {row["user_id"]} for row in bookings}
    first_user_by_email = {}
    for row in bookings:
        if email := row["passenger_email"].strip(" ").encode().lower():
            merged_group = (
                groups[row["user_id"]]
                | groups[first_user_by_email.setdefault(email, row["user_id"])]
            )
            groups.update(dict.fromkeys(merged_group, merged_group))
    booking_counts = Counter(row["user_id"] for row in bookings)
    expected = {
        user: (min(group), len(group), sum(booking_counts[member] for member in group))
        for user, group in groups.items()
    }

    linked_df = audits.link_booking_accounts(
        spark, make_data(tmp_path, bookings=bookings)
    )
    assert (
        index_by_key(
            linked_df, "user_id", "group_id", "group_accounts", "group_bookings"
        )
        == expected
    )


def assert_ranks_are_stationary(spark, data_dir) -> None:
    views_by_user = defaultdict(set)
    for row in read_rows(data_dir, "movie_events"):
        if row["event_type"] == "VIEW_STARTED":
            views_by_user[row["user_id"]].add(
                (row["event_time"], row["event_id"], row["movie_id"])
            )
    movie_index = {
        movie: i
        for i, movie in enumerate(
            {view[2] for views in views_by_user.values() for view in views}
        )
    }
    weights = np.zeros((len(movie_index), len(movie_index)))
    for views in views_by_user.values():
        for (*_, src), (*_, dst) in pairwise(sorted(views)):
            weights[movie_index[src], movie_index[dst]] += src != dst
    transition_matrix = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    expected_scores = np.linalg.solve(
        np.eye(len(movie_index)) - 0.85 * transition_matrix.T, np.ones(len(movie_index))
    )
    expected_scores /= expected_scores.sum()

    actual = index_by_key(
        rank_movies_by_flow(spark, data_dir),
        "movie_id",
        "in_weight",
        "out_weight",
        "score",
    )
    assert actual == {
        movie: (
            weights[:, i].sum(),
            weights[i].sum(),
            pytest.approx(expected_scores[i], rel=1e-3),
        )
        for movie, i in movie_index.items()
    }
    assert sum(score for *_, score in actual.values()) == pytest.approx(1)


def test_movie_ranks_on_sample_data(spark, sample_dir):
    assert_ranks_are_stationary(spark, sample_dir)


def test_movie_ranks_with_cycle_dangling_node_and_isolated_node(spark, tmp_path):
    paths = {"cycle": "abab", "feeder": "ca", "dead end": "cd", "island": "ee"}
    view_events = [
        event(user, "VIEW_STARTED", f"2025-01-0{day}", movie)
        for user, path in paths.items()
        for day, movie in enumerate(path, 1)
    ]
    assert_ranks_are_stationary(
        spark,
        make_data(tmp_path, movie_events=view_events + random_events(5, size=100)),
    )


@pytest.mark.parametrize("timetable", ["sample", "sparse"])
def test_cheapest_fares(spark, sample_dir, tmp_path, timetable):
    data_dir = (
        sample_dir
        if timetable == "sample"
        else make_data(tmp_path, flights=random_timetable(6, size=70))
    )
    bookable_flights = [
        flight
        for flight in sorted(
            read_rows(data_dir, "flights"), key=lambda flight: flight["departure_time"]
        )
        if flight["status"] == "SCHEDULED"
        and flight["available_seats"]
        and flight["arrival_time"] > flight["departure_time"]
    ]
    departure_counts = Counter(flight["origin"] for flight in bookable_flights)
    hub = min(
        departure_counts, key=lambda airport: (-departure_counts[airport], airport)
    )
    itineraries = defaultdict(list)
    for flight in bookable_flights:
        candidates = [
            (price, legs)
            for price, legs, arrival_time in itineraries[flight["origin"]]
            if flight["departure_time"] - arrival_time >= timedelta(minutes=45)
        ]
        if candidates := candidates + [(0, 0)] * (flight["origin"] == hub):
            itineraries[flight["destination"]].append(
                (
                    min(candidates)[0] + flight["price"],
                    min(candidates)[1] + 1,
                    flight["arrival_time"],
                )
            )
    expected = {
        airport: (*min(arrivals)[:2], min(arrival[2] for arrival in arrivals))
        for airport, arrivals in itineraries.items()
        if arrivals and airport != hub
    }
    assert (
        index_by_key(
            searches.cheapest_fares_from_hub(spark, data_dir),
            "airport",
            "total_price",
            "legs",
            "earliest_arrival",
        )
        == expected
    )


@pytest.mark.parametrize("max_legs, hours", [(1, 24), (2, 24), (5, 9)])
def test_itineraries_with_custom_leg_and_layover_limits(
    spark, tmp_path, max_legs, hours
):
    flights = random_timetable(7, size=300)
    data_dir = make_data(
        tmp_path,
        flights=flights,
        api_requests=sequence_requests(*all_searches(flights)[::2]),
    )
    result_df = searches.cheapest_itineraries(
        spark, data_dir, max_legs=max_legs, max_layover=timedelta(hours=hours)
    )
    sql = (
        load_statement("cheapest_itineraries")
        .replace("legs < 3", f"legs < {max_legs}")
        .replace("24 HOUR", f"{hours} HOUR")
    )
    assert_same_rows(result_df, run_sql(data_dir, sql))


@pytest.mark.parametrize("cart_size", [0, 6])
def test_oversized_baskets_are_not_truncated(spark, tmp_path, cart_size):
    rng = random.Random(8)
    basket_sizes = [2, 3, 4, 5, 6] * 12 + [10, 25, 50, 60, 70]
    items = [
        item(order_number, product)
        for order_number, size in enumerate(basket_sizes)
        for product in rng.sample(range(80 if size > 6 else 30), size)
    ]
    data_dir = make_data(
        tmp_path,
        shop_orders=[
            order(order_number, user=1) for order_number in range(len(basket_sizes))
        ],
        order_items=items,
    )
    result_df = products_bought_together(
        *read_tables(spark, data_dir, "shop_orders", "order_items"), cart_size=cart_size
    )
    assert_matches_statement(result_df, data_dir, "products_bought_together")
