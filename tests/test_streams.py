"""Test that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tallyline.operators.flights.bookings import SEAT_OPERATIONS
from tallyline.operators.shop.carts import ORDER_OPERATIONS
from tallyline.sources.event_table import read_events
from tallyline.sources.snapshots import SnapshotStore
from tallyline.streaming import (
    ingest,
    playback,
    refresh,
    seat_ledger,
    services,
    windows,
)
from tallyline.streaming.runner import Pace
from tests import wire
from tests.builders import (
    at,
    cart,
    high_contention_flights,
    high_contention_shop,
    event,
    flight,
    sequence_requests,
    passenger,
    product,
    random_events,
    random_log,
    reservation,
    uid,
)
from tests.serial import Shop
from tests.support import (
    add_file,
    assert_matches_statement,
    assert_same_rows,
    index_by_key,
    make_data,
    collect_rows,
)
from tests.test_bookings import assert_result_matches_serial
from tests.test_orders import assert_same_state


def encode_messages(events: list[dict]) -> list[dict]:
    return wire.as_messages([*map(wire.encode, events), None])


@pytest.mark.parametrize(
    "job",
    [
        ingest.stream_dedup_events,
        playback.stream_playback_sessions,
        playback.stream_view_completions,
        windows.stream_trending_movies,
        windows.stream_hourly_activity,
    ],
)
def test_event_streams_match_reference_sql(feed, job):
    assert_matches_statement(
        *feed(job, "movie_events", movie_events=random_events(2)), job.__name__
    )


def test_hourly_activity_counts_arbitrarily_late_events(feed):
    events = [event("u", "LIKED", f"2025-01-{day}") for day in (10, 30, 30, 30, 21, 10)]
    result, _ = feed(
        windows.stream_hourly_activity, "movie_events", movie_events=events
    )
    assert {row["hour_start"].day: row["events"] for row in collect_rows(result)} == {
        10: 2,
        21: 1,
        30: 3,
    }


def test_late_event_merges_sessions_at_exact_gap_boundary(feed):
    times = ["00:00:00", "06:00:00", "09:00:01", "03:00:00"]
    first, second, after_gap, late_event = (
        event("u", "VIEW_PAUSED", f"2025-03-09 {time}") for time in times
    )
    future_event = event("v", "LIKED", "2027-01-01")
    events = [first, second, after_gap, future_event, late_event, first]
    result, _ = feed(
        playback.stream_playback_sessions, "movie_events", movie_events=events
    )
    expected = {
        first["event_time"]: 3,
        after_gap["event_time"]: 1,
        future_event["event_time"]: 1,
    }
    assert index_by_key(result, "started_at", "events") == expected


def test_playback_sessions_use_no_python_stateful_operator(
    spark, tmp_path, monkeypatch
):
    progress = []
    original_await = StreamingQuery.awaitTermination
    monkeypatch.setattr(
        StreamingQuery,
        "awaitTermination",
        lambda q: original_await(q) or progress.extend(q.recentProgress),
    )
    data_dir = make_data(tmp_path, movie_events=random_events(3))
    assert_matches_statement(
        playback.stream_playback_sessions(spark, data_dir),
        data_dir,
        "stream_playback_sessions",
    )
    assert {
        state.operatorName for update in progress for state in update.stateOperators
    } == {"dedupe"}


def test_playback_with_null_session_id_spans_micro_batches(feed):
    events = [
        event("u", "VIEW_PAUSED", f"2025-03-09 0{hour}:00:00") | {"session_id": None}
        for hour in range(3)
    ]
    result, _ = feed(
        playback.stream_playback_sessions, "movie_events", movie_events=events
    )
    assert index_by_key(result, "started_at", "events") == {events[0]["event_time"]: 3}


@pytest.mark.parametrize(
    "job",
    [
        windows.stream_trending_movies,
        seat_ledger.stream_seat_ledger,
        ingest.ingest_event_stream,
    ],
)
def test_stream_without_input_files_returns_empty_table(spark, tmp_path, job):
    data_dir = make_data(tmp_path)
    for file in tmp_path.glob("*/*.parquet"):
        file.unlink()
    assert job(spark, data_dir).collect() == []


def test_order_admission_matches_serial(spark, feed, tmp_path):
    result, data_dir = feed(
        services.stream_order_admission,
        "api_requests",
        **high_contention_shop(5, size=120),
    )
    shop = Shop(data_dir)
    expected = shop.apply(*ORDER_OPERATIONS)
    assert_same_rows(result.drop("order_id"), expected)
    assert_same_state(SnapshotStore(spark, tmp_path / "out"), shop)


def test_out_of_order_request_is_reported_and_never_applied(spark, tmp_path):
    updates = (
        {"operation": "UPDATE_PRODUCT", "target_id": uid(1), "stock": stock}
        for stock in (1, 2, 3)
    )
    older, newer, newest = sequence_requests(*updates)
    data_dir = make_data(tmp_path / "data", products=[product(1)], api_requests=[newer])
    add_file(data_dir, "api_requests", [older])
    run_stream = partial(
        services.stream_catalog_changes,
        spark,
        data_dir,
        tmp_path / "out",
        pace=Pace(files_per_batch=1),
    )
    with pytest.raises(StreamingQueryException, match="1 rows arrived after seq 2"):
        run_stream()
    assert index_by_key(run_stream(), "id", "stock") == {uid(1): 2}
    assert index_by_key(
        SnapshotStore(spark, tmp_path / "out").read("late_for_catalog_outcomes"),
        "seq",
        "stock",
    ) == {1: 1}
    add_file(data_dir, "api_requests", [newest])
    assert index_by_key(run_stream(), "id", "stock") == {uid(1): 3}


def new_viewers(number: int) -> list[dict]:
    return [
        event(f"{number}/{user}", "VIEW_STARTED", at(3 * 86_400 * number + 43_200))
        for user in range(4)
    ]


def new_messages(number: int) -> list[dict]:
    return encode_messages(new_viewers(number))


def new_reservations(number: int) -> list[dict]:
    base_request = {
        "operation": "RESERVE_SEATS",
        "requested_at": at(0),
        "flight_id": number,
        "seat_count": 1,
    }
    return [
        {**base_request, "seq": seq, "target_id": str(seq)}
        for seq in range(4 * number, 4 * number + 4)
    ]


def new_orders(number: int) -> list[dict]:
    base_request = {
        "operation": "CREATE_ORDER",
        "requested_at": at(0),
        "cart": cart((number, 1)),
    }
    return [
        {**base_request, "seq": seq, "user_id": uid(seq)}
        for seq in range(4 * number, 4 * number + 4)
    ]


def new_patches(number: int) -> list[dict]:
    return [
        row | {"operation": "ARCHIVE_PRODUCT", "target_id": uid(row["seq"])}
        for row in new_orders(number)
    ]


@pytest.mark.parametrize(
    "job, table, batch",
    [
        (playback.stream_playback_sessions, "movie_events", new_viewers),
        (playback.stream_view_completions, "movie_events", new_viewers),
        (windows.stream_trending_movies, "movie_events", new_viewers),
        (refresh.stream_refresh_metrics, "event_messages", new_messages),
        (seat_ledger.stream_seat_ledger, "api_requests", new_reservations),
        (services.stream_booking_requests, "api_requests", new_reservations),
        (services.stream_order_admission, "api_requests", new_orders),
        (services.stream_catalog_changes, "api_requests", new_patches),
    ],
)
def test_micro_batch_cost_is_independent_of_history_size(
    spark, tmp_path, monkeypatch, job, table, batch
):
    """A four-row batch causes few state updates and writes, even after 99 batches' worth of other keys and dates."""
    history = [row for number in range(1, 100) for row in batch(number)]
    seed_tables = {
        "flights": map(flight, range(1000)),
        "products": map(product, range(1000)),
    }
    data_dir = make_data(tmp_path / "data", **seed_tables, **{table: history})
    job(spark, data_dir, tmp_path / "out")
    old_files = set(tmp_path.glob("out/**/*.parquet"))
    progress = []
    original_await = StreamingQuery.awaitTermination
    for file in tmp_path.glob("out/**/event_date=*/*.parquet"):
        if "completions" not in file.parts:
            file.write_text(
                "damaged on purpose, so that opening an earlier day fails the test"
            )
    monkeypatch.setattr(
        StreamingQuery,
        "awaitTermination",
        lambda q: original_await(q) or progress.extend(q.recentProgress),
    )
    add_file(data_dir, table, batch(100))
    assert job(spark, data_dir, tmp_path / "out").count() >= 400
    assert (
        sum(
            state.numRowsUpdated
            for update in progress
            for state in update.stateOperators
        )
        <= 20
    )
    # Exclude the daily aggregates, whose size is bounded by the number of days.
    new_files = [
        file
        for file in set(tmp_path.glob("out/**/*.parquet")) - old_files
        if "day_sums" not in file.parts
    ]
    assert 4 <= sum(pq.read_metadata(file).num_rows for file in new_files) <= 20


def test_catalog_changes_match_reference_sql(feed):
    assert_matches_statement(
        *feed(
            services.stream_catalog_changes, "api_requests", **high_contention_shop(2)
        ),
        "stream_catalog_changes",
    )


def test_failure_alerts_match_reference_sql(feed):
    assert_matches_statement(
        *feed(services.stream_failure_alerts, "access_log", access_log=random_log(2)),
        "stream_failure_alerts",
    )


def test_booking_requests_match_serial(spark, feed, tmp_path):
    result, data_dir = feed(
        services.stream_booking_requests, "api_requests", **high_contention_flights(2)
    )
    assert_result_matches_serial(
        spark, result, SEAT_OPERATIONS, data_dir, tmp_path / "out"
    )


def test_booking_batch_accounts_for_unreferenced_rows(spark, feed, tmp_path):
    """No booking references the highest reservation ID, and the final release request omits its flight ID."""
    requests = sequence_requests(
        {"operation": "CREATE_BOOKING", **passenger(1, seats=1)},
        {"operation": "CREATE_BOOKING", **passenger(2, seats=1)},
        {"operation": "RELEASE_SEATS", "target_id": "held"},
    )
    seed_tables = {
        "flights": [flight(1), flight(2), flight(3)],
        "seat_reservations": [reservation("held", 3, 1)],
    }
    result, data_dir = feed(
        services.stream_booking_requests,
        "api_requests",
        api_requests=requests,
        **seed_tables,
    )
    assert sorted(index_by_key(result, "seq", "outcome").values()) == [
        "CONFIRMED",
        "CONFIRMED",
        "RELEASED",
    ]
    assert_result_matches_serial(
        spark, result, SEAT_OPERATIONS, data_dir, tmp_path / "out"
    )


def test_ingest_stores_decoded_events(feed):
    messages = encode_messages(random_events(3, size=90))
    result, _ = feed(
        ingest.ingest_event_stream, "event_messages", event_messages=messages
    )
    assert_same_rows(result, wire.expected_stored_events(messages))


def test_processing_time_trigger_runs_until_stopped(spark, tmp_path):
    first_batch = encode_messages(random_events(5, size=10))
    second_batch = encode_messages(random_events(6, size=10))
    data_dir = make_data(tmp_path / "data", event_messages=first_batch)

    def wait_for_batch(number: int) -> None:
        deadline = time.monotonic() + 120
        while not (tmp_path / f"out/checkpoints/ingest/commits/{number}").exists():
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            ingest.ingest_event_stream,
            spark,
            data_dir,
            tmp_path / "out",
            pace=Pace(every="1 second"),
        )
        try:
            wait_for_batch(0)
            add_file(data_dir, "event_messages", second_batch)
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(
        future.result(), wire.expected_stored_events(first_batch + second_batch)
    )


def split_history() -> tuple[list[dict], list[dict]]:
    """Return stored and late events. In the replayed batch, a late view start empties the only 1 February cohort."""
    events = random_events(4, size=90)
    stored_events = events[:45] + [
        event("mover", "VIEW_STARTED", "2025-02-01"),
        event("mover", "LIKED", "2025-02-02"),
        event("back", "VIEW_STARTED", "2025-02-10"),
    ]
    late_events = (
        events[45:70]
        + [
            event("mover", "VIEW_STARTED", "2025-01-25"),
            event("back", "SEARCHED", "2025-02-17"),
        ]
        + events[70:]
    )
    return stored_events, late_events
