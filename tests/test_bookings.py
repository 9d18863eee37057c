"""Test that batch processing of seat and booking requests gives the same outcomes and tables as serial processing."""

from functools import partial

import pytest

from tallyline.operators.flights.bookings import (
    SEAT_OPERATIONS,
    FlightTables,
    decide_seat_requests,
)
from tallyline.plans.flights import audits, bookings
from tallyline.schemas import column_names
from tallyline.sources.snapshots import SnapshotStore
from tallyline.sources.tables import read_requests, read_table
from tests.builders import (
    LONG_AGO,
    at,
    booking,
    high_contention_flights,
    flight,
    sequence_requests,
    passenger,
    reservation,
)
from tests.serial import Airline, is_uuid
from tests.support import (
    add_file,
    assert_same_rows,
    index_by_key,
    make_data,
    collect_rows,
    settings,
)

JOBS = [
    (bookings.reserve_seats, ["RESERVE_SEATS"]),
    (bookings.release_reservations, ["RELEASE_SEATS"]),
    (bookings.create_bookings, ["CREATE_BOOKING"]),
    (bookings.cancel_bookings, ["CANCEL_BOOKING"]),
    (bookings.replay_flight_requests, SEAT_OPERATIONS),
]


def assert_job_matches_serial(spark, job, operations, data_dir, output_dir) -> None:
    assert_result_matches_serial(
        spark, job(spark, data_dir, output_dir), operations, data_dir, output_dir
    )


def assert_result_matches_serial(
    spark, result_df, operations, data_dir, output_dir
) -> None:
    airline = Airline(data_dir)
    expected_outcomes = airline.apply(*operations)
    assert_same_rows(result_df.drop("booking_id"), expected_outcomes)

    store = SnapshotStore(spark, output_dir, data_dir)
    replays_df = (
        store.read("seat_outcomes")
        .filter("outcome = 'REPLAYED'")
        .select("seq", "reservation_status")
    )
    assert_same_rows(
        replays_df, [row for row in expected_outcomes if row["outcome"] == "REPLAYED"]
    )
    confirmed_bookings = index_by_key(
        store.read("seat_outcomes").filter("outcome = 'CONFIRMED'"), "booking_id", "seq"
    )
    assert all(map(is_uuid, confirmed_bookings))
    placeholder_ids = {
        booking_id: f"new {seq}" for booking_id, seq in confirmed_bookings.items()
    }
    for table, expected in airline.tables().items():
        rows = collect_rows(store.read(table))
        assert len({row["id"] for row in rows}) == len(rows)
        normalized_rows = [
            {name: placeholder_ids.get(value, value) for name, value in row.items()}
            for row in rows
        ]
        assert_same_rows(
            normalized_rows,
            expected,
            column_names(table)[table == "seat_reservations" :],
        )


def run_seat_decisions(spark, data_dir):
    tables = FlightTables.read(partial(read_table, spark, data_dir))
    return decide_seat_requests(
        tables, read_requests(spark, data_dir, *SEAT_OPERATIONS)
    )


@pytest.mark.parametrize("job, operations", JOBS)
def test_sample_backlog_matches_serial(spark, sample_dir, tmp_path, job, operations):
    assert_job_matches_serial(spark, job, operations, sample_dir, tmp_path)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_high_contention_backlog_matches_serial(spark, tmp_path, seed):
    data_dir = make_data(tmp_path / "data", **high_contention_flights(seed))
    assert_job_matches_serial(
        spark,
        bookings.replay_flight_requests,
        SEAT_OPERATIONS,
        data_dir,
        tmp_path / "out",
    )


def test_hot_keys_split_into_blocks_match_serial(spark, tmp_path, many_blocks):
    data_dir = make_data(tmp_path, **high_contention_flights(4, size=200))
    expected = Airline(data_dir).apply(*SEAT_OPERATIONS)
    assert_same_rows(
        run_seat_decisions(spark, data_dir), expected, ["seq", "outcome", "seats_left"]
    )


def test_fold_processes_only_oversubscribed_flights_in_few_passes(
    spark, tmp_path, many_blocks, ledger_passes
):
    # Every request needs two seats, so the one remaining seat must propagate through about 30 blocks.
    requests = sequence_requests(
        *(
            {"operation": "CREATE_BOOKING", **passenger(flight_id, seats=2)}
            for flight_id in (1, 2) * 1000
        )
    )
    data_dir = make_data(
        tmp_path,
        flights=[flight(1, seats=777), flight(2, seats=2000)],
        api_requests=requests,
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "30"}):
        outcomes_df = run_seat_decisions(spark, data_dir)
    assert_same_rows(
        outcomes_df,
        Airline(data_dir).apply("CREATE_BOOKING"),
        ["seq", "outcome", "seats_left"],
    )
    assert ledger_passes()[0] == 1000 and 2 <= len(ledger_passes()) <= 3


@pytest.mark.parametrize("job, operations", [JOBS[1], JOBS[3]])
def test_releases_and_cancellations_avoid_python_udfs(
    spark, tmp_path, sent_to_python, job, operations
):
    assert_job_matches_serial(
        spark,
        job,
        operations,
        make_data(tmp_path / "data", **high_contention_flights(6)),
        tmp_path / "out",
    )
    assert not sent_to_python


def test_fold_input_excludes_unneeded_columns(spark, tmp_path, sent_to_python):
    requests = sequence_requests(
        {"operation": "CREATE_BOOKING", **passenger(1, seats=9)}
    )
    run_seat_decisions(
        spark, make_data(tmp_path, flights=[flight(1)], api_requests=requests)
    )
    assert "seats" in sent_to_python and sent_to_python.isdisjoint(
        {"passenger", "errors", "requested_at"}
    )


def test_incremental_runs_apply_only_new_requests(spark, tmp_path):
    tables = high_contention_flights(5, size=120)
    requests = tables.pop("api_requests")
    data_dir = make_data(tmp_path / "data", **tables, api_requests=requests[:60])
    output_dir = tmp_path / "out"
    bookings.replay_flight_requests(spark, data_dir, output_dir)
    bookings.replay_flight_requests(spark, data_dir, output_dir)
    assert SnapshotStore(spark, output_dir).version == 1
    add_file(data_dir, "api_requests", requests[60:])
    assert_job_matches_serial(
        spark, bookings.replay_flight_requests, SEAT_OPERATIONS, data_dir, output_dir
    )


def test_reserve_release_and_cancel_outcomes(spark, tmp_path):
    def make_reserve_request(booking_id, seats, flight_id=1):
        return {
            "operation": "RESERVE_SEATS",
            "target_id": booking_id,
            "flight_id": flight_id,
            "seat_count": seats,
        }

    cases = [
        (make_reserve_request("a", 3), "RESERVED", 2),
        (make_reserve_request("b", 4), "RESOURCE_EXHAUSTED", 2),
        (make_reserve_request("c", 2), "RESERVED", 0),
        (make_reserve_request("b", 4, flight_id=2), "RESERVED", 1),
        (
            {"operation": "RELEASE_SEATS", "target_id": "a", "flight_id": 2},
            "RELEASED",
            3,
        ),
        (make_reserve_request("a", 1), "REPLAYED", None),
        ({"operation": "RELEASE_SEATS", "target_id": "a"}, "NOT_FOUND", None),
        ({"operation": "CANCEL_BOOKING", "target_id": "unreserved"}, "CANCELLED", None),
        ({"operation": "CANCEL_BOOKING", "target_id": "unreserved"}, "CONFLICT", None),
    ]
    requests = sequence_requests(*(case[0] for case in cases))
    data_dir = make_data(
        tmp_path,
        flights=[flight(1), flight(2)],
        bookings=[booking("unreserved")],
        api_requests=requests,
    )
    assert index_by_key(
        run_seat_decisions(spark, data_dir), "seq", "outcome", "seats_left"
    ) == {seq: case[1:] for seq, case in enumerate(cases, 1)}


def test_repair_releases_stale_reservations_and_is_idempotent(spark, tmp_path):
    data_dir = make_data(
        tmp_path / "data",
        flights=[flight(1, seats=0, total_seats=6), flight(2, seats=2)],
        seat_reservations=[
            reservation("live", 1, 2),
            reservation("orphan", 1, 3),
            reservation("cancelled", 1),
            reservation("big", 2, 5),
        ],
        bookings=[
            booking("live"),
            booking("cancelled", status="CANCELLED"),
            booking("big"),
        ],
    )
    metric_columns = (
        "seats_released",
        "available_before",
        "available_after",
        "oversold_seats",
    )
    first_run_df = audits.repair_seat_drift(
        spark, data_dir, tmp_path / "out", repaired_at=at(0)
    )
    assert index_by_key(first_run_df, "flight_id", *metric_columns) == {
        1: (4, 0, 4, 0),
        2: (0, 2, 0, 3),
    }
    second_run_df = audits.repair_seat_drift(spark, data_dir, tmp_path / "out")
    assert index_by_key(second_run_df, "flight_id", *metric_columns) == {
        1: (0, 4, 4, 0),
        2: (0, 0, 0, 3),
    }
    reservations_df = SnapshotStore(spark, tmp_path / "out").read("seat_reservations")
    assert index_by_key(reservations_df, "booking_id", "status", "updated_at") == {
        "live": ("ACTIVE", LONG_AGO),
        "big": ("ACTIVE", LONG_AGO),
        "orphan": ("RELEASED", at(0)),
        "cancelled": ("RELEASED", at(0)),
    }
