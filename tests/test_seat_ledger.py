"""Test that per-flight seat ledgers in the state store match serial processing across restarts."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tallyline.plans.flights.bookings import reserve_seats
from tallyline.streaming.runner import Pace
from tallyline.streaming.seat_ledger import read_ledger_seats, stream_seat_ledger
from tests.builders import high_contention_flights, flight, sequence_requests
from tests.serial import FlightLedgers
from tests.support import add_file, assert_same_rows, index_by_key, make_data


def reserve_request(booking_id: str, flight_id: int, seats: int = 1) -> dict:
    return {
        "operation": "RESERVE_SEATS",
        "target_id": booking_id,
        "flight_id": flight_id,
        "seat_count": seats,
    }


def test_high_contention_flights_match_serial_across_restart(feed):
    result, data_dir = feed(
        stream_seat_ledger, "api_requests", **high_contention_flights(2)
    )
    assert_same_rows(result, FlightLedgers(data_dir).answers())


def test_sample_data_matches_serial(spark, sample_dir):
    assert_same_rows(
        stream_seat_ledger(spark, sample_dir), FlightLedgers(sample_dir).answers()
    )


def test_hot_key_commands_are_merged_from_sorted_runs(spark, tmp_path):
    release = {"operation": "RELEASE_SEATS", "flight_id": 1}
    commands = (
        (
            reserve_request(str(n), 1, n % 4)
            if n % 5
            else release | {"target_id": str(n - 9)}
        )
        for n in range(900)
    )
    shuffled = sorted(
        sequence_requests(*commands), key=lambda command: command["seq"] * 7919 % 900
    )
    data_dir = make_data(
        tmp_path / "data", flights=[flight(1, seats=600)], api_requests=shuffled
    )
    assert_same_rows(
        stream_seat_ledger(spark, data_dir, tmp_path, run_commands=128),
        FlightLedgers(data_dir).answers(),
    )
    state_reader = spark.read.format("statestore").option("stateVarName", "waiting")
    assert state_reader.load(f"{tmp_path}/checkpoints/seat_ledger").count() == 0


def test_handles_late_duplicate_and_already_applied_commands(spark, tmp_path):
    first, late, other_flight, last = sequence_requests(
        reserve_request("a", 1),
        reserve_request("b", 1),
        reserve_request("c", 2),
        reserve_request("d", 1),
    )
    data_dir = make_data(
        tmp_path / "data", flights=[flight(1), flight(2)], api_requests=[first]
    )
    reserve_seats(spark, data_dir, tmp_path / "batch")
    add_file(data_dir, "api_requests", [last])
    run_stream = partial(
        stream_seat_ledger,
        spark,
        tmp_path / "batch",
        tmp_path / "out",
        pace=Pace(files_per_batch=2),
    )
    add_file(data_dir, "api_requests", [late, other_flight, last])
    with pytest.raises(StreamingQueryException, match="1 rows arrived after seq 4"):
        run_stream()
    assert index_by_key(run_stream(), "seq", "outcome", "seats_left") == {
        1: ("RESERVED", 4),
        3: ("RESERVED", 4),
        4: ("RESERVED", 3),
    }
    seats_df = read_ledger_seats(spark, tmp_path / "out")
    assert index_by_key(seats_df, "flight_id", "seats_left", "last_seq") == {
        1: (3, 4),
        2: (4, 3),
    }
