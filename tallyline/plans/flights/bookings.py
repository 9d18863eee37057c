"""Jobs that validate seat and booking requests, or apply them and write the updated state."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.flights import bookings
from tallyline.plans.flights.searches import list_user_bookings
from tallyline.plans.requests import apply_backlog
from tallyline.plans.steps import write_valid_and_rejected, open_output_store
from tallyline.sources.scratch import resolve_output_folder
from tallyline.sources.tables import read_requests, read_table


def _apply_pending_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None, *operations: str
) -> DataFrame:
    """Apply pending requests for the given operations and return those operations' stored outcomes."""
    return apply_backlog(
        open_output_store(spark, output_dir, "flights", data_dir), operations
    )


def validate_booking_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and rejected booking requests separately and return each request's validation result."""
    fields = ("user_id", "flight_id", "seat_count", "passenger_name", "passenger_email")
    validated = bookings.validate_seat_requests(
        read_requests(spark, data_dir, "CREATE_BOOKING")
    )
    validated = validated.select(
        "seq", "requested_at", *fields, "is_valid", "bad_fields", "errors"
    )
    return write_valid_and_rejected(
        validated,
        resolve_output_folder(spark, output_dir, "validation"),
        "booking_requests",
    ).select("seq", "is_valid", "bad_fields")


def price_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the price of each valid booking request."""
    return bookings.price_bookings(
        read_requests(spark, data_dir, "CREATE_BOOKING"),
        read_table(spark, data_dir, "flights"),
    )


def find_reservation_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that replay an existing reservation and flag those whose arguments differ."""
    return bookings.find_replays(
        read_requests(spark, data_dir, "RESERVE_SEATS"),
        read_table(spark, data_dir, "seat_reservations"),
    )


def reserve_seats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Allocate seats in arrival order without overselling. Idempotent per booking ID."""
    return _apply_pending_requests(spark, data_dir, output_dir, "RESERVE_SEATS").select(
        "seq", "outcome", "reservation_status", "seats_left"
    )


def release_reservations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Release reservations and make their seats available again."""
    outcomes = _apply_pending_requests(spark, data_dir, output_dir, "RELEASE_SEATS")
    return outcomes.selectExpr(
        "seq",
        "outcome",
        "IF(outcome = 'RELEASED', flight_id, NULL) AS flight_id",
        "seats_released AS seat_count",
        "seats_left",
    )


def create_bookings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and price booking requests, and confirm those whose seat reservation succeeds."""
    return _apply_pending_requests(
        spark, data_dir, output_dir, "CREATE_BOOKING"
    ).select("seq", "outcome", "booking_id", "total_price", "seats_left")


def cancel_bookings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cancel confirmed bookings and release their seats where possible."""
    outcomes = _apply_pending_requests(spark, data_dir, output_dir, "CANCEL_BOOKING")
    return outcomes.selectExpr(
        "seq",
        "outcome",
        "IF(outcome = 'CANCELLED', coalesce(seats_released, 0), NULL) AS seats_released",
        "seats_left",
    )


def replay_flight_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the mixed backlog of bookings, cancellations, reservations and releases in arrival order."""
    return _apply_pending_requests(
        spark, data_dir, output_dir, *bookings.SEAT_OPERATIONS
    ).select("seq", "operation", "outcome", "seats_left")


def book_and_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the backlog, then answer ``LIST_BOOKINGS`` requests from the updated tables.

    Each booking includes its reservation status. New bookings also have their request's ``seq`` as ``created_seq``.
    """
    root = resolve_output_folder(spark, output_dir, "flights")
    confirmed = _apply_pending_requests(
        spark, data_dir, root, *bookings.SEAT_OPERATIONS
    ).filter("outcome = 'CONFIRMED'")
    reservations = read_table(spark, root, "seat_reservations").selectExpr(
        "booking_id", "status AS reservation_status"
    )
    return (
        confirmed.selectExpr("booking_id", "seq AS created_seq")
        .join(list_user_bookings(spark, root), "booking_id", "right")
        .join(reservations, "booking_id", "left")
    )
