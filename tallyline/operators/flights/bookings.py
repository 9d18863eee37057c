"""Batch processing of reservations, releases, bookings and cancellations, equivalent to sequential execution."""

from collections.abc import Callable
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.ids import request_uuid
from tallyline.functions.money import AMOUNT_TYPE
from tallyline.functions.text import is_blank, is_email
from tallyline.operators.flights.seats import GIVE, LOOK, TAKE, allocate_seats
from tallyline.operators.joins import lookup
from tallyline.operators.validation import Rule, not_blank, split_valid, validate
from tallyline.operators.versions import apply_patches, upsert
from tallyline.sources.scratch import materialize, materialize_concurrently
from tallyline.sources.snapshots import Change

SEAT_OPERATIONS = ("RESERVE_SEATS", "RELEASE_SEATS", "CREATE_BOOKING", "CANCEL_BOOKING")

_TOTAL_PRICE = f"CAST(price * seat_count AS {AMOUNT_TYPE})"
_TIMESTAMP_EXPRESSIONS = ("requested_at AS created_at", "requested_at AS updated_at")


@dataclass(frozen=True)
class FlightTables:
    """The state tables of the flight and booking services."""

    flights: DataFrame
    seat_reservations: DataFrame
    bookings: DataFrame

    @classmethod
    def read(cls, read_table: Callable[[str], DataFrame]) -> "FlightTables":
        return cls(*(read_table(field.name) for field in fields(cls)))

    def met_by(self, requests: DataFrame) -> "FlightTables":
        """Filter each table to the rows the requests can read or update. Small batches do not shuffle the tables."""
        booking_ids = requests.select(booking_id()).distinct()
        reservations, bookings = materialize_concurrently(
            self.seat_reservations.join(booking_ids, "booking_id", "left_semi"),
            self.bookings.join(booking_ids.toDF("id"), "id", "left_semi"),
        )
        flight_ids = (
            requests.select("flight_id")
            .union(reservations.select("flight_id"))
            .distinct()
        )
        flights = materialize(
            self.flights.join(flight_ids.toDF("id"), "id", "left_semi")
        )
        return FlightTables(flights, reservations, bookings)


def validate_seat_requests(requests: DataFrame) -> DataFrame:
    """Validate ``SEAT_OPERATIONS`` requests. Cancellations have no rules: an invalid id results in ``NOT_FOUND``."""
    booking_rules = [
        not_blank("user_id"),
        Rule("flight_id", F.isnotnull("flight_id"), "must be given"),
        Rule(
            "passenger_name",
            ~is_blank("passenger_name") & (F.length("passenger_name") <= 255),
            "must have 1 to 255 characters and not be blank",
        ),
        Rule(
            "passenger_email",
            is_email("passenger_email") & (F.length("passenger_email") <= 255),
            "must be an email address of at most 255 characters",
        ),
    ]
    rules = [
        Rule("seat_count", F.expr("seat_count >= 1"), "must be at least 1").only_for(
            "CREATE_BOOKING", "RESERVE_SEATS"
        ),
        not_blank("target_id").only_for("RESERVE_SEATS", "RELEASE_SEATS"),
    ]
    return validate(
        requests, rules + [rule.only_for("CREATE_BOOKING") for rule in booking_rules]
    )


def price_bookings(requests: DataFrame, flights: DataFrame) -> DataFrame:
    """Calculate the total price of each valid booking request without checking or reserving seats."""
    valid_requests, _ = split_valid(validate_seat_requests(requests))
    fares = flights.selectExpr("id AS flight_id", "price")
    return lookup(
        valid_requests.select("seq", "flight_id", "seat_count"), fares, "flight_id"
    ).selectExpr(
        "seq",
        "IF(price IS NULL, 'NOT_FOUND', 'OK') AS outcome",
        "flight_id",
        "seat_count",
        f"{_TOTAL_PRICE} AS total_price",
    )


def find_replays(requests: DataFrame, reservations: DataFrame) -> DataFrame:
    """Flag whether each valid reservation request replays a stored reservation and whether its arguments differ."""
    valid_requests, _ = split_valid(validate_seat_requests(requests))
    requested = valid_requests.selectExpr(
        "seq", "target_id AS booking_id", "struct(flight_id, seat_count) AS asked"
    )
    stored = reservations.selectExpr(
        "booking_id",
        "id AS reservation_id",
        "status AS reservation_status",
        "struct(flight_id, seat_count) AS stored",
    )
    return lookup(requested, stored, "booking_id").selectExpr(
        "seq",
        "booking_id",
        "stored IS NOT NULL AS is_replay",
        "reservation_id",
        "reservation_status",
        "asked != stored AS arguments_differ",
    )


def booking_id() -> Column:
    """Return a request's booking id: a generated UUID for ``CREATE_BOOKING``, otherwise its ``target_id``."""
    is_create = F.expr("operation = 'CREATE_BOOKING'")
    return (
        F.when(is_create, request_uuid("booking"))
        .otherwise(F.col("target_id"))
        .alias("booking_id")
    )


def _prepare_requests(requests: DataFrame) -> DataFrame:
    """Validate the requests and add their ``booking_id``."""
    return validate_seat_requests(requests).select(
        "seq",
        "requested_at",
        "operation",
        "is_valid",
        "errors",
        booking_id(),
        F.expr(
            "IF(operation = 'CREATE_BOOKING', struct(user_id, passenger_name, passenger_email), NULL) AS passenger"
        ),
        F.col("flight_id").alias("asked_flight_id"),
        "seat_count",
    )


def _find_first_cancellations(requests: DataFrame, bookings: DataFrame) -> DataFrame:
    """Find the first cancellation request (``cancel_seq``) per stored booking, as only that one can succeed."""
    return (
        requests.filter("operation = 'CANCEL_BOOKING'")
        .groupBy(F.col("target_id").alias("id"))
        .agg(F.min("seq").alias("cancel_seq"))
        .join(bookings, "id")
        .selectExpr("id AS booking_id", "status AS booking_status", "cancel_seq")
    )


def _build_commands(tables: FlightTables, requests: DataFrame) -> DataFrame:
    """Join requests to the stored reservations, bookings and flights, and assign each its ``role``."""
    validated = lookup(
        _prepare_requests(requests),
        _find_first_cancellations(requests, tables.bookings),
        "booking_id",
    )
    stored = tables.seat_reservations.selectExpr(
        "booking_id", "struct(flight_id, seat_count, status) AS stored"
    )
    is_reserve_sql = "operation IN ('RESERVE_SEATS', 'CREATE_BOOKING')"
    joined = lookup(validated, stored, "booking_id").selectExpr(
        "*",
        "(booking_status = 'CONFIRMED' AND seq = cancel_seq) <=> true AS cancels",
        f"IF({is_reserve_sql}, asked_flight_id, stored.flight_id) AS id",
    )
    flights = tables.flights.selectExpr(
        "id", "id AS flight_id", "total_seats", "available_seats", "price"
    )
    return lookup(joined, flights, "id", nulls_by="seq").selectExpr(
        *validated.columns,
        "cancels",
        "stored.status AS stored_status",
        f"{_TOTAL_PRICE} AS total_price",
        "flight_id",
        "total_seats",
        "available_seats",
        f"IF({is_reserve_sql}, seat_count, stored.seat_count) AS seats",
        "stored IS NOT NULL AS is_stored",
        f"""CASE WHEN NOT is_valid THEN {LOOK}
                 WHEN {is_reserve_sql} THEN IF(is_stored, {LOOK}, {TAKE})
                 WHEN operation = 'CANCEL_BOOKING' AND NOT cancels THEN {LOOK}
                 WHEN NOT is_stored OR stored.status = 'ACTIVE' AND flight_id IS NOT NULL THEN {GIVE}
                 ELSE {LOOK} END AS role""",
        "IF(is_valid AND booking_id IS NOT NULL, '/' || booking_id, CAST(seq AS string)) AS booking_key",
    )


def decide_seat_requests(tables: FlightTables, requests: DataFrame) -> DataFrame:
    """Return one outcome per request for any mix of ``SEAT_OPERATIONS``, as if applied in ``seq`` order.

    Reservations are unique by booking id across all flights.
    """
    outcome_sql = """CASE
        WHEN NOT is_valid THEN IF(operation = 'CREATE_BOOKING', 'VALIDATION_ERROR', 'INVALID_ARGUMENT')
        WHEN cancels THEN 'CANCELLED'
        WHEN operation = 'CANCEL_BOOKING' THEN IF(booking_status IS NULL, 'NOT_FOUND', 'CONFLICT')
        WHEN operation = 'RELEASE_SEATS' THEN IF(released, 'RELEASED', 'NOT_FOUND')
        WHEN holder IS NOT NULL THEN 'REPLAYED'
        WHEN flight_id IS NULL THEN 'NOT_FOUND'
        WHEN NOT granted THEN 'RESOURCE_EXHAUSTED'
        ELSE IF(operation = 'CREATE_BOOKING', 'CONFIRMED', 'RESERVED') END"""
    outcomes = allocate_seats(_build_commands(tables, requests)).selectExpr(
        "seq",
        "requested_at",
        "operation",
        f"{outcome_sql} AS outcome",
        "errors",
        "IF(operation = 'CREATE_BOOKING' AND NOT granted, NULL, booking_id) AS booking_id",
        "IF(released, holder.flight_id, asked_flight_id) AS flight_id",
        "IF(granted, seats, NULL) AS seats_taken",
        "IF(released, holder.seats, NULL) AS seats_released",
        "IF(granted OR released OR outcome = 'RESOURCE_EXHAUSTED', seats_left, NULL) AS seats_left",
        """CASE WHEN granted THEN 'ACTIVE' WHEN released THEN 'RELEASED'
                WHEN outcome = 'REPLAYED' THEN IF(was_released, 'RELEASED', coalesce(stored_status, 'ACTIVE'))
           END AS reservation_status""",
        "IF(outcome = 'CONFIRMED', total_price, NULL) AS total_price",
        "IF(outcome = 'CONFIRMED', passenger, NULL) AS passenger",
    )
    return materialize(outcomes)


def _build_flight_updates(flights: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the flights with seats reserved or released, updated to their final ``available_seats``."""
    final_availability = (
        outcomes.filter("seats_taken IS NOT NULL OR seats_released IS NOT NULL")
        .groupBy(F.col("flight_id").alias("id"))
        .agg(F.expr("max_by(seats_left, seq) AS available_seats"))
    )
    return apply_patches(flights, final_availability)


def _build_new_reservations(outcomes: DataFrame, id_offset: int) -> DataFrame:
    return (
        outcomes.filter("seats_taken IS NOT NULL")
        .withColumn("id", F.col("seq") + id_offset)
        .selectExpr(
            "id",
            "flight_id",
            "booking_id",
            "seats_taken AS seat_count",
            "'ACTIVE' AS status",
            *_TIMESTAMP_EXPRESSIONS,
        )
    )


def _build_new_bookings(outcomes: DataFrame) -> DataFrame:
    booking_exprs = (
        "flight_id",
        "seats_taken AS seat_count",
        "total_price",
        "'CONFIRMED' AS status",
    )
    return outcomes.filter("outcome = 'CONFIRMED'").selectExpr(
        "booking_id AS id", "passenger.*", *booking_exprs, *_TIMESTAMP_EXPRESSIONS
    )


def _build_status_updates(
    table: DataFrame, key: str, outcomes: DataFrame, status: str
) -> DataFrame:
    """Return the rows matching the outcomes' booking ids, with a new ``status`` and ``updated_at``."""
    patches = outcomes.selectExpr(
        f"booking_id AS {key}", f"'{status}' AS status", "requested_at AS updated_at"
    )
    return apply_patches(table, patches, [key])


def build_flight_change(
    tables: FlightTables, outcomes: DataFrame, id_offset: int
) -> Change:
    """Build a change with ``seat_outcomes`` and their inserts and updates. New reservations get id ``seq + id_offset``."""
    counts = outcomes.selectExpr(
        "count(seats_taken) AS grants",
        "count(seats_released) AS releases",
        "count_if(operation = 'CREATE_BOOKING') AS bookings",
        "count_if(outcome = 'CANCELLED') AS cancellations",
    ).first()
    upsert_keys = {"flights": ["id"]}
    appends = {
        "flights": _build_flight_updates(tables.flights, outcomes),
        "seat_outcomes": outcomes.drop("passenger"),
    }

    granted = _build_new_reservations(outcomes, id_offset)
    if counts.releases:
        releases = outcomes.filter("seats_released IS NOT NULL")
        released = _build_status_updates(
            tables.seat_reservations.unionByName(granted),
            "booking_id",
            releases,
            "RELEASED",
        )
        appends["seat_reservations"] = upsert(
            granted, released, ["booking_id"], releases
        )
        upsert_keys["seat_reservations"] = ["id"]
    elif counts.grants:
        appends["seat_reservations"] = granted

    if counts.cancellations:
        cancelled = _build_status_updates(
            tables.bookings, "id", outcomes.filter("outcome = 'CANCELLED'"), "CANCELLED"
        )
        appends["bookings"], upsert_keys["bookings"] = cancelled.unionByName(
            _build_new_bookings(outcomes)
        ), ["id"]
    elif counts.bookings:
        appends["bookings"] = _build_new_bookings(outcomes)
    return Change(append=appends, keys=upsert_keys)
