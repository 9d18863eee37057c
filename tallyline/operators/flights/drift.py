"""Reconciliation of bookings, reservations and seat counters, which can drift because they are committed separately."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.times import time_literal
from tallyline.operators.flights.bookings import FlightTables
from tallyline.operators.joins import union_by_name
from tallyline.operators.versions import apply_patches
from tallyline.sources.scratch import materialize
from tallyline.sources.snapshots import Change

_ISSUE_CONDITIONS = {
    "RESERVATION_WITHOUT_BOOKING": "booking_status IS NULL",
    "BOOKING_WITHOUT_RESERVATION": "reservation_status IS NULL",
    "CANCELLED_HOLDS_SEATS": "booking_status = 'CANCELLED' AND reservation_status = 'ACTIVE'",
    "CONFIRMED_WITHOUT_SEATS": "booking_status = 'CONFIRMED' AND reservation_status != 'ACTIVE'",
    "FLIGHT_MISMATCH": "booked_flight != reserved_flight",
    "SEAT_MISMATCH": "booked_seats != reserved_seats",
}


def reconcile_bookings(bookings: DataFrame, reservations: DataFrame) -> DataFrame:
    """Compare bookings with their reservations and return one row per booking id and issue."""
    booked = bookings.selectExpr(
        "id AS booking_id",
        "status AS booking_status",
        "flight_id AS booked_flight",
        "seat_count AS booked_seats",
    )
    reserved = reservations.selectExpr(
        "booking_id",
        "status AS reservation_status",
        "flight_id AS reserved_flight",
        "seat_count AS reserved_seats",
    )
    issues_sql = ", ".join(
        f"IF({condition}, '{issue}', NULL)"
        for issue, condition in _ISSUE_CONDITIONS.items()
    )
    return (
        booked.join(reserved, "booking_id", "full")
        .selectExpr(
            "booking_id",
            f"explode(array({issues_sql})) AS issue",
            "booking_status",
            "reservation_status",
            "booked_seats",
            "reserved_seats",
        )
        .filter("issue IS NOT NULL")
    )


def reconcile_flight_seats(tables: FlightTables) -> DataFrame:
    """Return the flights whose seat counter, active reservations and confirmed bookings are inconsistent."""
    seats = union_by_name(
        [
            tables.seat_reservations.filter("status = 'ACTIVE'").selectExpr(
                "flight_id", "seat_count AS reserved"
            ),
            tables.bookings.filter("status = 'CONFIRMED'").selectExpr(
                "flight_id", "seat_count AS booked"
            ),
        ]
    )
    seat_totals = seats.groupBy("flight_id").agg(
        F.sum("reserved").alias("seats_reserved"), F.sum("booked").alias("seats_booked")
    )
    return (
        tables.flights.selectExpr(
            "id AS flight_id",
            "total_seats",
            "CAST(total_seats - available_seats AS bigint) AS seats_taken",
        )
        .join(seat_totals, "flight_id", "left")
        .fillna(0)
        .selectExpr(
            "* EXCEPT (total_seats)",
            "seats_taken - seats_reserved AS counter_drift",
            "seats_reserved - seats_booked AS booking_drift",
            "seats_booked > total_seats AS oversold",
        )
        .filter("counter_drift != 0 OR booking_drift != 0")
    )


def repair_seat_drift(tables: FlightTables, repaired_at: datetime) -> Change:
    """Release active reservations whose booking is missing or cancelled, and recompute every flight's seat counter.

    The change replaces both tables and includes ``seat_repairs``, a per-flight summary of the repairs.
    """
    booking_statuses = tables.bookings.selectExpr(
        "id AS booking_id", "status AS booking_status"
    )
    reservations = materialize(
        tables.seat_reservations.join(
            booking_statuses, "booking_id", "left"
        ).selectExpr(
            *tables.seat_reservations.columns,
            "status = 'ACTIVE' AND (booking_status IS NULL OR booking_status = 'CANCELLED') AS is_stale",
        )
    )
    flight_totals = (
        reservations.filter("status = 'ACTIVE'")
        .groupBy("flight_id")
        .agg(
            F.expr("count_if(is_stale) AS reservations_released"),
            F.expr("sum(IF(is_stale, seat_count, 0)) AS seats_released"),
            F.expr("sum(IF(is_stale, 0, seat_count)) AS seats_held"),
        )
    )
    repairs = (
        tables.flights.selectExpr("id AS flight_id", "total_seats", "available_seats")
        .join(flight_totals, "flight_id", "left")
        .fillna(0)
        .selectExpr(
            "flight_id",
            "reservations_released",
            "seats_released",
            "available_seats AS available_before",
            "CAST(greatest(total_seats - seats_held, 0) AS int) AS available_after",
            "greatest(seats_held - total_seats, 0) AS oversold_seats",
        )
    )
    repaired_reservations = reservations.withColumns(
        {
            "status": F.expr("IF(is_stale, 'RELEASED', status)"),
            "updated_at": F.when(
                F.col("is_stale"), time_literal(repaired_at)
            ).otherwise(F.col("updated_at")),
        }
    )
    return Change(
        replace={
            "seat_reservations": repaired_reservations.drop("is_stale"),
            "flights": apply_patches(
                tables.flights,
                repairs.selectExpr(
                    "flight_id AS id", "available_after AS available_seats"
                ),
            ),
            "seat_repairs": repairs,
        }
    )


def find_drift_issues(tables: FlightTables) -> DataFrame:
    """Union both reconciliations into rows of ``subject_id`` and ``issue``, with ``drift`` set for flight issues."""
    unpivot_sql = "stack(2, 'COUNTER_DRIFT', counter_drift, 'BOOKING_DRIFT', booking_drift) AS (issue, drift)"
    flights = reconcile_flight_seats(tables).selectExpr(
        "CAST(flight_id AS string) AS subject_id", unpivot_sql
    )
    bookings = reconcile_bookings(tables.bookings, tables.seat_reservations)
    return union_by_name(
        [
            flights.filter("drift != 0"),
            bookings.selectExpr("booking_id AS subject_id", "issue"),
        ]
    )


def compare_findings(before: FlightTables, after: FlightTables) -> DataFrame:
    """Compare the issues in two snapshots and classify each as ``FIXED``, ``OPEN`` or ``NEW``."""
    snapshots = {"before": before, "after": after}
    drift_exprs = (
        f"sum(IF(side = '{side}', drift, 0 * drift)) AS drift_{side}"
        for side in snapshots
    )
    state_sql = "CASE WHEN count(*) = 2 THEN 'OPEN' WHEN max(side) = 'before' THEN 'FIXED' ELSE 'NEW' END AS state"
    issues = union_by_name(
        find_drift_issues(tables).withColumn("side", F.lit(side))
        for side, tables in snapshots.items()
    )
    return issues.groupBy("subject_id", "issue").agg(
        *map(F.expr, (state_sql, *drift_exprs))
    )
