"""Jobs that reconcile and repair the flight service's two databases."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.times import utc_now
from tallyline.operators.flights import accounts, drift
from tallyline.operators.flights.bookings import FlightTables
from tallyline.plans.steps import save_table
from tallyline.sources.scratch import materialize, resolve_output_folder
from tallyline.sources.snapshots import SnapshotStore
from tallyline.sources.tables import read_table, read_tables


def reconcile_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all mismatches between bookings and their seat reservations."""
    return drift.reconcile_bookings(
        *read_tables(spark, data_dir, "bookings", "seat_reservations")
    )


def reconcile_flight_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights whose seat counter does not match their reservations or bookings."""
    return drift.reconcile_flight_seats(
        FlightTables.read(SnapshotStore(spark, data_dir).read)
    )


def repair_seat_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    repaired_at: datetime | None = None
) -> DataFrame:
    """Release seats still held after failed bookings or releases, and recompute every flight's seat counter."""
    store = SnapshotStore(
        spark, resolve_output_folder(spark, output_dir, "flights"), data_dir
    )
    store.commit(
        drift.repair_seat_drift(FlightTables.read(store.read), repaired_at or utc_now())
    )
    return store.read("seat_repairs")


def repair_and_reconcile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair seat drift, reconcile the output tables, and return findings classified as fixed, open or new.

    Open and new findings are written to ``open_findings``.
    """
    root = resolve_output_folder(spark, output_dir, "flights")
    input_tables = FlightTables.read(SnapshotStore(spark, data_dir).read)
    repair_seat_drift(spark, data_dir, root)
    findings = materialize(
        drift.compare_findings(
            input_tables, FlightTables.read(SnapshotStore(spark, root).read)
        )
    )
    save_table(findings.filter("state != 'FIXED'"), root, "open_findings")
    return findings


def link_booking_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group booking accounts that are connected by shared passenger emails."""
    return accounts.link_accounts(read_table(spark, data_dir, "bookings"))
