"""Streaming jobs for service requests and access logs.

Batches must arrive in order, but rows within a batch may be unordered. Requests that already have an
outcome from a batch or streaming job are skipped. All other late rows are quarantined and reported.

An order involves a user, several products and a promo code, so its state cannot be partitioned by a single key.
These jobs instead evaluate each batch against the stored tables and append only new or changed rows.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.flights.bookings import SEAT_OPERATIONS
from tallyline.operators.logs import failures
from tallyline.operators.logs.parsing import log_entries
from tallyline.operators.shop.carts import ORDER_OPERATIONS
from tallyline.operators.shop.guards import COOLDOWN
from tallyline.plans import requests
from tallyline.plans.logs.alerts import build_alert_change
from tallyline.plans.requests import STREAM, WRITE_OPERATIONS
from tallyline.plans.steps import open_output_store
from tallyline.sources.scratch import resolve_output_folder
from tallyline.sources.snapshots import Change, SnapshotStore
from tallyline.sources.tables import read_requests, stream_table
from tallyline.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    commit_batches,
    split_late_rows,
)

_MIXED_OUTCOME_COLUMNS = (
    "seq",
    "operation",
    "decided_by",
    "outcome",
    "total_amount",
    "seats_left",
)


def _process_request_stream(
    store: SnapshotStore,
    data_dir: str,
    query_name: str,
    operations: Sequence[str],
    pace: Pace,
    cooldown: timedelta = COOLDOWN,
) -> DataFrame:
    """Apply requests for the given operations as they arrive and return the stored outcomes for those operations."""
    filters_by_mark = {
        requests.seq_mark(operation): f"operation = '{operation}'"
        for operation in operations
    }

    def build_batch_change(batch: DataFrame) -> Change:
        on_time, progress = split_late_rows(
            requests.filter_pending_requests(store, batch),
            store,
            query_name,
            "seq",
            filters_by_mark,
        )
        if (
            all(map(store.holds, requests.get_outcome_tables(operations)))
            and on_time.isEmpty()
        ):
            return progress
        return (
            requests.build_request_change(store, on_time, operations, STREAM, cooldown)
            | progress
        )

    stream = stream_table(store.spark, data_dir, "api_requests", pace.source_options)
    commit_batches(
        stream.filter(F.col("operation").isin(*operations)),
        store,
        query_name,
        build_batch_change,
        pace,
    )
    return requests.read_stored_outcomes(store, operations)


def stream_catalog_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Merge a stream of product patches and archive requests into a stored catalog and return it.

    Invalid requests and requests for unknown products are written to ``catalog_rejects``.
    """
    store = open_output_store(spark, output_dir, "catalog-stream", data_dir)
    _process_request_stream(
        store, data_dir, "catalog_outcomes", ["UPDATE_PRODUCT", "ARCHIVE_PRODUCT"], pace
    )
    return store.read("products")


def stream_order_admission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cooldown: timedelta = COOLDOWN,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Process a stream of requests to create, update and cancel orders, and return their outcomes.

    Each batch commits its outcomes together with the five shop tables, which are the input state for the next batch.
    """
    store = open_output_store(spark, output_dir, "order-stream", data_dir)
    outcomes = _process_request_stream(
        store, data_dir, "order_outcomes", ORDER_OPERATIONS, pace, cooldown
    )
    return outcomes.select(
        "seq", "operation", "outcome", "order_id", "discount_amount", "total_amount"
    )


def stream_booking_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Process a stream of book, cancel, reserve and release requests, and return their outcomes.

    Each batch commits its outcomes together with the flights, reservations and bookings, so searches,
    lookups and audits can read the output folder at any time.
    """
    store = open_output_store(spark, output_dir, "booking-stream", data_dir)
    outcomes = _process_request_stream(
        store, data_dir, "seat_outcomes", SEAT_OPERATIONS, pace
    )
    return outcomes.select(
        "seq", "operation", "outcome", "booking_id", "total_price", "seats_left"
    )


def stream_write_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cooldown: timedelta = COOLDOWN,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Apply a stream of write requests to all eight shop and airline tables and return the outcomes.

    Resumes from any batch job output in either folder. Requests those jobs already applied can be safely redelivered.
    """
    store = open_output_store(spark, output_dir, "request-stream", data_dir)
    return _process_request_stream(
        store, data_dir, "write_requests", WRITE_OPERATIONS, pace, cooldown
    )[_MIXED_OUTCOME_COLUMNS]


def backfill_then_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cut: int | None = None,
    cooldown: timedelta = COOLDOWN,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Backfill write requests up to seq ``cut`` in one batch run, then switch to ``stream_write_requests``.

    The cutoff defaults to the midpoint of the minimum and maximum ``seq``. It affects only ``decided_by``,
    which records whether the backfill or the stream processed a request.
    """
    if cut is None:
        min_seq, max_seq = (
            read_requests(spark, data_dir, *WRITE_OPERATIONS)
            .agg(F.min("seq"), F.max("seq"))
            .first()
        )
        cut = None if min_seq is None else (min_seq + max_seq) // 2
    store = open_output_store(spark, output_dir, "go-live", data_dir)
    requests.apply_backlog(store, WRITE_OPERATIONS, cooldown, cut)
    return stream_write_requests(
        spark, data_dir, store.root, cooldown=cooldown, pace=pace
    )


def stream_failure_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    size: int = failures.WINDOW_CALLS,
    threshold: int = failures.FAILURE_THRESHOLD,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Raise an alert when ``threshold`` of a server's last ``size`` calls have failed, and clear it on recovery."""
    store = SnapshotStore(
        spark, resolve_output_folder(spark, output_dir, "failure-alerts")
    )

    def build_batch_change(batch: DataFrame) -> Change:
        lines, progress = split_late_rows(
            batch, store, "alerts", "line_id", {"last line_id": "true"}
        )
        return (
            build_alert_change(store, "alerts", log_entries(lines), size, threshold)
            | progress
        )

    commit_batches(
        stream_table(spark, data_dir, "access_log", pace.source_options),
        store,
        "alerts",
        build_batch_change,
        pace,
    )
    return store.read("alerts")
