"""Write request processing shared by the services' batch and streaming jobs.

Outcomes are committed atomically with their effects, and every run first filters out requests that already
have an outcome. Each request is therefore processed exactly once, even across chained output folders.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.flights.bookings import (
    SEAT_OPERATIONS,
    FlightTables,
    decide_seat_requests,
    build_flight_change,
)
from tallyline.operators.joins import union_by_name
from tallyline.operators.shop.backlog import ShopTables
from tallyline.operators.shop.carts import ORDER_OPERATIONS
from tallyline.operators.shop.catalog import (
    PRODUCT_OPERATIONS,
    build_catalog_change,
    decide_catalog_requests,
)
from tallyline.operators.shop.effects import build_shop_change
from tallyline.operators.shop.guards import COOLDOWN
from tallyline.operators.shop.orders import decide_orders
from tallyline.session import run_concurrently
from tallyline.sources.scratch import materialize, scratch_scope
from tallyline.sources.snapshots import Change, SnapshotStore

BACKFILL, STREAM = "BACKFILL", "STREAM"
OUTCOME_TABLES = {
    "order_outcomes": ORDER_OPERATIONS,
    "catalog_outcomes": PRODUCT_OPERATIONS,
    "seat_outcomes": SEAT_OPERATIONS,
}
WRITE_OPERATIONS = (*PRODUCT_OPERATIONS, *ORDER_OPERATIONS, *SEAT_OPERATIONS)
# Up to this many requests, the set of join keys is small enough to broadcast.
FEW_REQUESTS = 50_000


def get_outcome_tables(operations: Sequence[str]) -> list[str]:
    return [
        name
        for name, table_operations in OUTCOME_TABLES.items()
        if set(table_operations) & set(operations)
    ]


def seq_mark(operation: str) -> str:
    """Return the name of the high-water mark that tracks the last applied ``seq`` for an operation."""
    return f"last seq for {operation}"


def read_stored_outcomes(store: SnapshotStore, operations: Sequence[str]) -> DataFrame:
    """Read the outcomes of the given operations. Columns missing from a service's table are null."""
    return union_by_name(map(store.read, get_outcome_tables(operations))).filter(
        F.col("operation").isin(*operations)
    )


def filter_pending_requests(store: SnapshotStore, requests: DataFrame) -> DataFrame:
    """Return requests with no outcome. Parquet predicate pushdown skips outcomes before the earliest request."""
    processed_seqs = [
        store.read(name).select("seq") for name in OUTCOME_TABLES if store.holds(name)
    ]
    if not processed_seqs:
        return requests
    first_seq = requests.agg(F.min("seq")).first()[0]
    return requests.join(
        union_by_name(processed_seqs).filter(F.col("seq") >= first_seq).hint("merge"),
        "seq",
        "left_anti",
    )


def _read_merged(store: SnapshotStore, name: str) -> DataFrame:
    """Read a table for reuse, materializing it if it has upserts so the merge collects their keys only once."""
    return (
        materialize(store.read(name)) if store.has_upserts(name) else store.read(name)
    )


def _process_shop_requests(
    store: SnapshotStore,
    requests: DataFrame,
    logs: list[str],
    cooldown: timedelta,
    few: bool,
) -> Change:
    if "order_outcomes" not in logs:
        products = store.read("products")
        if few:
            products = materialize(
                products.join(
                    requests.selectExpr("lower(target_id) AS id"), "id", "left_semi"
                )
            )
        return build_catalog_change(products, requests)
    catalog = None
    is_order = F.col("operation").isin(*ORDER_OPERATIONS)
    if few:
        tables = ShopTables.read(store.read).met_by(requests, cooldown)
    else:
        tables = ShopTables.read(partial(_read_merged, store))
    if "catalog_outcomes" in logs:
        catalog = materialize(
            decide_catalog_requests(tables.products, requests.filter(~is_order))
        )
    return build_shop_change(
        tables,
        decide_orders(tables, requests.filter(is_order), catalog, cooldown=cooldown),
        catalog,
    )


def _get_reservation_id_marks(
    store: SnapshotStore, requests: DataFrame
) -> dict[str, int]:
    """Return the mark updates needed to map each ``seq`` to an unused reservation id.

    The first request sets the offset, so ids do not depend on how later requests are batched.
    A new offset is needed only when a run includes an earlier ``seq``.
    """
    first_seq = requests.agg(F.min("seq")).first()[0]
    if first_seq is None or first_seq >= store.marks.get(
        "reservation ids from seq", first_seq + 1
    ):
        return {}
    last_id = store.read("seat_reservations").agg(F.max("id")).first()[0] or 0
    return {
        "reservation ids from seq": first_seq,
        "reservation id offset": last_id + 1 - first_seq,
    }


def _process_flight_requests(
    store: SnapshotStore, requests: DataFrame, few: bool
) -> Change:
    tables = (
        FlightTables.read(store.read).met_by(requests)
        if few
        else FlightTables.read(partial(_read_merged, store))
    )
    tasks = [
        partial(decide_seat_requests, tables, requests),
        partial(_get_reservation_id_marks, store, requests),
    ]
    outcomes, marks = run_concurrently(store.spark, tasks)
    return build_flight_change(
        tables, outcomes, (store.marks | marks).get("reservation id offset", 0)
    ) | Change(marks=marks)


def build_request_change(
    store: SnapshotStore,
    requests: DataFrame,
    operations: Sequence[str],
    decided_by: str,
    cooldown: timedelta = COOLDOWN,
) -> Change:
    """Build a change with the outcomes of the given pending requests and the rows they insert or update.

    A micro-batch is usually small relative to the tables, so they are first filtered to the rows relevant to it.
    Large catch-up batches skip this filter, which would send an entire backlog's keys through the driver.
    """
    logs = get_outcome_tables(operations)
    is_flight_request = F.col("operation").isin(*SEAT_OPERATIONS)
    tasks = []
    is_small_batch = decided_by == STREAM and requests.count() <= FEW_REQUESTS
    if logs != ["seat_outcomes"]:
        tasks.append(
            partial(
                _process_shop_requests,
                store,
                requests.filter(~is_flight_request),
                logs,
                cooldown,
                is_small_batch,
            )
        )
    if "seat_outcomes" in logs:
        tasks.append(
            partial(
                _process_flight_requests,
                store,
                requests.filter(is_flight_request),
                is_small_batch,
            )
        )
    change = reduce(or_, run_concurrently(store.spark, tasks))
    return change | Change(
        append={
            log: change.append[log].withColumn("decided_by", F.lit(decided_by))
            for log in logs
        }
    )


def apply_backlog(
    store: SnapshotStore,
    operations: Sequence[str],
    cooldown: timedelta = COOLDOWN,
    last_seq: int | None = None,
) -> DataFrame:
    """Apply pending requests for ``operations``, optionally up to ``last_seq``, and return the stored outcomes."""
    requests = store.read("api_requests").filter(F.col("operation").isin(*operations))
    requests = filter_pending_requests(
        store,
        requests if last_seq is None else requests.filter(F.col("seq") <= last_seq),
    )
    max_seq = requests.agg(F.max("seq")).first()[0]
    if max_seq is not None or not all(map(store.holds, get_outcome_tables(operations))):
        mark_names = [] if max_seq is None else map(seq_mark, operations)
        marks = {
            mark: max(max_seq, store.marks.get(mark, max_seq)) for mark in mark_names
        }
        with scratch_scope(store.spark):
            store.commit(
                build_request_change(store, requests, operations, BACKFILL, cooldown)
                | Change(marks=marks)
            )
    elif store.is_unsaved:
        store.commit(Change())
    return read_stored_outcomes(store, operations)
