"""Shop accounting jobs: period close, seller settlement and refunds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.constraints import check_constraints, count_differences
from tallyline.operators.joins import union_by_name
from tallyline.operators.shop import refunds, reports, settlement
from tallyline.operators.shop.backlog import ShopTables
from tallyline.plans.shop.orders import replay_shop_requests
from tallyline.plans.steps import open_output_store
from tallyline.session import run_concurrently
from tallyline.sources.scratch import (
    materialize,
    materialize_concurrently,
    resolve_output_folder,
    scratch_scope,
)
from tallyline.sources.snapshots import Change, SnapshotStore
from tallyline.sources.tables import Location, empty_table, read_tables
from tallyline.sources.transfer import copy_tables


def _build_audit_change(tables: ShopTables) -> Change:
    return Change(
        replace={
            "wrong_totals": reports.audit_order_totals(
                tables.shop_orders, tables.order_items, tables.promo_codes
            ),
            "promo_drift": reports.promo_usage(
                tables.promo_codes, tables.shop_orders
            ).filter("counter_drift != 0"),
            "constraint_violations": check_constraints(vars(tables)),
        }
    )


def _audit_and_copy(store: SnapshotStore, target: Location) -> ShopTables:
    """Save audit results for the shop tables, copy the tables to ``target``, and return the verified copies."""

    def copy_and_verify(tables: dict[str, DataFrame]) -> ShopTables:
        copies = copy_tables(tables, target)
        if mismatch_counts := count_differences(tables, copies).collect():
            raise RuntimeError(
                f"the copy differs from the written tables in so many rows: {dict(mismatch_counts)}"
            )
        return ShopTables(**copies)

    with scratch_scope(store.spark):
        # Materialize the tables: each is read many times here, and every read would otherwise merge its upserts again.
        snapshot = ShopTables(
            *materialize_concurrently(*vars(ShopTables.read(store.read)).values())
        )
        copies, _ = run_concurrently(
            store.spark,
            [
                partial(copy_and_verify, vars(snapshot)),
                partial(store.commit, _build_audit_change(snapshot)),
            ],
        )
    return copies


def _compute_control_totals(stage: str, tables: ShopTables) -> DataFrame:
    return materialize(
        reports.control_totals(tables).selectExpr(f"'{stage}' AS stage", "*")
    )


def close_shop_books(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target: Location | None = None,
) -> DataFrame:
    """Apply the backlog, audit and export the updated tables, and return the before and after control totals.

    The audit writes ``wrong_totals``, ``promo_drift`` and ``constraint_violations``. Its findings do not fail
    the job, but a mismatched copy does. ``target`` defaults to the Parquet folder ``copy`` under ``output_dir``.
    """
    root = resolve_output_folder(spark, output_dir, "shop")
    input_tables = ShopTables.read(SnapshotStore(spark, data_dir).read)
    replay = partial(replay_shop_requests, spark, data_dir, root)
    totals_before, _ = run_concurrently(
        spark, [partial(_compute_control_totals, "BEFORE", input_tables), replay]
    )
    copies = _audit_and_copy(
        SnapshotStore(spark, root), target or Location(f"{root}/copy")
    )
    return union_by_name([totals_before, _compute_control_totals("AFTER", copies)])


def settle_sellers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Allocate each paid order among its sellers exactly once and return their weekly statements.

    Allocations are appended to ``seller_shares``. Orders that fail validation are quarantined in
    ``held_back_orders`` with a reason and retried on the next run.
    """
    store = open_output_store(spark, output_dir, "settlement", data_dir)
    table_names = ("shop_orders", "order_items", "products", "promo_codes")
    orders, items, products, promos = read_tables(spark, data_dir, *table_names)
    unsettled_orders = orders.filter(orders.status.isin(*settlement.PAID_STATUSES))
    existing_shares = (
        [store.read("seller_shares")] if store.holds("seller_shares") else []
    )
    for settled_shares in existing_shares:
        unsettled_orders = unsettled_orders.join(
            settled_shares.selectExpr("order_id AS id").distinct(), "id", "left_anti"
        )
    with scratch_scope(spark):
        validated = materialize(
            settlement.validate_paid_orders(unsettled_orders, items, promos)
        )
        new_shares = materialize(
            settlement.seller_shares(
                validated.filter("reason IS NULL"), items, products
            )
        )
        replacements = {
            "held_back_orders": validated.filter("reason IS NOT NULL"),
            "seller_statements": settlement.build_weekly_statements(
                union_by_name([*existing_shares, new_shares])
            ),
        }
        store.commit(Change(replacements, {"seller_shares": new_shares}))
    return store.read("seller_statements")


def refund_cancelled_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reverse the settled shares of cancelled orders exactly once and return statements with payout and debt.

    Uses the settlement in the data or output folder, or runs ``settle_sellers`` if there is none. Each seller's
    part of a refund is appended to ``seller_refunds``. Invalid notices are quarantined in ``rejected_notices``
    with a ``rejection`` reason and retried on the next run, as their orders may be settled by then.
    """
    store = open_output_store(spark, output_dir, "settlement", data_dir)
    if not store.holds("seller_shares"):
        settle_sellers(spark, data_dir, store.root)
        store = SnapshotStore(spark, store.root)
    source = SnapshotStore(spark, data_dir)
    settlement_store = max(
        store, source, key=lambda candidate: candidate.writes("seller_shares")
    )
    shares = settlement_store.read("seller_shares")
    existing_refunds = empty_table(spark, "order_id string, notice_id bigint")
    if store.holds("seller_refunds"):
        existing_refunds = store.read("seller_refunds")
    settled_orders = source.read("shop_orders").join(
        shares.selectExpr("order_id AS id"), "id", "left_semi"
    )
    with scratch_scope(spark):
        notices = materialize(
            refunds.validate_refund_notices(
                source.read("cancellation_notices"), settled_orders, existing_refunds
            )
        )
        pending_notices = notices.filter("rejection IS NULL").join(
            existing_refunds, "notice_id", "left_anti"
        )
        new_refunds = materialize(
            refunds.compute_seller_refunds(pending_notices, shares)
        )
        replacements = {
            "rejected_notices": notices.filter("rejection IS NOT NULL").drop(
                "settled_order"
            ),
            "seller_payouts": refunds.build_payout_statements(
                settlement_store.read("seller_statements"),
                union_by_name([new_refunds, existing_refunds]),
            ),
        }
        store.commit(Change(replacements, {"seller_refunds": new_refunds}))
    return store.read("seller_payouts")
