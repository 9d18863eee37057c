"""Test that batch order processing produces the same outcomes and tables as serial processing."""

import pytest

from tallyline.operators.shop.backlog import ShopTables
from tallyline.operators.shop.carts import ORDER_OPERATIONS
from tallyline.operators.shop.catalog import PRODUCT_OPERATIONS
from tallyline.operators.shop.orders import decide_orders
from tallyline.schemas import column_names
from tallyline.sources.snapshots import SnapshotStore
from tallyline.sources.tables import read_requests, read_table
from tests.builders import at, cart, sequence_requests, product, uid
from tests.serial import Shop, is_uuid
from tests.support import assert_same_rows, index_by_key, make_data, collect_rows

ALL_OPERATIONS = PRODUCT_OPERATIONS + ORDER_OPERATIONS


def get_shortages(outcomes_df) -> dict:
    return {
        row["seq"]: tuple(
            (item["product_id"], item["requested"], item["available"])
            for item in row["shortages"]
        )
        for row in collect_rows(outcomes_df)
        if row["shortages"]
    }


def assert_same_state(store: SnapshotStore, shop: Shop) -> None:
    """Assert that stored tables match the serial reference, normalizing generated IDs by request sequence number."""
    id_mapping = {}
    for outcome_table, id_column in (
        ("order_outcomes", "order_id"),
        ("catalog_outcomes", "product_id"),
    ):
        if store.holds(outcome_table):
            created_df = store.read(outcome_table).filter(
                "outcome = 'OK' AND operation LIKE 'CREATE%'"
            )
            id_mapping.update(
                {
                    new_id: f"new {seq}"
                    for new_id, seq in index_by_key(
                        created_df, id_column, "seq"
                    ).items()
                }
            )
    for table, expected in shop.tables().items():
        rows = collect_rows(store.read(table))
        assert all(map(is_uuid, index_by_key(rows, "id", "id")))
        normalized_rows = [
            {name: id_mapping.get(value, value) for name, value in row.items()}
            for row in rows
        ]
        is_log = table in ("order_items", "user_operations")
        assert_same_rows(normalized_rows, expected, column_names(table)[is_log:])


def assert_job_matches_serial(spark, job, operations, data_dir, output_dir) -> None:
    shop = Shop(data_dir)
    expected = shop.apply(*operations)
    result = job(spark, data_dir, output_dir)
    assert_same_rows(result.drop("order_id"), expected)
    store = SnapshotStore(spark, output_dir, data_dir)
    assert get_shortages(store.read("order_outcomes")) == {
        row["seq"]: row["shortages"] for row in expected if row["shortages"]
    }
    assert_same_state(store, shop)


def assert_decisions_match_serial(
    spark, tmp_path, products: list[dict], carts: list[list[dict]]
) -> None:
    requests = (
        {"operation": "CREATE_ORDER", "user_id": uid(user), "cart": items}
        for user, items in enumerate(carts)
    )
    data_dir = make_data(
        tmp_path, products=products, api_requests=sequence_requests(*requests)
    )
    tables = ShopTables.read(SnapshotStore(spark, data_dir).read)
    decisions = decide_orders(tables, read_requests(spark, data_dir, "CREATE_ORDER"))
    assert_same_rows(
        decisions.outcomes, Shop(data_dir).apply("CREATE_ORDER"), ["seq", "outcome"]
    )


def test_long_conflict_chain_resolves_in_one_pass(spark, tmp_path, ledger_passes):
    chained_carts = [cart((i, 1), (i + 1, 1)) for i in range(200)]
    assert_decisions_match_serial(
        spark, tmp_path, [product(i, stock=1) for i in range(201)], chained_carts
    )
    assert ledger_passes() == [200]


def test_conflict_chain_across_forty_blocks_resolves_in_few_passes(
    spark, tmp_path, many_blocks, ledger_passes
):
    # Duplicate a few carts so that some blocks start with an accepted cart and others with a rejected one.
    chained_carts = [
        cart((i, 1), (i + 1, 1)) for i in sorted([*range(780), *range(0, 780, 39)])
    ]
    assert_decisions_match_serial(
        spark, tmp_path, [product(i, stock=1) for i in range(781)], chained_carts
    )
    assert ledger_passes()[0] == 800 and 2 <= len(ledger_passes()) <= 4


def test_resolved_requests_are_not_reprocessed(
    spark, tmp_path, many_blocks, ledger_passes
):
    hot_key_carts = [cart((0, 1 + i % 3)) for i in range(300)]
    conflicting_carts = [cart((1 + i // 2, 100)) for i in range(600)]
    uncontended_carts = [cart((301, 1))] * 50
    products = [product(i, stock=100) for i in range(302)]
    assert_decisions_match_serial(
        spark, tmp_path, products, hot_key_carts + conflicting_carts + uncontended_carts
    )
    first_pass_size, *later_pass_sizes = ledger_passes()
    assert (
        first_pass_size == 900
        and 1 <= len(later_pass_sizes) <= 2
        and max(later_pass_sizes) <= 300
    )
