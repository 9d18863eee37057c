"""Tests for the output and idempotency of the catalog and validation jobs."""

import json
from decimal import Decimal

from tallyline.plans.shop import catalog, checks, reports
from tallyline.sources.snapshots import SnapshotStore
from tests.builders import (
    LONG_AGO,
    at,
    cart,
    sequence_requests,
    item,
    order,
    product,
    uid,
)
from tests.serial import Shop, is_uuid
from tests.support import (
    assert_same_rows,
    index_by_key,
    make_data,
    read_rows,
    collect_rows,
)


def test_create_products_is_idempotent_and_assigns_new_ids(spark, sample_dir, tmp_path):
    shop = Shop(sample_dir)
    outcomes = shop.apply("CREATE_PRODUCT")
    for outcome in outcomes:
        outcome.update(shop.products.get(f"new {outcome['seq']}", {}))
    created_df = catalog.create_products(spark, sample_dir, tmp_path)
    assert_same_rows(created_df.drop("product_id"), outcomes)
    assert_same_rows(catalog.create_products(spark, sample_dir, tmp_path), created_df)
    assert_same_rows(catalog.create_products(spark, sample_dir), created_df)

    new_ids = index_by_key(
        created_df.filter("outcome = 'OK'"), "product_id", "seq"
    ).keys()
    old_ids = {row["id"] for row in read_rows(sample_dir, "products")}
    assert all(map(is_uuid, new_ids)) and new_ids.isdisjoint(old_ids)
    assert (
        index_by_key(
            SnapshotStore(spark, tmp_path).read("products"), "id", "name"
        ).keys()
        == old_ids | new_ids
    )


def test_catalog_jobs_apply_incrementally_and_store_rejected_requests(spark, tmp_path):
    def make_patch_request(product_number, **values):
        return {
            "operation": "UPDATE_PRODUCT",
            "target_id": uid(product_number).upper(),
            **values,
        }

    requests = sequence_requests(
        make_patch_request(1, price=Decimal("2.00"), description=""),
        make_patch_request(1, stock=7, requested_at=at(-50)),
        make_patch_request(1, name="", stock=-1, price=Decimal("3.00")),
        make_patch_request(9, stock=1),
        {"operation": "ARCHIVE_PRODUCT", "target_id": uid(2)},
    )
    data_dir = make_data(
        tmp_path / "data",
        products=[product(1), product(2), product(3)],
        api_requests=requests,
    )
    for job in (
        catalog.patch_products,
        catalog.archive_products,
        catalog.patch_products,
    ):
        products_df = job(spark, data_dir, tmp_path / "out")
    assert index_by_key(
        products_df, "id", "price", "stock", "description", "status", "updated_at"
    ) == {
        uid(1): (2, 7, "", "ACTIVE", at(-50)),
        uid(2): (10, 100, None, "ARCHIVED", at(5)),
        uid(3): (10, 100, None, "ACTIVE", LONG_AGO),
    }

    store = SnapshotStore(spark, tmp_path / "out")
    assert store.version == 2 and store.read("catalog_outcomes").count() == len(
        requests
    )
    assert index_by_key(
        store.read("catalog_rejects"), "seq", "outcome", "stock", "errors"
    ) == {
        3: (
            "VALIDATION_ERROR",
            -1,
            [
                ("name", "must have 1 to 255 characters"),
                ("stock", "must be at least 0"),
            ],
        ),
        4: ("PRODUCT_NOT_FOUND", 1, []),
    }


def test_valid_and_rejected_requests_are_written_separately(spark, tmp_path):
    valid_request = {
        "operation": "CREATE_ORDER",
        "user_id": uid(1),
        "cart": cart((1, 1)),
    }
    data_dir = make_data(
        tmp_path / "data",
        api_requests=sequence_requests(
            valid_request, {**valid_request, "user_id": None, "cart": [None]}
        ),
    )
    for _ in range(2):
        checks.validate_order_requests(spark, data_dir, tmp_path)
    assert index_by_key(
        spark.read.parquet(f"{tmp_path}/valid_order_requests"), "seq", "cart"
    ) == {1: valid_request["cart"]}
    [rejected] = collect_rows(spark.read.parquet(f"{tmp_path}/rejected_order_requests"))
    assert (rejected["seq"], list(dict(rejected["errors"]))) == (2, ["cart", "user_id"])


def test_writes_one_json_document_per_order(spark, tmp_path):
    data_dir = make_data(
        tmp_path / "data",
        shop_orders=[order(1, 1), order(2, 1)],
        order_items=[item(1, 5, 2, "0.10")],
    )
    for _ in range(2):
        assert reports.order_documents(spark, data_dir, tmp_path).count() == 2
    assert sorted(folder.name for folder in tmp_path.glob("order_documents/*")) == [
        "0000000001",
        "0000000002",
    ]
    lines = [
        line
        for file in tmp_path.glob("order_documents/*2/*.json")
        for line in file.read_text().splitlines()
    ]
    assert index_by_key(map(json.loads, lines), "order_id", "lines") == {
        uid(1): [{"product_id": uid(5), "quantity": 2, "price_at_order": "0.10"}],
        uid(2): [],
    }
