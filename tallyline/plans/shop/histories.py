"""Customer order histories, served from tables that are bucketed once and reused across lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.joins import lookup
from tallyline.operators.shop.carts import ORDER_OPERATIONS
from tallyline.plans.steps import open_output_store
from tallyline.sources.bucketed import PAGE_ROWS, BucketedTable
from tallyline.sources.scratch import materialize, scratch_scope
from tallyline.sources.snapshots import Change, SnapshotStore
from tallyline.sources.tables import read_requests, create_local_dataframe

ORDERS = BucketedTable("orders_by_user", "user_id", "order_no")
LINES = BucketedTable("lines_by_order", "order_id", "line_no")
PRODUCTS = BucketedTable("products_by_id", "product_id")


def bucket_order_tables(
    store: SnapshotStore, buckets: int | None = None, page_rows: int = PAGE_ROWS
) -> None:
    """Bucket orders by user, lines by order and products by id, unless the bucketed tables are up to date.

    Order and line numbers are precomputed so that lookups need no window function. ``buckets`` defaults
    to the session's number of shuffle partitions.
    """
    source_versions = {
        f"{name} arranged at write": store.writes(name)
        for name in ("shop_orders", "order_items", "products")
    }
    if (
        source_versions | ({f"buckets of {ORDERS.name}": buckets} if buckets else {})
    ).items() <= store.marks.items():
        return
    buckets = buckets or int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    orders = store.read("shop_orders")
    newest_first = [F.desc_nulls_last("created_at"), "order_id"]
    with scratch_scope(store.spark):
        store.commit(
            ORDERS.replaced_by(
                orders.withColumnRenamed("id", "order_id"),
                buckets,
                newest_first,
                page_rows,
            )
            | LINES.replaced_by(store.read("order_items"), buckets, ["id"], page_rows)
            | PRODUCTS.replaced_by(
                store.read("products").withColumnRenamed("id", "product_id"), buckets
            )
            | Change(marks=source_versions)
        )


def fetch_order_histories(store: SnapshotStore, users: DataFrame) -> DataFrame:
    """Return all order lines for each ``user_id`` in ``users``. An order without lines gets one row, line 0.

    Product ids are deduplicated before the lookup so that a best seller's lines do not skew its bucket.
    """
    orders = ORDERS.joined_to(
        users.select(F.lower("user_id").alias("user_id")).distinct(), store
    )
    lines = LINES.joined_to(orders, store, "left").selectExpr(
        "order_id",
        "CAST(coalesce(line_no, 0) AS int) AS line_no",
        *(
            "user_id",
            "order_no",
            "status",
            "created_at",
            "total_amount",
            "product_id",
            "quantity",
            "price_at_order",
        ),
    )
    lines = materialize(lines)
    products = PRODUCTS.joined_to(lines.select("product_id").distinct(), store)
    enriched_lines = lookup(
        lines, products.selectExpr("product_id", "name AS product_name"), "product_id"
    )
    return enriched_lines.select(*lines.columns, "product_name")


def lookup_order_histories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    users: Sequence[str] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Fetch full order histories, building the bucketed tables unless the data or output folder has current ones.

    ``users`` defaults to all users with an order request. Orders are numbered newest first.
    """
    store = open_output_store(spark, output_dir, "order-histories", data_dir)
    bucket_order_tables(store, buckets)
    if users is None:
        return fetch_order_histories(
            store, read_requests(spark, data_dir, *ORDER_OPERATIONS)
        )
    return fetch_order_histories(
        store, create_local_dataframe(spark, list(zip(users)), "user_id string")
    )
