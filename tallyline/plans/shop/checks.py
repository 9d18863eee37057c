"""Standalone rule checks for order requests. Each request is evaluated independently; no shop table is modified."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.shop import carts, guards, pricing
from tallyline.plans.steps import write_valid_and_rejected
from tallyline.sources.scratch import resolve_output_folder
from tallyline.sources.tables import read_requests, read_table, read_tables


def _read_valid_requests(
    spark: SparkSession, data_dir: str, *operations: str
) -> DataFrame:
    return carts.valid_order_requests(read_requests(spark, data_dir, *operations))


def validate_order_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split order requests into valid and rejected tables and return the validation results."""
    requests = read_requests(spark, data_dir, *carts.ORDER_OPERATIONS)
    validated = carts.validate_order_requests(
        requests.select(
            "seq",
            "requested_at",
            "operation",
            "user_id",
            "target_id",
            "cart",
            "promo_code",
        )
    )
    stored = write_valid_and_rejected(
        validated,
        resolve_output_folder(spark, output_dir, "validation"),
        "order_requests",
    )
    return stored.select("seq", "operation", "is_valid", "bad_fields")


def resolve_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged lines of every new order, each with its price or product error."""
    return carts.resolve_order_lines(
        _read_valid_requests(spark, data_dir, "CREATE_ORDER"),
        read_table(spark, data_dir, "products"),
    )


def stock_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose quantity in a new or updated order exceeds the available stock."""
    requests = _read_valid_requests(spark, data_dir, "CREATE_ORDER", "UPDATE_ORDER")
    return carts.find_stock_shortages(
        requests, *read_tables(spark, data_dir, "products", "order_items")
    )


def active_order_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify new orders from users who already have an active order."""
    return guards.active_order_guard(
        read_requests(spark, data_dir, "CREATE_ORDER"),
        read_table(spark, data_dir, "shop_orders"),
    )


def rate_limit_guard(
    spark: SparkSession, data_dir: str, *, cooldown: timedelta = guards.COOLDOWN
) -> DataFrame:
    """Identify order requests made within ``cooldown`` of the user's last successful request of the same type."""
    requests = read_requests(spark, data_dir, "CREATE_ORDER", "UPDATE_ORDER")
    return guards.rate_limit_guard(
        requests, read_table(spark, data_dir, "user_operations"), cooldown
    )


def order_access_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify updates and cancellations whose order is missing, owned by another user, or in the wrong state."""
    requests = read_requests(spark, data_dir, "UPDATE_ORDER", "CANCEL_ORDER")
    return guards.order_access_guard(
        requests, read_table(spark, data_dir, "shop_orders")
    )


def quote_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subtotal, promo validation result, discount and total for each new order's cart."""
    return pricing.quote_orders(
        _read_valid_requests(spark, data_dir, "CREATE_ORDER"),
        *read_tables(spark, data_dir, "products", "promo_codes")
    )


def revalidate_promos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each updated order still qualifies for its promo code and recalculate its amounts."""
    tables = read_tables(spark, data_dir, "shop_orders", "products", "promo_codes")
    return pricing.revalidate_promos(
        _read_valid_requests(spark, data_dir, "UPDATE_ORDER"), *tables
    )
