"""Preconditions for order requests. Each request is checked independently against the current tables."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import is_uuid
from tallyline.operators.joins import lookup
from tallyline.operators.ordered import asof_join

# Minimum interval between a user's successful operations of the same type.
COOLDOWN = timedelta(minutes=1)

OPEN_STATUSES = ("CREATED", "PAYMENT_PENDING")

# Error code if a request may not modify an order. owner_id and order_status are both null for an unknown order.
ACCESS_ERROR = f"""CASE
    WHEN owner_id IS NULL THEN 'ORDER_NOT_FOUND'
    WHEN owner_id != user_id THEN 'ORDER_OWNERSHIP_VIOLATION'
    WHEN order_status NOT IN {OPEN_STATUSES} OR operation = 'UPDATE_ORDER' AND order_status != 'CREATED'
        THEN 'INVALID_STATE_TRANSITION'
    END"""


def _filter_valid_user_ids(requests: DataFrame) -> DataFrame:
    return requests.filter(is_uuid("user_id")).withColumn("user_id", F.lower("user_id"))


def active_order_guard(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Check whether each request's user has open orders, and report the most recent one."""
    open_orders = (
        orders.filter(f"status IN {OPEN_STATUSES}")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("active_orders"),
            F.expr("max(struct(created_at, id)).id AS newest_order_id"),
        )
    )
    return lookup(_filter_valid_user_ids(requests), open_orders, "user_id").selectExpr(
        "seq",
        "IF(active_orders IS NULL, 'OK', 'ORDER_HAS_ACTIVE') AS outcome",
        "coalesce(active_orders, 0) AS active_orders",
        "newest_order_id",
    )


def in_cooldown(
    attempts: DataFrame,
    operations: DataFrame,
    time_column: str,
    cooldown: timedelta = COOLDOWN,
) -> DataFrame:
    """Add ``last_operation_at`` for the same user and ``operation`` as of ``time_column``, and an ``in_cooldown`` flag."""
    history = operations.selectExpr(
        "user_id", "operation_type AS operation", "created_at AS last_operation_at"
    )
    elapsed = F.col(time_column) - F.col("last_operation_at")
    joined = asof_join(
        attempts, history, ["user_id", "operation"], time_column, "last_operation_at"
    )
    return joined.withColumn(
        "in_cooldown", (elapsed < F.lit(cooldown)).eqNullSafe(True)
    )


def rate_limit_guard(
    requests: DataFrame, operations: DataFrame, cooldown: timedelta = COOLDOWN
) -> DataFrame:
    """Check whether each request is within ``cooldown`` of the user's last successful operation of the same type."""
    attempts = _filter_valid_user_ids(requests).select(
        "seq", "user_id", "operation", "requested_at"
    )
    return in_cooldown(attempts, operations, "requested_at", cooldown).selectExpr(
        "seq",
        "operation",
        "last_operation_at",
        "IF(in_cooldown, 'ORDER_LIMIT_EXCEEDED', 'OK') AS outcome",
    )


def order_access_guard(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Check that each amendment or cancellation targets an existing, open order owned by the user."""
    targets = (
        _filter_valid_user_ids(requests)
        .filter(is_uuid("target_id"))
        .withColumn("order_id", F.lower("target_id"))
    )
    owners = orders.selectExpr(
        "id AS order_id", "user_id AS owner_id", "status AS order_status"
    )
    return lookup(targets, owners, "order_id").selectExpr(
        "seq", "operation", f"coalesce({ACCESS_ERROR}, 'OK') AS outcome", "order_status"
    )


def latest_user_operations(operations: DataFrame) -> DataFrame:
    """Return the latest operation per user and type. Null timestamps sort as oldest; ties go to the highest id."""
    return (
        operations.groupBy("user_id", "operation_type")
        .agg(
            F.expr("max(struct(created_at, id)) AS newest"),
            F.count("*").alias("operations"),
        )
        .selectExpr(
            "user_id",
            "operation_type",
            "newest.id AS operation_id",
            "newest.created_at",
            "operations",
        )
    )
