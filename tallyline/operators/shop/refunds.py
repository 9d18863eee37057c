"""Reverse seller shares for settled orders that the payment system later cancels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.joins import lookup, union_by_name
from tallyline.operators.shop.reports import MONEY_SUM_TYPE
from tallyline.sources.scratch import materialize


def validate_refund_notices(
    notices: DataFrame, settled: DataFrame, refunded: DataFrame
) -> DataFrame:
    """Add each notice's ``settled_order`` and first applicable ``rejection``, which is null if it is accepted.

    ``settled`` has each settled order's ``id`` and ``created_at``. Valid notices are deduplicated per order by
    lowest ``notice_id``, but a notice already in ``refunded`` (``order_id``, ``notice_id``) takes precedence.
    """
    orders = settled.selectExpr(
        "id AS named_order", "id AS settled_order", "created_at"
    )
    validation_error = """CASE WHEN settled_order IS NULL THEN 'ORDER_NOT_SETTLED' WHEN cancelled_at IS NULL THEN 'NO_DATE'
                    WHEN cancelled_at < created_at THEN 'BEFORE_ORDER' END AS fault"""
    validated = lookup(
        notices.withColumn("named_order", F.lower("order_id")), orders, "named_order"
    )
    validated = materialize(
        validated.selectExpr(*notices.columns, "settled_order", validation_error)
    )
    prior_refunds = refunded.selectExpr(
        "order_id AS settled_order", "notice_id AS earlier"
    )
    accepted_notices = (
        union_by_name([validated.filter("fault IS NULL"), prior_refunds])
        .groupBy("settled_order")
        .agg(F.coalesce(F.min("earlier"), F.min("notice_id")).alias("counting"))
    )
    return lookup(validated, accepted_notices, "settled_order").selectExpr(
        *notices.columns,
        "settled_order",
        "IF(notice_id = counting, NULL, coalesce(fault, 'REPEATED')) AS rejection",
    )


def compute_seller_refunds(notices: DataFrame, shares: DataFrame) -> DataFrame:
    """Compute refunds for accepted notices. Each seller refunds their full share in the week of the cancellation."""
    refunds = notices.selectExpr(
        "settled_order AS order_id",
        "notice_id",
        "trunc(date(cancelled_at), 'week') AS week",
    )
    return lookup(shares, refunds, "order_id", "inner").selectExpr(
        "order_id",
        "notice_id",
        "seller_id",
        "week AS week_start",
        "net_amount AS refunded_amount",
    )


def build_payout_statements(statements: DataFrame, refunds: DataFrame) -> DataFrame:
    """Compute earnings, refunds, ``payout`` and carried-forward ``debt`` per seller and week.

    Cumulative payouts equal the high-water mark of the running balance, and debt is that mark minus the
    current balance. Window partitions have one row per week, regardless of a seller's order count.
    """
    seller_window = Window.partitionBy("seller_id").orderBy("week_start")
    return (
        union_by_name([statements, refunds])
        .groupBy("seller_id", "week_start")
        .agg(
            F.expr("coalesce(sum(net_amount), 0) AS net_amount"),
            F.expr("count(order_id) AS refunded_orders"),
            F.expr("coalesce(sum(refunded_amount), 0) AS refunded_amount"),
        )
        .withColumn(
            "balance", F.expr("sum(net_amount - refunded_amount)").over(seller_window)
        )
        .withColumn("paid", F.expr("max(greatest(balance, 0))").over(seller_window))
        .withColumn(
            "payout",
            (F.col("paid") - F.lag("paid", 1, 0).over(seller_window)).cast(
                MONEY_SUM_TYPE
            ),
        )
        .selectExpr(
            "* EXCEPT (balance, paid)",
            f"CAST(paid - balance AS {MONEY_SUM_TYPE}) AS debt",
        )
    )
