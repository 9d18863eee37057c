"""Seller settlement: allocate each paid order's total among its sellers, exact to the cent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.joins import lookup
from tallyline.operators.ordered import with_running_aggregates
from tallyline.operators.shop.reports import MONEY_SUM_TYPE, audit_order_totals

PAID_STATUSES = ("PAID", "SHIPPED", "COMPLETED")
NO_SELLER = "UNASSIGNED"


def validate_paid_orders(
    paid_orders: DataFrame, order_items: DataFrame, promos: DataFrame
) -> DataFrame:
    """Return each order with the first ``reason`` to withhold it from settlement, or null if it is valid."""
    audit_failures = audit_order_totals(paid_orders, order_items, promos).select(
        "order_id", "line_count"
    )
    invalid_lines = order_items.filter(
        "quantity <= 0 OR price_at_order <= 0"
    ).selectExpr("order_id", "true AS has_bad_line")
    reason = """CASE WHEN line_count = 0 THEN 'NO_LINES' WHEN line_count > 0 THEN 'WRONG_AMOUNTS'
                     WHEN created_at IS NULL THEN 'NO_DATE' WHEN has_bad_line THEN 'LINE_NOT_POSITIVE' END"""
    return (
        paid_orders.selectExpr("id AS order_id", "total_amount", "created_at")
        .join(audit_failures, "order_id", "left")
        .join(invalid_lines.distinct(), "order_id", "left")
        .selectExpr("order_id", "total_amount", "created_at", f"{reason} AS reason")
    )


def seller_shares(
    orders: DataFrame, order_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each seller's ``net_amount`` per validated order, prorated by the gross amount of their lines.

    Uses the largest remainder method so shares always sum to the order total: shares are rounded down,
    and leftover cents go one each to the largest remainders, with ties broken by lowest seller id.
    """
    lines = lookup(order_items, orders, "order_id", "inner")
    seller_gross = (
        lookup(
            lines, products.selectExpr("id AS product_id", "seller_id"), "product_id"
        )
        .fillna({"seller_id": NO_SELLER})
        .groupBy(
            "order_id",
            "total_amount",
            F.expr("trunc(date(created_at), 'week') AS week_start"),
            "seller_id",
        )
        .agg(
            F.sum("quantity").alias("units"),
            F.expr("sum(price_at_order * quantity) AS gross"),
        )
    )
    order_gross = seller_gross.groupBy("order_id").agg(F.sum("gross").alias("whole"))
    base_shares = lookup(seller_gross, order_gross, "order_id", "inner").selectExpr(
        "*",
        "CAST(total_amount * 100 AS decimal(22,0)) * CAST(gross * 100 AS decimal(34,0)) AS claim",
        "claim DIV CAST(whole * 100 AS decimal(38,0)) AS cents",
        "claim % CAST(whole * 100 AS decimal(38,0)) AS remainder",
    )
    ranked = with_running_aggregates(
        base_shares,
        ["order_id"],
        [F.desc("remainder"), "seller_id"],
        {"place": (F.sum, F.lit(1))},
    )
    leftover_cents = ranked.groupBy("order_id").agg(
        F.expr("max(total_amount) * 100 - sum(cents) AS leftover")
    )
    return lookup(ranked, leftover_cents, "order_id", "inner").selectExpr(
        "order_id",
        "seller_id",
        "week_start",
        "units",
        f"CAST(gross AS {MONEY_SUM_TYPE}) AS gross_amount",
        f"CAST((cents + IF(place <= leftover, 1, 0)) * 0.01 AS {MONEY_SUM_TYPE}) AS net_amount",
    )


def build_weekly_statements(shares: DataFrame) -> DataFrame:
    """Aggregate order counts, units and amounts per seller and week."""
    return shares.groupBy("seller_id", "week_start").agg(
        F.expr("count(*) AS order_count"),
        F.expr("sum(units) AS units"),
        F.expr("sum(gross_amount) AS gross_amount"),
        F.expr("sum(gross_amount) - sum(net_amount) AS discount_amount"),
        F.expr("sum(net_amount) AS net_amount"),
    )
