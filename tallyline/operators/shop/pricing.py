"""Cart pricing and promo code rules. Each request is evaluated independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.money import AMOUNT_TYPE, discount_and_total
from tallyline.operators.joins import lookup
from tallyline.operators.shop.carts import explode_cart_lines

# Predicates on a request joined to the output of select_promo_terms. All are false for an unknown promo.
PROMO_IS_CURRENT = (
    "(active AND requested_at BETWEEN valid_from AND valid_until) <=> true"
)
PROMO_HAS_USES = "(current_uses < max_uses) <=> true"
MEETS_MIN_ORDER_AMOUNT = "(subtotal >= min_order_amount) <=> true"


def select_promo_terms(promos: DataFrame) -> DataFrame:
    """Select and alias promo columns for joining to requests. A null minimum amount or usage count defaults to 0."""
    return promos.selectExpr(
        "id AS promo_id",
        "code AS promo_code",
        "discount_type",
        "discount_value",
        "coalesce(min_order_amount, 0) AS min_order_amount",
        "CAST(max_uses AS bigint) AS max_uses",
        "CAST(coalesce(current_uses, 0) AS bigint) AS current_uses",
        "valid_from",
        "valid_until",
        "active",
    )


def _compute_cart_subtotals(
    valid_requests: DataFrame, products: DataFrame, *columns: str
) -> DataFrame:
    """Compute each cart's ``subtotal``, dropping carts with any item missing from ``products``."""
    prices = products.selectExpr("id AS product_id", "price")
    return (
        lookup(
            explode_cart_lines(valid_requests, "requested_at", *columns),
            prices,
            "product_id",
        )
        .groupBy("seq", "requested_at", *columns)
        .agg(
            F.expr(f"CAST(sum(price * quantity) AS {AMOUNT_TYPE}) AS subtotal"),
            F.expr("count(price) = count(*) AS is_complete"),
        )
        .filter("is_complete")
    )


def quote_orders(
    valid_requests: DataFrame, products: DataFrame, promos: DataFrame
) -> DataFrame:
    """Compute the subtotal, promo outcome, discount and total of each new order whose products are all active."""
    carts = _compute_cart_subtotals(
        valid_requests, products.filter("status = 'ACTIVE'"), "promo_code"
    )
    outcome = f"""CASE WHEN promo_code IS NULL THEN 'OK'
                       WHEN NOT ({PROMO_IS_CURRENT} AND {PROMO_HAS_USES}) THEN 'PROMO_CODE_INVALID'
                       WHEN NOT {MEETS_MIN_ORDER_AMOUNT} THEN 'PROMO_CODE_MIN_AMOUNT'
                       ELSE 'OK' END"""
    discount, total = discount_and_total(F.expr("promo_id IS NOT NULL"))
    is_ok = F.expr("outcome = 'OK'")
    return (
        lookup(carts, select_promo_terms(promos), "promo_code")
        .withColumn("outcome", F.expr(outcome))
        .select(
            "seq",
            "outcome",
            "subtotal",
            F.when(is_ok, discount).alias("discount_amount"),
            F.when(is_ok, total).alias("total_amount"),
        )
    )


def revalidate_promos(
    valid_requests: DataFrame, orders: DataFrame, products: DataFrame, promos: DataFrame
) -> DataFrame:
    """Reprice each amended order, keeping its promo if still eligible. The order's own use counts toward the limit."""
    carts = _compute_cart_subtotals(valid_requests, products, "order_id")
    amended = lookup(
        carts,
        orders.selectExpr("id AS order_id", "promo_code_id AS promo_id"),
        "order_id",
        "inner",
    )
    outcome = f"""CASE WHEN promo_id IS NULL THEN 'NONE'
                       WHEN {PROMO_IS_CURRENT} AND {PROMO_HAS_USES} AND {MEETS_MIN_ORDER_AMOUNT} THEN 'KEPT'
                       ELSE 'DROPPED' END"""
    uses_after = """CASE WHEN promo_outcome = 'KEPT' THEN current_uses
                         WHEN current_uses IS NOT NULL THEN greatest(current_uses - 1, 0) END"""
    discount, total = discount_and_total(F.expr("promo_outcome = 'KEPT'"))
    return (
        lookup(amended, select_promo_terms(promos), "promo_id")
        .withColumn("promo_outcome", F.expr(outcome))
        .select(
            "seq",
            "promo_outcome",
            "subtotal",
            discount.alias("discount_amount"),
            total.alias("total_amount"),
            F.expr(f"CAST({uses_after} AS int) AS promo_uses_after"),
        )
    )
