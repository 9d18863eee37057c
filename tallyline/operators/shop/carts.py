"""Check each order request and its cart independently against the current table state."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.text import is_uuid, matches
from tallyline.operators.joins import lookup
from tallyline.operators.validation import Rule, split_valid, uuid, validate

ORDER_OPERATIONS = ("CREATE_ORDER", "UPDATE_ORDER", "CANCEL_ORDER")

# Validation limits for order requests.
MAX_CART_LINES = 50
MAX_QUANTITY = 999
PROMO_CODE_PATTERN = "[A-Z0-9_]{4,20}"

# Error code for a cart line, derived from its product's status, which is null for unknown products.
LINE_ERROR = "CASE WHEN status IS NULL THEN 'PRODUCT_NOT_FOUND' WHEN status != 'ACTIVE' THEN 'PRODUCT_INACTIVE' END"
FIRST_LINE_ERROR = f"min_by({LINE_ERROR}, IF(status <=> 'ACTIVE', NULL, line_no))"


def validate_order_requests(requests: DataFrame) -> DataFrame:
    """Validate create, update and cancel requests without trimming values or performing lookups."""
    all_lines_valid = F.forall(
        "cart",
        lambda line: is_uuid(line["product_id"])
        & line["quantity"].between(1, MAX_QUANTITY),
    )
    cart_rules = [
        Rule(
            "cart",
            F.size("cart").between(1, MAX_CART_LINES) & all_lines_valid,
            f"must have 1 to {MAX_CART_LINES} lines, each with a product UUID and a quantity of 1 to {MAX_QUANTITY}",
        ),
        Rule(
            "promo_code",
            F.isnull("promo_code") | matches("promo_code", PROMO_CODE_PATTERN),
            f"must match {PROMO_CODE_PATTERN}",
        ),
    ]
    rules = [
        uuid("user_id"),
        uuid("target_id").only_for("UPDATE_ORDER", "CANCEL_ORDER"),
    ]
    return validate(
        requests,
        rules + [rule.only_for("CREATE_ORDER", "UPDATE_ORDER") for rule in cart_rules],
    )


def valid_order_requests(requests: DataFrame) -> DataFrame:
    """Return the valid requests with their lowercased target ``order_id``, which is null for new orders."""
    valid_requests, _ = split_valid(validate_order_requests(requests))
    return valid_requests.withColumn(
        "order_id", F.expr("IF(operation = 'CREATE_ORDER', NULL, lower(target_id))")
    )


def explode_cart_lines(valid_requests: DataFrame, *columns: str) -> DataFrame:
    """Explode carts into one row per line, keeping ``seq`` and the given request columns.

    ``total`` is the product's quantity across the whole cart and ``earlier`` is its quantity on preceding
    lines, so filtering on ``earlier = 0`` deduplicates products without a shuffle.
    """

    def sum_quantity_sql(lines: str) -> str:
        matching_quantity = "IF(other.product_id = line.product_id, other.quantity, 0)"
        return f"aggregate({lines}, 0, (units, other) -> units + {matching_quantity})"

    normalized_cart = "transform(cart, line -> struct(lower(line.product_id) AS product_id, line.quantity AS quantity))"
    return (
        valid_requests.selectExpr("seq", *columns, f"{normalized_cart} AS cart")
        .selectExpr("*", "posexplode(cart) AS (position, line)")
        .selectExpr(
            "seq",
            *columns,
            "position + 1 AS line_no",
            "line.product_id",
            "line.quantity",
            f"{sum_quantity_sql('slice(cart, 1, position)')} AS earlier",
            f"{sum_quantity_sql('cart')} AS total",
        )
    )


def resolve_order_lines(valid_requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per request and distinct product, with its price or error and the request's first error."""
    deduplicated_lines = explode_cart_lines(valid_requests).filter("earlier = 0")
    return (
        lookup(
            deduplicated_lines,
            products.selectExpr("id AS product_id", "price", "status"),
            "product_id",
        )
        .withColumn(
            "first_error", F.expr(FIRST_LINE_ERROR).over(Window.partitionBy("seq"))
        )
        .selectExpr(
            "seq",
            "product_id",
            "line_no",
            "total AS quantity",
            f"coalesce({LINE_ERROR}, 'OK') AS line_outcome",
            "IF(status = 'ACTIVE', price, NULL) AS price_at_order",
            "coalesce(first_error, 'OK') AS request_outcome",
        )
    )


def sum_reserved_quantities(order_items: DataFrame) -> DataFrame:
    """Sum the reserved quantity per order and product."""
    return order_items.groupBy("order_id", "product_id").agg(
        F.sum("quantity").alias("held")
    )


def shortage_sql(line: str, supply: str) -> str:
    """Build SQL for the stock shortage of a struct of ``explode_cart_lines`` columns, null if there is none.

    ``supply`` is the stock plus the quantity the order has already reserved. A new order reports each
    product once, with its total quantity. An update reports each line with the supply remaining after
    the preceding lines, which can be negative.
    """
    return f"""CASE
        WHEN operation = 'CREATE_ORDER' AND {line}.earlier = 0 AND {line}.total > {supply}
            THEN named_struct('line_no', {line}.line_no, 'product_id', {line}.product_id,
                              'requested', CAST({line}.total AS bigint), 'available', {supply})
        WHEN operation = 'UPDATE_ORDER' AND {line}.quantity > {supply} - {line}.earlier
            THEN named_struct('line_no', {line}.line_no, 'product_id', {line}.product_id,
                              'requested', CAST({line}.quantity AS bigint), 'available', {supply} - {line}.earlier)
        END"""


def find_stock_shortages(
    valid_requests: DataFrame, products: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Return the cart lines of new or updated orders that exceed the available stock."""
    lines = explode_cart_lines(valid_requests, "operation", "order_id")
    lines_with_stock = lookup(
        lines, products.selectExpr("id AS product_id", "stock"), "product_id", "inner"
    )
    return (
        lookup(
            lines_with_stock,
            sum_reserved_quantities(order_items),
            ["order_id", "product_id"],
        )
        .selectExpr(
            "seq",
            "operation",
            "struct(line_no, product_id, quantity, earlier, total) AS line",
            "stock + coalesce(held, 0) AS supply",
        )
        .selectExpr("seq", "operation", f"{shortage_sql('line', 'supply')} AS shortage")
        .filter("shortage IS NOT NULL")
        .select(
            "seq",
            "shortage.line_no",
            "operation",
            "shortage.product_id",
            "shortage.requested",
            "shortage.available",
        )
    )
