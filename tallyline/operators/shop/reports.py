"""Reports and audits over the stored orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.money import discount_and_total
from tallyline.operators.joins import lookup
from tallyline.operators.shop.backlog import ShopTables
from tallyline.operators.shop.pricing import select_promo_terms
from tallyline.sources.scratch import materialize

IS_NOT_CANCELED = "status != 'CANCELED'"

MONEY_SUM_TYPE = "decimal(38,2)"


def order_documents(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return each order in its public schema, with nested ``lines`` sorted by product and line id."""
    line = (
        "struct(product_id, quantity, CAST(price_at_order AS string) AS price_at_order)"
    )
    lines = order_items.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.expr(
            f"sort_array(collect_list(struct(product_id, id, {line} AS line))).line AS lines"
        ),
    )
    return (
        orders.selectExpr("id AS order_id", "status", "total_amount")
        .join(lines, "order_id", "left")
        .fillna(0, ["line_count", "units"])
        .withColumn("lines", F.expr("coalesce(lines, array())"))
    )


def audit_order_totals(
    orders: DataFrame, order_items: DataFrame, promos: DataFrame
) -> DataFrame:
    """Return orders with no lines, or whose stored amounts differ from those recomputed from their lines and promo."""
    subtotals = order_items.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        F.expr("sum(price_at_order * quantity) AS subtotal"),
    )
    stored_amounts = orders.selectExpr(
        "id AS order_id",
        "promo_code_id AS promo_id",
        "coalesce(discount_amount, 0) AS stored_discount",
        "total_amount AS stored_total",
    )
    discount, total = discount_and_total(
        F.expr("discount_type IS NOT NULL"), MONEY_SUM_TYPE
    )
    return (
        lookup(stored_amounts, select_promo_terms(promos), "promo_id")
        .join(subtotals, "order_id", "left")
        .fillna(0, ["line_count", "subtotal"])
        .select(
            "order_id",
            "line_count",
            F.col("subtotal").cast(MONEY_SUM_TYPE),
            discount.alias("expected_discount"),
            "stored_discount",
            total.alias("expected_total"),
            "stored_total",
        )
        .filter(
            "line_count = 0 OR expected_discount != stored_discount OR expected_total != stored_total"
        )
    )


def control_totals(tables: ShopTables) -> DataFrame:
    """Compute counts and sums per order status for reconciling two snapshots of the shop tables."""
    product_statuses = tables.products.selectExpr("id AS product_id", "status")
    line_metrics = {
        "line_count": "1",
        "units": "quantity",
        "gross_amount": "price_at_order * quantity",
        "unavailable_lines": "IF(status = 'ACTIVE', 0, 1)",
    }
    lines = lookup(tables.order_items, product_statuses, "product_id").groupBy(
        "order_id"
    )
    audit_failures = audit_order_totals(
        tables.shop_orders, tables.order_items, tables.promo_codes
    )

    def sum_or_zero(column: str, data_type: str = "bigint") -> Column:
        return F.expr(f"CAST(coalesce(sum({column}), 0) AS {data_type}) AS {column}")

    return (
        tables.shop_orders.withColumnRenamed("id", "order_id")
        .join(
            lines.agg(
                *(F.expr(f"sum({sql}) AS {name}") for name, sql in line_metrics.items())
            ),
            "order_id",
            "left",
        )
        .join(
            audit_failures.selectExpr("order_id", "1 AS failed_audit"),
            "order_id",
            "left",
        )
        .groupBy("status")
        .agg(
            F.expr("count(*) AS order_count"),
            F.expr("count(DISTINCT user_id) AS buyers"),
            F.expr("count(promo_code_id) AS promo_orders"),
            sum_or_zero("line_count"),
            sum_or_zero("units"),
            *(
                sum_or_zero(column, MONEY_SUM_TYPE)
                for column in ("gross_amount", "discount_amount", "total_amount")
            ),
            sum_or_zero("unavailable_lines"),
            sum_or_zero("failed_audit"),
        )
    )


def promo_usage(promos: DataFrame, orders: DataFrame) -> DataFrame:
    """Report each promo's orders, buyers and discounts, and its usage counter's drift from the non-cancelled order count."""
    usage = (
        orders.filter("promo_code_id IS NOT NULL")
        .groupBy(F.col("promo_code_id").alias("promo_id"))
        .agg(
            F.expr(f"count_if({IS_NOT_CANCELED}) AS live_orders"),
            F.expr(f"count_if(NOT {IS_NOT_CANCELED}) AS canceled_orders"),
            F.expr(f"count(DISTINCT IF({IS_NOT_CANCELED}, user_id, NULL)) AS buyers"),
            F.expr(
                f"CAST(sum(IF({IS_NOT_CANCELED}, discount_amount, NULL)) AS {MONEY_SUM_TYPE}) AS discount_given"
            ),
            F.expr(
                f"CAST(sum(IF({IS_NOT_CANCELED}, total_amount, NULL)) AS {MONEY_SUM_TYPE}) AS revenue"
            ),
        )
    )
    metric_columns = usage.columns[1:]
    return (
        select_promo_terms(promos)
        .join(usage, "promo_id", "left")
        .fillna(0, metric_columns)
        .selectExpr(
            "promo_code AS code",
            *metric_columns,
            "current_uses - live_orders AS counter_drift",
            "live_orders > max_uses AS overdrawn",
        )
    )


def category_revenue(
    orders: DataFrame, order_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Report orders, buyers, units, revenue before discounts and the top product by revenue per day and category."""
    keys = ["order_date", "category"]
    dated_orders = orders.filter(
        f"{IS_NOT_CANCELED} AND created_at IS NOT NULL"
    ).selectExpr("id AS order_id", "user_id", "CAST(created_at AS date) AS order_date")
    items_with_category = lookup(
        order_items,
        products.selectExpr("id AS product_id", "category"),
        "product_id",
        "inner",
    )
    sales = materialize(
        lookup(items_with_category, dated_orders, "order_id", "inner").drop("id")
    )
    buyers = (
        sales.groupBy(*keys, "user_id")
        .agg(F.count_distinct("order_id").alias("orders"))
        .groupBy(*keys)
        .agg(F.sum("orders").alias("order_count"), F.count("*").alias("buyers"))
    )
    revenue = (
        sales.groupBy(*keys, "product_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.expr("sum(price_at_order * quantity) AS revenue"),
        )
        .groupBy(*keys)
        .agg(
            F.expr("sum(units) AS units"),
            F.expr(f"CAST(sum(revenue) AS {MONEY_SUM_TYPE}) AS gross_revenue"),
            F.expr("min(struct(-revenue, product_id)).product_id AS top_product_id"),
        )
    )
    return buyers.join(revenue, keys)
