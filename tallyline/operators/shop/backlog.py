"""Stage one of order request replay: compute everything that is independent of other orders' outcomes.

This covers most of the work. Catalog edits never depend on orders, so every line's price and status
are known as of its ``seq``. Order updates never change a status, so the first cancellation by an open
order's owner always succeeds, which also determines when the user can order again.
"""

from collections.abc import Callable
from dataclasses import dataclass, fields
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.money import AMOUNT_TYPE
from tallyline.operators.joins import lookup, union_by_name
from tallyline.operators.shop.carts import (
    FIRST_LINE_ERROR,
    explode_cart_lines,
    sum_reserved_quantities,
    validate_order_requests,
)
from tallyline.operators.shop.catalog import with_edited_values
from tallyline.operators.shop.guards import ACCESS_ERROR, OPEN_STATUSES
from tallyline.operators.shop.pricing import (
    PROMO_IS_CURRENT,
    MEETS_MIN_ORDER_AMOUNT,
    select_promo_terms,
)
from tallyline.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_concurrently,
)

_MAX_SEQ = 2**63 - 1


@dataclass(frozen=True)
class ShopTables:
    """The tables that hold the shop's state."""

    products: DataFrame
    promo_codes: DataFrame
    shop_orders: DataFrame
    order_items: DataFrame
    user_operations: DataFrame

    @classmethod
    def read(cls, read_table: Callable[[str], DataFrame]) -> "ShopTables":
        return cls(*(read_table(table.name) for table in fields(cls)))

    def met_by(self, requests: DataFrame, cooldown: timedelta) -> "ShopTables":
        """Filter the tables to the rows that ``requests`` can read or modify. Small batches avoid table shuffles."""

        def semi_join(table: DataFrame, join_key: str, values: DataFrame) -> DataFrame:
            return lookup(
                table, values.toDF(join_key).distinct(), join_key, "left_semi"
            ).select(table.columns)

        target_ids = requests.select(F.lower("target_id"))
        user_ids = requests.select(F.lower("user_id"))
        open_orders = semi_join(
            self.shop_orders.filter(F.col("status").isin(*OPEN_STATUSES)),
            "user_id",
            user_ids,
        )
        cooldown_cutoff = requests.select(
            F.min("requested_at") - F.lit(cooldown)
        ).scalar()
        orders, lines, operations = materialize_concurrently(
            semi_join(self.shop_orders, "id", target_ids).union(open_orders).distinct(),
            semi_join(self.order_items, "order_id", target_ids),
            semi_join(
                self.user_operations.filter(F.col("created_at") > cooldown_cutoff),
                "user_id",
                user_ids,
            ),
        )
        cart_product_ids = requests.selectExpr(
            "explode(transform(cart, line -> lower(line.product_id)))"
        )
        requested_promos = semi_join(
            self.promo_codes, "code", requests.select("promo_code")
        )
        products, promos = materialize_concurrently(
            semi_join(
                self.products,
                "id",
                target_ids.union(cart_product_ids).union(lines.select("product_id")),
            ),
            semi_join(self.promo_codes, "id", orders.select("promo_code_id"))
            .union(requested_promos)
            .distinct(),
        )
        return ShopTables(products, promos, orders, lines, operations)


@dataclass(frozen=True)
class Backlog:
    """Order requests enriched with the context needed to replay them.

    ``requests`` has one row per request. ``products`` holds the stock of the affected products and
    flags those that are ``scarce``: only these could run out if every request were accepted.
    ``stored_lines`` holds the quantities of known products reserved by the referenced orders.
    ``restocks`` holds the catalog edits that set a stock level.
    """

    requests: DataFrame
    products: DataFrame
    stored_lines: DataFrame
    restocks: DataFrame


def _get_affected_products(
    products: DataFrame, lines: DataFrame, reserved: DataFrame, restocks: DataFrame
) -> DataFrame:
    """Return the backlog's products, flagged ``scarce`` if total demand exceeds their lowest stock level."""
    demand_stats = (
        union_by_name(
            [
                lines.selectExpr(
                    "product_id", "CAST(quantity AS bigint) AS demand", "true AS wanted"
                ),
                reserved.selectExpr("product_id", "greatest(-held, 0) AS demand"),
                restocks.selectExpr("product_id", "stock AS restocked"),
            ]
        )
        .groupBy("product_id")
        .agg(
            F.sum("demand").alias("demand"),
            F.min("restocked").alias("restocked"),
            F.max("wanted").alias("wanted"),
        )
    )
    return demand_stats.join(
        products.withColumnRenamed("id", "product_id"), "product_id"
    ).selectExpr(
        "product_id",
        "price",
        "status",
        "stock",
        "(wanted AND demand > least(stock, restocked)) <=> true AS scarce",
    )


def _build_carts(
    lines: DataFrame, products: DataFrame, reserved: DataFrame, edits: DataFrame | None
) -> DataFrame:
    """Return each request's ``lines`` at point-in-time prices, their ``subtotal`` and the first ``product_error``."""
    as_of_columns = {}
    if edits is not None:
        edited_fields = ("price", "status")
        timeline = union_by_name(
            [
                lines,
                edits.select("product_id", "seq", *edited_fields).dropna(
                    how="all", subset=edited_fields
                ),
            ]
        )
        lines = (
            with_edited_values(timeline, edited_fields)
            .filter("line_no IS NOT NULL")
            .drop(*edited_fields)
        )
        as_of_columns = {
            name: F.coalesce(f"edited_{name}", name) for name in edited_fields
        }
    lines = lookup(lines, products, "product_id")
    resolved_lines = lookup(
        lines, reserved, ["order_id", "product_id"], nulls_by="seq"
    ).withColumns(as_of_columns)
    line_struct = "struct(line_no, product_id, quantity, earlier, total, price, stock, scarce, held)"
    return resolved_lines.groupBy("seq").agg(
        F.expr(f"sort_array(collect_list({line_struct})) AS lines"),
        F.expr(f"CAST(sum(price * quantity) AS {AMOUNT_TYPE}) AS subtotal"),
        F.expr(f"{FIRST_LINE_ERROR} AS product_error"),
    )


def _build_user_context(
    requests: DataFrame, orders: DataFrame, operations: DataFrame
) -> DataFrame:
    """Aggregate by user and operation: last stored success, attempt count, and when any open order closes."""
    user_activity = [
        requests.filter("cart IS NOT NULL").selectExpr(
            "user_id", "operation", "1 AS attempts"
        ),
        operations.selectExpr(
            "user_id", "operation_type AS operation", "created_at AS last_operation_at"
        ),
        orders.filter(f"order_status IN {OPEN_STATUSES}").selectExpr(
            "owner_id AS user_id",
            "'CREATE_ORDER' AS operation",
            f"coalesce(cancel_seq, {_MAX_SEQ}) AS busy_until",
        ),
    ]
    return (
        union_by_name(user_activity)
        .groupBy("user_id", "operation")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.max("last_operation_at").alias("last_operation_at"),
            F.max("busy_until").alias("busy_until"),
        )
        .filter("attempts > 0")
    )


def _validate_requests(requests: DataFrame) -> DataFrame:
    """Validate requests and null out the payload fields their operation does not use, or all of them if invalid."""
    return validate_order_requests(requests).selectExpr(
        "seq",
        "requested_at",
        "operation",
        "is_valid",
        "errors",
        "IF(is_valid, lower(user_id), NULL) AS user_id",
        "IF(is_valid AND operation != 'CREATE_ORDER', lower(target_id), NULL) AS order_id",
        "IF(is_valid AND operation != 'CANCEL_ORDER', cart, NULL) AS cart",
        "IF(is_valid AND operation = 'CREATE_ORDER', promo_code, NULL) AS promo_code",
    )


def _build_order_context(shop_orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the stored orders with ``cancel_seq`` (the owner's first cancellation) and an ``is_amended`` flag."""
    changes = requests.groupBy("order_id", F.col("user_id").alias("owner_id")).agg(
        F.expr("min(IF(operation = 'CANCEL_ORDER', seq, NULL)) AS cancel_seq"),
        F.expr("bool_or(operation = 'UPDATE_ORDER') AS is_amended"),
    )
    orders = shop_orders.selectExpr(
        "id AS order_id",
        "user_id AS owner_id",
        "status AS order_status",
        "struct(promo_code_id, discount_amount, total_amount) AS stored_amounts",
    )
    return orders.join(changes, ["order_id", "owner_id"], "left")


def _with_promo_terms(requests: DataFrame, promo_codes: DataFrame) -> DataFrame:
    """Join promo terms by code for new orders and by id for stored orders."""
    promos = select_promo_terms(promo_codes).selectExpr(
        "* EXCEPT (promo_code)",
        "explode(array('code ' || promo_code, 'id ' || promo_id)) AS promo_key",
    )
    promo_key = F.expr(
        "coalesce('code ' || promo_code, 'id ' || stored_amounts.promo_code_id)"
    )
    return lookup(
        requests.withColumn("promo_key", promo_key), promos, "promo_key", nulls_by="seq"
    )


def _evaluate_prechecks(enriched: DataFrame, cooldown: timedelta) -> DataFrame:
    """Evaluate the checks on each enriched request that depend only on the stored tables."""
    as_of_columns = {
        "order_status": F.expr("IF(cancel_seq < seq, 'CANCELED', order_status)"),
        "too_soon": (
            F.col("requested_at") - F.col("last_operation_at") < F.lit(cooldown)
        ).eqNullSafe(True),
    }
    return enriched.withColumns(as_of_columns).selectExpr(
        *(
            "seq",
            "requested_at",
            "operation",
            "is_valid",
            "errors",
            "user_id",
            "order_id",
            "stored_amounts",
        ),
        *(
            "lines",
            "subtotal",
            "promo_id",
            "discount_type",
            "discount_value",
            "max_uses",
            "current_uses",
        ),
        "too_soon",
        "is_amended",
        "(attempts > 1) <=> true AS is_repeated",
        "(busy_until > seq) <=> true AS has_open_order",
        f"IF(order_id IS NULL, NULL, {ACCESS_ERROR}) AS access_error",
        "product_error",
        f"""CASE WHEN promo_key IS NULL THEN NULL
                 WHEN NOT {PROMO_IS_CURRENT} THEN 'PROMO_CODE_INVALID'
                 WHEN NOT {MEETS_MIN_ORDER_AMOUNT} THEN 'PROMO_CODE_MIN_AMOUNT' END AS promo_error""",
    )


def prepare_backlog(
    tables: ShopTables,
    requests: DataFrame,
    edits: DataFrame | None,
    cooldown: timedelta,
) -> Backlog:
    """Validate order requests and enrich them from the shop tables and the catalog ``edits``."""
    requests, metrics = materialize_with_metrics(
        _validate_requests(requests),
        with_order="count(order_id)",
        with_cart="count(cart)",
    )
    # A constant false filter lets the optimizer prune tables that no request needs.
    has_orders = F.lit(metrics["with_order"] > 0)
    has_carts = F.lit(metrics["with_cart"] > 0)
    change_requests = requests.filter("order_id IS NOT NULL").filter(has_orders)
    orders = _build_order_context(tables.shop_orders, change_requests)
    reserved = sum_reserved_quantities(
        lookup(
            tables.order_items,
            change_requests.select("order_id").distinct(),
            "order_id",
            "left_semi",
        )
    )
    if metrics["with_order"]:
        reserved = materialize(reserved)
    lines = explode_cart_lines(requests.filter(has_carts), "order_id")
    if edits is None:
        restocks = tables.products.selectExpr(
            "id AS product_id", "0L AS seq", "stock"
        ).filter("false")
    else:
        restocks = edits.select("product_id", "seq", "stock").dropna()
    products = materialize(
        _get_affected_products(tables.products, lines, reserved, restocks)
    )

    users = _build_user_context(requests, orders, tables.user_operations).filter(
        has_carts
    )
    enriched = lookup(
        requests.drop("cart"), users, ["user_id", "operation"], nulls_by="seq"
    )
    enriched = _with_promo_terms(
        lookup(enriched, orders.filter(has_orders), "order_id", nulls_by="seq"),
        tables.promo_codes,
    )
    # Carts dominate the row size. Joining them last shuffles them only once and keeps the output files evenly sized.
    enriched = enriched.join(
        _build_carts(lines, products, reserved, edits), "seq", "left"
    )
    prepared = materialize(_evaluate_prechecks(enriched, cooldown))
    stored_lines = lookup(
        reserved,
        products.select("product_id", "stock", "scarce"),
        "product_id",
        "inner",
    )
    return Backlog(prepared, products, stored_lines, restocks)
