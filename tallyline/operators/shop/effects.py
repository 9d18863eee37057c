"""Derive shop table changes from order decisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.ids import request_uuid
from tallyline.operators.joins import lookup, union_by_name
from tallyline.operators.shop.backlog import ShopTables
from tallyline.operators.shop.catalog import (
    build_catalog_log,
    apply_product_edits,
    build_new_products,
    get_product_edits,
)
from tallyline.operators.shop.orders import OrderDecisions
from tallyline.operators.versions import get_latest_version, apply_patches
from tallyline.schemas import column_names
from tallyline.sources.snapshots import Change

_AMOUNT_COLUMNS = ("promo_code_id", "total_amount", "discount_amount")


def _build_product_upserts(
    products: DataFrame, movements: DataFrame, catalog_decisions: DataFrame | None
) -> DataFrame:
    """Return new and updated products. An edit that sets the stock overrides earlier stock movements."""
    stock_changes = movements.filter("taken != returned").selectExpr(
        "*", "returned - taken AS stock_change"
    )
    if catalog_decisions is None:
        return apply_product_edits(products, stock_changes)
    edits = get_product_edits(catalog_decisions)
    last_restocks = (
        edits.filter("stock IS NOT NULL")
        .groupBy("product_id")
        .agg(F.max("seq").alias("restock_seq"))
    )
    effective_changes = lookup(stock_changes, last_restocks, "product_id").filter(
        "restock_seq IS NULL OR seq > restock_seq"
    )
    return apply_product_edits(
        products, union_by_name([edits, effective_changes])
    ).unionByName(build_new_products(catalog_decisions))


def _build_promo_updates(promos: DataFrame, promo_uses: DataFrame) -> DataFrame:
    by_promo = promo_uses.groupBy(F.col("promo_id").alias("id"))
    return apply_patches(
        promos, by_promo.agg(F.expr("max_by(promo_uses_after, seq) AS current_uses"))
    )


def _build_new_orders(created: DataFrame) -> DataFrame:
    timestamps = ("requested_at AS created_at", "requested_at AS updated_at")
    return created.selectExpr(
        "order_id AS id",
        "user_id",
        "'CREATED' AS status",
        *_AMOUNT_COLUMNS,
        *timestamps,
    )


def _build_order_updates(orders: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the changed orders with their latest amendment or cancellation applied."""
    changes = accepted.filter("operation != 'CREATE_ORDER'").selectExpr(
        "order_id AS id",
        "seq",
        "IF(operation = 'CANCEL_ORDER', 'CANCELED', 'CREATED') AS status",
        *_AMOUNT_COLUMNS,
        "requested_at AS updated_at",
    )
    return apply_patches(
        orders,
        get_latest_version(changes, ["id"], ["seq"]).drop("seq"),
        nulls_keep=False,
    )


def _build_order_items(accepted: DataFrame) -> DataFrame:
    lines = accepted.selectExpr("seq", "requested_at", "order_id", "inline(lines)")
    return lines.withColumn("id", request_uuid("order item", "line_no")).select(
        *column_names("order_items")
    )


def _build_amended_items(accepted: DataFrame) -> DataFrame:
    """Return the line items from each order's latest amendment."""
    updates = accepted.filter("operation = 'UPDATE_ORDER'").select(
        "order_id", "seq", "requested_at", "lines"
    )
    return _build_order_items(get_latest_version(updates, ["order_id"], ["seq"]))


def _build_user_operations(accepted: DataFrame) -> DataFrame:
    operations = accepted.filter("operation != 'CANCEL_ORDER'").withColumn(
        "id", request_uuid("operation")
    )
    return operations.selectExpr(
        "id", "user_id", "operation AS operation_type", "requested_at AS created_at"
    )


def _build_order_outcomes(decisions: OrderDecisions) -> DataFrame:
    zero_fill_columns = ("units_returned", "discount_amount")
    returned_units = decisions.movements.groupBy("seq").agg(
        F.sum("returned").alias("units_returned")
    )
    return (
        decisions.outcomes.drop("lines")
        .join(decisions.promo_uses.drop("promo_id"), "seq", "left")
        .join(returned_units, "seq", "left")
        .withColumns(
            {
                name: F.expr(f"IF(outcome = 'OK', coalesce({name}, 0), NULL)")
                for name in zero_fill_columns
            }
        )
    )


def build_shop_change(
    tables: ShopTables,
    decisions: OrderDecisions,
    catalog_decisions: DataFrame | None = None,
) -> Change:
    """Build ``order_outcomes`` and the resulting inserts and updates. An amendment replaces all of its order's lines."""
    accepted = decisions.outcomes.filter("outcome = 'OK'")
    created = accepted.filter("operation = 'CREATE_ORDER'")
    upsert_keys = {"products": ["id"], "promo_codes": ["id"]}
    outputs = {
        "products": _build_product_upserts(
            tables.products, decisions.movements, catalog_decisions
        ),
        "promo_codes": _build_promo_updates(tables.promo_codes, decisions.promo_uses),
        "shop_orders": _build_new_orders(created),
        "order_outcomes": _build_order_outcomes(decisions),
    }
    if catalog_decisions is not None:
        outputs.update(build_catalog_log(catalog_decisions))
    if decisions.accepted & {"CREATE_ORDER", "UPDATE_ORDER"}:
        outputs.update(
            user_operations=_build_user_operations(accepted),
            order_items=_build_order_items(created),
        )
    if decisions.accepted & {"UPDATE_ORDER", "CANCEL_ORDER"}:
        outputs["shop_orders"] = outputs["shop_orders"].unionByName(
            _build_order_updates(tables.shop_orders, accepted)
        )
        upsert_keys["shop_orders"] = ["id"]
    if "UPDATE_ORDER" in decisions.accepted:
        outputs["order_items"] = outputs["order_items"].unionByName(
            _build_amended_items(accepted)
        )
        upsert_keys["order_items"] = ["order_id"]
    return Change(append=outputs, keys=upsert_keys)


def stock_ledger(products: DataFrame, decisions: OrderDecisions) -> DataFrame:
    """Report opening stock, units taken and returned, closing stock and insufficient-stock rejections per product."""
    rejections = decisions.outcomes.selectExpr(
        "explode(array_distinct(shortages.product_id)) AS product_id"
    )
    totals = (
        union_by_name([decisions.movements, rejections.withColumn("refused", F.lit(1))])
        .groupBy("product_id")
        .agg(
            F.sum("taken").alias("units_taken"),
            F.sum("returned").alias("units_returned"),
            F.count("refused").alias("short_requests"),
        )
    )
    return (
        products.selectExpr(
            "id AS product_id", "CAST(stock AS bigint) AS opening_stock"
        )
        .join(totals, "product_id", "left")
        .fillna(0)
        .selectExpr(
            "product_id",
            "opening_stock",
            "units_taken",
            "units_returned",
            "opening_stock - units_taken + units_returned AS closing_stock",
            "short_requests",
        )
    )
