"""Bulk create, patch and archive operations on the product catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.ids import request_uuid
from tallyline.operators.joins import lookup, union_by_name
from tallyline.operators.ordered import with_running_aggregates
from tallyline.operators.validation import Rule, one_of, uuid, validate
from tallyline.operators.versions import apply_patches
from tallyline.schemas import PRODUCT_STATUSES
from tallyline.sources.scratch import materialize_with_metrics
from tallyline.sources.snapshots import Change

PRODUCT_OPERATIONS = ("CREATE_PRODUCT", "UPDATE_PRODUCT", "ARCHIVE_PRODUCT")
PRODUCT_FIELDS = ("name", "description", "price", "stock", "category", "status")
TRACKED_FIELDS = ("price", "category", "status")


def validate_product_requests(requests: DataFrame) -> DataFrame:
    """Validate catalog requests. Creates require every field except the description; patch fields are optional."""
    field_rules = [
        Rule(
            "name",
            F.expr("length(name) BETWEEN 1 AND 255"),
            "must have 1 to 255 characters",
        ),
        Rule(
            "description",
            F.expr("description IS NULL OR length(description) <= 4000"),
            "must have at most 4000 characters",
        ),
        Rule("price", F.expr("price >= 0.01"), "must be at least 0.01"),
        Rule("stock", F.expr("stock >= 0"), "must be at least 0"),
        Rule(
            "category",
            F.expr("length(category) BETWEEN 1 AND 100"),
            "must have 1 to 100 characters",
        ),
        one_of("status", PRODUCT_STATUSES),
    ]
    rules = [uuid("target_id").only_for("UPDATE_PRODUCT", "ARCHIVE_PRODUCT")]
    for rule in field_rules:
        is_unused = F.expr(
            f"operation = 'ARCHIVE_PRODUCT' OR operation = 'UPDATE_PRODUCT' AND {rule.field} IS NULL"
        )
        rules.append(rule._replace(holds=is_unused | rule.holds))
    return validate(requests, rules)


def decide_catalog_requests(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per request with its ``outcome``, ``errors``, ``product_id`` and the fields it sets.

    Catalog requests are independent: products are never deleted, and no request references a new id.
    """
    keyed_requests = validate_product_requests(requests).withColumn(
        "product_id",
        F.when(
            F.expr("operation = 'CREATE_PRODUCT'"), request_uuid("product")
        ).otherwise(F.lower("target_id")),
    )
    outcome = """CASE WHEN NOT is_valid THEN 'VALIDATION_ERROR'
                      WHEN operation = 'CREATE_PRODUCT' OR is_known THEN 'OK'
                      ELSE 'PRODUCT_NOT_FOUND' END"""
    archive_values = {"status": "'ARCHIVED'", "product_id": "product_id"}
    return (
        lookup(
            keyed_requests,
            products.selectExpr("id AS product_id", "true AS is_known"),
            "product_id",
        )
        .withColumn("outcome", F.expr(outcome))
        .selectExpr(
            "seq",
            "requested_at",
            "operation",
            "outcome",
            "errors",
            f"IF(outcome = 'OK', NULL, struct(target_id, {', '.join(PRODUCT_FIELDS)})) AS refused_request",
            *(
                f"""CASE WHEN outcome != 'OK' THEN NULL
                         WHEN operation = 'ARCHIVE_PRODUCT' THEN {archive_values.get(column, "NULL")}
                         ELSE {column} END AS {column}"""
                for column in ("product_id", *PRODUCT_FIELDS)
            ),
        )
    )


def build_new_products(decisions: DataFrame) -> DataFrame:
    """Build catalog rows from the accepted create requests."""
    return decisions.filter(
        "outcome = 'OK' AND operation = 'CREATE_PRODUCT'"
    ).selectExpr(
        "product_id AS id",
        *PRODUCT_FIELDS,
        "CAST(NULL AS string) AS seller_id",
        "requested_at AS created_at",
        "requested_at AS updated_at",
    )


def get_product_edits(decisions: DataFrame) -> DataFrame:
    """Return the accepted patch and archive requests. A null field means no change."""
    accepted = decisions.filter("outcome = 'OK' AND operation != 'CREATE_PRODUCT'")
    return accepted.select("product_id", "seq", "requested_at", *PRODUCT_FIELDS)


def apply_product_edits(products: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the edited products with each field's latest non-null value and the latest edit's timestamp.

    Edits may also include a ``stock_change``. These deltas are added to the resulting stock, which is
    widened to ``bigint`` because returned units can overflow an ``int``.
    """
    agg_exprs = [
        f"max_by({name}, IF({name} IS NULL, NULL, seq)) AS {name}"
        for name in PRODUCT_FIELDS
        if name in edits.columns
    ]
    agg_exprs.append("max_by(requested_at, seq) AS updated_at")
    by_product = edits.groupBy(F.col("product_id").alias("id"))
    if "stock_change" not in edits.columns:
        return apply_patches(products, by_product.agg(*map(F.expr, agg_exprs)))
    patches = by_product.agg(
        *map(F.expr, agg_exprs), F.sum("stock_change").alias("stock_change")
    )
    return (
        apply_patches(products.withColumn("stock_change", F.lit(0)), patches)
        .withColumn("stock", F.col("stock") + F.col("stock_change"))
        .drop("stock_change")
    )


def build_catalog_log(decisions: DataFrame) -> dict[str, DataFrame]:
    """Build the audit log rows: every request's outcome, and the rejected requests with their original payloads."""
    rejected = decisions.filter("outcome != 'OK'").select(
        "seq", "requested_at", "operation", "outcome", "errors", "refused_request.*"
    )
    return {
        "catalog_outcomes": decisions.select(
            "seq", "requested_at", "operation", "outcome", "product_id"
        ),
        "catalog_rejects": rejected,
    }


def build_catalog_change(products: DataFrame, requests: DataFrame) -> Change:
    """Build a ``Change`` that upserts products and logs outcomes for any mix of catalog requests."""
    decisions, metrics = materialize_with_metrics(
        decide_catalog_requests(products, requests),
        edits="count_if(outcome = 'OK' AND operation != 'CREATE_PRODUCT')",
    )
    if not metrics["edits"]:
        return Change(
            append={
                "products": build_new_products(decisions),
                **build_catalog_log(decisions),
            }
        )
    upserts = apply_product_edits(products, get_product_edits(decisions)).unionByName(
        build_new_products(decisions)
    )
    return Change.upsert("products", upserts) | Change(
        append=build_catalog_log(decisions)
    )


def with_edited_values(df: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Add ``edited_<field>``: the last non-null value in the product's preceding rows, ordered by ``seq``."""
    last_value_aggs = {
        f"edited_{name}": (
            F.max,
            F.expr(f"IF({name} IS NULL, NULL, struct(seq, {name}))"),
        )
        for name in fields
    }
    forward_filled = with_running_aggregates(
        df, ["product_id"], ["seq"], last_value_aggs, inclusive=False
    )
    return forward_filled.withColumns(
        {f"edited_{name}": F.col(f"edited_{name}.{name}") for name in fields}
    )


def product_history(products: DataFrame, edits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each product's ``TRACKED_FIELDS``, with ``seq`` and time validity ranges."""
    originals = products.selectExpr(
        "id AS product_id", *(f"{name} AS original_{name}" for name in TRACKED_FIELDS)
    )
    timeline = with_edited_values(
        edits.select("product_id", "seq", "requested_at", *TRACKED_FIELDS),
        TRACKED_FIELDS,
    )
    changes = (
        lookup(timeline, originals, "product_id", "inner")
        .filter(
            " OR ".join(
                f"{name} != coalesce(edited_{name}, original_{name})"
                for name in TRACKED_FIELDS
            )
        )
        .selectExpr(
            "product_id",
            *(
                f"coalesce({name}, edited_{name}, original_{name}) AS {name}"
                for name in TRACKED_FIELDS
            ),
            "seq AS from_seq",
            "requested_at AS valid_from",
        )
    )
    new_versions = with_running_aggregates(
        changes, ["product_id"], ["from_seq"], {"version_no": (F.sum, F.expr("1L"))}
    )
    initial_versions = products.selectExpr(
        "id AS product_id",
        "0L AS version_no",
        *TRACKED_FIELDS,
        "updated_at AS valid_from",
    )
    end_bounds = new_versions.selectExpr(
        "product_id",
        "version_no - 1 AS version_no",
        "from_seq AS to_seq",
        "valid_from AS valid_to",
    )
    return (
        union_by_name([initial_versions, new_versions])
        .join(end_bounds, ["product_id", "version_no"], "left")
        .selectExpr(
            "product_id",
            "CAST(version_no AS int) AS version_no",
            *TRACKED_FIELDS,
            "from_seq",
            "to_seq",
            "valid_from",
            "valid_to",
        )
    )
