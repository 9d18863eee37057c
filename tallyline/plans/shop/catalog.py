"""Jobs that query and update the product catalog."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.joins import lookup
from tallyline.operators.shop import catalog, listing
from tallyline.plans.requests import apply_backlog
from tallyline.plans.steps import (
    write_valid_and_rejected,
    save_table,
    open_output_store,
)
from tallyline.sources.scratch import materialize, resolve_output_folder
from tallyline.sources.snapshots import SnapshotStore
from tallyline.sources.tables import read_requests, read_table


def _apply_catalog_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None, operation: str
) -> SnapshotStore:
    store = open_output_store(spark, output_dir, "catalog", data_dir)
    apply_backlog(store, [operation])
    return store


def validate_product_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split product create and update requests into valid and rejected tables and return the validation results."""
    requests = read_requests(spark, data_dir, "CREATE_PRODUCT", "UPDATE_PRODUCT")
    validated = catalog.validate_product_requests(
        requests.select(
            "seq", "requested_at", "operation", "target_id", *catalog.PRODUCT_FIELDS
        )
    )
    stored = write_valid_and_rejected(
        validated,
        resolve_output_folder(spark, output_dir, "validation"),
        "product_requests",
    )
    return stored.select("seq", "operation", "is_valid", "bad_fields")


def create_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert valid new products into the catalog and return each request's outcome with the stored product."""
    store = _apply_catalog_requests(spark, data_dir, output_dir, "CREATE_PRODUCT")
    products = store.read("products").withColumnRenamed("id", "product_id")
    outcomes = store.read("catalog_outcomes").filter("operation = 'CREATE_PRODUCT'")
    return lookup(outcomes, products, "product_id").select(
        "seq", "outcome", *products.columns
    )


def patch_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge partial updates in request order and return the updated catalog."""
    return _apply_catalog_requests(spark, data_dir, output_dir, "UPDATE_PRODUCT").read(
        "products"
    )


def archive_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Soft-delete products by marking them ``ARCHIVED`` and return the updated catalog."""
    return _apply_catalog_requests(spark, data_dir, output_dir, "ARCHIVE_PRODUCT").read(
        "products"
    )


def product_change_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return each product's price, category and status history, derived from the pending edits."""
    products = read_table(spark, data_dir, "products")
    outcomes = catalog.decide_catalog_requests(
        products, read_requests(spark, data_dir, "UPDATE_PRODUCT", "ARCHIVE_PRODUCT")
    )
    edits = materialize(
        catalog.get_product_edits(outcomes).select(
            "product_id", "seq", "requested_at", *catalog.TRACKED_FIELDS
        )
    )
    return save_table(
        catalog.product_history(products, edits), output_dir, "product_history"
    )


def filter_products(
    spark: SparkSession,
    data_dir: str,
    *,
    status: str | None = "ACTIVE",
    category: str | None = None
) -> DataFrame:
    """Return products matching a status and category in the public schema. Defaults to all active products."""
    return listing.to_public_products(
        listing.filter_products(
            read_table(spark, data_dir, "products"), status, category
        )
    )


def list_product_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page and total match count for each ``LIST_PRODUCTS`` request."""
    return listing.list_product_pages(
        read_requests(spark, data_dir, "LIST_PRODUCTS"),
        read_table(spark, data_dir, "products"),
    )


def lookup_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the product for each ``GET_PRODUCT`` request."""
    return listing.lookup_products(
        read_requests(spark, data_dir, "GET_PRODUCT"),
        read_table(spark, data_dir, "products"),
    )
