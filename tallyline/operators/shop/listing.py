"""Batch catalog queries: filtering, pagination and lookups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.text import is_uuid
from tallyline.operators.joins import lookup
from tallyline.operators.ordered import with_range_block
from tallyline.operators.shop.catalog import PRODUCT_FIELDS
from tallyline.schemas import PRODUCT_STATUSES

DEFAULT_PAGE_SIZE = 20
MAX_PAGE_SIZE = 100

_LISTING_COLUMNS = ("product_id", "name", "price", "stock", "category", "status")


def to_public_products(products: DataFrame) -> DataFrame:
    """Select the client-facing product columns, which exclude the seller."""
    return products.selectExpr(
        "id AS product_id", *PRODUCT_FIELDS, "created_at", "updated_at"
    )


def filter_products(
    products: DataFrame, status: str | None = None, category: str | None = None
) -> DataFrame:
    """Filter products by exact status and category. Archived products are included if no status is given."""
    for column, value in (("status", status), ("category", category)):
        if value is not None:
            products = products.filter(F.col(column) == value)
    return products


def lookup_products(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per request with the product matching its ``target_id``, or an error outcome."""
    public_products = to_public_products(products)
    keys = requests.select(
        "seq", is_uuid("target_id").alias("is_valid"), F.lower("target_id").alias("id")
    )
    outcome = """CASE WHEN NOT is_valid THEN 'VALIDATION_ERROR'
                      WHEN product_id IS NULL THEN 'PRODUCT_NOT_FOUND'
                      ELSE 'OK' END"""
    return lookup(
        keys, public_products.selectExpr("product_id AS id", "*"), "id"
    ).selectExpr("seq", f"{outcome} AS outcome", *public_products.columns)


def _listing_key_sql(status: str, category: str) -> str:
    """Return SQL for a non-null join key that identifies a pair of optional filters."""
    return f"concat(coalesce({status}, ''), coalesce('/' || {category}, ''))"


def _with_listing_position(
    listing_products: DataFrame, block_counts: DataFrame, pages: DataFrame
) -> DataFrame:
    """Add each product's ``position`` in its listing, pruning blocks that the requested pages do not need."""
    running_count = F.sum("count").over(Window.partitionBy("listing").orderBy("block"))
    blocks = block_counts.withColumn("start", running_count - F.col("count"))

    def explode_spans_sql(offset: str, length: str) -> str:
        """Return SQL that bins a position range into fixed-size spans, turning a range join into an equi-join."""
        return f"explode(sequence({offset} div {MAX_PAGE_SIZE}, ({offset} + {length} - 1) div {MAX_PAGE_SIZE})) AS span"

    requested_spans = (
        pages.filter("is_valid")
        .selectExpr("listing", explode_spans_sql("skipped", "size"))
        .distinct()
    )
    candidate_blocks = (
        blocks.selectExpr("*", explode_spans_sql("start", "count"))
        .join(requested_spans, ["listing", "span"], "left_semi")
        .select("listing", "block", "start")
        .distinct()
    )
    position = F.col("start") + F.row_number().over(
        Window.partitionBy("listing", "block").orderBy("product_id")
    )
    return listing_products.join(candidate_blocks, ["listing", "block"]).select(
        "listing", position.alias("position"), *_LISTING_COLUMNS
    )


def list_product_pages(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return each request's page of matching products in id order, with the total match count.

    Products are range-partitioned into blocks by id. Each listing's match counts per block give the
    block offsets, so only the blocks needed for a requested page are numbered, each independently.
    Requests are then equi-joined to products by position.
    """
    has_valid_status = f"(status IS NULL OR status IN {PRODUCT_STATUSES})"
    pages = requests.selectExpr(
        "seq",
        f"{_listing_key_sql('status', 'category')} AS listing",
        f"coalesce(page_size, {DEFAULT_PAGE_SIZE}) AS size",
        "CAST(coalesce(page_no, 0) AS bigint) * size AS skipped",
        f"size BETWEEN 1 AND {MAX_PAGE_SIZE} AND skipped >= 0 AND {has_valid_status} AS is_valid",
    )

    listing_keys = [
        _listing_key_sql(status, category)
        for status in ("status", "NULL")
        for category in ("category", "NULL")
    ]
    products_with_block = with_range_block(
        to_public_products(products).select(*_LISTING_COLUMNS), "product_id"
    )
    listing_products = products_with_block.selectExpr(
        "*", f"explode(array({', '.join(listing_keys)})) AS listing"
    )
    block_counts = listing_products.groupBy("listing", "block").count()

    entry_numbers = "sequence(1, CAST(least(size, total_elements - skipped) AS int))"
    page_entries = (
        lookup(
            pages,
            block_counts.groupBy("listing").agg(F.sum("count").alias("matches")),
            "listing",
        )
        .selectExpr("*", "IF(is_valid, coalesce(matches, 0), NULL) AS total_elements")
        .selectExpr(
            "*",
            f"explode(IF(total_elements > skipped, {entry_numbers}, array(0))) AS entry_no",
        )
        .withColumn("position", F.expr("IF(entry_no > 0, skipped + entry_no, NULL)"))
    )
    return lookup(
        page_entries,
        _with_listing_position(listing_products, block_counts, pages),
        ["listing", "position"],
    ).selectExpr(
        "seq",
        "entry_no",
        "IF(is_valid, 'OK', 'VALIDATION_ERROR') AS outcome",
        "total_elements",
        *_LISTING_COLUMNS,
    )
