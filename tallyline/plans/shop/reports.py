"""Reports, audits and exports of the stored orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.shop import baskets, guards, reports
from tallyline.sources.files import Folder, WorkFolder
from tallyline.sources.scratch import resolve_output_folder
from tallyline.sources.tables import read_table, read_tables


def order_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export orders with their line items as JSON Lines and return the documents read back from the export.

    Each run atomically publishes a new versioned folder under ``order_documents``.
    """
    exports = Folder(
        spark,
        f"{resolve_output_folder(spark, output_dir, 'documents')}/order_documents",
    )
    documents = reports.order_documents(
        *read_tables(spark, data_dir, "shop_orders", "order_items")
    )
    version = f"{max(map(int, exports.find('[0-9]' * 10)), default=0) + 1:010d}"
    with WorkFolder(spark, exports.path, "pending") as staging:
        documents.write.json(f"{staging.path}/{version}")
        exports.rename(f"{staging.name}/{version}", version)
    path = f"{exports.path}/{version}"
    return (
        spark.read.schema(documents.schema)
        .json(path)
        .withColumn("lines_json", F.to_json("lines"))
        .drop("lines")
    )


def latest_user_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest operation of each type."""
    return guards.latest_user_operations(read_table(spark, data_dir, "user_operations"))


def audit_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored orders whose amounts do not reconcile with their lines and promo code."""
    return reports.audit_order_totals(
        *read_tables(spark, data_dir, "shop_orders", "order_items", "promo_codes")
    )


def promo_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, buyers, cost and usage counter drift for each promo code."""
    return reports.promo_usage(
        *read_tables(spark, data_dir, "promo_codes", "shop_orders")
    )


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily orders, units, gross revenue and the best seller for each product category."""
    return reports.category_revenue(
        *read_tables(spark, data_dir, "shop_orders", "order_items", "products")
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, *, k: int = baskets.TOP_COMPANIONS
) -> DataFrame:
    """Return the ``k`` products most frequently bought together with each product."""
    return baskets.products_bought_together(
        *read_tables(spark, data_dir, "shop_orders", "order_items"), k
    )
