"""Access log ingestion and reporting jobs."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.joins import union_by_name
from tallyline.operators.logs import failures, traffic
from tallyline.operators.logs.parsing import log_entries, parse_access_log
from tallyline.operators.shop.guards import COOLDOWN
from tallyline.plans.logs.collection import ENTRIES
from tallyline.session import run_concurrently
from tallyline.sources.scratch import materialize, resolve_output_folder
from tallyline.sources.snapshots import SnapshotStore
from tallyline.sources.tables import append_new, read_table, read_tables


def _read_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entries written by ``ingest_log_files``, falling back to parsing the ``access_log`` table."""
    store = SnapshotStore(spark, data_dir)
    return (
        store.read(ENTRIES)
        if store.holds(ENTRIES)
        else log_entries(store.read("access_log"))
    )


def load_access_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load entries into ``log_entries``, partitioned by date, and other lines into ``log_quarantine``; return both."""
    root = resolve_output_folder(spark, output_dir, "access-log")
    parsed = materialize(parse_access_log(read_table(spark, data_dir, "access_log")))
    entries = parsed.filter("is_entry").selectExpr(
        "* EXCEPT (corrupt_line)", "CAST(logged_at AS date) AS log_date"
    )
    quarantined = parsed.filter("NOT is_entry").select(
        "line_id", "instance_id", "is_entry", "corrupt_line"
    )
    writes = [
        partial(append_new, entries, f"{root}/log_entries", ["line_id"], "log_date"),
        partial(append_new, quarantined, f"{root}/log_quarantine", ["line_id"]),
    ]
    return union_by_name(run_concurrently(spark, writes)).select(*parsed.columns)


def rolling_failures(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = failures.WINDOW_CALLS,
    threshold: int = failures.FAILURE_THRESHOLD,
) -> DataFrame:
    """Count failures in a rolling window of each server's calls and flag where a circuit breaker would trip."""
    return failures.rolling_failures(
        failures.filter_health_calls(_read_log_entries(spark, data_dir)),
        size,
        threshold,
    )


def endpoint_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily traffic, errors and latency per API route."""
    return traffic.endpoint_traffic(_read_log_entries(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per day and method."""
    return traffic.approx_latency_percentiles(_read_log_entries(spark, data_dir))


def audit_logged_rate_limits(
    spark: SparkSession, data_dir: str, *, cooldown: timedelta = COOLDOWN
) -> DataFrame:
    """Check whether each logged rate-limit rejection was justified by the user's operations at that time."""
    return traffic.audit_rate_limits(
        _read_log_entries(spark, data_dir),
        read_table(spark, data_dir, "user_operations"),
        cooldown,
    )


def product_view_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's page views with its same-day orders to identify low conversion."""
    tables = read_tables(spark, data_dir, "shop_orders", "order_items", "products")
    return traffic.product_conversion(_read_log_entries(spark, data_dir), *tables)
