"""Traffic reports built from access log entries."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import UUID_PATTERN
from tallyline.functions.times import on_days
from tallyline.operators.joins import lookup, union_by_name
from tallyline.operators.logs.parsing import deduplicate_requests
from tallyline.operators.ranking import exact_percentile
from tallyline.operators.shop.guards import COOLDOWN, in_cooldown
from tallyline.operators.shop.reports import MONEY_SUM_TYPE
from tallyline.sources.scratch import materialize, materialize_with_metrics

# The percentile sketch's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def endpoint_traffic(entries: DataFrame) -> DataFrame:
    """Aggregate requests, errors, users and exact latency per day, method and route, after deduplicating requests.

    A route is the path with each UUID segment replaced by ``{id}``.
    """
    keys = ["log_date", "method", "route"]
    requests = materialize(
        deduplicate_requests(
            entries,
            "logged_at",
            "method",
            "endpoint",
            "status_code",
            "duration_ms",
            "user_id",
        ).select(
            F.expr("CAST(logged_at AS date) AS log_date"),
            "method",
            F.regexp_replace(
                "endpoint", f"(?<![^/]){UUID_PATTERN}(?![^/])", "{id}"
            ).alias("route"),
            "status_code",
            "duration_ms",
            F.lower("user_id").alias("user_id"),
        )
    )
    totals = requests.groupBy(*keys).agg(
        F.expr("count(*) AS requests"),
        F.expr("count_if(status_code BETWEEN 400 AND 499) AS client_errors"),
        F.expr("count_if(status_code BETWEEN 500 AND 599) AS server_errors"),
        F.expr("count(DISTINCT user_id) AS users"),
        F.expr("avg(duration_ms) AS mean_ms"),
        F.expr("max(duration_ms) AS max_ms"),
    )
    return totals.join(
        exact_percentile(requests, keys, "duration_ms", 95, "p95_ms"), keys
    ).select(
        *keys,
        "requests",
        "client_errors",
        "server_errors",
        "users",
        "mean_ms",
        "p95_ms",
        "max_ms",
    )


def approx_latency_percentiles(entries: DataFrame) -> DataFrame:
    """Estimate median and tail latency per day and method, using a mergeable sketch of bounded size."""
    return (
        entries.groupBy(F.expr("CAST(logged_at AS date) AS log_date"), "method")
        .agg(
            F.count("*").alias("requests"),
            F.percentile_approx(
                "duration_ms", [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY
            ).alias("estimates"),
            F.max("duration_ms").alias("max_ms"),
        )
        .selectExpr(
            "log_date",
            "method",
            "requests",
            "estimates[0] AS p50_ms",
            "estimates[1] AS p95_ms",
            "estimates[2] AS p99_ms",
            "max_ms",
        )
    )


def audit_rate_limits(
    entries: DataFrame, operations: DataFrame, cooldown: timedelta = COOLDOWN
) -> DataFrame:
    """Check whether each rate-limited order request started within the cooldown after the user's last order."""
    rate_limited = entries.filter(
        "method = 'POST' AND endpoint = '/orders' AND status_code = 429"
    )
    calls = deduplicate_requests(
        rate_limited, "user_id", "logged_at", "duration_ms"
    ).selectExpr(
        "request_id",
        "lower(user_id) AS user_id",
        "'CREATE_ORDER' AS operation",
        "try_subtract(logged_at, try_multiply(INTERVAL '0.001' SECOND, duration_ms)) AS started_at",
    )
    return in_cooldown(
        materialize(calls), operations, "started_at", cooldown
    ).selectExpr(
        "request_id", "started_at", "last_operation_at", "in_cooldown AS justified"
    )


def product_conversion(
    entries: DataFrame, orders: DataFrame, order_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute successful page views, sales and orders per view for each log date and catalog product.

    Requests are deduplicated and cancelled orders excluded. Views and sales are pre-aggregated before the union.
    """
    page_product_id = F.regexp_extract(
        "endpoint", rf"\A/products/({UUID_PATTERN})\z", 1
    )
    viewed_product_id = F.when(
        F.expr("method = 'GET' AND status_code = 200") & (page_product_id != ""),
        F.lower(page_product_id),
    )
    requests = entries.withColumns(
        {"log_date": F.expr("CAST(logged_at AS date)"), "product_id": viewed_product_id}
    )
    keys = ["log_date", "product_id"]
    views, metrics = materialize_with_metrics(
        deduplicate_requests(requests, *keys)
        .groupBy(keys)
        .agg(F.count("*").alias("views")),
        days="collect_set(log_date)",
    )
    placed_orders = orders.filter("status != 'CANCELED'").selectExpr(
        "id AS order_id", "CAST(created_at AS date) AS log_date"
    )
    sales = (
        lookup(
            order_items,
            placed_orders.filter(on_days("log_date", metrics["days"])),
            "order_id",
            "inner",
        )
        .groupBy(*keys, "order_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.expr("sum(price_at_order * quantity) AS gross"),
        )
    )
    totals = (
        union_by_name([views.dropna(), sales])
        .groupBy(keys)
        .agg(
            F.expr("coalesce(sum(views), 0) AS views"),
            F.expr("count(order_id) AS order_count"),
            F.expr("coalesce(sum(units), 0) AS units"),
            F.expr(
                f"CAST(coalesce(sum(gross), 0) AS {MONEY_SUM_TYPE}) AS gross_revenue"
            ),
        )
    )
    return totals.join(
        products.selectExpr("id AS product_id", "category"), "product_id"
    ).selectExpr(
        *keys,
        "category",
        *totals.columns[len(keys) :],
        "try_divide(order_count, views) AS conversion",
    )
