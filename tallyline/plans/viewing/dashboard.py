"""Queries for the dashboard panels."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.viewing import metrics, retention
from tallyline.operators.viewing.events import last_event_day
from tallyline.sources.event_table import read_events
from tallyline.sources.metric_tables import MetricTables


def serve_metric_series(spark: SparkSession, metrics_dir: str) -> DataFrame:
    """Return daily users, conversion and view time from the latest metric versions in ``metrics_dir``."""
    return metrics.metric_series(MetricTables(spark, metrics_dir).newest_history())


def serve_retention_heatmap(spark: SparkSession, metrics_dir: str) -> DataFrame:
    """Return the retention percentage per cohort and day from the latest records in ``metrics_dir``."""
    heatmap = retention.retention_heatmap(
        MetricTables(spark, metrics_dir).newest_cohorts()
    )
    return heatmap.select(
        "cohort_date", "day_number", "retention_percent", "computed_at", "display_order"
    )


def dashboard_top_movies(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    k: int = metrics.TOP_MOVIES
) -> DataFrame:
    """Return the ``k`` most watched movies since a week before ``as_of``, which defaults to the last event day."""
    as_of = as_of or last_event_day(read_events(spark, data_dir))
    return metrics.top_movies_trailing(
        read_events(spark, data_dir, as_of - timedelta(weeks=1)), as_of, k=k
    )
