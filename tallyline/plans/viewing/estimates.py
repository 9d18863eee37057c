"""Viewing metrics based on approximate distinct counts."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.viewing import estimates, retention
from tallyline.plans.steps import save_table
from tallyline.sources.event_table import read_events


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily active users using bounded memory per day."""
    return estimates.approx_daily_active_users(read_events(spark, data_dir))


def approx_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten movies by approximate distinct viewer count."""
    return estimates.approx_top_movies(read_events(spark, data_dir))


def approx_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention matrix for callers that accept approximate counts.

    The result is exact: cohort assignment needs one row per user anyway, and counting those is cheaper than a sketch.
    """
    return retention.retention_matrix(read_events(spark, data_dir))


def approx_period_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a user sketch per day and device, then roll them up into weekly, monthly and all-time user counts."""
    summaries = estimates.daily_user_summaries(read_events(spark, data_dir))
    return estimates.period_users(
        save_table(summaries, output_dir, "daily_user_summaries")
    )
