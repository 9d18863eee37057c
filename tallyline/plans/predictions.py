"""Jobs that train a model, save its evaluation report, and return its predictions."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyline.models import (
    ModelResult,
    forecast,
    propensity,
    recommendations,
    segments,
)
from tallyline.plans.steps import save_table
from tallyline.sources.event_table import read_events
from tallyline.sources.tables import read_table

log = logging.getLogger(__name__)


def _save_model_report(
    model_result: ModelResult, output_dir: str | None, name: str
) -> DataFrame:
    report = save_table(model_result.report, output_dir, name)
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", name, [row.asDict() for row in report.collect()])
    return model_result.result


def recommend_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend ten unseen movies per viewer and report hits in the last week against a popularity baseline."""
    return _save_model_report(
        recommendations.recommend_movies(read_events(spark, data_dir)),
        output_dir,
        "recommendation_report",
    )


def predict_viewer_return(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each recent new viewer returns within a week and report the ROC AUC."""
    return _save_model_report(
        propensity.predict_viewer_return(read_events(spark, data_dir)),
        output_dir,
        "viewer_return_report",
    )


def predict_booking_cancellation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the cancellation probability of each booking from the last week and report the ROC AUC."""
    model_result = propensity.predict_booking_cancellation(
        read_table(spark, data_dir, "bookings"), read_table(spark, data_dir, "flights")
    )
    return _save_model_report(model_result, output_dir, "cancellation_report")


def segment_viewers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each viewer to one of four behavioural segments and report each segment's size and mean."""
    return _save_model_report(
        segments.segment_viewers(read_events(spark, data_dir)),
        output_dir,
        "segment_report",
    )


def forecast_daily_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the last week's daily users per device from the preceding weeks and report the error per series."""
    return _save_model_report(
        forecast.forecast_daily_users(read_events(spark, data_dir)),
        output_dir,
        "forecast_report",
    )
