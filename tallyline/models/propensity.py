"""Logistic regression models for viewer return and booking cancellation, with a time-based train/test split."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.times import between_days, seconds_between
from tallyline.models import ModelResult
from tallyline.operators.joins import lookup
from tallyline.operators.viewing.events import last_event_day, deduplicate_events
from tallyline.schemas import DEVICE_TYPES, EVENT_TYPES
from tallyline.sources.scratch import materialize_with_metrics

RETURN_WINDOW_DAYS = 7
TEST_COHORT_DAYS = 14
TEST_BOOKING_DAYS = 7

# A small L2 penalty keeps the fit well defined with collinear features or perfect separation.
_REGULARISATION = 0.001


def _fit_and_predict(
    examples: DataFrame,
    features: Mapping[str, str],
    label_col: str,
    passthrough_cols: list[str],
    probability_col: str,
) -> ModelResult:
    """Fit a model of ``label_col`` on the ``is_training`` rows, then score and evaluate it on the rest."""
    features_sql = (
        f"CAST(array({', '.join(features.values())}) AS array<double>) AS features"
    )
    examples, metrics = materialize_with_metrics(
        examples.selectExpr(*passthrough_cols, label_col, "is_training", features_sql),
        training_rows="count_if(is_training)",
        training_positives=f"count_if(is_training AND {label_col})",
        test_rows="count_if(NOT is_training)",
        test_positives=f"count_if(NOT is_training AND {label_col})",
    )
    examples = examples.withColumn("label", F.col(label_col).cast("double"))
    test = examples.filter("NOT is_training")
    if 0 < metrics["training_positives"] < metrics["training_rows"]:
        training = examples.filter("is_training").withColumn(
            "features", array_to_vector("features")
        )
        model = LogisticRegression(regParam=_REGULARISATION, tol=1e-4).fit(training)
        # Score with a column expression to stay in whole-stage codegen and avoid shipping the model to executors.
        terms = (
            F.col("features")[index] * float(weight)
            for index, weight in enumerate(model.coefficients.toArray())
        )
        predictions = test.withColumn(
            probability_col, 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
        )
    else:
        base_rate = (
            metrics["training_positives"] / metrics["training_rows"]
            if metrics["training_rows"]
            else 0.5
        )
        predictions = test.withColumn(probability_col, F.lit(base_rate))

    auc = None
    if 0 < metrics["test_positives"] < metrics["test_rows"]:
        auc = BinaryClassificationEvaluator(rawPredictionCol=probability_col).evaluate(
            predictions
        )
    report = examples.sparkSession.range(1, numPartitions=1).select(
        *(F.lit(count).cast("bigint").alias(name) for name, count in metrics.items()),
        F.lit(auc).cast("double").alias("area_under_roc"),
    )
    return ModelResult(
        predictions.select(*passthrough_cols, label_col, probability_col), report
    )


def predict_viewer_return(events: DataFrame) -> ModelResult:
    """Predict the probability that a user returns within a week of their first view, using that day's events.

    Scores the latest ``TEST_COHORT_DAYS`` cohorts with a complete return window and trains on earlier cohorts.
    """
    last_cohort_date = last_event_day(events) - timedelta(days=RETURN_WINDOW_DAYS)
    count_exprs = [f"count_if(event_type = '{name}') AS {name}" for name in EVENT_TYPES]
    count_exprs += [
        f"count_if(device_type = '{name}') AS {name}" for name in DEVICE_TYPES
    ]
    users = (
        deduplicate_events(events, "user_id", "event_date", "event_type", "device_type")
        .groupBy("user_id", "event_date")
        .agg(
            F.expr(
                f"struct(event_date AS cohort_date, count(*) AS events, {', '.join(count_exprs)}) AS day"
            )
        )
        .groupBy("user_id")
        .agg(
            F.expr("min(IF(day.VIEW_STARTED > 0, day, NULL)) AS first_day"),
            F.collect_list("event_date").alias("active_days"),
        )
        .select("user_id", "active_days", "first_day.*")
        .filter(between_days("cohort_date", None, last_cohort_date))
        .withColumns(
            {
                "returned": F.expr(
                    f"exists(active_days, day -> datediff(day, cohort_date) BETWEEN 1 AND {RETURN_WINDOW_DAYS})"
                ),
                "is_training": between_days(
                    "cohort_date",
                    None,
                    last_cohort_date - timedelta(days=TEST_COHORT_DAYS),
                ),
            }
        )
    )
    features = {
        **{name: f"log1p({name})" for name in EVENT_TYPES},
        **{name: f"{name} / events" for name in DEVICE_TYPES},
        "completion": "least(VIEW_FINISHED / VIEW_STARTED, 1)",
        "weekend": "IF(weekday(cohort_date) >= 5, 1, 0)",
    }
    return _fit_and_predict(
        users, features, "returned", ["user_id", "cohort_date"], "return_probability"
    )


def predict_booking_cancellation(
    bookings: DataFrame, flights: DataFrame
) -> ModelResult:
    """Predict the cancellation probability of the last week's bookings, using features known at booking time."""
    last_day = bookings.selectExpr("CAST(max(created_at) AS date)").scalar()
    examples = lookup(
        bookings, flights.selectExpr("id AS flight_id", "departure_time"), "flight_id"
    ).withColumns(
        {
            "booking_id": F.col("id"),
            "cancelled": F.expr("status = 'CANCELLED'"),
            "lead_days": F.greatest(
                seconds_between("created_at", "departure_time") / 86_400, F.lit(0)
            ),
            "is_training": F.datediff(last_day, F.col("created_at").cast("date"))
            >= TEST_BOOKING_DAYS,
        }
    )
    features = {
        "lead_time": "log1p(lead_days)",
        "unknown_flight": "IF(departure_time IS NULL, 1, 0)",
        "party_size": "log1p(greatest(seat_count, 0))",
        "fare": "log1p(greatest(total_price, 0) / greatest(seat_count, 1))",
    }
    return _fit_and_predict(
        examples, features, "cancelled", ["booking_id"], "cancel_probability"
    )
