"""Forecast a week of daily active users from weekly seasonality and the recent trend."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyline.models import ModelResult
from tallyline.operators.viewing.events import last_event_day
from tallyline.sources.scratch import materialize

HORIZON_DAYS = 7

# Half-life of the exponential decay applied to observation weights.
HALF_LIFE_DAYS = 7

# Growth tends to slow down, so only this fraction of the recent trend is extrapolated.
TREND_DAMPING = 0.8

# Days below this fraction of the typical user count are treated as outages and excluded from the fit.
OUTAGE_SHARE = 0.4


def _build_daily_series(events: DataFrame, first_test_day: Column) -> DataFrame:
    """Count daily active users per series, zero-filling test days only. ``day`` is the offset from ``first_test_day``."""
    daily_counts = materialize(
        events.withColumn("device_type", F.expr("explode(array(device_type, 'ALL'))"))
        .groupBy("device_type", F.datediff("event_date", first_test_day).alias("day"))
        .agg(F.count_distinct("user_id").alias("actual_users"))
    )
    devices = daily_counts.select("device_type").distinct()
    test_days = devices.selectExpr(
        "*", f"explode(sequence(0, {HORIZON_DAYS - 1})) AS day"
    )
    return daily_counts.join(test_days, ["device_type", "day"], "full").fillna(0)


def _weighted_mean(value_expr: str, weight_col: str, window: WindowSpec) -> Column:
    return F.try_divide(
        F.sum(F.expr(f"{weight_col} * {value_expr}")).over(window),
        F.sum(weight_col).over(window),
    )


def _fit(series: DataFrame) -> DataFrame:
    """Add ``forecast_users`` from a log-linear model with one intercept per weekday and a shared slope.

    The model is fitted by weighted least squares over the full history before the test period.
    """
    series_window = Window.partitionBy("device_type")
    weekday_window = Window.partitionBy("device_type", F.pmod("day", F.lit(7)))
    is_normal_day = (
        F.col("actual_users")
        >= F.exp(_weighted_mean("y", "recency", series_window)) * OUTAGE_SHARE
    )
    means = {
        f"mean_{name}": F.coalesce(
            _weighted_mean(name, "w", weekday_window),
            _weighted_mean(name, "w", series_window),
        )
        for name in ("day", "y")
    }
    # The epsilon keeps the slope at 0 when each weekday has only one observation.
    slope = _weighted_mean("(day - mean_day) * (y - mean_y)", "w", series_window) / (
        _weighted_mean("pow(day - mean_day, 2)", "w", series_window) + 1e-6
    )
    return (
        series.selectExpr(
            "*",
            "ln(actual_users) AS y",
            f"IF(day < 0, pow(2, day / {HALF_LIFE_DAYS}), NULL) AS recency",
        )
        .withColumn("w", F.when(is_normal_day, F.col("recency")))
        .withColumns(means)
        .withColumn("slope", slope * TREND_DAMPING)
        .withColumn(
            "forecast_users",
            F.expr("coalesce(exp(mean_y + slope * (day - mean_day)), 0)"),
        )
    )


def forecast_daily_users(events: DataFrame) -> ModelResult:
    """Forecast the last week's daily active users from earlier weeks, per device type and overall (``ALL``)."""
    first_test_day = F.date_sub(F.lit(last_event_day(events)), HORIZON_DAYS - 1)
    forecast = materialize(
        _fit(_build_daily_series(events, first_test_day))
        .filter("day >= 0")
        .select(
            "device_type",
            F.date_add(first_test_day, "day").alias("event_date"),
            "actual_users",
            "forecast_users",
        )
    )
    report = forecast.groupBy("device_type").agg(
        F.expr("avg(abs(forecast_users - actual_users)) AS mean_absolute_error"),
        F.expr(
            "try_divide(sum(abs(forecast_users - actual_users)), sum(actual_users)) AS relative_error"
        ),
    )
    return ModelResult(forecast, report)
