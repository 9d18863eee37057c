"""Circuit breaker metrics: failure counts over a sliding window of each server's most recent calls."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tallyline.operators.joins import lookup, union_by_name
from tallyline.operators.ordered import with_running_aggregates, trailing
from tallyline.operators.ranking import top_k
from tallyline.sources.scratch import materialize

WINDOW_CALLS = 10
FAILURE_THRESHOLD = 5


def filter_health_calls(entries: DataFrame) -> DataFrame:
    """Keep successes (2xx) and failures (503, 504). Other status codes say nothing about a server's health."""
    return entries.filter(
        "status_code BETWEEN 200 AND 299 OR status_code IN (503, 504)"
    ).selectExpr(
        "line_id", "instance_id", "logged_at", "status_code IN (503, 504) AS failed"
    )


def _failures(window: WindowSpec, start: int, end: int) -> Column:
    return F.count_if("failed").over(window.rowsBetween(start, end)).cast("int")


def rolling_failures(
    calls: DataFrame, size: int = WINDOW_CALLS, threshold: int = FAILURE_THRESHOLD
) -> DataFrame:
    """Count failures in the per-server window ending at each call, and flag the calls that trip the breaker."""

    def build_measures(window: WindowSpec) -> dict[str, Column]:
        return {
            "window_calls": F.least(F.row_number().over(window), F.lit(size)),
            "window_failures": _failures(window, 1 - size, 0),
        }

    calls = materialize(calls.select("line_id", "instance_id", "failed"))
    windowed = trailing(calls, ["instance_id"], ["line_id"], size - 1, build_measures)
    return windowed.selectExpr(
        "*", f"failed AND window_failures >= {threshold} AS tripped"
    )


def failure_alerts(
    calls: DataFrame,
    size: int = WINDOW_CALLS,
    threshold: int = FAILURE_THRESHOLD,
    previous_calls: DataFrame | None = None,
    previous_alerts: DataFrame | None = None,
) -> DataFrame:
    """Emit an alert when the failure count in a server's last ``size`` calls reaches or drops below ``threshold``.

    To process the log incrementally, pass the ``get_recent_calls`` output and the alerts for the earlier part.
    """

    def build_measures(window: WindowSpec) -> dict[str, Column]:
        return {
            "was_failing": _failures(window, -size, -1) >= threshold,
            "is_failing": _failures(window, 1 - size, 0) >= threshold,
        }

    calls = calls.withColumn("is_new", F.lit(True))
    if previous_calls is not None:
        calls = union_by_name([calls, previous_calls])
    windowed = trailing(calls, ["instance_id"], ["line_id"], size, build_measures)
    transitions = windowed.filter("is_new AND is_failing != was_failing")
    aggregates = {"alert_no": (F.sum, F.col("is_failing").cast("bigint"))}
    numbered_alerts = with_running_aggregates(
        transitions, ["instance_id"], ["line_id"], aggregates
    )
    if previous_alerts is not None:
        previous_counts = previous_alerts.groupBy("instance_id").agg(
            F.max("alert_no").alias("raised_before")
        )
        numbered_alerts = lookup(
            numbered_alerts, previous_counts, "instance_id"
        ).withColumn("alert_no", F.expr("alert_no + coalesce(raised_before, 0)"))
    return numbered_alerts.selectExpr(
        "line_id",
        "instance_id",
        "IF(is_failing, 'RAISED', 'CLEARED') AS alert",
        "CAST(alert_no AS int) AS alert_no",
        "logged_at",
    )


def get_recent_calls(calls: DataFrame, size: int = WINDOW_CALLS) -> DataFrame:
    """Return each server's last ``size`` calls, the only ones that later alerts depend on."""
    return top_k(calls, ["instance_id"], [F.desc("line_id")], size, "age").drop("age")
