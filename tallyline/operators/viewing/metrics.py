"""Daily engagement metrics and movie rankings. Events are not deduplicated; distinct counts are exact."""

from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.times import between_days, offset_dates, on_days
from tallyline.operators.joins import union_by_name
from tallyline.operators.ranking import top_k
from tallyline.operators.viewing.events import IS_FINISH, IS_START
from tallyline.operators.viewing.retention import (
    RATE_DAY_NUMBERS,
    filter_cohort_events,
    activity_count_exprs,
)

# Conversion counts events, not matched sessions, so it can exceed 1.
NUMERIC_METRICS = {
    "dau": "sum(users)",
    "avg_view_time_seconds": "sum(viewed_seconds) / greatest(sum(finishes), 1)",
    "view_conversion": "sum(finishes) / greatest(sum(starts), 1)",
    "retention_d1": "sum(retained_d1) / greatest(sum(retained_d0), 1)",
    "retention_d7": "sum(retained_d7) / greatest(sum(retained_d0), 1)",
}
DASHBOARD_METRICS = ("dau", "view_conversion", "avg_view_time_seconds")
TOP_MOVIES = 10


def aggregate_view_counts(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the additive measures per group: events, starts, finishes and seconds viewed."""
    return events.groupBy(*keys).agg(
        F.expr("count(*) AS events"),
        F.expr(f"count_if({IS_START}) AS starts"),
        F.expr(f"count_if({IS_FINISH}) AS finishes"),
        F.expr(
            f"sum(IF({IS_FINISH}, CAST(progress_seconds AS double), 0)) AS viewed_seconds"
        ),
    )


def _aggregate_per_user(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pre-aggregate counts per group and user to reduce skew from high-volume days and users."""
    return aggregate_view_counts(events, [*keys, "user_id"])


def _engagement_columns(user_count_sql: str) -> list[Column]:
    return [
        F.expr(f"{user_count_sql} AS users"),
        *(F.sum(name).alias(name) for name in ("events", "starts", "finishes")),
        *(
            F.expr(NUMERIC_METRICS[name]).alias(name)
            for name in ("avg_view_time_seconds", "view_conversion")
        ),
    ]


def engagement(events: DataFrame, keys: Sequence[str] = ("event_date",)) -> DataFrame:
    """Compute distinct users, event counts, mean progress at finish and conversion per group (by default, per day)."""
    return (
        _aggregate_per_user(events, keys)
        .groupBy(*keys)
        .agg(*_engagement_columns("count(*)"))
    )


def engagement_by_device(events: DataFrame) -> DataFrame:
    """Compute ``engagement`` per day and device, plus a daily total with device type ``ALL``."""
    return (
        _aggregate_per_user(events, ["event_date", "device_type"])
        .withColumn("device_type", F.expr("explode(array(device_type, 'ALL'))"))
        .groupBy("event_date", "device_type")
        .agg(*_engagement_columns("count(DISTINCT user_id)"))
    )


def rank_movies(
    counts: DataFrame,
    keys: Sequence[str],
    k: int = TOP_MOVIES,
    viewers: str = "viewers",
) -> DataFrame:
    """Return each group's top ``k`` movies by viewer count with their ``movie_rank``, breaking ties by movie ID."""
    ranked = top_k(counts, keys, [F.desc(viewers), "movie_id"], k, "movie_rank")
    return ranked.select(
        *keys,
        "movie_rank",
        *(column for column in counts.columns if column not in keys),
    )


def top_movies_daily(events: DataFrame, k: int = TOP_MOVIES) -> DataFrame:
    """Return each day's top movies by distinct ``viewers`` who started them, with total starts as ``views``."""
    counts = (
        events.filter(IS_START)
        .groupBy("event_date", "movie_id")
        .agg(F.count_distinct("user_id").alias("viewers"), F.count("*").alias("views"))
    )
    return rank_movies(counts, ["event_date"], k)


def top_movies_trailing(
    events: DataFrame, as_of: date, days: int = 7, k: int = TOP_MOVIES
) -> DataFrame:
    """Return the top movies started since ``days`` days before ``as_of``, by distinct viewers over the whole period."""
    recent = events.filter(IS_START).filter(
        between_days("event_date", as_of - timedelta(days=days), None)
    )
    return rank_movies(
        recent.groupBy("movie_id").agg(F.count_distinct("user_id").alias("viewers")),
        [],
        k,
    )


def build_date_spine(
    events: DataFrame, days: Collection[date] | None = None
) -> DataFrame:
    """Return one ``event_date`` row per date in ``days``, or by default per date from the first event to the last."""
    if days is None:
        date_range = events.selectExpr(
            "sequence(min(event_date), max(event_date)) AS days"
        )
        return date_range.selectExpr("explode(days) AS event_date")
    date_literals = ", ".join(f"'{day}'" for day in sorted(set(days)))
    return events.sparkSession.sql(
        f"SELECT explode(CAST(array({date_literals}) AS array<date>)) AS event_date"
    )


def build_metric_rows(
    counts: DataFrame, top_movies: DataFrame, days: Collection[date] | None = None
) -> DataFrame:
    """Build six metric rows per ``event_date`` from ``aggregate_view_counts``, ``activity_count_exprs`` and top movies.

    Covers each date in ``days``, or by default the full date range. In the latter case, missing
    dates are found in a single task, whose input is only one row per day.
    """
    ranked = top_movies.selectExpr(
        "event_date",
        "struct(movie_rank, struct(movie_id, viewers, views) AS entry) AS top",
    )
    metrics = (
        F.expr(f"CAST({sql} AS double) AS {name}")
        for name, sql in NUMERIC_METRICS.items()
    )
    per_day = (
        union_by_name(
            [counts, ranked]
            if days is None
            else [counts, ranked, build_date_spine(counts, days)]
        )
        .filter(on_days("event_date", days))
        .groupBy("event_date")
        .agg(
            F.struct(
                *metrics,
                F.expr("to_json(sort_array(collect_list(top)).entry) AS top_movies"),
            ).alias("found")
        )
    )
    gap_end_sql = (
        "date_sub(lead(event_date) OVER (ORDER BY event_date), 1)"
        if days is None
        else "NULL"
    )
    numeric_structs = [
        f"struct('{name}', coalesce(found.{name}, 0), CAST(NULL AS string))"
        for name in NUMERIC_METRICS
    ]
    structs_sql = ", ".join(
        [
            *numeric_structs,
            "struct('top_movies', CAST(NULL AS double), coalesce(found.top_movies, '[]'))",
        ]
    )
    return (
        per_day.withColumn("until", F.expr(f"coalesce({gap_end_sql}, event_date)"))
        .withColumn("metric_date", F.expr("explode(sequence(event_date, until))"))
        .withColumn("found", F.expr("IF(metric_date = event_date, found, NULL)"))
        .selectExpr(
            "metric_date",
            f"inline(array({structs_sql})) AS (metric_name, metric_value, metric_json)",
        )
    )


def daily_metrics(
    events: DataFrame,
    days: Collection[date] | None = None,
    known_first_views: DataFrame | None = None,
) -> DataFrame:
    """Compute six metric rows for each of ``days``, by default every day from the first event to the last.

    The five ``NUMERIC_METRICS`` use ``metric_value``, which is 0 when there is no data. Retention
    is reported on the cohort date. ``top_movies`` is a JSON array in ``metric_json``.
    Events are scanned twice: once to aggregate per user and day, and once to rank movies.

    ``events`` must contain the full history, which determines the cohorts. If ``known_first_views`` holds
    ``first_views`` results covering that history, only ``days`` and the dates 1 and 7 days later are read.
    """
    day_numbers = (0, *RATE_DAY_NUMBERS)
    if known_first_views is None or days is None:
        filtered_events = filter_cohort_events(events, days, day_numbers)
        first_view_dfs = []
    else:
        filtered_events = events.filter(
            on_days("event_date", offset_dates(days, day_numbers))
        )
        first_view_dfs = [known_first_views]
    daily_activity = _aggregate_per_user(filtered_events, ["event_date"]).selectExpr(
        "user_id",
        "IF(starts > 0, event_date, NULL) AS cohort_date",
        "struct(* EXCEPT (user_id, events)) AS visit",
    )
    counts = (
        union_by_name([daily_activity, *first_view_dfs])
        .groupBy("user_id")
        .agg(
            F.min("cohort_date").alias("cohort_date"),
            F.collect_list("visit").alias("visits"),
        )
        .withColumn("active_days", F.col("visits.event_date"))
        .selectExpr("cohort_date", "active_days", "inline(visits)")
        .selectExpr("*", *activity_count_exprs(day_numbers))
    )
    return build_metric_rows(
        counts, top_movies_daily(events.filter(on_days("event_date", days))), days
    )


def compare_metrics(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Compare ``daily_metrics`` for raw and cleaned events, with the raw-to-clean ratio as ``inflation``."""
    join_keys = ["metric_date", "metric_name"]
    joined = (
        daily_metrics(raw)
        .toDF(*join_keys, "raw_value", "raw_json")
        .join(daily_metrics(clean), join_keys, "left")
    )
    return joined.selectExpr(
        *join_keys,
        "raw_value",
        "IF(raw_value IS NULL, NULL, coalesce(metric_value, 0)) AS clean_value",
        "try_divide(raw_value, clean_value) AS inflation",
        "raw_json",
        "IF(raw_json IS NULL, NULL, coalesce(metric_json, '[]')) AS clean_json",
    )


def metric_series(
    latest_metrics: DataFrame, names: Sequence[str] = DASHBOARD_METRICS
) -> DataFrame:
    """Return the dashboard time series for the given metrics."""
    selected = latest_metrics.filter(F.col("metric_name").isin(*names))
    return selected.select("metric_name", "metric_date", "metric_value", "computed_at")
