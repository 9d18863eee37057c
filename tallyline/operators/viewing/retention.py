"""Cohort retention.

A user's cohort is the date of their first ``VIEW_STARTED`` event. They count as retained on any day
with an event of any type. Self-joins are avoided by aggregating each user's active days into a set,
whose size is bounded by the date range regardless of event volume.
"""

from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.times import between_days, offset_dates, on_days
from tallyline.operators.viewing.events import IS_START

LAST_DAY_NUMBER = 7
RATE_DAY_NUMBERS = (1, 7)


def first_views(events: DataFrame) -> DataFrame:
    """Return the ``cohort_date`` of every user who has started a movie."""
    return (
        events.filter(IS_START)
        .groupBy("user_id")
        .agg(F.min("event_date").alias("cohort_date"))
    )


def cohort_sizes(events: DataFrame) -> DataFrame:
    """Count the users in each cohort."""
    return (
        first_views(events)
        .groupBy("cohort_date")
        .agg(F.count("*").alias("cohort_size"))
    )


def viewer_days(events: DataFrame) -> DataFrame:
    """Return each user's ``active_days`` and ``cohort_date``, which is null if they have no start event."""
    cohort_date = F.expr(f"min(IF({IS_START}, event_date, NULL)) AS cohort_date")
    return events.groupBy("user_id").agg(
        cohort_date, F.collect_set("event_date").alias("active_days")
    )


def merge_viewer_days(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge two ``viewer_days`` results, returning only the users in ``updates``."""
    return updates.join(
        existing.toDF("user_id", "earlier_cohort", "earlier_days"), "user_id", "left"
    ).selectExpr(
        "user_id",
        "least(cohort_date, earlier_cohort) AS cohort_date",
        "array_union(active_days, coalesce(earlier_days, array())) AS active_days",
    )


def filter_cohort_events(
    events: DataFrame, cohort_days: Collection[date] | None, day_numbers: Sequence[int]
) -> DataFrame:
    """Keep events at the given day offsets from each cohort date, plus all starts through the last cohort date."""
    is_requested_day = on_days(
        "event_date",
        None if cohort_days is None else offset_dates(cohort_days, day_numbers),
    )
    is_early_start = F.expr(IS_START) & between_days(
        "event_date", None, max(cohort_days or [], default=None)
    )
    return events.filter(is_requested_day | is_early_start)


def _get_cohort_members(
    events: DataFrame, cohort_days: Collection[date] | None, day_numbers: Sequence[int]
) -> DataFrame:
    """Return the users in the given cohorts, with ``active_days`` covering at least the ``day_numbers`` offsets."""
    viewers = viewer_days(filter_cohort_events(events, cohort_days, day_numbers))
    return viewers.filter(
        F.col("cohort_date").isNotNull() & on_days("cohort_date", cohort_days)
    )


def activity_count_exprs(day_numbers: Sequence[int], sign: int = 1) -> list[str]:
    """Build SQL for a user's contribution to daily ``users`` and cohort ``retained_d<n>`` on an ``event_date``."""
    is_retained_sql = "event_date = cohort_date AND array_contains(active_days, date_add(cohort_date, {}))"
    return [
        f"{sign} AS users",
        *(
            f"IF({is_retained_sql.format(n)}, {sign}, 0) AS retained_d{n}"
            for n in day_numbers
        ),
    ]


def aggregate_activity_counts(
    viewers: DataFrame, day_numbers: Sequence[int], sign: int = 1
) -> DataFrame:
    """Evaluate ``activity_count_exprs`` per active day of a ``viewer_days`` result. ``sign=-1`` retracts the counts."""
    daily_activity = viewers.withColumn("event_date", F.explode("active_days"))
    return daily_activity.selectExpr(
        "event_date", *activity_count_exprs(day_numbers, sign)
    )


def build_retention_cells(
    daily_counts: DataFrame, day_numbers: Sequence[int]
) -> DataFrame:
    """Unpivot ``retained_d<n>`` per ``event_date`` into non-empty cells. ``day_numbers`` must be consecutive from 0."""
    retained_columns = ", ".join(f"retained_d{number}" for number in day_numbers)
    return (
        daily_counts.selectExpr(
            "*",
            f"posexplode(array({retained_columns})) AS (day_number, retained_users)",
        )
        .filter("retained_users > 0")
        .selectExpr(
            "event_date AS cohort_date",
            "day_number",
            "retained_d0 AS cohort_size",
            "retained_users",
            "retained_users / retained_d0 AS retention_pct",
        )
    )


def _retained_count_sql(day_number: int) -> str:
    return f"count_if(array_contains(active_days, date_add(cohort_date, {day_number})))"


def cohort_activity(
    events: DataFrame,
    cohort_days: Collection[date] | None = None,
    last_day_number: int = LAST_DAY_NUMBER,
) -> DataFrame:
    """Return one row per user and active day, with ``day_number`` as the offset from their cohort date."""
    return (
        _get_cohort_members(events, cohort_days, range(last_day_number + 1))
        .selectExpr("user_id", "cohort_date", "explode(active_days) AS day")
        .selectExpr(
            "user_id", "cohort_date", "datediff(day, cohort_date) AS day_number"
        )
        .filter(f"day_number BETWEEN 0 AND {last_day_number}")
    )


def retention_matrix(
    events: DataFrame,
    cohort_days: Collection[date] | None = None,
    last_day_number: int = LAST_DAY_NUMBER,
) -> DataFrame:
    """Return the non-empty retention cells of the given cohorts (all by default); ``retention_pct`` is a fraction.

    ``cohort_days`` filters the cohorts, not the activity counted for them.
    """
    day_numbers = range(last_day_number + 1)
    cohorts = retention_rates(events, cohort_days, day_numbers)
    return build_retention_cells(
        cohorts.withColumnRenamed("cohort_date", "event_date"), day_numbers
    )


def _compute_retention_rates(
    members: DataFrame, group_key: str, day_numbers: Sequence[int]
) -> DataFrame:
    counts = (
        F.expr(f"{_retained_count_sql(number)} AS retained_d{number}")
        for number in day_numbers
    )
    rates = (
        f"retained_d{number} / cohort_size AS retention_d{number}"
        for number in day_numbers
    )
    return (
        members.groupBy(group_key)
        .agg(F.count("*").alias("cohort_size"), *counts)
        .selectExpr("*", *rates)
    )


def retention_rates(
    events: DataFrame,
    cohort_days: Collection[date] | None = None,
    day_numbers: Sequence[int] = RATE_DAY_NUMBERS,
) -> DataFrame:
    """Compute the count and fraction of each cohort's users active exactly N days later, for N in ``day_numbers``."""
    return _compute_retention_rates(
        _get_cohort_members(events, cohort_days, day_numbers),
        "cohort_date",
        day_numbers,
    )


def retention_by_first_movie(
    events: DataFrame, as_of: date, day_numbers: Sequence[int] = RATE_DAY_NUMBERS
) -> DataFrame:
    """Compute retention by first movie started, for cohorts whose retention window is complete by ``as_of``."""
    members = (
        events.groupBy("user_id")
        .agg(
            F.expr(
                f"min(IF({IS_START}, struct(event_time, movie_id), NULL)) AS first_view"
            ),
            F.collect_set("event_date").alias("active_days"),
        )
        .selectExpr(
            "first_view.movie_id",
            "CAST(first_view.event_time AS date) AS cohort_date",
            "active_days",
        )
        .filter(
            between_days("cohort_date", None, as_of - timedelta(days=max(day_numbers)))
        )
    )
    return _compute_retention_rates(members, "movie_id", day_numbers)


def retention_heatmap(cells: DataFrame) -> DataFrame:
    """Add ``retention_percent`` and ``display_order`` (newest cohort first) to the current retention cells.

    The percentage uses decimal half-even rounding, so 1 of 16 is exactly 6.25 and rounds to 6.2.
    Row numbering runs in a single task, but there are at most eight cells per day.
    """
    return cells.selectExpr(
        "*",
        "CAST(bround(CAST(retained_users * 100 AS decimal(18,0)) / cohort_size, 1) AS double) AS retention_percent",
        "row_number() OVER (ORDER BY cohort_date DESC, day_number) AS display_order",
    )
