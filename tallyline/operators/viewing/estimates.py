"""Approximate viewing metrics that use a single shuffle of bounded-size distinct-count sketches instead of user ids.

User ids are hashed first because sketches ignore empty strings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.viewing.events import IS_START
from tallyline.operators.viewing.metrics import (
    TOP_MOVIES,
    build_date_spine,
    rank_movies,
)

# 2^14 entries per sketch give a standard error of about 0.8 percent.
SKETCH_BITS = 14

# Theta sketches are independent of input order. HLL sketches are smaller, which suits high-cardinality groupings.
_USER_SKETCH = f"theta_sketch_agg(xxhash64(user_id), {SKETCH_BITS})"
_ESTIMATED_USERS = (
    f"hll_sketch_estimate(hll_sketch_agg(xxhash64(user_id), {SKETCH_BITS}))"
)


def approx_daily_active_users(events: DataFrame) -> DataFrame:
    """Return approximate distinct users and exact event counts for every day from the first event to the last."""
    daily_counts = events.groupBy("event_date").agg(
        F.expr(f"theta_sketch_estimate({_USER_SKETCH}) AS approx_users"),
        F.count("*").alias("events"),
    )
    return build_date_spine(events).join(daily_counts, "event_date", "left").fillna(0)


def approx_top_movies(events: DataFrame, k: int = TOP_MOVIES) -> DataFrame:
    """Return each day's top ``k`` movies by approximate viewers, with exact view counts, based on start events."""
    movie_counts = (
        events.filter(IS_START)
        .groupBy("event_date", "movie_id")
        .agg(
            F.expr(f"{_ESTIMATED_USERS} AS approx_viewers"), F.count("*").alias("views")
        )
    )
    return rank_movies(movie_counts, ["event_date"], k, viewers="approx_viewers")


def daily_user_summaries(events: DataFrame) -> DataFrame:
    """Compute the event count and a mergeable user sketch per day and device."""
    return events.groupBy("event_date", "device_type").agg(
        F.expr(f"{_USER_SKETCH} AS users"), F.count("*").alias("events")
    )


def period_users(summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries into weekly, monthly and all-time user estimates, per device and for ``ALL`` devices."""
    return (
        summaries.withColumn(
            "device_type", F.expr("explode(array(device_type, 'ALL'))")
        )
        .withColumn("period", F.expr("explode(array('WEEK', 'MONTH', 'ALL'))"))
        .groupBy(
            "period",
            F.expr(
                "IF(period = 'ALL', NULL, trunc(event_date, period)) AS period_start"
            ),
            "device_type",
        )
        .agg(
            F.min("event_date").alias("first_day"),
            F.expr(
                f"theta_sketch_estimate(theta_union_agg(users, {SKETCH_BITS})) AS approx_users"
            ),
            F.sum("events").alias("events"),
        )
        .withColumn(
            "period_start",
            F.coalesce(
                "period_start", F.min("first_day").over(Window.partitionBy("period"))
            ),
        )
        .drop("first_day")
    )
