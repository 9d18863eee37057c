"""Windowed streaming aggregations over viewing events."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.versions import upsert
from tallyline.operators.viewing.events import IS_FINISH, IS_START
from tallyline.operators.viewing.metrics import TOP_MOVIES, rank_movies
from tallyline.sources.scratch import resolve_output_folder
from tallyline.sources.snapshots import Change, SnapshotStore
from tallyline.sources.tables import stream_table
from tallyline.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    commit_batches,
    deduplicate_stream,
    read_state,
)

TREND_WINDOW, TREND_SLIDE = "24 hours", "6 hours"


def stream_hourly_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return running counts of events, starts and finishes per hour and device type, for monitoring.

    There is no watermark, so late events are always counted.
    """
    store = SnapshotStore(
        spark, resolve_output_folder(spark, output_dir, "hourly-activity")
    )
    table = "hourly_activity"
    counts = (
        stream_table(spark, data_dir, "movie_events", pace.source_options)
        .withColumn("hour_start", F.window("event_time", "1 hour").start)
        .groupBy("hour_start", "device_type")
        .agg(
            F.count("*").alias("events"),
            F.expr(f"count_if({IS_START}) AS starts"),
            F.expr(f"count_if({IS_FINISH}) AS finishes"),
        )
    )
    upsert_counts = partial(Change.upsert, table, key=["hour_start", "device_type"])
    commit_batches(counts, store, table, upsert_counts, pace, stateful=True)
    return store.read(table)


def _rank_windows(store: SnapshotStore, k: int, changed: DataFrame) -> Change:
    """Re-rank updated windows. Counts only increase, so the previous top k and the changed movies are the only candidates."""
    previous_top_k = read_state(store, "trending", changed).drop("movie_rank")
    previous_top_k = previous_top_k.join(
        changed.select("window_start").distinct(), "window_start", "left_semi"
    )
    ranking = rank_movies(
        upsert(previous_top_k, changed, ["window_start", "movie_id"]),
        ["window_start"],
        k,
    )
    return Change.upsert("trending", ranking, ["window_start"]) | Change(
        marks={"trending movies": k}
    )


def stream_trending_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = TOP_MOVIES,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the top ``k`` movies per sliding 24-hour window of the event stream and return the rankings.

    For each movie and window, ``views`` counts start events and ``viewers`` counts distinct users with a start event.
    """
    store = SnapshotStore(spark, resolve_output_folder(spark, output_dir, "trending"))
    if store.marks.get("trending movies", k) != k:
        raise ValueError(
            f"the rankings in {store.root} have {store.marks['trending movies']} places, not {k}"
        )
    starts = stream_table(spark, data_dir, "movie_events", pace.source_options).filter(
        IS_START
    )
    window_start = F.window("event_time", TREND_WINDOW, TREND_SLIDE).start.alias(
        "window_start"
    )
    views = starts.select(window_start, "movie_id", "user_id")
    counts = (
        views.withColumn("is_viewer", F.lit(False))
        .unionByName(deduplicate_stream(views).withColumn("is_viewer", F.lit(True)))
        .groupBy("window_start", "movie_id")
        .agg(
            F.expr("count_if(is_viewer) AS viewers"),
            F.expr("count_if(NOT is_viewer) AS views"),
        )
    )
    commit_batches(
        counts, store, "trending", partial(_rank_windows, store, k), pace, stateful=True
    )
    return store.read("trending")
