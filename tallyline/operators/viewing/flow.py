"""Viewer transitions between movies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.graphs import page_rank
from tallyline.operators.ordered import trailing
from tallyline.operators.viewing.events import IS_START, deduplicate_events


def movie_transitions(events: DataFrame) -> DataFrame:
    """Count how often a user started movie ``target`` directly after starting a different movie, ``source``.

    First starts and restarts of the same movie get a null ``source``, so every started movie appears.
    """
    starts = deduplicate_events(
        events.filter(IS_START), "user_id", "event_time", "movie_id"
    )
    transitions = trailing(
        starts,
        ["user_id"],
        ["event_time", "event_id"],
        reach=1,
        measures=lambda window: {"previous": F.lag("movie_id").over(window)},
    )
    return transitions.groupBy(
        F.expr("nullif(previous, movie_id) AS source"), F.expr("movie_id AS target")
    ).agg(F.count("*").alias("weight"))


def rank_movies_by_flow(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank of every started movie in the transition graph."""
    return page_rank(movie_transitions(events), damping).withColumnRenamed(
        "node", "movie_id"
    )
