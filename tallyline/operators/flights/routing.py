"""Single-source cheapest fares over the flight timetable.

Joining an airport's arrivals to its departures is quadratic at a hub. Instead, both are merged in time
order, and each departure gets its cheapest connection from a running minimum over the arrivals.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.money import AMOUNT_TYPE
from tallyline.operators.joins import lookup, union_by_name
from tallyline.operators.ordered import with_running_aggregates
from tallyline.sources.scratch import materialize_with_metrics

MIN_LAYOVER = timedelta(minutes=45)


def filter_bookable_flights(flights: DataFrame) -> DataFrame:
    """Return the flights that can still be booked, with origin as ``leaves`` and destination as ``lands``."""
    return flights.filter(
        "status = 'SCHEDULED' AND available_seats > 0 AND arrival_time > departure_time"
    ).selectExpr(
        "origin AS leaves",
        "destination AS lands",
        "departure_time",
        "arrival_time",
        f"CAST(price AS {AMOUNT_TYPE}) AS price",
    )


def find_busiest_airport(flights: DataFrame) -> str | None:
    """Return the airport with the most bookable departures, breaking ties by ascending airport code."""
    busiest = (
        filter_bookable_flights(flights)
        .groupBy("leaves")
        .count()
        .orderBy(F.desc("count"), "leaves")
        .first()
    )
    return busiest and busiest.leaves


def _propagate_journeys(journeys: DataFrame, min_layover: timedelta) -> DataFrame:
    """Run one relaxation pass, propagating newly ``improved`` journeys to all connecting departures."""
    arrivals = journeys.filter("improved").select(
        F.col("lands").alias("airport"),
        (F.col("arrival_time") + F.lit(min_layover)).alias("at"),
        F.col("journey").alias("offer"),
    )
    frontier = arrivals.selectExpr("airport AS leaves").distinct()
    departures = lookup(journeys, frontier, "leaves", "left_semi")
    timeline = union_by_name(
        [
            departures.selectExpr("*", "leaves AS airport", "departure_time AS at"),
            arrivals,
        ]
    )
    # Arrival rows have a null departure time, so they sort before departures with the same timestamp.
    with_best_arrival = with_running_aggregates(
        timeline,
        ["airport"],
        ["at", "departure_time"],
        {"offer": (F.min, F.col("offer"))},
    )
    candidate_sql = f"struct(CAST(offer.price + price AS {AMOUNT_TYPE}) AS price, offer.legs + 1 AS legs)"
    return (
        with_best_arrival.filter("departure_time IS NOT NULL")
        .withColumn(
            "improved",
            F.expr(
                f"offer IS NOT NULL AND (journey IS NULL OR {candidate_sql} < journey)"
            ),
        )
        .withColumn("journey", F.expr(f"IF(improved, {candidate_sql}, journey)"))
        .select(*journeys.columns)
        .unionByName(
            lookup(journeys, frontier, "leaves", "left_anti").withColumn(
                "improved", F.lit(False)
            )
        )
    )


def find_cheapest_fares(
    flights: DataFrame, source: str | None, min_layover: timedelta = MIN_LAYOVER
) -> DataFrame:
    """Return the lowest fare, its leg count and the earliest arrival at any fare per airport reachable from ``source``.

    Runs Bellman-Ford over flights: each flight tracks the cheapest ``journey`` that ends with it,
    and relaxation passes repeat until convergence.
    """
    from_source = F.col("leaves").eqNullSafe(source)
    journeys = (
        filter_bookable_flights(flights)
        .filter(~F.col("lands").eqNullSafe(source))
        .withColumns(
            {
                "journey": F.when(from_source, F.expr("struct(price, 1 AS legs)")),
                "improved": from_source,
            }
        )
    )
    while True:
        updated_journeys = _propagate_journeys(journeys, min_layover)
        journeys, metrics = materialize_with_metrics(
            updated_journeys, improved="count_if(improved)"
        )
        if not metrics["improved"]:
            break
    return (
        journeys.filter("journey IS NOT NULL")
        .groupBy(F.col("lands").alias("airport"))
        .agg(
            F.min("journey").alias("best"),
            F.min("arrival_time").alias("earliest_arrival"),
        )
        .selectExpr(
            "airport", "best.price AS total_price", "best.legs", "earliest_arrival"
        )
    )
