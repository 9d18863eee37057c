"""Batch search for the cheapest itineraries with a bounded number of legs.

Naive enumeration is quadratic at hub airports, so three optimizations apply:

* Each search starts from its higher-degree endpoint, the ``root``, and searches with the same root share trips.
  If the root is the destination, trips are built ``backward`` over a time-reversed timetable.
* Trips are extended only to airports from which a target (a search's other endpoint) is still reachable.
* Arrivals and departures are never joined pairwise. Each departure gets its cheapest eligible arrival
  from running minima.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.money import AMOUNT_TYPE
from tallyline.functions.times import epoch_micros
from tallyline.operators.flights.routing import MIN_LAYOVER, filter_bookable_flights
from tallyline.operators.flights.search import ROUTE_DAY_KEYS
from tallyline.operators.joins import lookup, union_by_name
from tallyline.operators.ordered import (
    with_running_aggregates_in_blocks,
    with_range_block,
)
from tallyline.sources.scratch import materialize, materialize_concurrently

MAX_LAYOVER = timedelta(hours=24)
MAX_LEGS = 3

_ROOT_KEYS = ("backward", "root")
_ROUTE_KEYS = ("backward", "leaves", "lands")


def _build_bidirectional_flights(flights: DataFrame) -> DataFrame:
    """Return the cheapest bookable flight per route and schedule, along with a time-reversed copy of each."""
    cheapest = (
        filter_bookable_flights(flights)
        .filter("leaves != lands")
        .groupBy("leaves", "lands", "departure_time", "arrival_time")
        .agg(F.min("price").alias("price"))
    )
    with_micros = cheapest.withColumns(
        {
            "departs": epoch_micros("departure_time"),
            "arrives": epoch_micros("arrival_time"),
        }
    )
    return with_micros.selectExpr(
        """stack(2, false, leaves, lands, departs, arrives,
                    true, lands, leaves, -arrives, -departs) AS (backward, leaves, lands, departs, arrives)""",
        "price",
        "CAST(departure_time AS date) AS travel_date",
        "arrival_time",
    )


def _build_search_targets(searches: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the direction, root and target airport (``lands``) of each distinct searched route."""
    degrees = routes.groupBy("backward", "leaves").count()
    out_degrees = degrees.filter("NOT backward").selectExpr(
        "leaves AS origin", "count AS outgoing"
    )
    in_degrees = degrees.filter("backward").selectExpr(
        "leaves AS destination", "count AS incoming"
    )
    with_degrees = lookup(
        lookup(searches, out_degrees, "origin", "inner"),
        in_degrees,
        "destination",
        "inner",
    )
    return with_degrees.selectExpr(
        "incoming > outgoing AS backward",
        "IF(backward, destination, origin) AS root",
        "IF(backward, origin, destination) AS lands",
    ).distinct()


def _find_candidate_hops(
    trips: DataFrame, targets: DataFrame, routes: DataFrame
) -> DataFrame:
    """For each root, find the routes from an airport its trips have reached to one of its ``targets``.

    Each frontier airport is joined to the smaller of two sets, its outgoing routes or the root's targets,
    and then semi-joined to the other. This avoids expanding all of a hub's routes for every root.
    """
    frontier = trips.selectExpr(*_ROOT_KEYS, "lands AS leaves").distinct()
    fanout = lookup(
        frontier,
        routes.groupBy("backward", "leaves").agg(F.count("*").alias("routes")),
        _ROUTE_KEYS[:2],
        "inner",
    )
    fanout = lookup(
        fanout,
        targets.groupBy(*_ROOT_KEYS).agg(F.count("*").alias("wants")),
        _ROOT_KEYS,
        "inner",
    )
    by_route = lookup(
        fanout.filter("routes <= wants"), routes, _ROUTE_KEYS[:2], "inner"
    )
    by_target = lookup(fanout.filter("routes > wants"), targets, _ROOT_KEYS, "inner")
    hops = [
        by_route.join(targets, [*_ROOT_KEYS, "lands"], "left_semi"),
        lookup(by_target, routes, _ROUTE_KEYS, "left_semi"),
    ]
    return union_by_name(hops).filter("lands != root").select("root", *_ROUTE_KEYS)


def _with_cheapest_non_backtracking_trip(
    df: DataFrame, keys: list[str], order_by: Column, output_col: str
) -> DataFrame:
    """Add the cheapest preceding ``trip`` whose previous airport is not the destination of the row's flight.

    If the running minimum (``leader``) would backtrack, fall back to the cheapest trip from any other airport
    (``runner_up``). To find it, compare each trip with the leader at that point, keep the costlier of the two
    when their previous airports differ, and take the running minimum of those.
    """
    sort_cols = [order_by, F.asc_nulls_first("lands")]
    runner_up_candidate = F.expr(
        "IF(trip.came_from != leader.came_from, greatest(trip, leader), NULL)"
    )
    df = with_range_block(df, *keys, *sort_cols)
    for column, value in (
        ("leader", F.col("trip")),
        ("runner_up", runner_up_candidate),
    ):
        df = with_running_aggregates_in_blocks(
            df, keys, [*sort_cols, "trip"], {column: (F.min, value)}, inclusive=False
        )
    cheapest_sql = f"IF(leader.came_from = lands, runner_up, leader) AS {output_col}"
    return df.selectExpr("* EXCEPT (block, leader, runner_up)", cheapest_sql)


def _extend_trips(
    trips: DataFrame,
    hops: DataFrame,
    timetable: DataFrame,
    min_layover_us: int,
    max_layover_us: int,
) -> DataFrame:
    """Extend the trips by one flight along ``hops``, keeping the cheapest trip per flight.

    Time is bucketed into blocks as wide as the layover range, given in microseconds. A departure's eligible
    arrivals then form a suffix of one block and a prefix of the next.
    """
    # The travel date comes from the first leg added to a forward trip, or the last leg added to a backward trip.
    stop_keys = [*_ROOT_KEYS, "first_day", "visited", "leaves"]
    block_width = max_layover_us - min_layover_us + 1
    block_cols = {
        f"{bound}_block": F.expr(f"{bound} - pmod({bound}, {block_width})")
        for bound in ("earliest", "latest")
    }
    arrivals = trips.selectExpr(
        *_ROOT_KEYS,
        "IF(backward, NULL, travel_date) AS first_day",
        "visited",
        "lands AS leaves",
        "arrives AS earliest",
        "arrives AS latest",
        "struct(price, arrival_time, leaves AS came_from) AS trip",
    ).withColumns(block_cols)
    candidate_blocks = arrivals.selectExpr(
        *stop_keys,
        f"explode(array(latest_block, latest_block + {block_width})) AS latest_block",
    )
    hop_blocks = lookup(
        hops, candidate_blocks.distinct(), [*_ROOT_KEYS, "leaves"], "inner"
    )
    with_bounds = timetable.selectExpr(
        "*",
        f"departs - {max_layover_us} AS earliest",
        f"departs - {min_layover_us} AS latest",
    )
    departures = lookup(
        hop_blocks,
        with_bounds.withColumns(block_cols),
        [*_ROUTE_KEYS, "latest_block"],
        "inner",
    )

    events = union_by_name(
        [departures.filter("NOT array_contains(visited, lands)"), arrivals]
    )
    events = _with_cheapest_non_backtracking_trip(
        events, [*stop_keys, "latest_block"], F.asc("latest"), "late"
    )
    events = _with_cheapest_non_backtracking_trip(
        events, [*stop_keys, "earliest_block"], F.desc("earliest"), "early"
    )
    return (
        events.withColumn("trip", F.least("early", "late"))
        .filter("lands IS NOT NULL AND trip IS NOT NULL")
        .selectExpr(
            *_ROOT_KEYS,
            "visited",
            "leaves",
            "lands",
            "arrives",
            f"CAST(trip.price + price AS {AMOUNT_TYPE}) AS price",
            "coalesce(first_day, travel_date) AS travel_date",
            "IF(backward, trip.arrival_time, arrival_time) AS arrival_time",
        )
    )


def cheapest_itineraries(
    searches: DataFrame,
    flights: DataFrame,
    max_legs: int = MAX_LEGS,
    min_layover: timedelta = MIN_LAYOVER,
    max_layover: timedelta = MAX_LAYOVER,
) -> DataFrame:
    """Return the best itinerary per route and date, ranked by price, legs, then arrival time. No airport repeats."""
    if max_legs < 1 or min_layover > max_layover:
        raise ValueError(
            "an itinerary needs at least one leg and a layover range that is not empty"
        )
    layover_bounds_us = [
        layover // timedelta(microseconds=1) for layover in (min_layover, max_layover)
    ]
    timetable = _build_bidirectional_flights(flights)
    searches, timetable, routes = materialize_concurrently(
        searches.select(*ROUTE_DAY_KEYS).distinct(),
        timetable,
        timetable.select(*_ROUTE_KEYS).distinct(),
    )

    # targets[n] holds, per root, the airports at most n legs from one of its search targets.
    targets = [materialize(_build_search_targets(searches, routes))]
    for _ in range(max_legs - 2):
        predecessors = lookup(
            targets[-1], routes, ["backward", "lands"], "inner"
        ).selectExpr(*_ROOT_KEYS, "leaves AS lands")
        targets.append(materialize(targets[-1].unionByName(predecessors).distinct()))

    first_legs = timetable.selectExpr(
        "*", "leaves AS root", "CAST(array() AS array<string>) AS visited"
    )
    trips = lookup(
        first_legs, targets[0].select(*_ROOT_KEYS).distinct(), _ROOT_KEYS, "left_semi"
    )
    search_dates = searches.selectExpr("origin AS root", "travel_date").distinct()
    forward_trips = lookup(
        trips.filter("NOT backward"), search_dates, ["root", "travel_date"], "left_semi"
    )
    trips = forward_trips.unionByName(trips.filter("backward"))
    candidates = [trips.withColumn("legs", F.lit(1))]
    for legs in range(2, max_legs + 1):
        trips = _extend_trips(
            trips,
            _find_candidate_hops(trips, targets[max_legs - legs], routes),
            timetable,
            *layover_bounds_us,
        )
        # The next leg never backtracks, so this stop only needs tracking in `visited` if further legs can follow.
        if legs + 2 <= max_legs:
            trips = trips.withColumn(
                "visited", F.expr("sort_array(array_append(visited, leaves))")
            )
        if legs < max_legs:
            trips = materialize(trips)
        candidates.append(trips.withColumn("legs", F.lit(legs)))

    best_itineraries = (
        union_by_name(candidates)
        .groupBy(
            F.expr("IF(backward, lands, root) AS origin"),
            F.expr("IF(backward, root, lands) AS destination"),
            "travel_date",
        )
        .agg(F.expr("min(struct(price AS total_price, legs, arrival_time)) AS best"))
    )
    return searches.join(best_itineraries, list(ROUTE_DAY_KEYS), "left").select(
        *ROUTE_DAY_KEYS, "best.*"
    )
