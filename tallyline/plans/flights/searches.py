"""Jobs that process search and lookup requests."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.flights import itineraries, routing, search
from tallyline.sources.tables import read_requests, read_table, read_tables


def search_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduled flights matching each search's route and optional date."""
    return search.search_flights(
        read_requests(spark, data_dir, "SEARCH_FLIGHTS"),
        read_table(spark, data_dir, "flights"),
    )


def lookup_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the flight for each ``GET_FLIGHT`` request."""
    return search.lookup_flights(
        read_requests(spark, data_dir, "GET_FLIGHT"),
        read_table(spark, data_dir, "flights"),
    )


def lookup_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the booking for each ``GET_BOOKING`` request."""
    return search.lookup_bookings(
        read_requests(spark, data_dir, "GET_BOOKING"),
        read_table(spark, data_dir, "bookings"),
    )


def list_user_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bookings, including cancelled ones, for users with a ``LIST_BOOKINGS`` request."""
    return search.list_user_bookings(
        read_requests(spark, data_dir, "LIST_BOOKINGS"),
        read_table(spark, data_dir, "bookings"),
    )


def route_demand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare search volume with capacity, load and revenue per route and day."""
    return search.route_demand(
        *read_tables(spark, data_dir, "flights", "bookings"),
        read_requests(spark, data_dir, "SEARCH_FLIGHTS"),
    )


def cheapest_itineraries(
    spark: SparkSession,
    data_dir: str,
    *,
    max_legs: int = itineraries.MAX_LEGS,
    min_layover: timedelta = routing.MIN_LAYOVER,
    max_layover: timedelta = itineraries.MAX_LAYOVER,
) -> DataFrame:
    """Find the cheapest direct or connecting itinerary for each searched route and date."""
    searches = search.select_dated_searches(
        read_requests(spark, data_dir, "SEARCH_FLIGHTS")
    )
    return itineraries.cheapest_itineraries(
        searches,
        read_table(spark, data_dir, "flights"),
        max_legs,
        min_layover,
        max_layover,
    )


def cheapest_fares_from_hub(
    spark: SparkSession, data_dir: str, *, source: str | None = None
) -> DataFrame:
    """Find the cheapest fares from one airport (by default the busiest) to all others, with unlimited connections."""
    flights = read_table(spark, data_dir, "flights")
    return routing.find_cheapest_fares(
        flights, routing.find_busiest_airport(flights) if source is None else source
    )
