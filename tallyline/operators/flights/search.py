"""Batch search and lookup of flights and bookings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import is_blank
from tallyline.functions.times import iso_micros, iso_seconds, parse_iso_date
from tallyline.operators.joins import lookup, union_by_name
from tallyline.schemas import FLIGHT_STATUSES

ROUTE_DAY_KEYS = ("origin", "destination", "travel_date")


def parse_searches(requests: DataFrame) -> DataFrame:
    """Parse each search's ``travel_date`` and add ``is_valid``. A blank date becomes null and matches any day."""
    travel_date = parse_iso_date("travel_date")
    is_valid = (
        ~is_blank("origin")
        & ~is_blank("destination")
        & (is_blank("travel_date") | travel_date.isNotNull())
    )
    return requests.select(
        "seq",
        "origin",
        "destination",
        travel_date.alias("travel_date"),
        is_valid.alias("is_valid"),
    )


def select_dated_searches(requests: DataFrame) -> DataFrame:
    """Return the route and date of every valid search that specifies a travel date."""
    return (
        parse_searches(requests)
        .filter("is_valid AND travel_date IS NOT NULL")
        .select(*ROUTE_DAY_KEYS)
    )


def search_flights(requests: DataFrame, flights: DataFrame) -> DataFrame:
    """Left join each search to the matching scheduled flights, including sold-out ones.

    Each flight is keyed by both its date and an "any" wildcard, so one equi-join serves dated and undated searches.
    """
    flight_cols = ("flight_number", "departure_time", "arrival_time", "available_seats")
    scheduled_flights = flights.filter("status = 'SCHEDULED'").selectExpr(
        "origin",
        "destination",
        "explode(array(CAST(CAST(departure_time AS date) AS string), 'any')) AS day",
        "id AS flight_id",
        *flight_cols,
        "CAST(price AS decimal(12,2)) AS price",
    )
    searches = parse_searches(requests).withColumn(
        "day",
        F.expr("IF(is_valid, coalesce(CAST(travel_date AS string), 'any'), NULL)"),
    )
    return lookup(
        searches, scheduled_flights, ["origin", "destination", "day"]
    ).selectExpr(
        "seq",
        "flight_id",
        "IF(is_valid, 'OK', 'INVALID_ARGUMENT') AS outcome",
        *flight_cols,
        "price",
    )


def format_flights_for_clients(flights: DataFrame) -> DataFrame:
    """Format flights for clients, with timestamps and prices as strings and the status in its wire format."""
    return flights.withColumnRenamed("id", "flight_id").withColumns(
        {
            "departure_time": iso_seconds("departure_time"),
            "arrival_time": iso_seconds("arrival_time"),
            "price": F.col("price").cast("string"),
            "status": F.expr(
                f"'FLIGHT_STATUS_' || IF(status IN {FLIGHT_STATUSES}, status, 'UNSPECIFIED')"
            ),
        }
    )


def format_bookings(bookings: DataFrame) -> DataFrame:
    """Format bookings for clients, with timestamps and prices as strings."""
    return bookings.withColumnRenamed("id", "booking_id").withColumns(
        {
            "total_price": F.col("total_price").cast("string"),
            "created_at": iso_micros("created_at"),
            "updated_at": iso_micros("updated_at"),
        }
    )


def _lookup_by_key(
    requests: DataFrame, request_key: str, records: DataFrame, key: str
) -> DataFrame:
    joined = lookup(
        requests.selectExpr("seq", f"{request_key} AS wanted"),
        records.selectExpr(f"{key} AS wanted", "*"),
        "wanted",
    )
    return joined.selectExpr(
        "seq", f"IF({key} IS NULL, 'NOT_FOUND', 'OK') AS outcome", *records.columns
    )


def lookup_flights(requests: DataFrame, flights: DataFrame) -> DataFrame:
    """Return one row per request with the requested flight, or ``NOT_FOUND``."""
    return _lookup_by_key(
        requests, "flight_id", format_flights_for_clients(flights), "flight_id"
    )


def lookup_bookings(requests: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return one row per request with the requested booking, or ``NOT_FOUND``."""
    return _lookup_by_key(
        requests, "target_id", format_bookings(bookings), "booking_id"
    )


def list_user_bookings(requests: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return all bookings of the requesting users. Repeated requests do not produce duplicates."""
    user_bookings = lookup(
        bookings, requests.select("user_id").distinct(), "user_id", "left_semi"
    )
    return format_bookings(user_bookings.select(*bookings.columns))


def route_demand(
    flights: DataFrame, bookings: DataFrame, search_requests: DataFrame
) -> DataFrame:
    """Aggregate capacity, load factor, revenue and searches per route and date, and flag unmet demand."""
    revenue = (
        bookings.filter("status = 'CONFIRMED'")
        .groupBy(F.col("flight_id").alias("id"))
        .agg(F.sum("total_price").alias("revenue"))
    )
    supply = (
        flights.filter("status != 'CANCELLED'")
        .join(revenue, "id", "left")
        .withColumn("travel_date", F.expr("CAST(departure_time AS date)"))
    )
    open_fare_sql = "IF(status = 'SCHEDULED' AND available_seats > 0, price, NULL)"
    return (
        union_by_name([supply, select_dated_searches(search_requests)])
        .groupBy(*ROUTE_DAY_KEYS)
        .agg(
            F.expr("count(id) AS flight_count"),
            F.expr("coalesce(sum(total_seats), 0) AS seats"),
            F.expr("coalesce(sum(total_seats - available_seats), 0) AS seats_taken"),
            F.expr(
                "sum(total_seats - available_seats) / sum(total_seats) AS load_factor"
            ),
            F.expr("CAST(coalesce(sum(revenue), 0) AS decimal(38,2)) AS revenue"),
            F.expr(f"CAST(min({open_fare_sql}) AS decimal(12,2)) AS lowest_open_fare"),
            F.expr("count_if(id IS NULL) AS searches"),
        )
        .selectExpr("*", "searches > 0 AND lowest_open_fare IS NULL AS unmet")
    )
