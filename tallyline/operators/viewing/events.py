"""Event ingestion, from submitted requests through the topic to the event table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.ids import request_uuid
from tallyline.functions.times import epoch_millis, from_epoch_seconds, month_number
from tallyline.operators.ordered import with_row_number
from tallyline.operators.validation import not_blank, one_of, validate
from tallyline.schemas import DEVICE_TYPES, EVENT_TYPES, column_names

IS_START = "event_type = 'VIEW_STARTED'"
IS_FINISH = "event_type = 'VIEW_FINISHED'"


def validate_events(requests: DataFrame) -> DataFrame:
    """Validate submitted events. ``progress_seconds`` is not checked, so negative values pass."""
    rules = [
        not_blank("user_id"),
        not_blank("movie_id"),
        not_blank("session_id"),
        one_of("event_type", EVENT_TYPES),
        one_of("device_type", DEVICE_TYPES),
    ]
    return validate(requests, rules)


def add_event_metadata(valid_requests: DataFrame) -> DataFrame:
    """Add an event ID and an ingestion timestamp to each submitted event; clients supply neither."""
    return valid_requests.select(
        "seq",
        "requested_at",
        request_uuid("event").alias("event_id"),
        "user_id",
        "movie_id",
        "event_type",
        epoch_millis("requested_at").alias("timestamp_ms"),
        "device_type",
        "session_id",
        F.expr("coalesce(progress_seconds, 0) AS progress_seconds"),
    )


def select_accepted_events(decoded: DataFrame) -> DataFrame:
    """Convert accepted messages to event table rows, truncating timestamps to whole seconds."""
    return (
        decoded.filter("reject_reason IS NULL")
        .withColumn("event_time", from_epoch_seconds("timestamp_ms div 1000"))
        .selectExpr(
            *column_names("movie_events"), "CAST(event_time AS date) AS event_date"
        )
    )


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return rejected messages unchanged, with their ``reject_reason``."""
    return decoded.filter("reject_reason IS NOT NULL").select(
        *column_names("event_messages"), "reject_reason"
    )


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Return one row per event with its ID and the given columns. Assumes rows sharing an ID are exact duplicates."""
    return events.select("event_id", *columns).distinct()


def build_viewer_histories(events: DataFrame) -> DataFrame:
    """Deduplicate events and add ``event_month``, a per-user ``event_no`` and the occurrence count ``copies``."""
    columns = column_names("movie_events")
    deduplicated = events.groupBy(columns).agg(F.count("*").alias("copies"))
    numbered = with_row_number(
        deduplicated, ["user_id"], ["event_time", "event_id"], "event_no"
    )
    return numbered.select(
        *columns, month_number("event_time").alias("event_month"), "event_no", "copies"
    )


def event_day_range(events: DataFrame) -> tuple[date | None, date | None]:
    """Return the earliest and latest event dates."""
    return tuple(events.selectExpr("min(event_date)", "max(event_date)").first())


def distinct_days(df: DataFrame, date_column: str = "event_date") -> set[date]:
    """Collect the distinct dates in a column. The result size is bounded by the date range."""
    return {row[0] for row in df.select(date_column).distinct().collect()}


def last_event_day(events: DataFrame) -> date:
    """Return the latest event date, or 1970-01-01 if the table is empty."""
    return event_day_range(events)[1] or date(1970, 1, 1)


def topic_health(decoded: DataFrame) -> DataFrame:
    """Count total, rejected, resent and late messages per topic partition and arrival date.

    Resends are computed as accepted messages minus first occurrences, which avoids comparing
    each message with its duplicates.
    """
    messages = decoded.withColumns(
        {
            "append_date": F.expr("CAST(appended_at AS date)"),
            "sent_date": from_epoch_seconds("timestamp_ms div 1000").cast("date"),
            "lag_ms": epoch_millis("appended_at") - F.col("timestamp_ms"),
        }
    )
    per_event_day = messages.groupBy("partition_no", "event_id", "append_date").agg(
        F.expr(
            """struct(min(msg_offset) AS first_offset, append_date, count(*) AS messages,
                      coalesce(sum(octet_length(payload)), 0) AS payload_bytes, count(reject_reason) AS rejected,
                      count_if(sent_date < append_date) AS late, max(lag_ms) AS max_lag_ms) AS day"""
        )
    )
    return (
        per_event_day.groupBy("partition_no", "event_id")
        .agg(F.expr("sort_array(collect_list(day)) AS days"))
        .selectExpr("partition_no", "event_id", "posexplode(days) AS (position, day)")
        .groupBy("partition_no", "day.append_date")
        .agg(
            F.expr("sum(day.messages) AS messages"),
            F.expr("sum(day.payload_bytes) AS payload_bytes"),
            F.expr("sum(day.rejected) AS rejected"),
            F.expr(
                "sum(day.messages - day.rejected) - count_if(event_id IS NOT NULL AND position = 0) AS resent"
            ),
            F.expr("sum(day.late) AS late"),
            F.expr("max(day.max_lag_ms) AS max_lag_ms"),
        )
    )
