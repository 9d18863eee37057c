"""Arithmetic, parsing and formatting for UTC timestamps stored as ``timestamp_ntz``.

No expression converts to a timezone-aware timestamp, so results are independent of the session
time zone and its daylight-saving gaps.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.functions.text import matches

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _since_epoch(ts_col: str, units_per_second: int) -> Column:
    return F.expr(
        f"CAST(floor(CAST({ts_col} - {_EPOCH} AS decimal(18,6)) * {units_per_second}) AS bigint)"
    )


def epoch_micros(ts_col: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return _since_epoch(ts_col, MICROS_PER_SECOND)


def epoch_millis(ts_col: str) -> Column:
    """Convert a timestamp to milliseconds since the Unix epoch, rounded down."""
    return _since_epoch(ts_col, 1000)


def epoch_seconds(ts_col: str) -> Column:
    """Convert a timestamp to seconds since the Unix epoch, truncating fractional seconds."""
    return seconds_between(_EPOCH, ts_col)


def seconds_between(start: str, end: str) -> Column:
    """Return the number of whole seconds from the ``start`` timestamp to the ``end`` timestamp."""
    return F.expr(f"CAST({end} - {start} AS bigint)")


def from_epoch_seconds(seconds: str) -> Column:
    """Convert epoch seconds, given as a column name or SQL expression, to a timestamp."""
    return F.expr(f"timestampadd(SECOND, {seconds}, {_EPOCH})")


def from_epoch_micros(micros: str) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return F.expr(f"timestampadd(MICROSECOND, {micros}, {_EPOCH})")


def month_number(date_col: str) -> Column:
    """Return the year and month as a ``YYYYMM`` integer."""
    return F.expr(f"year({date_col}) * 100 + month({date_col})")


def iso_seconds(ts_col: str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS``, truncating fractional seconds."""
    return F.expr(
        f"replace(substring_index(CAST({ts_col} AS string), '.', 1), ' ', 'T')"
    )


def iso_micros(ts_col: str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS.ffffff``, always with six fractional digits."""
    return F.concat(
        iso_seconds(ts_col),
        F.expr(f"'.' || rpad(split_part(CAST({ts_col} AS string), '.', 2), 6, '0')"),
    )


def parse_iso_date(text_col: str) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date, returning null for malformed or invalid dates."""
    return F.when(
        matches(text_col, r"\d{4}-\d\d-\d\d"), F.expr(f"try_cast({text_col} AS date)")
    )


def parse_iso_instant(text_col: str) -> Column:
    """Parse an ISO-8601 instant ending in ``Z``, truncated to microseconds. Return null for invalid input."""
    is_well_formed = matches(text_col, r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?Z")
    return F.when(
        is_well_formed,
        F.expr(f"try_cast(replace({text_col}, 'Z', '') AS timestamp_ntz)"),
    )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(timestamp: datetime) -> Column:
    """Build a UTC ``timestamp_ntz`` literal. Naive datetimes are treated as UTC."""
    utc = (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
    return F.expr(f"TIMESTAMP_NTZ '{utc.isoformat()}'")


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def offset_dates(dates: Collection[date], offsets: Collection[int]) -> set[date]:
    """Return the distinct dates obtained by shifting each date by each offset, in days."""
    return {day + timedelta(days=offset) for day in dates for offset in offsets}


def between_days(
    date_col: str, start_date: date | None, end_date: date | None
) -> Column:
    """Check whether a date is in an inclusive range. A ``None`` bound leaves that side unbounded."""
    predicates = [
        f"{date_col} {op} DATE '{bound}'"
        for op, bound in ((">=", start_date), ("<=", end_date))
        if bound
    ]
    return F.expr(" AND ".join(predicates) or "true")


def between_months(
    month_col: str, start_date: date | None, end_date: date | None
) -> Column:
    """Check whether a ``month_number`` overlaps an inclusive date range. Either side may be unbounded."""
    bounds = ((">=", start_date), ("<=", end_date))
    return F.expr(
        " AND ".join(
            f"{month_col} {op} {day.year * 100 + day.month}"
            for op, day in bounds
            if day
        )
        or "true"
    )


def on_days(date_col: str, dates: Collection[date] | None) -> Column:
    """Check whether a date is in ``dates``. ``None`` matches all dates.

    A min/max range predicate is added because only a range is pushed down to the scan of an unpartitioned table.
    """
    if not dates:
        return F.lit(dates is None)
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(dates))
    return between_days(date_col, min(dates), max(dates)) & F.expr(
        f"{date_col} IN ({date_literals})"
    )
