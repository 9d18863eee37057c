"""Parse raw console lines into typed log entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.times import parse_iso_instant

ENTRY_COLUMNS = (
    "request_id",
    "method",
    "endpoint",
    "status_code",
    "duration_ms",
    "logged_at",
    "user_id",
    "body",
)
_REQUIRED_COLUMNS = ENTRY_COLUMNS[:6]

_LINE_SCHEMA = (
    "struct<request_id: string, method: string, endpoint: string, status_code: int, duration_ms: bigint, "
    "timestamp: string, user_id: string, body: string, _end_of_line: string>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Parse each line into one row: typed fields for a valid entry, otherwise the raw text in ``corrupt_line``.

    Spark's JSON parser ignores trailing content after the first value. To accept only lines that are
    exactly one object, each is wrapped in an array and followed by a sentinel derived from the line's
    hash, which must be parsed as the second element.
    """
    sentinel = "CAST(xxhash64(line_text) AS string)"
    wrapped_json = F.expr(
        f"""concat('[', line_text, ',{{"_end_of_line":"', {sentinel}, '"}}]')"""
    )
    is_entry = " AND ".join(f"{column} IS NOT NULL" for column in _REQUIRED_COLUMNS)
    parsed = (
        lines.withColumn(
            "values",
            F.from_json(wrapped_json, f"array<{_LINE_SCHEMA}>", _STRICT_JSON_OPTIONS),
        )
        .selectExpr(
            *lines.columns,
            f"IF(get(values, 1)._end_of_line = {sentinel}, get(values, 0), NULL) AS entry",
        )
        .select(*lines.columns, "entry.*")
        .withColumn("logged_at", parse_iso_instant("timestamp"))
        # The generator blocks predicate pushdown, which would re-parse the line for each filter condition.
        .withColumn("is_entry", F.expr(f"explode(array({is_entry}))"))
    )
    return parsed.selectExpr(
        "line_id",
        "instance_id",
        "is_entry",
        *(f"IF(is_entry, {column}, NULL) AS {column}" for column in ENTRY_COLUMNS),
        "IF(is_entry, NULL, line_text) AS corrupt_line",
    )


def log_entries(lines: DataFrame) -> DataFrame:
    """Parse the lines and return only valid entries. Entries delivered more than once are not deduplicated."""
    return (
        parse_access_log(lines)
        .filter("is_entry")
        .select("line_id", "instance_id", *ENTRY_COLUMNS)
    )


def deduplicate_requests(entries: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``request_id``, keeping the given columns from each request's first line."""
    first_entry = F.expr(f"min_by(struct({', '.join(columns)}), line_id) AS first")
    return (
        entries.groupBy("request_id").agg(first_entry).select("request_id", "first.*")
    )
