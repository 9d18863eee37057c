"""The viewing-event table: Parquet, partitioned by day or month, and clustered by user within each partition.

Every load is range-partitioned and sorted by user and time. Min/max statistics on files, row groups and
pages, together with a bloom filter, let Parquet skip nearly all rows when filtering on a few users.
"""

from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.times import between_days, between_months, month_number
from tallyline.operators.joins import lookup, union_by_name
from tallyline.schemas import TABLE_SCHEMAS, column_names
from tallyline.sources.snapshots import Change, SnapshotStore
from tallyline.sources.tables import read_if_present

EVENT_COLUMNS = (*column_names("movie_events"), "event_date")
FILE_SORT_COLUMNS = ("user_id", "event_time")
DAY, MONTH = "day", "month"
# The full table, or only the events added since the ``movie_events`` dump, so a stream need not copy the history.
EVENTS, ADDED_EVENTS = "events", "added_events"
# Maximum number of user IDs to push down to the scan. With more, few pages could be skipped.
MAX_PUSHDOWN_USERS = 500

_PARQUET_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.row.count.limit": 1000,
    "parquet.bloom.filter.enabled#user_id": True,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.candidates.number#user_id": 10,
}


def with_event_date(events: DataFrame) -> DataFrame:
    """Add the UTC date of each event."""
    return events.selectExpr("*", "CAST(event_time AS date) AS event_date")


def write_clustered(events: DataFrame, path: str) -> None:
    """Write events partitioned by ``event_month`` if present, else by date. High-volume users are split by time."""
    partition_column = (
        "event_month" if "event_month" in events.columns else "event_date"
    )
    sort_columns = [partition_column, *FILE_SORT_COLUMNS]
    clustered = events.repartitionByRange(
        *sort_columns, "event_id"
    ).sortWithinPartitions(*sort_columns)
    clustered.write.options(**_PARQUET_OPTIONS).partitionBy(partition_column).parquet(
        path
    )


def table_name(store: SnapshotStore) -> str | None:
    """Return the name of the store's event table, or None if it has none."""
    return next(filter(store.holds, (EVENTS, ADDED_EVENTS)), None)


def get_partition_period(store: SnapshotStore) -> str | None:
    name = table_name(store)
    return name and (MONTH if "event_month" in store.read(name).columns else DAY)


def _to_table_layout(events: DataFrame, period: str, *extra_columns: str) -> DataFrame:
    if period not in (DAY, MONTH):
        raise ValueError(f"events are partitioned by {DAY} or {MONTH}, not by {period}")
    month_columns = (
        [month_number("event_date").alias("event_month")] if period == MONTH else []
    )
    return events.select(*EVENT_COLUMNS, *extra_columns, *month_columns)


def append_events(
    store: SnapshotStore, events: DataFrame, period: str = DAY, new_table: str = EVENTS
) -> Change:
    """Return a change that appends events without deduplicating them.

    ``period`` and ``new_table`` only apply to the initial load.
    """
    name = table_name(store) or new_table
    df = _to_table_layout(
        events.withColumn("copies", F.expr("1L")),
        get_partition_period(store) or period,
        "copies",
    )
    return Change(append={name: df}, writers={name: write_clustered})


def backfill(store: SnapshotStore, period: str = DAY) -> None:
    """Load the ``movie_events`` dump into the table, unless it is already included."""
    if not store.marks.get("backfilled") and table_name(store) != ADDED_EVENTS:
        dump = with_event_date(store.read("movie_events"))
        store.commit(
            append_events(store, dump, period) | Change(marks={"backfilled": 1})
        )


def replace_events(
    store: SnapshotStore,
    events: DataFrame,
    period: str | None = None,
    has_dump: bool = False,
) -> None:
    """Atomically overwrite the table with ``events``, which must have a ``copies`` column."""
    df = _to_table_layout(
        events, period or get_partition_period(store) or DAY, "copies"
    )
    marks = {"backfilled": 1} if has_dump or not store.holds(EVENTS) else {}
    store.commit(
        Change(replace={EVENTS: df}, writers={EVENTS: write_clustered}, marks=marks)
    )


def compact(store: SnapshotStore, period: str | None = None) -> DataFrame:
    """Deduplicate identical rows, unless nothing has changed since the last compaction.

    Return the distinct rows, with ``copies`` counting their occurrences before this call.
    """
    is_compact = store.marks.get("compacted") == store.writes(EVENTS) and period in (
        None,
        get_partition_period(store),
    )
    if not is_compact:
        replace_events(
            store,
            read_stored_events(store)
            .groupBy(*EVENT_COLUMNS)
            .agg(F.count("*").alias("copies")),
            period,
        )
    if not is_compact or store.is_unsaved:
        store.commit(Change(marks={"compacted": store.writes(EVENTS)}))
    return store.read(EVENTS).selectExpr(
        *EVENT_COLUMNS, "1L AS copies" if is_compact else "copies"
    )


def read_stored_events(
    store: SnapshotStore, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Read events in an inclusive date range, with partition pruning.

    If the full table does not exist, read the dump plus any added events.
    """
    dfs = [] if store.holds(EVENTS) else [with_event_date(store.read("movie_events"))]
    if name := table_name(store):
        df = store.read(name)
        if "event_month" in df.columns:
            df = df.filter(between_months("event_month", first_day, last_day))
        dfs.append(df.select(*EVENT_COLUMNS))
    return union_by_name(dfs).filter(between_days("event_date", first_day, last_day))


def read_events(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
    event_types: Sequence[str] | None = None,
) -> DataFrame:
    """Read the events in ``data_dir`` with their ``event_date``, optionally filtered by date range and event type."""
    events = read_stored_events(SnapshotStore(spark, data_dir), first_day, last_day)
    return (
        events
        if event_types is None
        else events.filter(F.col("event_type").isin(*event_types))
    )


def _any_of(predicates: Sequence[Column]) -> Column:
    return (
        predicates[0]
        if len(predicates) == 1
        else _any_of(predicates[::2]) | _any_of(predicates[1::2])
    )


def filter_events_by_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """Filter events by ``users.user_id``, using predicate pushdown for a few users and a semi join otherwise."""
    users = users.select("user_id").dropna().distinct()
    user_ids = [user_id for (user_id,) in users.limit(MAX_PUSHDOWN_USERS + 1).collect()]
    if len(user_ids) > MAX_PUSHDOWN_USERS:
        return lookup(events, users, "user_id", "left_semi").select(events.columns)
    # An IN list above this threshold is only checked against Parquet statistics as a single min/max range.
    batch_size = max(
        int(
            events.sparkSession.conf.get("spark.sql.parquet.pushdown.inFilterThreshold")
        ),
        1,
    )
    return events.filter(
        _any_of(
            [
                F.lit(False),
                *(
                    F.col("user_id").isin(*batch)
                    for batch in batched(user_ids, batch_size)
                ),
            ]
        )
    )


def read_with_partner_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored events with any partner events in ``data_dir`` or a folder it was initialized from."""
    store = SnapshotStore(spark, data_dir)
    partner_events = read_if_present(
        spark, store.input_path("partner_events"), TABLE_SCHEMAS["partner_events"]
    )
    return read_stored_events(store).unionByName(
        with_event_date(partner_events).select(*EVENT_COLUMNS)
    )
