"""Jobs that read and write the event topic and the event table."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.ids import request_uuid
from tallyline.operators.joins import union_by_name
from tallyline.operators.validation import split_valid
from tallyline.operators.viewing import events as event_ops
from tallyline.plans.steps import open_output_store
from tallyline.session import run_concurrently
from tallyline.sources import event_table
from tallyline.sources.event_codec import (
    WIRE_FIELDS,
    decode_messages,
    encode_event,
    event_id_prefix_bytes,
)
from tallyline.sources.event_table import EVENT_COLUMNS
from tallyline.sources.scratch import materialize, resolve_output_folder
from tallyline.sources.snapshots import SnapshotStore
from tallyline.sources.tables import (
    Location,
    append_new,
    read_requests,
    read_table,
    create_local_dataframe,
)
from tallyline.sources.topic import read_topic, write_topic

_SUBMITTED_COLUMNS = (
    "seq",
    "requested_at",
    "user_id",
    "movie_id",
    "event_type",
    "device_type",
    "session_id",
    "progress_seconds",
)


def publish_requests(requests: DataFrame, topic: Location, root: str) -> DataFrame:
    """Publish valid events to the topic, quarantine invalid ones, and return all with their validation results."""
    validated = event_ops.validate_events(requests.select(*_SUBMITTED_COLUMNS))
    valid, rejected = split_valid(validated)
    messages = event_ops.add_event_metadata(valid).select(
        "seq",
        "requested_at",
        F.col("user_id").alias("msg_key"),
        encode_event().alias("payload"),
    )
    writes = [
        partial(write_topic, messages, topic, f"{root}/sent_requests"),
        partial(append_new, rejected, f"{root}/rejected_events", ["seq"]),
    ]
    run_concurrently(requests.sparkSession, writes)
    return validated


def publish_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: Location | None = None,
    topic: Location | None = None,
) -> DataFrame:
    """Validate submitted events and publish them as protobuf messages keyed by user.

    Requests are read from ``source``, which defaults to the data folder. Returns one row per request with its
    invalid fields or its message as read back from the topic. Other messages in the topic are not decoded.
    """
    root = resolve_output_folder(spark, output_dir, "publish")
    topic = topic or Location(f"{root}/topic")
    submitted = read_requests(spark, data_dir, "PUBLISH_EVENT", source=source)
    validated = publish_requests(submitted, topic, root)
    requests = validated.select(
        "seq", "bad_fields", request_uuid("event").cast("binary").alias("uuid")
    )
    messages = read_topic(spark, topic).select(
        event_id_prefix_bytes().alias("uuid"), "msg_key", "payload"
    )
    published = decode_messages(
        messages.join(requests, "uuid", "left_semi").distinct(), check_time=False
    )
    return requests.join(published, "uuid", "left").select(
        "seq", "bad_fields", "msg_key", "payload", *WIRE_FIELDS
    )


def decode_event_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode a topic dump into ``decoded_events`` and ``rejected_messages`` and return one row per message."""
    root = resolve_output_folder(spark, output_dir, "decode")
    key_columns = ["partition_no", "msg_offset"]
    decoded = materialize(
        decode_messages(read_table(spark, data_dir, "event_messages"))
    )
    splits = {
        "decoded_events": decoded.filter("reject_reason IS NULL").select(
            *key_columns, *WIRE_FIELDS
        ),
        "rejected_messages": event_ops.rejected_messages(decoded),
    }
    stored = run_concurrently(
        spark,
        [
            partial(append_new, df, f"{root}/{name}", key_columns)
            for name, df in splits.items()
        ],
    )
    return union_by_name(stored).select(*key_columns, "reject_reason", *WIRE_FIELDS)


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, resent and late messages per topic partition and day."""
    return event_ops.topic_health(
        decode_messages(read_table(spark, data_dir, "event_messages").drop("msg_key"))
    )


def _ensure_event_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, period: str | None
) -> SnapshotStore:
    """Return a store whose event table is partitioned by ``period``, or by any period if it is ``None``.

    Reuses the data folder's table if it matches; otherwise backfills or repartitions in the output folder.
    """
    store = SnapshotStore(spark, data_dir)
    if not (current_period := event_table.get_partition_period(store)):
        store = open_output_store(spark, output_dir, "backfill", data_dir)
        event_table.backfill(store, period or event_table.DAY)
    elif period not in (None, current_period):
        store = open_output_store(spark, output_dir, "backfill", data_dir)
    if period not in (None, event_table.get_partition_period(store)):
        event_table.replace_events(
            store,
            event_table.read_stored_events(store).withColumn("copies", F.expr("1L")),
            period,
        )
    return store


def _resolve_date_range(
    store: SnapshotStore, *bounds: date | int | None
) -> list[date | None]:
    """Resolve range bounds to dates, treating integers as day offsets from the last event day."""
    has_offset = any(isinstance(bound, int) for bound in bounds)
    latest_day = (
        event_ops.last_event_day(event_table.read_stored_events(store))
        if has_offset
        else None
    )
    return [
        latest_day + timedelta(days=bound) if isinstance(bound, int) else bound
        for bound in bounds
    ]


def scan_event_range(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_day: date | int | None = -13,
    last_day: date | int | None = -1,
    event_types: Sequence[str] | None = ("VIEW_STARTED", "VIEW_FINISHED"),
    period: str | None = None,
) -> DataFrame:
    """Return events filtered by date range and type, backfilling the partitioned event table if it is missing.

    Integer bounds are day offsets from the last event day; ``None`` disables that bound or the type filter.
    The partition ``period`` is day or month. By default an existing table keeps its period and a new one uses day.
    """
    store = _ensure_event_table(spark, data_dir, output_dir, period)
    return event_table.read_events(
        spark, store.root, *_resolve_date_range(store, first_day, last_day), event_types
    )


def fetch_viewer_histories(
    table_dir: str,
    users: DataFrame,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return the numbered events for each ``user_id`` in ``users`` from the event table in ``table_dir``.

    Partitions outside the date range are pruned. For a small set of users, most non-matching rows are skipped too.
    """
    events = event_table.read_events(users.sparkSession, table_dir, first_day, last_day)
    return event_ops.build_viewer_histories(
        event_table.filter_events_by_users(events, users)
    )


def lookup_viewer_histories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    users: Sequence[str] | None = None,
    first_day: date | int | None = -27,
    last_day: date | int | None = 0,
    period: str | None = event_table.MONTH,
) -> DataFrame:
    """Fetch viewer histories, first building the partitioned event table (monthly by default) if needed.

    ``users`` defaults to all users who submitted events. See ``scan_event_range`` for date bounds and ``period``.
    """
    store = _ensure_event_table(spark, data_dir, output_dir, period)
    if users is None:
        users_df = read_requests(spark, data_dir, "PUBLISH_EVENT")
    else:
        users_df = create_local_dataframe(spark, list(zip(users)), "user_id string")
    return fetch_viewer_histories(
        store.root, users_df, *_resolve_date_range(store, first_day, last_day)
    )


def compact_event_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: str | None = None,
) -> DataFrame:
    """Deduplicate the event table and return each event with its original row count in ``copies``.

    Readers switch to the new version atomically. Without ``output_dir``, an existing event table is compacted in
    place. A raw dump is merged with any events already in the output folder. ``period`` changes the partitioning.
    """
    source = SnapshotStore(spark, data_dir)
    if event_table.table_name(source):
        return event_table.compact(
            SnapshotStore(spark, output_dir or data_dir, data_dir), period
        )
    store = open_output_store(spark, output_dir, "compact", data_dir)
    event_dfs = [
        event_table.read_stored_events(source).withColumn("is_dumped", F.lit(True))
    ]
    event_dfs += (
        [event_table.read_stored_events(store)] if event_table.table_name(store) else []
    )
    deduplicated = (
        union_by_name(event_dfs)
        .groupBy(*EVENT_COLUMNS)
        .agg(F.count("is_dumped").alias("copies"))
    )
    event_table.replace_events(store, deduplicated, period, has_dump=True)
    return (
        store.read(event_table.EVENTS)
        .filter("copies > 0")
        .select(*EVENT_COLUMNS, "copies")
    )
