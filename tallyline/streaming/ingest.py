"""Streaming ingestion into the event table.

The keys of ingested messages are committed atomically with their events. Each message is therefore appended
exactly once, whichever job or checkpoint delivers it, even in a store seeded from another.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.times import epoch_micros
from tallyline.operators.viewing.events import select_accepted_events, rejected_messages
from tallyline.operators.viewing.metrics import engagement, top_movies_daily
from tallyline.plans.steps import open_output_store
from tallyline.plans.viewing.events import publish_requests
from tallyline.sources import event_table
from tallyline.sources.event_codec import decode_messages
from tallyline.sources.scratch import materialize, resolve_output_folder
from tallyline.sources.snapshots import Change, SnapshotStore
from tallyline.sources.tables import Location, read_requests, stream_table
from tallyline.sources.topic import stream_messages
from tallyline.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    commit_batches,
    deduplicate_stream,
)

# The digest distinguishes messages from different topics that have the same offset and timestamp.
_MESSAGE_KEY = ["appended_micros", "msg_offset", "digest"]


def decode_batch(messages: DataFrame) -> DataFrame:
    """Decode and materialize a batch of messages, keeping the payload only for rejected ones."""
    keyed = messages.withColumns(
        {
            "appended_micros": F.coalesce(epoch_micros("appended_at"), F.lit(0)),
            "digest": F.xxhash64("partition_no", "msg_key", "payload"),
        }
    )
    payload_expr = "IF(reject_reason IS NULL, NULL, payload) AS payload"
    return materialize(
        decode_messages(keyed).selectExpr("* EXCEPT (payload)", payload_expr)
    )


def filter_new_messages(store: SnapshotStore, decoded: DataFrame) -> DataFrame:
    """Return the messages not yet ingested. Predicate pushdown skips stored keys older than the entire batch."""
    if not store.holds("ingested_messages"):
        return decoded
    min_appended_micros = decoded.agg(F.min("appended_micros")).first()[0]
    recent_keys = store.read("ingested_messages").filter(
        F.col("appended_micros") >= min_appended_micros
    )
    return materialize(decoded.join(recent_keys, _MESSAGE_KEY, "left_anti"))


def build_ingest_change(
    store: SnapshotStore, decoded: DataFrame, **table_options: str
) -> Change:
    """Build a change that appends valid events from new messages and quarantines the rejected ones."""
    new_messages = filter_new_messages(store, decoded)
    if store.holds("ingested_messages") and new_messages.isEmpty():
        return Change()
    appends = {
        "quarantine": rejected_messages(new_messages),
        "ingested_messages": new_messages.select(_MESSAGE_KEY),
    }
    return event_table.append_events(
        store, select_accepted_events(new_messages), **table_options
    ) | Change(append=appends)


def ingest_event_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic: Location | None = None,
    checkpoint: str | None = None,
    period: str = event_table.DAY,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest the event topic into the event table under ``output_dir`` and return that table.

    A new table is partitioned by ``period`` (day or month). Duplicate and late events are all kept. Invalid
    messages go to ``quarantine`` with their topic position, payload and rejection reason.
    """
    store = open_output_store(spark, output_dir, "ingest", data_dir)

    def build_change(batch: DataFrame) -> Change:
        return build_ingest_change(store, decode_batch(batch), period=period)

    messages = stream_messages(spark, data_dir, topic, pace.source_options)
    commit_batches(messages, store, "ingest", build_change, pace, checkpoint=checkpoint)
    return event_table.read_stored_events(store)


def publish_and_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic: Location | None = None,
) -> DataFrame:
    """Publish the submitted events to the topic, ingest them, and return the event table."""
    root = resolve_output_folder(spark, output_dir, "publish-and-ingest")
    topic = topic or Location(f"{root}/topic")
    publish_requests(read_requests(spark, data_dir, "PUBLISH_EVENT"), topic, root)
    return ingest_event_stream(
        spark, data_dir, root, topic=topic, checkpoint=f"{root}/checkpoints/submitted"
    )


def ingest_compact_and_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Load backfilled, streamed and submitted events into one table, compact it, and build a daily report.

    Returns each day's top movies with that day's user and event counts. ``output_dir`` can then be used as
    the data directory for any other viewing job.
    """
    store = open_output_store(spark, output_dir, "viewing", data_dir)
    event_table.backfill(store)
    ingest_event_stream(spark, data_dir, store.root, pace=pace)
    publish_and_ingest(spark, data_dir, store.root)
    events = event_table.compact(SnapshotStore(spark, store.root))
    totals = engagement(events).selectExpr(
        "event_date", "users AS day_users", "events AS day_events"
    )
    return top_movies_daily(events).join(totals, "event_date")


def stream_dedup_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append events deduplicated by ``event_id``, however late a duplicate arrives, and return the table."""
    store = SnapshotStore(spark, resolve_output_folder(spark, output_dir, "dedup"))
    table = "distinct_events"

    def build_change(unique_events: DataFrame) -> Change:
        dated_events = event_table.with_event_date(unique_events)
        return Change(
            append={table: dated_events}, writers={table: event_table.write_clustered}
        )

    events = stream_table(spark, data_dir, "movie_events", pace.source_options)
    commit_batches(
        deduplicate_stream(events, "event_id"),
        store,
        table,
        build_change,
        pace,
        stateful=True,
    )
    return store.read(table)
