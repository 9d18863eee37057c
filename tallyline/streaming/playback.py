"""Streaming jobs for playback sessions and view completions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.times import on_days
from tallyline.operators.joins import lookup, shuffled_lookup
from tallyline.operators.viewing import playback
from tallyline.operators.viewing.events import (
    IS_FINISH,
    IS_START,
    distinct_days,
    deduplicate_events,
)
from tallyline.operators.viewing.playback import VIEWING
from tallyline.sources.event_table import with_event_date
from tallyline.sources.scratch import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
)
from tallyline.sources.snapshots import Change, SnapshotStore, partitioned_by
from tallyline.sources.tables import stream_table
from tallyline.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    commit_batches,
    deduplicate_stream,
)

# Up to this many spans, a batch's viewing keys may be broadcast to avoid shuffling the stored spans.
_SPAN_COUNT_THRESHOLD = 100_000


def _extend_playbacks(
    store: SnapshotStore, gap_seconds: int, new_events: DataFrame
) -> Change:
    """Build a change that appends spans for previously unseen events and upserts all sessions for their viewing keys."""
    merge = partial(
        playback.merge_spans, gap_seconds=gap_seconds, details=playback.SPAN_DETAILS
    )
    new_spans, stats = materialize_with_metrics(
        merge(playback.event_spans(new_events)), spans="count(*)"
    )
    merged = new_spans
    if store.holds("playback_spans"):
        # Wrap the key columns in a struct to make the join null-safe.
        key = F.struct(*VIEWING).alias("viewing")
        join_fn = lookup if stats["spans"] <= _SPAN_COUNT_THRESHOLD else shuffled_lookup
        existing = join_fn(
            store.read("playback_spans").select("*", key),
            new_spans.select(key),
            "viewing",
            "left_semi",
        )
        merged = merge(new_spans.unionByName(existing.drop("viewing")))
    playbacks_change = Change.upsert(
        "playbacks", playback.describe_playbacks(merged), VIEWING
    )
    return playbacks_change | Change(append={"playback_spans": new_spans})


def stream_playback_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    gap_seconds: int = playback.PLAYBACK_GAP_SECONDS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally sessionize the event stream and return the playbacks table.

    Streaming session windows require a watermark, which would drop late events. Instead, each batch is
    reduced to spans, which are stored in ``playback_spans`` and merged with existing spans for the same
    viewing key. An arbitrarily late event can extend a session at either end or merge two sessions.
    """
    store = SnapshotStore(spark, resolve_output_folder(spark, output_dir, "playbacks"))
    events = stream_table(spark, data_dir, "movie_events", pace.source_options).filter(
        playback.IS_PLAYBACK
    )
    build_change = partial(_extend_playbacks, store, gap_seconds)
    commit_batches(
        deduplicate_stream(events, "event_id"),
        store,
        "playbacks",
        build_change,
        pace,
        stateful=True,
    )
    return store.read("playbacks")


def _match_starts(
    store: SnapshotStore, within_seconds: int, batch: DataFrame
) -> Change:
    new_events = events = materialize(
        with_event_date(deduplicate_events(batch, *VIEWING, "event_type", "event_time"))
    )
    if store.holds("starts_and_finishes"):
        bounds = (
            f"date(timestampadd(SECOND, {offset}, event_time))"
            for offset in (-within_seconds, within_seconds)
        )
        days = distinct_days(
            new_events.selectExpr(
                f"explode(sequence({', '.join(bounds)})) AS event_date"
            )
        )
        existing = store.read("starts_and_finishes").filter(on_days("event_date", days))
        events = materialize(
            new_events.unionByName(
                lookup(
                    existing,
                    new_events.select(*VIEWING).distinct(),
                    VIEWING,
                    "left_semi",
                )
            )
        )
    completions = playback.view_completions(events, within_seconds).withColumn(
        "event_date", F.to_date("started_at")
    )
    appends = {"starts_and_finishes": new_events, "completions": completions}
    return Change(
        append=appends, writers=dict.fromkeys(appends, partitioned_by("event_date"))
    )


def stream_view_completions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    within_seconds: int = playback.FINISH_WITHIN_SECONDS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Match each start event in the stream to its finish and return all starts, including unmatched ones.

    Each batch recomputes the matches for its viewing keys on the dates around its events. Additional finish
    events can only make a match earlier, so readers take the earliest finish for each start.
    """
    store = SnapshotStore(
        spark, resolve_output_folder(spark, output_dir, "completions")
    )
    events = stream_table(spark, data_dir, "movie_events", pace.source_options).filter(
        f"{IS_START} OR {IS_FINISH}"
    )
    commit_batches(
        events,
        store,
        "completions",
        partial(_match_starts, store, within_seconds),
        pace,
    )
    return (
        store.read("completions")
        .groupBy("event_id", "user_id", "movie_id", "started_at")
        .agg(
            F.min("finished_at").alias("finished_at"),
            F.min("seconds_to_finish").alias("seconds_to_finish"),
        )
    )
