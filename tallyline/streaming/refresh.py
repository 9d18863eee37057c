"""Streaming jobs that incrementally refresh stored metrics and cohorts as new and late events arrive.

Spark's state store holds each user's active days and the distinct (date, movie, user) keys of start events.
Historical events are read once, to bootstrap the state and compute daily totals. When a user's days change,
a batch retracts their previous contribution to the totals and adds the new one, without rereading old events.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.times import on_days, utc_now
from tallyline.operators.joins import union_by_name
from tallyline.operators.viewing import metrics, retention
from tallyline.operators.viewing.events import (
    IS_START,
    select_accepted_events,
    distinct_days,
)
from tallyline.plans.steps import open_output_store
from tallyline.sources.event_codec import decode_messages
from tallyline.sources.event_table import (
    ADDED_EVENTS,
    backfill,
    read_events,
    read_stored_events,
    table_name,
)
from tallyline.sources.metric_tables import MetricTables
from tallyline.sources.scratch import (
    materialize,
    materialize_concurrently,
    resolve_output_folder,
    scratch_scope,
)
from tallyline.sources.snapshots import Change, SnapshotStore, partitioned_by
from tallyline.sources.tables import Location
from tallyline.sources.topic import stream_messages
from tallyline.streaming.ingest import (
    decode_batch,
    build_ingest_change,
    filter_new_messages,
)
from tallyline.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    commit_batches,
    deduplicate_stream,
    stream_static_table,
)

_DAY_NUMBERS = range(retention.LAST_DAY_NUMBER + 1)
_MOVIE_KEY = ["event_date", "movie_id"]
_VIEWER_KEY = [*_MOVIE_KEY, "user_id"]
_DATE_PARTITIONED_WRITERS = dict.fromkeys(
    ["earlier_viewers", "movie_tallies"], partitioned_by("event_date")
)


def _sum_tallies(counts: list[DataFrame], *keys: str) -> DataFrame:
    df = union_by_name(counts)
    metric_cols = (name for name in df.columns if name not in keys)
    return df.groupBy(*keys).agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_cols)
    )


def _get_historical_visits(viewers: DataFrame) -> DataFrame:
    visits = viewers.withColumn("event_date", F.explode("active_days"))
    return visits.selectExpr(
        "user_id", "event_date", "event_date <=> cohort_date AS started"
    )


def _stream_changed_users(state: SnapshotStore, events: DataFrame) -> DataFrame:
    """Stream the current (``visits``) and previous (``former``) visits of users with a new active day or start date.

    Visits are deduplicated and tagged with the batch timestamp, which stays the same when a batch is replayed.
    The size of each user's list is therefore bounded by the number of calendar days.
    """
    new_visits = deduplicate_stream(
        events.selectExpr("user_id", "event_date", f"{IS_START} AS started")
    )
    return (
        union_by_name(
            [
                new_visits.withColumn("arrived", F.current_timestamp()),
                stream_static_table(state, "earlier_visits"),
            ]
        )
        .groupBy("user_id")
        .agg(F.expr("collect_list(struct(event_date, started, arrived)) AS visits"))
        .selectExpr(
            "visits",
            "filter(visits, visit -> NOT visit.arrived <=> current_timestamp()) AS former",
        )
        .filter("size(former) < size(visits)")
    )


def _compute_visit_deltas(users: DataFrame) -> list[DataFrame]:
    """Return count deltas that retract these users' previous visits and add their current ones."""

    def compute_signed_counts(visits_col: str, sign: int) -> DataFrame:
        viewers = users.selectExpr(
            f"array_min(filter({visits_col}, visit -> visit.started).event_date) AS cohort_date",
            f"array_distinct({visits_col}.event_date) AS active_days",
        )
        return retention.aggregate_activity_counts(viewers, _DAY_NUMBERS, sign)

    return [compute_signed_counts("former", -1), compute_signed_counts("visits", 1)]


def _initialize_metrics(tables: MetricTables, events: DataFrame) -> Change:
    """Publish historical metrics, including days with no events, and build the stream's initial state."""
    viewers, views = materialize_concurrently(
        retention.viewer_days(events),
        events.filter(IS_START).groupBy(_VIEWER_KEY).agg(F.count("*").alias("views")),
    )
    counts = [
        retention.aggregate_activity_counts(viewers, _DAY_NUMBERS),
        metrics.aggregate_view_counts(events, ["event_date"]),
    ]
    daily_totals, movie_totals = materialize_concurrently(
        _sum_tallies(counts, "event_date"),
        _sum_tallies(
            [views.selectExpr(*_MOVIE_KEY, "1 AS viewers", "views")], *_MOVIE_KEY
        ),
    )
    tables.publish(
        metrics.build_metric_rows(
            daily_totals, metrics.rank_movies(movie_totals, ["event_date"])
        ),
        utc_now(),
        must_export=True,
    )
    summaries = {
        "earlier_visits": _get_historical_visits(viewers),
        "earlier_viewers": views[_VIEWER_KEY],
        "day_sums": daily_totals,
    }
    return Change(
        replace={**summaries, "movie_tallies": movie_totals},
        writers=_DATE_PARTITIONED_WRITERS,
    )


def _refresh_metrics(
    state: SnapshotStore, tables: MetricTables, events: DataFrame, batch: DataFrame
) -> Change:
    counts = [
        *_compute_visit_deltas(batch.filter("kind = 'user'")),
        metrics.aggregate_view_counts(events, ["event_date"]),
    ]
    daily_deltas = materialize(_sum_tallies(counts, "event_date"))
    metric_cols = [
        "events",
        *(f"retained_d{day_number}" for day_number in (0, *retention.RATE_DAY_NUMBERS)),
    ]
    affected_days = distinct_days(
        daily_deltas.filter(" OR ".join(f"{name} != 0" for name in metric_cols))
    )
    is_affected = on_days("event_date", affected_days)

    batch_viewers = batch.filter("kind = 'viewer'")[_VIEWER_KEY]
    # The semi-join lets Spark broadcast a small batch and avoid shuffling the historical viewers.
    known_viewers = (
        state.read("earlier_viewers")
        .filter(is_affected)
        .join(batch_viewers, _VIEWER_KEY, "left_semi")
    )
    new_viewers = (
        batch_viewers.filter(is_affected)
        .join(known_viewers, _VIEWER_KEY, "left_anti")
        .selectExpr(*_MOVIE_KEY, "1 AS viewers")
    )
    daily_totals, movie_deltas = materialize_concurrently(
        _sum_tallies([daily_deltas, state.read("day_sums")], "event_date"),
        _sum_tallies(
            [
                new_viewers,
                events.filter(IS_START).selectExpr(*_MOVIE_KEY, "1 AS views"),
            ],
            *_MOVIE_KEY,
        ),
    )
    movie_totals = _sum_tallies(
        [movie_deltas, state.read("movie_tallies").filter(is_affected)], *_MOVIE_KEY
    )
    metric_rows = metrics.build_metric_rows(
        daily_totals, metrics.rank_movies(movie_totals, ["event_date"]), affected_days
    )
    tables.publish(metric_rows, utc_now(), must_export=True)
    return Change(
        {"day_sums": daily_totals},
        {"movie_tallies": movie_deltas},
        writers=_DATE_PARTITIONED_WRITERS,
    )


def stream_refresh_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic: Location | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Refresh the daily metrics, their history and their exports from the topic, and return the metrics.

    Besides updating its own dates, a batch corrects retention for earlier stored dates when their users
    return, or when a late-arriving first view moves a user to another cohort. The job also ingests the
    topic into a table under ``output_dir`` that extends the data directory's events. Messages already
    included in those events are not counted again.
    """
    store = open_output_store(spark, output_dir, "refresh-metrics", data_dir)
    tables, state = MetricTables(spark, store.root), SnapshotStore(
        spark, f"{store.root}/metric_stream"
    )
    if not state.version:
        if table_name(store) and not table_name(SnapshotStore(spark, data_dir)):
            backfill(store)
        store.commit(Change())
        # Snapshot the current events and ingested message keys as the historical baseline.
        state = SnapshotStore(spark, state.root, store.root)
        with scratch_scope(spark):
            state.commit(_initialize_metrics(tables, read_stored_events(state)))

    messages = stream_messages(spark, data_dir, topic, pace.source_options)
    events = select_accepted_events(decode_messages(messages.select("payload")))
    branches = {
        "message": messages,
        "user": _stream_changed_users(state, events),
        "viewer": deduplicate_stream(events.filter(IS_START)[_VIEWER_KEY]),
    }

    def refresh(batch: DataFrame) -> Change:
        decoded = decode_batch(batch.filter("kind = 'message'")[messages.columns])
        store.commit(build_ingest_change(store, decoded, new_table=ADDED_EVENTS))
        return _refresh_metrics(
            state,
            tables,
            select_accepted_events(filter_new_messages(state, decoded)),
            batch,
        )

    stream = union_by_name(
        df.withColumn("kind", F.lit(kind)) for kind, df in branches.items()
    )
    commit_batches(stream, state, "day_sums", refresh, pace, stateful=True)
    return tables.metrics().drop("computed_at")


def _refresh_cohorts(
    tables: MetricTables, counts: list[DataFrame], previous_totals: list[DataFrame]
) -> Change:
    daily_deltas = materialize(_sum_tallies(counts, "event_date"))
    affected_days = distinct_days(
        daily_deltas.filter(
            " OR ".join(f"retained_d{day_number} != 0" for day_number in _DAY_NUMBERS)
        )
    )
    daily_totals = _sum_tallies([daily_deltas, *previous_totals], "event_date")
    cells = retention.build_retention_cells(
        daily_totals.filter(on_days("event_date", affected_days)), _DAY_NUMBERS
    )
    tables.replace_cohorts(cells, on_days("cohort_date", affected_days), utc_now())
    return Change({"day_sums": daily_totals})


def stream_refresh_cohorts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic: Location | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Refresh the retention matrix from the topic and return its current cells.

    When a cell loses its last user, a zero-user version is written as a tombstone to hide it from readers.
    """
    root = resolve_output_folder(spark, output_dir, "refresh-cohorts")
    tables = MetricTables(spark, root)
    state = SnapshotStore(spark, f"{root}/cohort_stream")
    if not state.version:
        with scratch_scope(spark):
            viewers = materialize(retention.viewer_days(read_events(spark, data_dir)))
            initial_change = _refresh_cohorts(
                tables, [retention.aggregate_activity_counts(viewers, _DAY_NUMBERS)], []
            )
            state.commit(
                initial_change
                | Change({"earlier_visits": _get_historical_visits(viewers)})
            )

    def refresh(users: DataFrame) -> Change:
        return _refresh_cohorts(
            tables, _compute_visit_deltas(users), [state.read("day_sums")]
        )

    payloads = stream_messages(spark, data_dir, topic, pace.source_options).select(
        "payload"
    )
    users = _stream_changed_users(
        state, select_accepted_events(decode_messages(payloads))
    )
    commit_batches(users, state, "day_sums", refresh, pace, stateful=True)
    return tables.newest_cohorts().drop("computed_at")
