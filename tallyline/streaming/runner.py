"""Helpers for idempotent micro-batch processing."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.session import register_module_by_value
from tallyline.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from tallyline.sources.snapshots import Change, SnapshotStore
from tallyline.sources.tables import empty_table

register_module_by_value(__name__)

# RocksDB keeps state on executor disks, and changelog checkpointing uploads only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    If ``every`` is set, e.g. to ``"1 minute"``, the query runs until stopped; otherwise it ends after
    processing all available data. ``files_per_batch`` limits the micro-batch size for file sources.
    """

    every: str | None = None
    files_per_batch: int | None = None

    @property
    def source_options(self) -> dict[str, str]:
        return (
            {"maxFilesPerTrigger": str(self.files_per_batch)}
            if self.files_per_batch
            else {}
        )


AVAILABLE_NOW = Pace()


@contextmanager
def _temporary_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings, since a query copies the session config at startup."""
    with _start_lock:
        unset_keys = [
            name for name in STATE_SETTINGS if spark.conf.get(name, None) is None
        ]
        for name in unset_keys:
            spark.conf.set(name, STATE_SETTINGS[name])
        try:
            yield
        finally:
            for name in unset_keys:
                spark.conf.unset(name)


def run_batches(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, str, int], object],
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Call ``handler`` with the rows, query ID and batch ID of each micro-batch.

    Aggregations emit only the rows updated by the batch. A batch may be replayed after a restart.
    """
    spark = stream.sparkSession

    def handle_batch(rows: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            handler(
                rows,
                spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                batch_id,
            )

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(handle_batch)
        .trigger(**trigger)
    )
    with _temporary_state_settings(spark):
        query = writer.option("checkpointLocation", checkpoint).start()
    query.awaitTermination()


def commit_batches(
    stream: DataFrame,
    store: SnapshotStore,
    name: str,
    build_change: Callable[[DataFrame], Change],
    pace: Pace = AVAILABLE_NOW,
    *,
    stateful: bool = False,
    checkpoint: str | None = None,
) -> None:
    """Commit one change per micro-batch, exactly once. If no batch has ever run, commit an empty batch.

    Batches of a ``stateful`` stream are materialized once, even on replay, because evaluating them updates
    the state store. If a change appends to ``late_for_<name>``, the query fails after committing it.
    """

    def commit(rows: DataFrame, query_id: str, batch_id: int) -> None:
        if stateful:
            rows = materialize(rows, reader=store.spark)
        if batch_id <= store.marks.get(query_id, -1):
            return
        change = build_change(rows)
        store.commit(change | Change(marks={query_id: batch_id, name: 1}))
        if late_rows := change.append.get(f"late_for_{name}"):
            late_count, high_water_mark = late_rows.selectExpr(
                "count(*)", "max(overtaken_by)"
            ).first()
            raise ValueError(
                f"{late_count} rows arrived after {high_water_mark} had been applied. They are set aside in "
                f"late_for_{name}; start the stream again to go on without them."
            )

    run_batches(stream, checkpoint or f"{store.root}/checkpoints/{name}", commit, pace)
    if name not in store.marks:
        with scratch_scope(store.spark):
            store.commit(
                build_change(empty_table(store.spark, stream.schema))
                | Change(marks={name: 1})
            )


def split_late_rows(
    rows: DataFrame,
    store: SnapshotStore,
    name: str,
    order: str,
    mark_predicates: Mapping[str, str],
) -> tuple[DataFrame, Change]:
    """Return a batch's on-time rows and a change that quarantines late rows and advances the high-water marks.

    ``mark_predicates`` maps each high-water mark's name to a SQL predicate selecting the rows it applies to.
    A row is late if its ``order`` value is at or below an applicable mark.
    """
    late_exprs = [
        f"IF({predicate} AND {order} <= {store.marks[mark]}, '{order} {store.marks[mark]}', NULL)"
        for mark, predicate in mark_predicates.items()
        if mark in store.marks
    ]
    rows = rows.withColumn(
        "overtaken_by", F.coalesce(*map(F.expr, [*late_exprs, "string(NULL)"]))
    )
    rows, stats = materialize_with_metrics(
        rows, late="count(overtaken_by)", last=f"max({order})"
    )
    batch_max = stats["last"]
    return rows.filter("overtaken_by IS NULL").drop("overtaken_by"), Change(
        append=(
            {f"late_for_{name}": rows.filter("overtaken_by IS NOT NULL")}
            if stats["late"]
            else {}
        ),
        marks={
            mark: max(batch_max, store.marks.get(mark, batch_max))
            for mark in mark_predicates
            if batch_max is not None
        },
    )


def deduplicate_stream(stream: DataFrame, *key: str) -> DataFrame:
    """Deduplicate a stream by ``key`` (all columns by default), keeping the first row to arrive.

    Streaming deduplication has no map-side combine, so identical rows are first dropped within each Arrow
    batch. This prevents a heavily duplicated row from causing task skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key or stream.columns)
    )


def read_state(store: SnapshotStore, name: str, template: DataFrame) -> DataFrame:
    """Read a stream's state table, or return an empty DataFrame with ``template``'s schema if it does not exist yet."""
    return (
        store.read(name)
        if store.holds(name)
        else empty_table(store.spark, template.schema)
    )


def stream_static_table(store: SnapshotStore, name: str) -> DataFrame:
    """Read a static table as a stream. All rows arrive in the first micro-batch to bootstrap the state."""
    return store.spark.readStream.schema(store.read(name).schema).parquet(
        store.base_path(name)
    )
