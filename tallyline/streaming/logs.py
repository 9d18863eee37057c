"""Streaming ingestion from a directory of log files."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.logs import failures
from tallyline.plans.logs.collection import ingest_log_files, load_new_lines
from tallyline.sources.scratch import resolve_output_folder
from tallyline.sources.snapshots import SnapshotStore
from tallyline.sources.tables import Location, stream_files
from tallyline.streaming.runner import AVAILABLE_NOW, Pace, run_batches

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def stream_log_files(
    spark: SparkSession,
    logs_dir: str,
    output_dir: str | None = None,
    *,
    data_dir: str | None = None,
    size: int = failures.WINDOW_CALLS,
    threshold: int = failures.FAILURE_THRESHOLD,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest new log lines whenever a file is added or rotated, and once more when the stream ends.

    Spark's file source treats a renamed file as new and never rereads one that has grown. The stream is
    therefore only a trigger, and the progress saved by the ``ingest_log_files`` batch job determines which
    lines are new. The streaming and batch jobs can be run alternately.
    """
    store = SnapshotStore(
        spark, resolve_output_folder(spark, output_dir, "log-files"), data_dir
    )
    source = Location(
        logs_dir, "binaryFile", {"recursiveFileLookup": "true", **pace.source_options}
    )
    new_files = stream_files(spark, source, _BINARY_FILE_SCHEMA).select("path")
    checkpoint = f"{store.root}/checkpoints/log_files"
    run_batches(
        new_files,
        checkpoint,
        lambda *_: load_new_lines(store, logs_dir, size, threshold),
        pace,
    )
    return ingest_log_files(
        spark, logs_dir, store.root, data_dir=data_dir, size=size, threshold=threshold
    )
