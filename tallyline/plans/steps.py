"""Pipeline steps shared by several jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.joins import union_by_name
from tallyline.session import run_concurrently
from tallyline.sources.scratch import resolve_output_folder
from tallyline.sources.snapshots import Change, SnapshotStore
from tallyline.sources.tables import append_new


def open_output_store(
    spark: SparkSession, output_dir: str | None, job: str, data_dir: str
) -> SnapshotStore:
    """Open a job's output folder as a snapshot store based on the tables in ``data_dir``."""
    return SnapshotStore(spark, resolve_output_folder(spark, output_dir, job), data_dir)


def write_valid_and_rejected(validated: DataFrame, root: str, suffix: str) -> DataFrame:
    """Write validated requests to ``valid_<suffix>`` and ``rejected_<suffix>`` and return the stored rows of both."""
    splits = {
        "valid": validated.filter("is_valid").drop("errors"),
        "rejected": validated.filter("NOT is_valid"),
    }
    writes = [
        partial(append_new, df, f"{root}/{status}_{suffix}", ["seq"])
        for status, df in splits.items()
    ]
    return union_by_name(run_concurrently(validated.sparkSession, writes))


def save_table(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Commit ``df`` as the new version of a table and return the stored table."""
    store = SnapshotStore(
        df.sparkSession, resolve_output_folder(df.sparkSession, output_dir, name)
    )
    store.commit(Change(replace={name: df}))
    return store.read(name)
