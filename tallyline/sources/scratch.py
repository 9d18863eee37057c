"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A result that several steps read, or that a loop carries on, is written as Parquet and read back.
That cuts the lineage and survives the loss of any executor. It also gives the next plan the table's
true size, from which Spark decides whether it may be broadcast.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyline.session import run_concurrently
from tallyline.sources.files import WorkFolder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[str, str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can read and write"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tallyline-"))
    return context.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if set, otherwise a unique path for the job in the shared folder."""
    return (
        str(output_dir)
        if output_dir
        else f"{get_shared_folder(spark)}/{job_name}-{uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so they do not accumulate in long-running streams."""
    with WorkFolder(spark, get_shared_folder(spark), "scratch") as folder:
        token = _scope.set(folder.path)
        try:
            yield
        finally:
            _scope.reset(token)


def _get_scratch_folder(spark: SparkSession) -> str:
    if scope_path := _scope.get():
        return scope_path
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = WorkFolder(spark, get_shared_folder(spark), "scratch")
        folder.remove_at_exit()
        _application_folders[app_id] = folder.path
    return _application_folders[app_id]


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, using the ``reader`` session if given, else their own."""
    spark = reader or rows.sparkSession
    path = f"{_get_scratch_folder(spark)}/{uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **measures: str
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and collect the SQL aggregates in ``measures`` as observed metrics during the write."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *(F.expr(sql).alias(name) for name, sql in measures.items())
        )
    )
    return materialized, observation.get


def materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )
