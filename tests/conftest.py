"""Shared pytest fixtures, including the Spark session and sample data."""

import logging
import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyline.operators.ledger import BLOCK_STEPS_SETTING
from tallyline.session import build_session
from tallyline.sources.scratch import scratch_scope
from tallyline.streaming import runner
from tallyline.streaming.runner import Pace
from tests.support import add_file, make_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.log.level": "ERROR",
        # Each sort and aggregation allocates a memory page per task, and the default size far exceeds the test data.
        "spark.buffer.pageSize": "2m",
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_path("sf0.1")


@pytest.fixture
def many_blocks(spark):
    """Disable AQE partition coalescing and shrink ledger blocks so small inputs exercise the same code paths as large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set(BLOCK_STEPS_SETTING, "20")
    yield
    spark.conf.unset(BLOCK_STEPS_SETTING)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def ledger_passes(caplog):
    """Return a function that lists the number of requests resolved in each ledger pass."""
    caplog.set_level(logging.INFO, "tallyline.operators.ledger")
    return lambda: [
        record.args[1]
        for record in caplog.records
        if record.name == "tallyline.operators.ledger"
    ]


@pytest.fixture
def sent_to_python(spark, monkeypatch) -> set[str]:
    """Record the names of the columns that a job sends to Python through ``mapInArrow``."""
    columns = set()
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(df, *args):
        columns.update(df.columns)
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    return columns


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Return a function that runs a job on three micro-batches, failing the second after its writes to force a replay."""

    def run(job, source_table: str, **tables):
        rows = tables.pop(source_table)
        batch_size = -(-len(rows) // 3)
        data_dir = make_data(
            tmp_path / "data", **tables, **{source_table: rows[:batch_size]}
        )
        job(spark, data_dir, tmp_path / "out")
        add_file(data_dir, source_table, rows[batch_size : 2 * batch_size])
        add_file(data_dir, source_table, rows[2 * batch_size :])

        @contextmanager
        def failing_scope(session):
            with scratch_scope(session):
                yield
            raise RuntimeError("stopped before the batch was marked as done")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped before"
        ):
            patch.setattr(runner, "scratch_scope", failing_scope)
            job(spark, data_dir, tmp_path / "out", pace=Pace(files_per_batch=1))
        return (
            job(spark, data_dir, tmp_path / "out", pace=Pace(files_per_batch=1)),
            data_dir,
        )

    return run
