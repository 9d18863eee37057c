"""Tests that log file ingestion loads each line exactly once, with a stable line number across rotations."""

import gzip
from pathlib import Path

import pytest

from tallyline.plans.logs import access
from tallyline.plans.logs.collection import ingest_log_files
from tallyline.sources.log_files import read_request_log
from tallyline.sources.tables import read_table
from tallyline.streaming.logs import stream_log_files
from tests.builders import log_line, random_log
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    make_data,
    collect_rows,
    run_sql,
    settings,
)

LOADED = """SELECT row_number() OVER (PARTITION BY line.instance_id ORDER BY line_id) AS line_no, line.*, alert
            FROM {{load_access_log}} line LEFT JOIN {{stream_failure_alerts}} USING (line_id)"""


def write(path: Path, lines: list[str], unfinished: str = "") -> None:
    content = ("".join(f"{line}\n" for line in lines) + unfinished).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def get_corrupt_lines(df) -> list[str]:
    return [row.corrupt_line for row in df.orderBy("instance_id", "line_no").collect()]


def test_handles_appends_and_rotation_between_batch_and_stream_loads(spark, tmp_path):
    log_rows = random_log(3)
    log_dir = tmp_path / "logs"
    output_dir = tmp_path / "out"
    lines_by_server = {
        server: [row["line_text"] for row in log_rows if row["instance_id"] == server]
        for server in "abc"
    }
    for server in "ab":
        write(log_dir / server / "access.9.log.gz", lines_by_server[server][:20])
        write(
            log_dir / server / "access.log",
            lines_by_server[server][20:27],
            unfinished='{"request_id": "still being writ',
        )
    assert ingest_log_files(spark, log_dir, output_dir).count() == 54

    for server, lines in lines_by_server.items():
        write(log_dir / server / "access.9.log.gz", lines[:20])
        write(log_dir / server / "access.10.log", lines[20:41])
        write(log_dir / server / "access.log", lines[41:50])
    assert stream_log_files(spark, log_dir, output_dir).count() == 150

    for server, lines in lines_by_server.items():
        (log_dir / server / "access.9.log.gz").unlink()
        (log_dir / server / "access.10.log").rename(
            log_dir / server / "access.10.log.gz"
        )
        (log_dir / server / "access.10.log.gz").write_text(
            "damaged on purpose, so that opening it fails the test"
        )
        write(log_dir / server / "access.log", lines[41:])
    renumbered_rows = [
        row | {"line_id": n}
        for n, row in enumerate(sorted(log_rows, key=lambda row: row["instance_id"]))
    ]
    data_dir = make_data(tmp_path / "data", access_log=renumbered_rows)
    expected = run_sql(data_dir, LOADED)
    assert_same_rows(
        stream_log_files(spark, log_dir, output_dir, data_dir=data_dir), expected
    )
    assert_same_rows(ingest_log_files(spark, log_dir, output_dir), expected)
    assert read_table(spark, output_dir, "request_log_alerts").count() > 6

    assert_matches_statement(
        access.endpoint_traffic_report(spark, output_dir),
        data_dir,
        "endpoint_traffic_report",
    )
    assert_matches_statement(
        access.audit_logged_rate_limits(spark, output_dir),
        data_dir,
        "audit_logged_rate_limits",
    )


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    lines = [f"{i} é\r" if i % 9 else "" for i in range(5000)] + [log_line()] * 2
    write(
        tmp_path / "instance_id=_a%2Fb+%C3%A9" / "app[1].2025-04-09.log", lines[:4000]
    )
    write(
        tmp_path / "instance_id=_a%2Fb+%C3%A9" / "app[1].2025-04-09.log.gz", lines[:9]
    )
    write(
        tmp_path / "instance_id=_a%2Fb+%C3%A9" / "app[1].2025-04-10.log.gz",
        lines[4000:4500],
    )
    write(tmp_path / "instance_id=_a%2Fb+%C3%A9" / "app[1].log", lines[4500:])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        rows = read_request_log(spark, tmp_path).collect()
    assert sorted(map(tuple, rows)) == [
        ("_a/b+é", line_no, line) for line_no, line in enumerate(lines, 1)
    ]


def test_ingest_rejects_files_that_would_renumber_lines(spark, tmp_path):
    log_dir = tmp_path / "logs"
    output_dir = tmp_path / "out"
    for path, lines in {
        "a/2.log": ["a2"],
        "a/3.log": ["a3"],
        "b/live.log": ["b1", "b2"],
        "c/1.log": ["c1"],
    }.items():
        write(log_dir / path, lines)
    ingest_log_files(spark, log_dir, output_dir)
    (log_dir / "c/1.log").unlink()
    for path, lines in {
        "a/1.log": ["a1"],
        "b/live.log": ["b3", "b4", "b5"],
        "c/2.log": ["c2"],
    }.items():
        write(log_dir / path, lines)
    with pytest.raises(
        ValueError, match="a/1.log came after newer files.*b do not continue its line 2"
    ):
        ingest_log_files(spark, log_dir, output_dir)
    write(log_dir / "b/live.1.log.gz", ["b1", "b2"])
    assert get_corrupt_lines(ingest_log_files(spark, log_dir, output_dir)) == [
        "a2",
        "a3",
        "b1",
        "b2",
        "b3",
        "b4",
        "b5",
        "c1",
        "c2",
    ]


def test_empty_log_directory_returns_no_rows(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    assert ingest_log_files(spark, tmp_path / "logs").collect() == []
