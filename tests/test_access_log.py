"""Test access log parsing and rolling failure counts with non-default window sizes."""

from datetime import datetime

import pytest

from tallyline.plans.logs import access
from tallyline.statements import load_statement
from tests.builders import log_line, random_log
from tests.support import add_file, assert_same_rows, index_by_key, make_data, run_sql

ENTRIES = [
    log_line(
        timestamp="2025-03-09T02:30:00.123456789Z",
        body='{"broken": "é\n',
        user_id=None,
        extra={"a": [1]},
    ),
    f"  {log_line(duration_ms=2**40, body='')}\t",
]

# Intentionally malformed log lines.
OTHER_LINES = [
    "",
    "null",
    "plain text",
    '{"level": "INFO"}',
    log_line()[:-1],
    log_line() + " trailing text",
    log_line() + log_line(),
    log_line() + "," + log_line(),
    log_line() + "]",
    f"[{log_line()}]",
    log_line().replace('"', "'"),
    log_line(method=None),
    log_line(status_code="200"),
    log_line(status_code=2**31),
    log_line(duration_ms=1.5),
    log_line(timestamp="2025-02-30T00:00:00Z"),
    log_line(timestamp="2025-04-14T00:00:00+00:00"),
    log_line(timestamp="2025-04-14T00:00:00.1234567890Z"),
]


def test_parses_valid_entries_and_flags_corrupt_lines(spark, tmp_path):
    lines = [
        {"line_id": line_id, "instance_id": "a", "line_text": text}
        for line_id, text in enumerate(ENTRIES + OTHER_LINES)
    ]
    data_dir = make_data(tmp_path / "data", access_log=lines)
    access.load_access_log(spark, data_dir, tmp_path / "out")
    actual = index_by_key(
        access.load_access_log(spark, data_dir, tmp_path / "out"),
        "line_id",
        "is_entry",
        "duration_ms",
        "logged_at",
        "body",
        "corrupt_line",
    )
    assert actual == {
        0: (True, 5, datetime(2025, 3, 9, 2, 30, 0, 123_456), '{"broken": "é\n', None),
        1: (True, 2**40, datetime(2025, 4, 14), "", None),
        **{
            line_id: (False, None, None, None, text)
            for line_id, text in enumerate(OTHER_LINES, len(ENTRIES))
        },
    }


@pytest.mark.parametrize("size, threshold", [(1, 1), (3, 2)])
def test_rolling_failures_match_sql_for_custom_window_sizes(
    spark, tmp_path, size, threshold
):
    data_dir = make_data(tmp_path, access_log=random_log(11))
    sql = (
        load_statement("rolling_failures")
        .replace("ROWS 9", f"ROWS {size - 1}")
        .replace("window_failures >= 5", f"window_failures >= {threshold}")
    )
    assert_same_rows(
        access.rolling_failures(spark, data_dir, size=size, threshold=threshold),
        run_sql(data_dir, sql),
    )


def test_load_writes_one_file_per_day_and_prunes_other_partitions(spark, tmp_path):
    def load_day(day: int) -> None:
        line = {
            "instance_id": "a",
            "line_text": log_line(timestamp=f"2025-04-{day}T00:00:00Z"),
        }
        for part in range(4):
            add_file(
                tmp_path / f"day {day}",
                "access_log",
                [{**line, "line_id": 10 * day + part}],
            )
        access.load_access_log(spark, tmp_path / f"day {day}", tmp_path)

    load_day(11)
    [partition_file] = tmp_path.glob("log_entries/*/*.parquet")
    partition_file.write_text("damaged on purpose, so that opening it fails the test")
    load_day(12)
    assert len(list(tmp_path.glob("log_entries/*/*.parquet"))) == 2
