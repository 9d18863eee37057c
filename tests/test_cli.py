"""Tests for the command-line interface."""

from datetime import date

import pytest

from tallyline import cli
from tests.builders import event
from tests.support import index_by_key, make_data


def test_options_are_passed_to_job(spark, tmp_path):
    events = [
        event(f"{event_type} {day}", event_type, f"2025-01-0{day}")
        for day in (1, 2, 3)
        for event_type in ("LIKED", "VIEW_STARTED")
    ]
    options = {
        "data-dir": make_data(tmp_path / "data", movie_events=events),
        "first-day": "none",
        "last-day": "-1",
        "event-types": "LIKED,SEARCHED",
    }
    cli.main(
        [
            "scan_event_range",
            f"--save={tmp_path}/result",
            *(f"--{name}={value}" for name, value in options.items()),
        ]
    )
    assert index_by_key(
        spark.read.parquet(f"{tmp_path}/result"), "user_id", "event_date"
    ) == {
        "LIKED 1": date(2025, 1, 1),
        "LIKED 2": date(2025, 1, 2),
    }


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())
