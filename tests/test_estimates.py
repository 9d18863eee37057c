"""Tests that approximate aggregations are within tolerance of the exact results."""

import random
from bisect import bisect_left, bisect_right

import pytest

from tallyline.plans.logs.access import approx_latency_percentiles
from tallyline.plans.viewing import estimates
from tests.builders import event, log_line, random_events
from tests.support import make_data, read_rows, collect_rows, run_sql


@pytest.fixture(scope="module")
def data_dir(spark, sample_dir, tmp_path_factory):
    """Build a dataset of sample events, edge cases and one day with too many users for a sketch to count exactly."""
    high_cardinality_events = [
        event(f"visitor {i}", "VIEW_STARTED", "2025-03-01") for i in range(60_000)
    ]
    events = (
        read_rows(sample_dir, "movie_events")
        + random_events(9)
        + high_cardinality_events
        + [event("", "VIEW_STARTED", "2025-05-01")]
    )
    return make_data(tmp_path_factory.mktemp("estimates"), movie_events=events)


def assert_close(
    estimated,
    exact,
    key: list[str],
    approx_columns: list[str],
    exact_columns: tuple[str, ...] = (),
) -> None:
    def index_rows(rows, convert):
        return {
            tuple(row[name] for name in key): (
                [convert(row[name]) for name in approx_columns],
                [row[name] for name in exact_columns],
            )
            for row in collect_rows(rows)
        }

    assert index_rows(estimated, int) == index_rows(
        exact, lambda value: pytest.approx(value, rel=0.03)
    )


def test_daily_users(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT event_date, count(DISTINCT user_id) AS approx_users, count(user_id) AS events
           FROM {{event_days}} LEFT JOIN movie_events ON event_time::DATE = event_date GROUP BY 1""",
    )
    assert_close(
        estimates.approx_daily_active_users(spark, data_dir),
        exact,
        ["event_date"],
        ["approx_users"],
        ("events",),
    )


def test_period_users(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT period, period_start::DATE AS period_start, coalesce(device, 'ALL') AS device_type,
                  count(DISTINCT user_id) AS approx_users, count(*) AS events
           FROM (SELECT user_id, device_type AS device, unnest(['WEEK', 'MONTH', 'ALL']) AS period,
                        unnest([date_trunc('week', event_time), date_trunc('month', event_time),
                                (SELECT min(event_time) FROM movie_events)]) AS period_start
                 FROM movie_events)
           GROUP BY period, period_start, ROLLUP (device)""",
    )
    assert_close(
        estimates.approx_period_users(spark, data_dir),
        exact,
        ["period", "period_start", "device_type"],
        ["approx_users"],
        ("events",),
    )


def test_top_movies(spark, data_dir):
    exact = run_sql(
        data_dir, "SELECT *, viewers AS approx_viewers FROM {{top_movies_daily}}"
    )
    assert_close(
        estimates.approx_top_movies(spark, data_dir),
        exact,
        ["event_date", "movie_rank"],
        ["approx_viewers"],
        ("movie_id", "views"),
    )


def test_latency_percentiles(spark, sample_dir, tmp_path):
    rng = random.Random(10)
    synthetic_lines = [
        {
            "line_id": -i,
            "instance_id": "a",
            "line_text": log_line(duration_ms=rng.randrange(10**6)),
        }
        for i in range(1, 60_000)
    ]
    data_dir = make_data(
        tmp_path, access_log=read_rows(sample_dir, "access_log") + synthetic_lines
    )
    exact = run_sql(
        data_dir,
        """SELECT logged_at::DATE AS day, method, list(duration_ms ORDER BY duration_ms) AS durations
           FROM {{log_entries}} GROUP BY ALL""",
    )
    durations_by_group = {
        (row["day"], row["method"]): row["durations"] for row in collect_rows(exact)
    }
    for row in collect_rows(approx_latency_percentiles(spark, data_dir)):
        durations = durations_by_group.pop((row["log_date"], row["method"]))
        assert (row["requests"], row["max_ms"]) == (len(durations), durations[-1])
        for percentile in (50, 95, 99):
            lower_rank, upper_rank = (
                100 * bisect_fn(durations, row[f"p{percentile}_ms"]) / len(durations)
                for bisect_fn in (bisect_left, bisect_right)
            )
            assert (
                lower_rank < upper_rank
                and lower_rank <= percentile + 0.5
                and upper_rank >= percentile - 0.5
            )
    assert not durations_by_group
