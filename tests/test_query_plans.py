"""Check physical plans for partition and column pruning, predicate pushdown, and JVM-only execution."""

import re
from datetime import date

import pytest
from tallyline.plans.flights import searches
from tallyline.plans.shop import catalog, checks
from tallyline.plans.viewing import dashboard, events, reports
from tallyline.sources.tables import read_table
from tallyline.streaming.ingest import ingest_event_stream


def get_physical_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def test_event_date_partitions_are_pruned(spark, sample_dir, tmp_path):
    plan = get_physical_plan(
        events.scan_event_range(
            spark, sample_dir, tmp_path, first_day=date(2025, 3, 1), last_day=None
        )
    )
    assert re.search(r"PartitionFilters: .*event_date#\d+ >= 2025-03-01", plan)
    assert "PushedFilters: [In(event_type, [VIEW_FINISHED,VIEW_STARTED])]" in plan

    events.compact_event_table(spark, tmp_path)
    for report in (reports.top_movies_daily, reports.engagement_by_device):
        plan = get_physical_plan(report(spark, tmp_path, last_day=date(2025, 3, 1)))
        assert re.search(r"PartitionFilters: .*event_date#\d+ <= 2025-03-01", plan)


def test_daily_metrics_scan_events_twice(spark, sample_dir):
    assert (
        get_physical_plan(reports.daily_metrics(spark, sample_dir)).count(
            "movie_events.parquet"
        )
        == 2
    )


def test_time_filter_is_pushed_down_to_unpartitioned_scan(spark, sample_dir):
    plan = get_physical_plan(dashboard.dashboard_top_movies(spark, sample_dir))
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert (
        "EqualTo(event_type,VIEW_STARTED)" in pushed_filters
        and "GreaterThanOrEqual(event_time" in pushed_filters
    )
    assert "TakeOrderedAndProject" in plan


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_physical_plan(reports.top_movies_daily(spark, sample_dir)),
    )


def test_retention_uses_single_column_pruned_scan_without_join(spark, sample_dir):
    plan = get_physical_plan(reports.retention_matrix(spark, sample_dir))
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<user_id:string,event_type:string,event_time:timestamp_ntz>"
    ]
    assert "Join" not in plan


@pytest.mark.parametrize(
    "job",
    [
        reports.daily_metrics,
        reports.rolling_active_users,
        reports.search_to_view,
        catalog.list_product_pages,
        checks.quote_orders,
        searches.search_flights,
    ],
)
def test_no_python_udfs_and_only_equi_joins(spark, sample_dir, job):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(job(spark, sample_dir))
    )
