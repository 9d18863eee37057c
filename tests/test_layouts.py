"""Tests that bucketing, monthly partitioning and clustering by user affect the data scanned but not the results."""

import re
from datetime import date

import duckdb
import pytest

from tallyline.plans.shop import histories
from tallyline.plans.viewing import events, reports
from tallyline.sources import event_table
from tallyline.sources.snapshots import Change, SnapshotStore
from tallyline.sources.tables import create_local_dataframe
from tests.builders import at, sequence_requests, item, order, product, uid
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    make_data,
    settings,
)
from tests.test_query_plans import get_physical_plan

WITHOUT_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def count_scanned_rows(df) -> int:
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def read_user_column_chunks(folder) -> list[tuple[int, int | None]]:
    """Return the row count and bloom filter size of the user_id column chunk in each row group."""
    chunks = f"parquet_metadata('{folder}/events/**/*.parquet') WHERE path_in_schema = 'user_id'"
    return duckdb.sql(
        f"SELECT num_values, bloom_filter_length FROM {chunks}"
    ).fetchall()


def test_bucketed_order_tables_join_without_shuffle_or_sort(
    spark, sample_dir, tmp_path
):
    histories.bucket_order_tables(SnapshotStore(spark, tmp_path, sample_dir), buckets=5)
    new_session = spark.newSession()
    assert new_session.catalog.listTables() == []
    with settings(new_session, WITHOUT_BROADCAST):
        for table in (histories.ORDERS, histories.LINES, histories.PRODUCTS):
            keys_df = new_session.range(1000).selectExpr(f"string(id) AS {table.key}")
            joined_df = table.joined_to(keys_df, SnapshotStore(new_session, tmp_path))
            plan = joined_df._jdf.queryExecution().executedPlan().toString()
            bucketed_side = re.search(
                r"SortMergeJoin.*?\n {3}\+- (.*)", plan, re.DOTALL
            )[1]
            assert "Bucketed: true" in bucketed_side and not re.search(
                "Exchange|Sort ", bucketed_side
            )
    files_before = set(tmp_path.rglob("*.parquet"))
    histories_df = histories.lookup_order_histories(new_session, tmp_path, tmp_path)
    assert_matches_statement(histories_df, sample_dir, "lookup_order_histories")
    assert set(tmp_path.rglob("*.parquet")) == files_before


def test_skewed_customer_and_order_keys_are_spread_across_buckets(spark, tmp_path):
    data_dir = make_data(
        tmp_path / "data",
        products=[product(1)],
        shop_orders=[
            order(n, user=n % 50 // 49, created_at=at(n % 7) if n % 3 else None)
            for n in range(300)
        ],
        order_items=[item(n % 2 * n, n % 3) for n in range(400)],
        api_requests=sequence_requests(
            *(
                {"operation": "CANCEL_ORDER", "user_id": u}
                for u in (uid(0).upper(), uid(0), None)
            )
        ),
    )
    store = SnapshotStore(spark, tmp_path / "out", data_dir)
    histories.bucket_order_tables(store, page_rows=2)
    for table in (histories.ORDERS, histories.LINES):
        rows_per_bucket = [
            row[1]
            for row in store.read(table.name)
            .groupBy("_metadata.file_path")
            .count()
            .collect()
        ]
        assert max(rows_per_bucket) < sum(rows_per_bucket) / 4
    assert_matches_statement(
        histories.lookup_order_histories(spark, store.root),
        data_dir,
        "lookup_order_histories",
    )

    store.commit(
        Change.upsert(
            "products",
            store.read("products").selectExpr("* EXCEPT (name)", "'renamed' AS name"),
        )
    )
    names = {
        row.product_name
        for row in histories.lookup_order_histories(
            spark, store.root, users=[uid(0)]
        ).collect()
    }
    assert names == {"renamed", None}


def test_monthly_and_daily_partitioning_return_same_rows(spark, sample_dir, tmp_path):
    monthly_df = events.lookup_viewer_histories(spark, sample_dir, tmp_path / "monthly")
    daily_df = events.lookup_viewer_histories(
        spark, tmp_path / "monthly", tmp_path / "daily", period="day"
    )
    assert_same_rows(daily_df, monthly_df)
    periods = [
        event_table.get_partition_period(SnapshotStore(spark, tmp_path / name))
        for name in ("monthly", "daily")
    ]
    assert periods == ["month", "day"]
    assert_matches_statement(
        reports.top_movies_daily(spark, tmp_path / "monthly"),
        sample_dir,
        "top_movies_daily",
    )

    date_range = {"first_day": date(2025, 3, 30), "last_day": date(2025, 3, 31)}
    for job in (events.scan_event_range, reports.top_movies_daily):
        result_df = job(spark, tmp_path / "monthly", **date_range)
        assert re.search(
            r"PartitionFilters: .*event_month#\d+ >= 202503.*event_month#\d+ <= 202503",
            get_physical_plan(result_df),
        )
        assert_same_rows(result_df, job(spark, tmp_path / "daily", **date_range))


def test_user_filter_uses_data_skipping_for_few_users_and_join_for_many(
    spark, tmp_path
):
    events_df = spark.range(400_000).selectExpr(
        "string(id) AS event_id",
        "IF(id % 3 = 0, 'guest', 'user ' || id % 20000) AS user_id",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2025-01-30') AS event_time",
        *(
            f"'x' AS {name}"
            for name in ("movie_id", "event_type", "device_type", "session_id")
        ),
        "0 AS progress_seconds",
    )
    store = SnapshotStore(spark, tmp_path)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        store.commit(
            event_table.append_events(
                store, event_table.with_event_date(events_df), "month"
            )
        )
    assert (
        max(row_count for row_count, _ in read_user_column_chunks(tmp_path))
        < 400_000 / 5
    )

    for step, max_scanned_rows in ((600, 80_000), (20, None)):
        user_ids = [f"user {i}" for i in range(1, 20_000, step)]
        users_df = create_local_dataframe(
            spark, list(zip([*user_ids, *user_ids, None, "nobody"])), "user_id string"
        )
        filtered_df = event_table.filter_events_by_users(
            event_table.read_stored_events(store), users_df
        )
        assert_same_rows(
            filtered_df.select("event_id"),
            events_df.filter(events_df.user_id.isin(user_ids)),
        )
        assert (
            max_scanned_rows is None
            or count_scanned_rows(filtered_df) < max_scanned_rows
        )

    # Parquet writes a bloom filter only when cardinality is too high for a dictionary, which also allows skipping.
    unique_user_events_df = event_table.with_event_date(
        events_df.limit(9000)
    ).withColumn("user_id", events_df.event_id)
    event_table.write_clustered(unique_user_events_df, f"{tmp_path}/rare/events")
    assert all(
        0 < filter_bytes < 40_000
        for _, filter_bytes in read_user_column_chunks(tmp_path / "rare")
    )


@pytest.mark.parametrize(
    "job", [events.lookup_viewer_histories, histories.lookup_order_histories]
)
def test_empty_tables(spark, tmp_path, job):
    assert job(spark, make_data(tmp_path)).collect() == []
