"""Tests that batch and streaming jobs can alternate on shared state without reprocessing requests or messages."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from tallyline.operators.flights.bookings import SEAT_OPERATIONS, FlightTables
from tallyline.operators.shop.backlog import ShopTables
from tallyline.plans.flights import bookings
from tallyline.plans.shop import catalog
from tallyline.sources.event_table import read_events, read_with_partner_events
from tallyline.sources.snapshots import SnapshotStore
from tallyline.sources.tables import read_table
from tallyline.streaming import ingest, refresh, services
from tests import wire
from tests.builders import (
    high_contention_flights,
    high_contention_shop,
    event,
    sequence_requests,
    product,
    uid,
)
from tests.serial import Shop
from tests.support import (
    add_file,
    assert_same_rows,
    index_by_key,
    make_data,
    collect_rows,
)
from tests.test_bookings import assert_result_matches_serial
from tests.test_orders import ALL_OPERATIONS, assert_same_state

NEW_PRODUCT = {"operation": "CREATE_PRODUCT", **{**product(9), "name": "new"}}


def test_stream_with_large_backlog_does_not_collect_request_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyline.plans.requests.FEW_REQUESTS", 10)
    for tables_cls in (ShopTables, FlightTables):
        monkeypatch.delattr(tables_cls, "met_by")
    shop_tables = high_contention_shop(7, size=60)
    flight_tables = high_contention_flights(7, size=60)
    interleaved = [
        request
        for pair in zip(shop_tables["api_requests"], flight_tables["api_requests"])
        for request in pair
    ]
    requests = [request | {"seq": seq} for seq, request in enumerate(interleaved)]
    data_dir = make_data(
        tmp_path / "data", **shop_tables | flight_tables | {"api_requests": requests}
    )
    result_df = services.backfill_then_stream(spark, data_dir, tmp_path / "out").drop(
        "decided_by"
    )

    shop = Shop(data_dir)
    is_shop_request = result_df.operation.isin(*ALL_OPERATIONS)
    assert_same_rows(
        result_df.filter(is_shop_request).drop("seats_left"),
        shop.apply(*ALL_OPERATIONS),
    )
    assert_same_state(SnapshotStore(spark, tmp_path / "out"), shop)
    seat_outcomes_df = result_df.filter(~is_shop_request).drop("total_amount")
    assert_result_matches_serial(
        spark, seat_outcomes_df, SEAT_OPERATIONS, data_dir, tmp_path / "out"
    )


def test_stream_fails_on_out_of_order_request_after_backfill(spark, tmp_path):
    older, newer = sequence_requests(
        *(
            {"operation": "UPDATE_PRODUCT", "target_id": uid(1), "stock": n}
            for n in (1, 2)
        )
    )
    data_dir = make_data(tmp_path / "data", products=[product(1)], api_requests=[newer])
    catalog.patch_products(spark, data_dir, tmp_path / "a")
    add_file(data_dir, "api_requests", [older])
    with pytest.raises(StreamingQueryException, match="1 rows arrived after seq 2"):
        services.stream_catalog_changes(spark, tmp_path / "a", tmp_path / "b")
    assert index_by_key(
        read_table(spark, tmp_path / "b", "products"), "id", "stock"
    ) == {uid(1): 2}


def test_chained_job_applies_only_new_requests(spark, tmp_path):
    first, second = sequence_requests(NEW_PRODUCT, NEW_PRODUCT)
    data_dir = make_data(tmp_path / "data", api_requests=[first])
    catalog.create_products(spark, data_dir, tmp_path / "a")
    catalog.create_products(spark, tmp_path / "a", tmp_path / "b")
    add_file(data_dir, "api_requests", [second])
    catalog.create_products(spark, tmp_path / "b", tmp_path / "c")
    assert [
        read_table(spark, tmp_path / folder, "products").count() for folder in "abc"
    ] == [1, 1, 2]


def test_refresh_does_not_double_count_messages_ingested_upstream(spark, tmp_path):
    def make_messages(user: str, event_type: str, offset: int) -> list[dict]:
        return wire.as_messages(
            [wire.encode(event(user, event_type, "2025-04-14"))], offset
        )

    partner_events = [event("partner", "LIKED", "2025-04-14", delivery_id=1)]
    data_dir = make_data(
        tmp_path / "data",
        event_messages=make_messages("u", "VIEW_STARTED", 0),
        partner_events=partner_events,
    )
    ingest.ingest_event_stream(spark, data_dir, tmp_path / "a")
    add_file(data_dir, "event_messages", make_messages("v", "VIEW_FINISHED", 1))
    for source, target in ("ab", "bc"):
        metrics_df = refresh.stream_refresh_metrics(
            spark, tmp_path / source, tmp_path / target
        )
        actual = index_by_key(metrics_df, "metric_name", "metric_value", "metric_json")
        assert (actual["dau"][0], actual["view_conversion"][0]) == (2, 1)
        assert actual["top_movies"][1] == '[{"movie_id":"m1","viewers":1,"views":1}]'
    assert [read_events(spark, tmp_path / folder).count() for folder in "abc"] == [
        1,
        2,
        2,
    ]
    events_per_user = Counter(
        row["user_id"]
        for row in collect_rows(read_with_partner_events(spark, tmp_path / "c"))
    )
    assert events_per_user == {"u": 1, "v": 1, "partner": 1}
