"""Tests for chained jobs, where one job's output directory is the next job's input."""

from decimal import Decimal

from tallyline.operators.flights.bookings import SEAT_OPERATIONS
from tallyline.plans.database.maintenance import copy_entity_tables
from tallyline.plans.flights import audits, bookings, searches
from tallyline.plans.shop import books
from tallyline.plans.shop.reports import audit_order_totals
from tallyline.plans.viewing.events import compact_event_table
from tallyline.plans.viewing.reports import top_movies_daily
from tallyline.sources.tables import read_table
from tallyline.streaming import ingest
from tests import wire
from tests.builders import (
    cart,
    event,
    flight,
    sequence_requests,
    item,
    order,
    passenger,
    product,
    promo,
    reservation,
    uid,
)
from tests.serial import Airline, Shop
from tests.support import (
    add_file,
    assert_matches_statement,
    assert_same_rows,
    index_by_key,
    make_data,
    plan_of,
    read_rows,
    collect_rows,
    run_sql,
)
from tests.test_orders import ALL_OPERATIONS
from tests.test_topic import publish_event_request


def test_new_booking_is_immediately_visible_downstream(spark, tmp_path):
    requests = sequence_requests(
        {"operation": "LIST_BOOKINGS", "user_id": "traveller"},
        {"operation": "CREATE_BOOKING", **passenger(1, seats=2)},
        {"operation": "GET_FLIGHT", "flight_id": 1},
    )
    data_dir = make_data(tmp_path / "data", flights=[flight(1)], api_requests=requests)
    [created] = bookings.create_bookings(spark, data_dir, tmp_path).collect()
    assert index_by_key(
        searches.list_user_bookings(spark, tmp_path), "booking_id", "total_price"
    ) == {created.booking_id: "200.00"}
    assert index_by_key(
        searches.lookup_flights(spark, tmp_path), "seq", "available_seats"
    ) == {3: 3}


def test_book_and_list(spark, sample_dir, tmp_path):
    airline = Airline(sample_dir)
    airline.apply(*SEAT_OPERATIONS)
    serial_dir = make_data(
        tmp_path / "serial", **airline.tables(), api_requests=airline.requests
    )
    expected_sql = """SELECT listed.*, held.status AS reservation_status
                  FROM {{list_user_bookings}} listed LEFT JOIN seat_reservations held USING (booking_id)"""
    booking_rows = collect_rows(
        bookings.book_and_list(spark, sample_dir, tmp_path / "out")
    )
    normalized_rows = [
        row | {"booking_id": f"new {row['created_seq']}"} if row["created_seq"] else row
        for row in booking_rows
    ]
    assert_same_rows(run_sql(serial_dir, expected_sql), normalized_rows)
    assert normalized_rows != booking_rows
    assert_same_rows(
        bookings.book_and_list(spark, sample_dir, tmp_path / "out"), booking_rows
    )


def test_reconciliation_finds_no_seat_drift_after_repair(spark, tmp_path):
    drifted_tables = {
        "flights": [flight(1, seats=1, total_seats=6)],
        "seat_reservations": [reservation("orphan", 1, 3)],
    }
    data_dir = make_data(tmp_path / "data", **drifted_tables)
    audits.repair_seat_drift(spark, data_dir, tmp_path)
    assert [
        audits.reconcile_flight_seats(spark, folder).count()
        for folder in (data_dir, tmp_path)
    ] == [1, 0]


def test_repair_and_reconcile(spark, sample_dir, tmp_path):
    findings_df = audits.repair_and_reconcile(spark, sample_dir, tmp_path / "out")
    table_names = ("flights", "seat_reservations", "bookings")
    tables = {
        name: collect_rows(read_table(spark, tmp_path / "out", name))
        for name in table_names
    }
    findings_sql = """SELECT booking_id, issue, NULL AS drift FROM {{reconcile_bookings}}
        UNION ALL SELECT flight_id::TEXT, 'COUNTER_DRIFT', counter_drift FROM {{reconcile_flight_seats}}
        UNION ALL SELECT flight_id::TEXT, 'BOOKING_DRIFT', booking_drift FROM {{reconcile_flight_seats}}"""
    before, after = (
        {
            (row["booking_id"], row["issue"]): row["drift"]
            for row in collect_rows(run_sql(data_dir, findings_sql))
            if row["drift"] != 0
        }
        for data_dir in (sample_dir, make_data(tmp_path / "written", **tables))
    )
    expected = {
        (*key, "NEW" if key not in before else "OPEN" if key in after else "FIXED")
        + tuple(drift and drift_by_key.get(key, 0) for drift_by_key in (before, after))
        for key, drift in (before | after).items()
    }
    assert sorted(findings_df.collect()) == sorted(expected)
    assert (
        read_table(spark, tmp_path / "out", "open_findings").count()
        == len(after)
        < len(before)
    )


def test_reports_reflect_ingestion_and_compaction(spark, tmp_path):
    def get_view_counts() -> dict:
        return index_by_key(top_movies_daily(spark, tmp_path), "movie_id", "views")

    duplicate_messages = wire.as_messages(
        [wire.encode(event("u", "VIEW_STARTED", "2025-04-14", "resent"))] * 2
    )
    data_dir = make_data(
        tmp_path / "data",
        api_requests=sequence_requests(
            publish_event_request(), publish_event_request()
        ),
        event_messages=duplicate_messages,
    )
    ingest.publish_and_ingest(spark, data_dir, tmp_path)
    ingest.ingest_event_stream(spark, data_dir, tmp_path)
    assert get_view_counts() == {"m": 2, "resent": 2}
    compact_event_table(spark, tmp_path)
    assert get_view_counts() == {"m": 2, "resent": 1}
    add_file(
        data_dir,
        "event_messages",
        wire.as_messages([duplicate_messages[0]["payload"]] * 3, first_offset=1),
    )
    ingest.ingest_event_stream(spark, data_dir, tmp_path)
    assert get_view_counts() == {"m": 2, "resent": 3}


def test_ingest_compact_report(spark, sample_dir, tmp_path):
    all_events = [
        *read_rows(sample_dir, "movie_events"),
        *wire.expected_stored_events(read_rows(sample_dir, "event_messages")),
        *collect_rows(ingest.publish_and_ingest(spark, sample_dir)),
    ]
    distinct_events = run_sql(
        make_data(tmp_path / "all", movie_events=all_events),
        "SELECT DISTINCT * FROM movie_events",
    )
    expected = run_sql(
        make_data(tmp_path / "distinct", movie_events=collect_rows(distinct_events)),
        """SELECT top.*, users AS day_users, events AS day_events
           FROM {{top_movies_daily}} top JOIN {{engagement_by_device}} USING (event_date) WHERE device_type = 'ALL'""",
    )
    assert_same_rows(
        ingest.ingest_compact_and_report(spark, sample_dir, tmp_path / "out"), expected
    )
    files_before = set(tmp_path.glob("out/events/**/*.parquet"))
    assert_same_rows(
        ingest.ingest_compact_and_report(spark, sample_dir, tmp_path / "out"), expected
    )
    assert set(tmp_path.glob("out/events/**/*.parquet")) == files_before


def test_close_shop_books(spark, sample_dir, tmp_path):
    shop = Shop(sample_dir)
    shop.apply(*ALL_OPERATIONS)
    serial_dir = make_data(tmp_path / "serial", **shop.tables())
    totals_df = books.close_shop_books(spark, sample_dir, tmp_path / "out")
    for stage, data_dir in {"BEFORE": sample_dir, "AFTER": serial_dir}.items():
        assert_matches_statement(
            totals_df.filter(totals_df.stage == stage).drop("stage"),
            data_dir,
            "control_totals",
        )
    expected_mismatches = run_sql(serial_dir, "FROM {{audit_order_totals}}")
    assert_same_rows(
        read_table(spark, tmp_path / "out", "wrong_totals"), expected_mismatches
    )
    assert_same_rows(audit_order_totals(spark, tmp_path / "out"), expected_mismatches)


def test_close_shop_books_joins_each_table_with_its_changes_only_once(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_check = books.check_constraints

    def check_constraints_spy(tables):
        plans.extend(map(plan_of, tables.values()))
        return original_check(tables)

    monkeypatch.setattr(books, "check_constraints", check_constraints_spy)
    requests = sequence_requests(
        {"operation": "CREATE_ORDER", "user_id": uid(1), "cart": cart((1, 3))}
    )
    totals_df = books.close_shop_books(
        spark, make_data(tmp_path, products=[product(1)], api_requests=requests)
    )
    assert index_by_key(totals_df, "stage", "order_count", "units") == {"AFTER": (1, 3)}
    assert len(plans) == 5 and not any("Join" in plan for plan in plans)


def test_seller_payouts_are_exact_and_not_duplicated_on_rerun(spark, tmp_path):
    def make_paid_order(order_number: int, total: str, **values) -> dict:
        return order(
            order_number, user=1, status="PAID", total_amount=Decimal(total), **values
        )

    data_dir = make_data(
        tmp_path / "data",
        products=[product(1, seller_id="b"), product(2, seller_id="a")],
        promo_codes=[promo(1, "1", discount_type="FIXED_AMOUNT")],
        shop_orders=[
            make_paid_order(1, "29", promo_code_id=uid(1), discount_amount=Decimal(1)),
            make_paid_order(2, "10"),
        ],
        order_items=[item(1, product_number) for product_number in (1, 2, 3)],
    )
    expected_payouts = {
        "UNASSIGNED": Decimal("9.67"),
        "a": Decimal("9.67"),
        "b": Decimal("9.66"),
    }
    assert (
        index_by_key(
            books.settle_sellers(spark, data_dir, tmp_path), "seller_id", "net_amount"
        )
        == expected_payouts
    )
    assert index_by_key(
        read_table(spark, tmp_path, "held_back_orders"), "order_id", "reason"
    ) == {uid(2): "NO_LINES"}
    add_file(data_dir, "order_items", [item(2, 1)])
    expected_payouts["b"] += 10
    assert (
        index_by_key(
            books.settle_sellers(spark, data_dir, tmp_path), "seller_id", "net_amount"
        )
        == expected_payouts
    )
