"""Test that refunds reverse the exact settled amounts only once and that seller debt carries forward."""

from datetime import datetime
from decimal import Decimal

from tallyline.plans.logs.access import product_view_conversion
from tallyline.plans.shop import books
from tallyline.sources.tables import read_table
from tests.builders import item, log_line, order, product, uid
from tests.support import (
    add_file,
    assert_matches_statement,
    index_by_key,
    make_data,
    collect_rows,
)


def paid(order_number: int, day: int, total: int, status: str = "PAID") -> dict:
    return order(
        order_number,
        user=1,
        status=status,
        total_amount=Decimal(total),
        created_at=datetime(2025, 3, day),
    )


def cancellation_notice(notice_id: int, order_id: str | None, day: int | None) -> dict:
    return {
        "notice_id": notice_id,
        "order_id": order_id,
        "cancelled_at": day and datetime(2025, 3, day),
    }


def test_refunds_carry_debt_forward_and_apply_new_notices_incrementally(
    spark, tmp_path
):
    data_dir = make_data(
        tmp_path / "data",
        products=[product(1, seller_id="s")],
        shop_orders=[
            paid(10, 3, 30),
            paid(11, 10, 10),
            paid(12, 24, 50),
            paid(13, 3, 10, "CREATED"),
        ],
        order_items=[item(10, 1, 3), item(11, 1, 1), item(12, 1, 5), item(13, 1, 1)],
        cancellation_notices=[
            *(
                cancellation_notice(2, uid(10), 2),
                cancellation_notice(3, uid(10), None),
                cancellation_notice(4, uid(10).upper(), 16),
                cancellation_notice(5, uid(10), 4),
            ),
            *(
                cancellation_notice(6, uid(13), 9),
                cancellation_notice(7, f" {uid(11)}", 12),
                cancellation_notice(8, None, 12),
            ),
        ],
    )

    def get_weekly_totals(df) -> dict:
        return {
            row["week_start"].day: (row["refunded_amount"], row["payout"], row["debt"])
            for row in collect_rows(df)
        }

    books.settle_sellers(spark, data_dir, tmp_path / "a")
    result = books.refund_cancelled_orders(spark, tmp_path / "a", tmp_path / "b")
    assert get_weekly_totals(result) == {3: (0, 30, 0), 10: (30, 0, 20), 24: (0, 30, 0)}
    assert_matches_statement(result, data_dir, "refund_cancelled_orders")

    add_file(
        data_dir,
        "cancellation_notices",
        [cancellation_notice(1, uid(10), 25), cancellation_notice(9, uid(11), 17)],
    )
    result = books.refund_cancelled_orders(spark, tmp_path / "a", tmp_path / "b")
    assert get_weekly_totals(result) == {
        3: (0, 30, 0),
        10: (30, 0, 20),
        17: (10, 0, 30),
        24: (0, 20, 0),
    }
    assert index_by_key(
        read_table(spark, tmp_path / "b", "seller_refunds"),
        "notice_id",
        "refunded_amount",
    ) == {4: 30, 9: 10}
    assert index_by_key(
        read_table(spark, tmp_path / "b", "rejected_notices"), "notice_id", "rejection"
    ) == {
        **{1: "REPEATED", 2: "BEFORE_ORDER", 3: "NO_DATE", 5: "REPEATED"},
        **dict.fromkeys([6, 7, 8], "ORDER_NOT_SETTLED"),
    }


def test_view_conversion_counts_only_sales_on_logged_days(spark, tmp_path):
    def make_view(request_id: str, product_id: str, **overrides) -> str:
        return log_line(
            request_id,
            endpoint=f"/products/{product_id}",
            timestamp="2025-03-03T23:59:59Z",
            **overrides,
        )

    log_lines = [
        *(
            make_view("a", uid(10)),
            make_view("a", uid(11)),
            make_view("b", uid(10).upper()),
            make_view("c", uid(99)),
        ),
        *(
            make_view("d", f"{uid(10)}\n"),
            make_view("e", uid(10), status_code=404),
            make_view("f", uid(10), method="PUT"),
        ),
    ]
    data_dir = make_data(
        tmp_path,
        access_log=[
            {"line_id": n, "instance_id": "a", "line_text": line}
            for n, line in enumerate(log_lines)
        ],
        products=[product(10), product(11)],
        shop_orders=[paid(1, 3, 0), paid(2, 3, 0, "CANCELED"), paid(3, 4, 0)],
        order_items=[
            item(1, 10, 2),
            item(1, 10),
            item(1, 11),
            item(2, 10),
            item(3, 10),
        ],
    )
    result = product_view_conversion(spark, data_dir)
    actual = index_by_key(
        result, "product_id", "views", "order_count", "units", "conversion"
    )
    assert actual == {uid(10): (2, 1, 3, 0.5), uid(11): (0, 1, 1, None)}
