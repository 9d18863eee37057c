"""Tests for constraint checks and for copying tables between stores."""

from datetime import datetime
from decimal import Decimal

import pytest
from tallyline.plans.database import maintenance
from tallyline.schemas import ENTITY_TABLES, column_names
from tallyline.sources.tables import read_table
from tests.builders import (
    booking,
    flight,
    item,
    operation,
    order,
    product,
    promo,
    reservation,
    uid,
)
from tests.support import assert_same_rows, make_data, read_rows

EDGE_CASE_PRODUCTS = [
    product(1, description='line one\r\nline "two", \\ 😀 ', price="9999999999.99"),
    product(
        2,
        description="",
        name=" padded ",
        created_at=datetime(2025, 3, 9, 2, 30, 0, 123_456),
    ),
    product(3, description=None, name="007", price="0.10"),
    product(4, description="\\N", name="null"),
]


def test_reports_every_constraint_violation_type(spark, tmp_path):
    orphan_item = item(8, 9)
    invalid_operation = operation(1, "DELETE", None)
    first_reservation = reservation("x", 1)
    duplicate_reservation = reservation("x", 7, seats=0)
    data_dir = make_data(
        tmp_path,
        products=[
            product(1, name="😀" * 255),
            product(2, stock=-1, price="0", name="n" * 256, status=None),
            product(3),
            product(3),
        ],
        promo_codes=[
            promo(1, code="SAME"),
            promo(2, code="SAME", active=None),
            promo(3, code=None),
            promo(4, code=None),
        ],
        shop_orders=[order(1, 1), order(2, 1, status="created", promo_code_id=uid(9))],
        order_items=[item(1, 3), orphan_item],
        user_operations=[invalid_operation],
        flights=[
            flight(1),
            flight(2, flight_number="XX1", available_seats=6),
            flight(3, origin="LONG", total_seats=None),
        ],
        seat_reservations=[first_reservation, duplicate_reservation],
        bookings=[booking("sound"), booking("b", 7, total_price=Decimal(0))],
    )
    expected = {
        ("products", uid(2)): "name LENGTH, price CHECK, stock CHECK, status NOT_NULL",
        ("products", uid(3)): "id UNIQUE",
        ("promo_codes", uid(1)): "code UNIQUE",
        ("promo_codes", uid(2)): "code UNIQUE",
        ("promo_codes", uid(3)): "code NOT_NULL",
        ("promo_codes", uid(4)): "code NOT_NULL",
        ("shop_orders", uid(2)): "status ENUM, promo_code_id FOREIGN_KEY",
        (
            "order_items",
            orphan_item["id"],
        ): "order_id FOREIGN_KEY, product_id FOREIGN_KEY",
        ("user_operations", invalid_operation["id"]): "operation_type ENUM",
        ("flights", "1"): "flight_number UNIQUE",
        ("flights", "2"): "flight_number UNIQUE, available_seats CHECK",
        ("flights", "3"): "origin LENGTH, total_seats NOT_NULL",
        ("seat_reservations", str(first_reservation["id"])): "booking_id UNIQUE",
        (
            "seat_reservations",
            str(duplicate_reservation["id"]),
        ): "booking_id UNIQUE, seat_count CHECK, flight_id FOREIGN_KEY",
        ("bookings", "b"): "total_price CHECK, flight_id FOREIGN_KEY",
    }
    actual = sorted(
        map(tuple, maintenance.check_constraints(spark, data_dir).collect())
    )
    assert actual == sorted(
        (*key, *violation.split())
        for key, violations in expected.items()
        for violation in violations.split(", ")
    )


def test_copy_reports_column_stats_and_overwrites_on_rerun(spark, sample_dir, tmp_path):
    maintenance.copy_entity_tables(
        spark,
        make_data(tmp_path / "older", products=EDGE_CASE_PRODUCTS),
        tmp_path / "copy",
    )
    expected = []
    for table in ENTITY_TABLES:
        rows = read_rows(sample_dir, table)
        for column in column_names(table):
            values = [row[column] for row in rows]
            counts = {
                "row_count": len(rows),
                "null_count": values.count(None),
                "distinct_count": len(set(values) - {None}),
            }
            expected.append(
                {
                    "table_name": table,
                    "column_name": column,
                    "differing_rows": 0,
                    **counts,
                }
            )
    assert_same_rows(
        maintenance.copy_entity_tables(spark, sample_dir, tmp_path / "copy"), expected
    )


def test_copy_does_not_overwrite_source(spark, tmp_path):
    data_dir = make_data(tmp_path, products=EDGE_CASE_PRODUCTS)
    with pytest.raises(ValueError, match="own source"):
        maintenance.copy_entity_tables(spark, data_dir, f"file://{data_dir}/")


def test_copy_does_not_overwrite_unrelated_files(spark, sample_dir, tmp_path):
    make_data(tmp_path, products=EDGE_CASE_PRODUCTS)
    with pytest.raises(FileExistsError):
        maintenance.copy_entity_tables(spark, sample_dir, tmp_path)
    assert len(read_rows(tmp_path, "products")) == len(EDGE_CASE_PRODUCTS)
