"""Tests that conflict chains spanning many blocks are resolved correctly and converge in a few passes."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from tallyline.operators import graphs, ledger
from tallyline.operators.flights.seats import TAKE, allocate_seats
from tallyline.operators.folds import python_values
from tests.support import index_by_key


def assert_carts_are_settled_in_order(
    spark, carts: list[dict[str, int]], stock: dict[str, int]
) -> None:
    remaining_stock, expected = Counter(stock), {}
    for seq, cart in enumerate(carts):
        expected[seq] = all(
            remaining_stock[name] >= units for name, units in cart.items()
        )
        if expected[seq]:
            remaining_stock.subtract(cart)
    steps_df = spark.createDataFrame(
        [
            (seq, 0, cart, [(name, stock[name]) for name in cart])
            for seq, cart in enumerate(carts)
        ],
        "seq long, part int, wanted map<string, long>, accounts array<struct<name string, balance long>>",
    )
    result_df = ledger.apply_steps_in_order(
        steps_df,
        lambda step, balances: {"fits": balances.take_all(dict(step["wanted"]))},
        "fits boolean",
    )
    assert index_by_key(result_df, "seq", "fits") == expected


def test_interleaved_chains_sharing_hot_key_converge_in_few_passes(
    spark, many_blocks, ledger_passes
):
    rng = random.Random(4)
    chain_lengths = Counter()
    carts = []
    stock = {"best seller": 10_000}
    for _ in range(800):
        units = rng.randint(1, 4)
        chain_items = {
            f"chain {units} link {chain_lengths[units] + offset}": units
            for offset in (0, 1)
        }
        chain_lengths[units] += 1
        stock |= chain_items
        carts.append(chain_items | {"best seller": 1})
    assert_carts_are_settled_in_order(spark, carts, stock)
    assert len(ledger_passes()) <= 4


def test_overlapping_carts_resolve_correctly_when_lookahead_mispredicts(
    spark, many_blocks, ledger_passes
):
    rng = random.Random(1)
    carts = [
        {str(seq // 2 + offset): 1 for offset in rng.sample(range(5), 2)}
        for seq in range(160)
    ]
    assert_carts_are_settled_in_order(spark, carts, {str(i): 2 for i in range(85)})
    assert 2 < len(ledger_passes()) <= 8


def test_cascading_booking_conflicts_converge_in_few_passes(
    spark, many_blocks, ledger_passes
):
    # Every flight has one seat. Each booking tries two flights in order; the previous booking has taken the first.
    attempts = [
        ("first", 0),
        *((f"booking {i}", i + offset) for i in range(400) for offset in (0, 1)),
    ]
    commands_df = spark.createDataFrame(
        [
            (seq, TAKE, booking, flight, 1, 1, 1, False)
            for seq, (booking, flight) in enumerate(attempts)
        ],
        "seq long, role int, booking_key string, flight_id long, seats int, total_seats int, available_seats int, "
        "is_stored boolean",
    )
    assert index_by_key(allocate_seats(commands_df), "seq", "granted") == {
        seq: seq % 2 == 0 for seq in range(len(attempts))
    }
    assert len(ledger_passes()) <= 3


def test_lookahead_is_skipped_for_small_block_count(spark, many_blocks, monkeypatch):
    monkeypatch.setattr(
        ledger, "foresee_closings", lambda *_: pytest.fail("looked ahead")
    )
    carts = [{str(seq): 1, str(seq + 1): 1} for seq in range(79)]
    assert_carts_are_settled_in_order(
        spark, [{"0": 1}, *carts], {str(i): 1 for i in range(80)}
    )


def test_write_only_credit_does_not_recompute_block(spark, many_blocks, ledger_passes):
    def apply_credit(step, balances):
        balances.credit("till", 2)
        return {"seen": balances["till"].value if len(step["accounts"]) > 1 else None}

    steps_df = spark.createDataFrame(
        [
            (seq, 0, [("shared", 0), *[("till", 5)] * (seq in (0, 59))])
            for seq in range(60)
        ],
        "seq long, part int, accounts array<struct<name string, balance long>>",
    )
    assert index_by_key(
        ledger.apply_steps_in_order(steps_df, apply_credit, "seen long").dropna(),
        "seq",
        "seen",
    ) == {0: 7, 59: 125}
    assert ledger_passes() == [60, 20]


@pytest.mark.parametrize("edges_in_a_task", [0, 1000])
def test_connected_components_match_in_single_task_and_iterative_modes(
    spark, many_blocks, monkeypatch, edges_in_a_task
):
    monkeypatch.setattr(graphs, "_EDGES_IN_A_TASK", edges_in_a_task)
    edges_df = (
        spark.range(30).filter("id % 10 != 9").selectExpr("id AS a", "id + 1 AS b")
    )
    components = index_by_key(
        graphs.numeric_connected_components(edges_df), "node", "component"
    )
    assert {node: component // 10 for node, component in components.items()} == {
        node: node // 10 for node in range(30)
    }


def test_python_values_matches_arrow_to_pylist():
    line = {"name": "é", "units": 2**62 + 1}
    steps = [
        {"fits": True, "lines": [line, None, line | {"units": None}]},
        None,
        {"lines": []},
        {"fits": False},
    ] * 2
    column = pa.array(steps)
    for start in range(len(steps) + 1):
        assert repr(python_values(column[start:])) == repr(column[start:].to_pylist())
