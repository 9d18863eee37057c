"""Create, amend and cancel orders in bulk, with the same results as sequential processing.

``backlog`` prepares the requests, ``contention`` resolves conflicts over shared resources, and this
module assigns the outcomes. ``effects`` derives the resulting table changes.
"""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.ids import request_uuid
from tallyline.functions.money import discount_and_total
from tallyline.operators.joins import lookup, union_by_name
from tallyline.operators.ordered import with_running_balance
from tallyline.operators.shop.backlog import Backlog, ShopTables, prepare_backlog
from tallyline.operators.shop.carts import shortage_sql
from tallyline.operators.shop.catalog import get_product_edits
from tallyline.operators.shop.contention import resolve_contention
from tallyline.operators.shop.guards import COOLDOWN
from tallyline.session import run_concurrently
from tallyline.sources.scratch import materialize, materialize_with_metrics

# Rejection reasons in order of precedence. Each condition is null or false for operations it does not apply to.
_OUTCOME_SQL = """CASE
    WHEN NOT is_valid THEN 'VALIDATION_ERROR'
    WHEN too_soon OR repeats_too_soon THEN 'ORDER_LIMIT_EXCEEDED'
    WHEN has_open_order OR ordered_before THEN 'ORDER_HAS_ACTIVE'
    WHEN access_error IS NOT NULL THEN access_error
    WHEN product_error IS NOT NULL THEN product_error
    WHEN size(missing) > 0 THEN 'INSUFFICIENT_STOCK'
    WHEN operation = 'CREATE_ORDER' AND promo_used_up THEN 'PROMO_CODE_INVALID'
    WHEN operation = 'CREATE_ORDER' AND promo_error IS NOT NULL THEN promo_error
    ELSE 'OK' END"""

# New orders merge lines for the same product; amendments keep them separate.
_ORDER_LINES_SQL = """transform(
    filter(lines, line -> operation = 'UPDATE_ORDER' OR line.earlier = 0),
    line -> struct(line.line_no, line.product_id, line.price AS price_at_order,
                   IF(operation = 'UPDATE_ORDER', line.quantity, line.total) AS quantity))"""


@dataclass(frozen=True)
class OrderDecisions:
    """The results of processing a backlog of order requests.

    ``outcomes`` has one row per request: the resulting order id, promo, amounts and ``lines`` if accepted,
    or the ``errors`` or ``shortages`` if rejected. ``movements`` has the units ``taken`` and ``returned``
    per accepted request and product. ``promo_uses`` has the usage count after each request that
    changes it. ``accepted`` holds the operation types with at least one successful request.
    """

    outcomes: DataFrame
    movements: DataFrame
    promo_uses: DataFrame
    accepted: frozenset[str]


def _compute_outcomes(backlog: Backlog, contention: DataFrame) -> DataFrame:
    had_promo = "promo_id IS NOT NULL AND lost_promo IS NOT TRUE"
    has_promo = f"{had_promo} AND promo_error IS NULL AND promo_used_up IS NOT TRUE"
    discount, total = discount_and_total(F.expr(has_promo))
    amounts = F.struct(
        F.expr(f"IF({has_promo}, promo_id, NULL) AS promo_code_id"),
        discount.alias("discount_amount"),
        total.alias("total_amount"),
    )
    shortage = shortage_sql(
        "line", "(line.total - try_element_at(missing, line.product_id))"
    )
    shortages = f"array_compact(transform(lines, line -> {shortage}))"
    changes_promo_uses = (
        f"{had_promo} AND NOT (operation = 'UPDATE_ORDER' AND {has_promo})"
    )
    accepted_columns = {
        "order_id": "coalesce(order_id, new_id)",
        "lines": _ORDER_LINES_SQL,
        "amounts": "IF(operation = 'CANCEL_ORDER', stored_amounts, amounts)",
        "counter": f"IF({changes_promo_uses}, struct(promo_id, current_uses), NULL)",
        "last_update_seq": "last_update_seq",
    }
    return (
        backlog.requests.join(contention, "seq", "left")
        .withColumns(
            {
                "outcome": F.expr(_OUTCOME_SQL),
                "amounts": amounts,
                "new_id": request_uuid("order"),
            }
        )
        .selectExpr(
            "seq",
            "requested_at",
            "operation",
            "user_id",
            "outcome",
            "errors",
            f"IF(outcome = 'INSUFFICIENT_STOCK', {shortages}, NULL) AS shortages",
            *(
                f"IF(outcome = 'OK', {value}, NULL) AS {name}"
                for name, value in accepted_columns.items()
            ),
        )
    )


def _compute_stock_movements(
    accepted: DataFrame, amendments: DataFrame, stored_lines: DataFrame
) -> DataFrame:
    """Sum the units each request takes for its lines and returns from the previous amendment or else the stored lines."""
    request_columns = ("seq", "requested_at")
    subsequent_changes = accepted.filter("last_update_seq IS NOT NULL").select(
        *request_columns, "last_update_seq"
    )
    replaced_lines = subsequent_changes.join(
        amendments.selectExpr("seq AS last_update_seq", "lines"), "last_update_seq"
    )
    first_changes = accepted.filter(
        "operation != 'CREATE_ORDER' AND last_update_seq IS NULL"
    )
    movements = [
        accepted.selectExpr(*request_columns, "inline(lines)").withColumnRenamed(
            "quantity", "taken"
        ),
        replaced_lines.selectExpr(*request_columns, "inline(lines)").withColumnRenamed(
            "quantity", "returned"
        ),
        lookup(stored_lines, first_changes, "order_id", "inner").selectExpr(
            *request_columns, "product_id", "held AS returned"
        ),
    ]
    sums = (
        F.expr(f"coalesce(sum({column}), 0) AS {column}")
        for column in ("taken", "returned")
    )
    return union_by_name(movements).groupBy(*request_columns, "product_id").agg(*sums)


def _compute_promo_uses(judged: DataFrame) -> DataFrame:
    """Compute running promo usage: +1 for a new order, otherwise -1. Counts are negated to apply the 0 floor as a ceiling."""
    deltas = judged.filter("counter IS NOT NULL").selectExpr(
        "seq",
        "counter.promo_id",
        "-counter.current_uses AS opening",
        "IF(operation = 'CREATE_ORDER', -1, 1) AS change",
    )
    balances = with_running_balance(
        deltas, ["promo_id"], ["seq"], "opening", "change", ceiling="0"
    )
    return balances.selectExpr(
        "seq", "promo_id", "CAST(-balance AS int) AS promo_uses_after"
    )


def _with_final_amounts(judged: DataFrame, amendments: DataFrame) -> DataFrame:
    """Flatten the ``amounts`` struct. A cancelled order keeps the amounts of its latest amendment, if any."""
    amended_amounts = amendments.selectExpr(
        "seq AS last_update_seq", "amounts AS amended"
    )
    return (
        lookup(judged, amended_amounts, "last_update_seq", nulls_by="seq")
        .withColumn(
            "amounts",
            F.expr(
                "IF(operation = 'CANCEL_ORDER', coalesce(amended, amounts), amounts)"
            ),
        )
        .selectExpr(
            "* EXCEPT (amounts, amended, counter, last_update_seq)", "amounts.*"
        )
    )


def decide_orders(
    tables: ShopTables,
    requests: DataFrame,
    catalog_decisions: DataFrame | None = None,
    *,
    cooldown: timedelta = COOLDOWN,
) -> OrderDecisions:
    """Evaluate order requests of any type in ``seq`` order, accounting for earlier requests and ``catalog_decisions``."""
    edits = None if catalog_decisions is None else get_product_edits(catalog_decisions)
    backlog = prepare_backlog(tables, requests, edits, cooldown)
    outcomes, metrics = materialize_with_metrics(
        _compute_outcomes(backlog, resolve_contention(backlog, cooldown)),
        accepted="collect_set(IF(outcome = 'OK', operation, NULL))",
        after_amendments="count(last_update_seq)",
    )
    # If no request follows an amendment, this filter is constant false and the optimizer drops the amendment joins.
    amendments = outcomes.filter(
        f"{metrics['after_amendments'] > 0} AND outcome = 'OK' AND operation = 'UPDATE_ORDER'"
    )
    movements = _compute_stock_movements(
        outcomes.filter("outcome = 'OK'"), amendments, backlog.stored_lines
    )
    effects = run_concurrently(
        outcomes.sparkSession,
        [partial(materialize, movements), partial(_compute_promo_uses, outcomes)],
    )
    return OrderDecisions(
        _with_final_amounts(outcomes, amendments),
        *effects,
        frozenset(metrics["accepted"]),
    )
