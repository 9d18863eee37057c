"""Stage two of order request replay: resolve contention for shared resources using a ledger.

A scarce product's account holds its stock, and a scarce promo's account holds its remaining uses.
A user who attempts an operation more than once has an account with the time of their last success.
An updated order has an account with its state after the last accepted change.

A request is accepted if it is ``admissible``, as determined by the backlog, and passes every account check.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.times import epoch_micros
from tallyline.operators import ledger
from tallyline.operators.joins import lookup, union_by_name
from tallyline.operators.shop.backlog import Backlog
from tallyline.session import register_module_by_value

register_module_by_value(__name__)

_RESULT_SCHEMA = (
    "repeats_too_soon boolean, ordered_before boolean, missing map<string, bigint>, promo_used_up boolean, "
    "last_update_seq bigint, lost_promo boolean"
)


def _build_request_steps(requests: DataFrame) -> DataFrame:
    """Build ledger steps from requests, with their accounts and the scarce products requested (``wanted``).

    A promo is scarce if new orders alone could exhaust it.
    """
    passes_guards = F.expr(
        "NOT has_open_order AND access_error IS NULL AND product_error IS NULL"
    )
    requests = requests.filter("is_valid AND NOT too_soon").withColumn(
        "passes_guards", passes_guards
    )
    remaining_uses = "max(max_uses - greatest(current_uses, 0))"
    scarce_promos = (
        requests.filter("passes_guards AND operation != 'CANCEL_ORDER'")
        .groupBy("promo_id")
        .agg(
            F.expr(
                f"count_if(operation = 'CREATE_ORDER') >= {remaining_uses} AS promo_is_scarce"
            )
        )
        .filter("promo_is_scarce")
    )
    scarce_lines = "filter(coalesce(lines, array()), line -> passes_guards AND line.scarce AND line.earlier = 0)"
    return (
        lookup(requests, scarce_promos, "promo_id", nulls_by="seq")
        .withColumn("micros", epoch_micros("requested_at"))
        .selectExpr(
            "seq",
            "operation",
            "micros",
            "passes_guards AND (operation != 'CREATE_ORDER' OR promo_error IS NULL) AS admissible",
            "operation = 'UPDATE_ORDER' AND promo_error IS NULL AS may_keep_promo",
            "max_uses",
            "order_id",
            "IF(is_repeated, operation || ' ' || user_id, NULL) AS user_account",
            "IF(passes_guards AND is_amended, 'order ' || order_id, NULL) AS order_account",
            "IF(passes_guards AND promo_is_scarce, 'promo ' || promo_id, NULL) AS promo_account",
            f"transform({scarce_lines}, line -> struct(line.product_id, line.total, line.held)) AS wanted",
            ledger.accounts(
                f"transform({scarce_lines}, line -> (line.product_id, line.stock))",
                "array((promo_account, CAST(max_uses AS bigint) - current_uses))",
                "array((user_account, NULL))",
                "array((order_account, NULL))",
            ),
        )
    )


def _build_stock_steps(backlog: Backlog, requests: DataFrame) -> DataFrame:
    """Build ledger steps for restocks and for the stored lines released by the first change to an order.

    Each released line is a separate step immediately after its request, as no validation limits their number.
    """
    released_lines = (
        lookup(
            backlog.stored_lines.filter("scarce"),
            requests.filter("admissible"),
            "order_id",
            "inner",
        )
        .filter("NOT array_contains(wanted.product_id, product_id)")
        .selectExpr(
            "seq",
            "'FREE_LINE' AS operation",
            "product_id",
            "stock",
            "held AS units",
            "order_account",
        )
    )
    restocks = backlog.restocks.selectExpr(
        "seq", "'RESTOCK' AS operation", "product_id", "stock AS units"
    )
    restocks = lookup(
        restocks,
        backlog.products.filter("scarce").select("product_id", "stock"),
        "product_id",
        "inner",
    )
    return union_by_name([released_lines, restocks]).selectExpr(
        "* EXCEPT (product_id, stock)",
        "product_id AS part",
        ledger.accounts("array((product_id, stock))", "array((order_account, NULL))"),
    )


def _decide(request: dict, books: ledger.BlockLedger, cooldown_micros: int) -> dict:
    user, order, promo = (
        books[request[f"{kind}_account"]] for kind in ("user", "order", "promo")
    )
    is_new = request["operation"] == "CREATE_ORDER"
    has_promo = request["promo_account"] is not None
    requested = {line["product_id"]: line["total"] for line in request["wanted"]}
    order_state = order.value or {
        "holds": {line["product_id"]: line["held"] or 0 for line in request["wanted"]}
    }
    debits = {
        product: units - order_state["holds"].get(product, 0)
        for product, units in requested.items()
    }
    result = {
        "repeats_too_soon": user.value is not None
        and request["micros"] - user.value < cooldown_micros,
        "ordered_before": user.value is not None and is_new,
        "missing": {
            name: units - books[name].value
            for name, units in debits.items()
            if units > books[name].value
        },
        "promo_used_up": has_promo and promo.value <= 0,
        "last_update_seq": order_state.get("seq"),
        "lost_promo": order_state.get("lost_promo", False),
    }
    if (
        not request["admissible"]
        or result["repeats_too_soon"]
        or result["ordered_before"]
    ):
        return result

    if is_new and has_promo:
        debits[request["promo_account"]] = 1
    if books.take_all(debits):
        user.set(request["micros"])
        for product in order_state["holds"].keys() - requested.keys():
            books.credit(product, order_state["holds"][product])
        drops_promo = not is_new and (
            result["promo_used_up"] or not request["may_keep_promo"]
        )
        if drops_promo and has_promo and not result["lost_promo"]:
            promo.give(1, request["max_uses"])
        changes = {
            "seq": request["seq"],
            "holds": requested,
            "lost_promo": drops_promo or result["lost_promo"],
        }
        order.set({"first_seq": request["seq"], **order_state, **changes})
    return result


def _apply_order_step(
    step: dict, books: ledger.BlockLedger, cooldown_micros: int
) -> dict | None:
    if step["operation"] == "RESTOCK":
        books[step["part"]].set(step["units"])
    elif step["operation"] != "FREE_LINE":
        return _decide(step, books, cooldown_micros)
    elif (
        not step["order_account"]
        or (books[step["order_account"]].value or {}).get("first_seq") == step["seq"]
    ):
        books[step["part"]].give(step["units"])
    return None


def resolve_contention(backlog: Backlog, cooldown: timedelta) -> DataFrame:
    """Resolve competing requests as if they were processed sequentially in ``seq`` order.

    Returns, per ``seq``: conflicts with the user's earlier successful requests (``repeats_too_soon``,
    ``ordered_before``), the shortage per product (``missing``), whether the promo is exhausted
    (``promo_used_up``), and the order's prior state (``last_update_seq``, ``lost_promo``).
    """
    requests = _build_request_steps(backlog.requests)
    steps = union_by_name(
        [requests.drop("order_id"), _build_stock_steps(backlog, requests)]
    )
    return ledger.apply_steps_in_order(
        steps,
        partial(
            _apply_order_step, cooldown_micros=cooldown // timedelta(microseconds=1)
        ),
        _RESULT_SCHEMA,
    )
