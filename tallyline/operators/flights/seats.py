"""Seat allocation and release in request order.

A request can only be rejected when a flight's demand exceeds its available seats, so only oversubscribed
flights go through the ledger. Once rejections are known, the rest is computed with aggregations and running sums.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators import ledger
from tallyline.operators.joins import lookup
from tallyline.operators.ordered import with_running_balance
from tallyline.session import register_module_by_value
from tallyline.sources.scratch import materialize_with_metrics

register_module_by_value(__name__)

LOOK, TAKE, GIVE = range(3)

# Sentinel seq that orders stored reservations before every request.
_MIN_SEQ_SQL = f"{-(2**63)}L"


def _apply_seat_step(step: dict, books: ledger.BlockLedger) -> dict | None:
    """Apply a reserve or release step. A booking's account holds ``[flight, seats, total_seats]``, or ``[]`` once released."""
    booking = books[step["booking"]]
    requested = [step["flight"], step["seats"], step["total_seats"]]
    if step["role"] == TAKE:
        is_new = booking.value is None
        is_rejected = (
            is_new
            and step["flight"] is not None
            and not books[step["flight"]].take(step["seats"])
        )
        if is_new and not is_rejected:
            booking.set(requested)
        return {"refused": is_rejected}
    if reservation := (
        requested if step["is_stored"] and booking.value is None else booking.value
    ):
        booking.set([])
        if reservation[0] is not None:
            books[reservation[0]].give(*reservation[1:])
    return None


def _find_rejected_requests(commands: DataFrame) -> DataFrame:
    """Compute the ``refused`` flag for reservation requests whose booking key involves an oversubscribed flight."""
    writes = commands.filter(
        f"role = {GIVE} OR role = {TAKE} AND flight_id IS NOT NULL"
    )
    demand = writes.filter(f"role = {TAKE}").groupBy("flight_id")
    oversubscribed = demand.agg(
        F.expr("sum(seats) > max(available_seats) AS is_scarce")
    ).filter("is_scarce")
    writes = lookup(writes, oversubscribed, "flight_id")
    key_stats = writes.groupBy("booking_key").agg(
        F.count("*").alias("uses"), F.max("is_scarce").alias("competes")
    )
    steps = lookup(
        writes, key_stats.filter("competes"), "booking_key", "inner"
    ).selectExpr(
        "seq",
        "0 AS part",
        "role",
        "seats",
        "total_seats",
        "is_stored",
        "IF(is_scarce, 'flight ' || flight_id, NULL) AS flight",
        "IF(uses > 1, booking_key, NULL) AS booking",
        ledger.accounts("array((flight, available_seats))", "array((booking, NULL))"),
    )
    return ledger.apply_steps_in_order(steps, _apply_seat_step, "refused boolean")


def _reservation_struct_sql(seq_sql: str) -> str:
    return f"struct({seq_sql} AS seq, flight_id, seats, total_seats, available_seats)"


def allocate_seats(commands: DataFrame) -> DataFrame:
    """Apply seat commands as if executed sequentially in ``seq`` order.

    Each command has a ``role`` and a ``booking_key``, and at most one reservation is ever created per key.
    ``TAKE`` requests ``seats`` on ``flight_id``. ``GIVE`` releases the key's reservation; if ``is_stored``
    is true, the command carries that reservation's flight and seats. ``LOOK`` is read-only. Known flights
    include ``total_seats`` and ``available_seats``; unknown flights have a null ``flight_id``.

    Adds the existing reservation as ``holder`` (with its ``flight_id`` and ``seats``), whether it
    ``was_released`` earlier, whether seats were ``granted`` or ``released``, and the flight's ``seats_left``.
    """
    commands, metrics = materialize_with_metrics(
        commands,
        takes=f"count_if(role = {TAKE}) > 0",
        gives=f"count_if(role = {GIVE}) > 0",
    )
    # If no command has a given role, its filter is constant false and the optimizer prunes the related joins.
    new_reservations = (
        commands.filter(
            f"{metrics['takes']} AND role = {TAKE} AND flight_id IS NOT NULL"
        )
        .join(
            _find_rejected_requests(commands.filter(F.lit(metrics["takes"]))).filter(
                "refused"
            ),
            "seq",
            "left_anti",
        )
        .groupBy("booking_key")
        .agg(F.expr(f"min({_reservation_struct_sql('seq')}) AS held"))
    )
    with_reservations = lookup(commands, new_reservations, "booking_key").withColumn(
        "held", F.expr(f"IF(is_stored, {_reservation_struct_sql(_MIN_SEQ_SQL)}, held)")
    )
    release_commands = with_reservations.filter(
        f"{metrics['gives']} AND role = {GIVE} AND seq > held.seq"
    )
    first_releases = release_commands.groupBy("booking_key").agg(
        F.min("seq").alias("freed")
    )
    seat_deltas = lookup(with_reservations, first_releases, "booking_key").selectExpr(
        "seq",
        "IF(held.seq < seq, held, NULL) AS holder",
        "(freed < seq) <=> true AS was_released",
        "seq <=> held.seq AS granted",
        "seq <=> freed AS released",
        *(
            f"IF(released, held.{name}, {name}) AS {name}"
            for name in ("flight_id", "total_seats", "available_seats")
        ),
        "CASE WHEN granted THEN -seats WHEN released THEN held.seats ELSE 0 END AS change",
    )
    balances = with_running_balance(
        seat_deltas, ["flight_id"], ["seq"], "available_seats", "change", "total_seats"
    )
    return commands.join(
        balances.selectExpr(
            "seq",
            "holder",
            "was_released",
            "granted",
            "released",
            "int(balance) AS seats_left",
        ),
        "seq",
    )
