"""Per-flight seat ledgers backed by Spark's state store.

A flight's state is a seat counter and a map of reservations, so each command reads and writes a single
entry regardless of the reservation count. Flights that do not appear in a batch are not accessed.
"""

import heapq
import json
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import (
    StatefulProcessor,
    StatefulProcessorHandle,
)

from tallyline.operators.flights.bookings import validate_seat_requests
from tallyline.operators.joins import union_by_name
from tallyline.session import register_module_by_value
from tallyline.sources.scratch import resolve_output_folder
from tallyline.sources.snapshots import Change, SnapshotStore
from tallyline.sources.tables import stream_table
from tallyline.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    commit_batches,
    read_state,
    stream_static_table,
)

register_module_by_value(__name__)

OPERATIONS = ("RESERVE_SEATS", "RELEASE_SEATS")
RESPONSE_COLUMNS = ("seq", "operation", "flight_id", "outcome", "seats_left")
# Maximum number of commands per flight to sort in memory at once.
COMMANDS_PER_RUN = 100_000
_COMMANDS_PER_PAGE = 100
_RESPONSE_SCHEMA = "seq bigint, operation string, flight_id bigint, outcome string, seats_left int, overtaken_by string"
_ResponseRow = Row(*RESPONSE_COLUMNS, "overtaken_by")


class Command(NamedTuple):
    seq: int
    operation: str
    booking_id: str | None
    seat_count: int | None
    is_valid: bool


class FlightLedger(StatefulProcessor):
    """Processes one flight's commands in ``seq`` order. Rows with a null ``seq`` initialize the state.

    Commands within a batch are unordered, so they go through an external merge sort: full sorted runs spill to
    the on-disk state store and are merged page by page. A hot key's commands therefore need not fit in memory.
    """

    def __init__(self, run_commands: int = COMMANDS_PER_RUN):
        self._run_commands = run_commands

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._seats = handle.getValueState(
            "seats", "seats_left int, total_seats int, last_seq bigint"
        )
        self._held = handle.getMapState(
            "reservations", "booking_id string", "seat_count int, status string"
        )
        self._waiting = handle.getMapState(
            "waiting", "run int, page int", "commands string"
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues
    ) -> Iterator[Row]:
        commands = self._in_order(self._after_opening(rows))
        seats_left, total_seats, last_seq = self._seats.get() or (None, None, None)
        for command in commands:
            if (
                seats_left is not None
                and last_seq is not None
                and command.seq <= last_seq
            ):
                yield _ResponseRow(
                    command.seq,
                    command.operation,
                    key[0],
                    None,
                    None,
                    f"seq {last_seq}",
                )
                continue
            (outcome, seats_left), last_seq = (
                self._decide(command, seats_left, total_seats),
                command.seq,
            )
            yield _ResponseRow(
                command.seq, command.operation, key[0], outcome, seats_left, None
            )
        if seats_left is not None:
            self._seats.update((seats_left, total_seats, last_seq))

    def _after_opening(self, rows: Iterable[Row]) -> Iterator[Command]:
        for row in rows:
            if row.seq is not None:
                yield Command(
                    row.seq, row.operation, row.booking_id, row.seat_count, row.is_valid
                )
            elif row.total_seats is not None:
                self._seats.update((row.seat_count, row.total_seats, None))
            else:
                self._held.updateValue((row.booking_id,), (row.seat_count, row.status))

    def _in_order(self, commands: Iterable[Command]) -> Iterator[Command]:
        runs = enumerate(map(sorted, batched(commands, self._run_commands)))
        return heapq.merge(
            *[
                self._parked(i, run) if len(run) == self._run_commands else run
                for i, run in runs
            ]
        )

    def _parked(self, run_index: int, run: list[Command]) -> Iterator[Command]:
        for page_index, page in enumerate(batched(run, _COMMANDS_PER_PAGE)):
            self._waiting.updateValue((run_index, page_index), (json.dumps(page),))
        return self._unparked(run_index, page_index + 1)

    def _unparked(self, run_index: int, num_pages: int) -> Iterator[Command]:
        for page_index in range(num_pages):
            (page,) = self._waiting.getValue((run_index, page_index))
            self._waiting.removeKey((run_index, page_index))
            yield from map(Command._make, json.loads(page))

    def _decide(
        self, command: Command, seats_left: int | None, total_seats: int | None
    ) -> tuple[str, int | None]:
        """Apply a command and return its outcome and the remaining seat count."""
        if not command.is_valid:
            return "INVALID_ARGUMENT", seats_left
        if seats_left is None:
            return "NOT_FOUND", None
        booking_key = (command.booking_id,)
        reserved_seats, status = self._held.getValue(booking_key) or (None, None)
        if command.operation == "RELEASE_SEATS":
            if status != "ACTIVE":
                return "NOT_FOUND", seats_left
            self._held.updateValue(booking_key, (reserved_seats, "RELEASED"))
            return "RELEASED", min(seats_left + reserved_seats, total_seats)
        if status is not None:
            return "REPLAYED", seats_left
        if command.seat_count > seats_left:
            return "RESOURCE_EXHAUSTED", seats_left
        self._held.updateValue(booking_key, (command.seat_count, "ACTIVE"))
        return "RESERVED", seats_left - command.seat_count


def _initialize_ledgers(source: SnapshotStore) -> Change:
    """Build a change with the initial state rows and the responses to commands already applied to the source."""
    flights = source.read("flights").selectExpr(
        "id AS flight_id", "available_seats AS seat_count", "total_seats"
    )
    reservations = source.read("seat_reservations").select(
        "flight_id", "booking_id", "seat_count", "status"
    )
    tables = {"ledger_opening": union_by_name([flights, reservations])}
    if source.holds("seat_outcomes"):
        tables["earlier_answers"] = source.read("seat_outcomes").filter(
            F.col("operation").isin(*OPERATIONS)
        )[RESPONSE_COLUMNS]
    return Change(replace=tables)


def _record_responses(store: SnapshotStore, rows: DataFrame) -> Change:
    """Build a change that appends responses and records out-of-order commands as late, ignoring redeliveries."""
    responses = rows.filter("overtaken_by IS NULL")[RESPONSE_COLUMNS]
    late_rows = rows.filter("overtaken_by IS NOT NULL")
    if not late_rows.isEmpty():
        late_rows = late_rows.join(
            responses.unionByName(read_state(store, "seat_ledger", responses)),
            "seq",
            "left_anti",
        )
        if not late_rows.isEmpty():
            return Change(
                append={
                    "seat_ledger": responses,
                    "late_for_seat_ledger": late_rows.drop("outcome", "seats_left"),
                }
            )
    return Change(append={"seat_ledger": responses})


def stream_seat_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_commands: int = COMMANDS_PER_RUN,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Apply a stream of reserve and release commands to per-flight ledgers and return the responses.

    State is initialized from the flights and reservations in ``data_dir``, which are not modified. Commands already
    applied there keep their responses. A command that arrives in a later batch than a higher ``seq`` for the same
    flight is quarantined and reported as late. Use ``read_ledger_seats`` to read the remaining seat counts.
    """
    store = SnapshotStore(
        spark, resolve_output_folder(spark, output_dir, "seat-ledger")
    )
    if not store.holds("ledger_opening"):
        store.commit(_initialize_ledgers(SnapshotStore(spark, data_dir)))
    prior_response_dfs = (
        [store.read("earlier_answers")] if store.holds("earlier_answers") else []
    )
    requests = stream_table(spark, data_dir, "api_requests", pace.source_options)
    commands = validate_seat_requests(
        requests.filter(F.col("operation").isin(*OPERATIONS))
    ).selectExpr(
        "flight_id",
        "seq",
        "operation",
        "target_id AS booking_id",
        "seat_count",
        "is_valid",
    )
    for prior_responses in prior_response_dfs:
        commands = commands.join(prior_responses, "seq", "left_anti")
    by_flight = union_by_name(
        [commands, stream_static_table(store, "ledger_opening")]
    ).groupBy("flight_id")
    responses = by_flight.transformWithState(
        FlightLedger(run_commands), _RESPONSE_SCHEMA, "Update", "None"
    )
    commit_batches(
        responses,
        store,
        "seat_ledger",
        partial(_record_responses, store),
        pace,
        stateful=True,
    )
    return union_by_name([*prior_response_dfs, store.read("seat_ledger")])


def read_ledger_seats(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read each flight's ``seats_left``, ``total_seats`` and ``last_seq`` (last processed command) from the state store."""
    state_reader = spark.read.format("statestore").option("stateVarName", "seats")
    return state_reader.load(f"{output_dir}/checkpoints/seat_ledger").select(
        "key.*", "value.*"
    )
