"""Exact first-come-first-served decisions for requests that compete for stock, seats or promo uses.

A rejected request consumes nothing, so a later, smaller one may still succeed: with 5 left, requests
for 3, 4 and 2 are accepted, rejected and accepted. A running sum cannot express that, so such requests
must be applied in order. Callers resolve everything else with joins and pass in only these, as narrow
rows called *steps*.

Steps that share no account, directly or transitively, form independent *groups*. Each group is
processed in one ordered fold, however long its chain of conflicts. A group too large for one task, such
as that of a best seller, is split into consecutive blocks, which are folded in parallel from predicted
opening balances. Only blocks with a mispredicted opening balance are recomputed. The first of them
always gets the correct balances, so the loop terminates with the same result as sequential execution.
Where conflicts cascade across accounts, ``ripples`` improves the predictions, so that such a chain
takes a few passes rather than one for each block it spans.
"""

import json
import logging
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import count, pairwise
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.folds import map_groups
from tallyline.operators.graphs import numeric_connected_components
from tallyline.operators.joins import lookup, union_by_name
from tallyline.operators.ordered import with_range_block
from tallyline.operators.ripples import foresee_closings
from tallyline.operators.versions import get_latest_version
from tallyline.session import register_module_by_value
from tallyline.sources.scratch import materialize, materialize_with_metrics
from tallyline.sources.tables import empty_table

register_module_by_value(__name__)

log = logging.getLogger(__name__)

UNLIMITED = 1 << 62
# Default steps per block, and the config key that overrides it. The pass count depends on this, not on cluster size.
BLOCK_STEPS = 250_000
BLOCK_STEPS_SETTING = "spark.tallyline.ledger.blockSteps"

# If an account has at most this many updates in a block, its closing balance is predicted by replaying them.
_MAX_REPLAYED_UPDATES = 8
# A look-ahead and its verification cost about this many passes, which would resolve as many blocks anyway.
_LOOK_AHEAD_PASSES = 4
_BLOCK_KEYS = ["group", "block"]


@dataclass
class Account:
    """A balance (or any JSON value that is only ever overwritten) and a summary of its updates within one block."""

    value: Any = None
    opening: Any = None
    moves: list = field(default_factory=list)
    is_pinned: bool = False
    lowest: int = UNLIMITED
    least_shortfall: int = UNLIMITED
    refused: int = 0
    is_read: bool = True

    def take(self, amount: int) -> bool:
        """Debit ``amount`` if the balance covers it, and return whether it did."""
        self._note("take", amount)
        if amount > self.value:
            self.least_shortfall = min(self.least_shortfall, amount - self.value)
            self.refused += amount
            return False
        self.value -= amount
        self.lowest = min(self.lowest, self.value)
        return True

    def give(self, amount: int, ceiling: int = UNLIMITED) -> None:
        self._note("give", amount, ceiling)
        self.is_pinned |= self.value + amount > ceiling
        self.value = min(self.value + amount, ceiling)

    def set(self, value: Any) -> None:
        self._note("set", value)
        self.value, self.is_pinned = value, True

    def _note(self, *update: Any) -> None:
        if len(self.moves) <= _MAX_REPLAYED_UPDATES:
            self.moves.append(update)

    def closing_from(self, opening: Any) -> Any:
        """Predict the block's closing balance given ``opening``. Only needs to be exact for the original opening.

        A decrease in the opening balance carries through until the balance hits zero. An increase carries
        through if it is too small for any rejected request; otherwise it covers the rejected demand first.
        """
        if len(self.moves) <= _MAX_REPLAYED_UPDATES:
            replayed = Account(opening)
            for name, *args in self.moves:
                getattr(replayed, name)(*args)
            return replayed.value
        if self.is_pinned:
            return self.value
        delta = opening - self.opening
        if delta < self.least_shortfall:
            return self.value + max(delta, -self.lowest)
        return self.value + max(delta - self.refused, 0)


class BlockLedger(dict):
    """The accounts of one block, keyed by name. The key ``None`` returns an empty account that is not stored."""

    def __init__(self, *accounts: Mapping[str, Account]):
        super().__init__(*accounts)
        self._credits = Counter()

    def open(self, name: str, value: Any) -> Account:
        if name not in self:
            self[name] = Account(value, value)
            if name in self._credits:
                self[name].give(self._credits.pop(name))
        return self[name]

    def credit(self, name: str, amount: int) -> None:
        """Credit an account without reading its balance.

        If nothing else in the block uses the account, no decision depends on its opening balance.
        """
        if name in self:
            self[name].give(amount)
        else:
            self._credits[name] += amount

    def close(self) -> None:
        """Flush pending credits by adding their accounts to the ledger, marked as unread."""
        for name in list(self._credits):
            self.open(name, 0).is_read = False

    def take_all(self, amounts: Mapping[str, int]) -> bool:
        """Debit several accounts atomically. If exactly one is insufficient, it records the rejected demand."""
        insufficient = [
            name for name, amount in amounts.items() if amount > self[name].value
        ]
        if len(insufficient) <= 1:
            for name in insufficient or amounts:
                self[name].take(amounts[name])
        return not insufficient

    def __missing__(self, name: str | None) -> Account:
        # A rule may access an account that only an earlier block lists. The next pass corrects its opening balance.
        return Account() if name is None else self.open(name, 0)


Rule = Callable[[dict, BlockLedger], dict | None]


def accounts(*array_exprs: str) -> str:
    """Build the SQL for a step's ``accounts`` from arrays of ``(name, opening balance)``, dropping null names."""
    cast_exprs = (
        f"CAST({array_expr} AS array<struct<name: string, balance: bigint>>)"
        for array_expr in array_exprs
    )
    return f"filter(concat({', '.join(cast_exprs)}), account -> account.name IS NOT NULL) AS accounts"


def _play(rule: Rule, step: dict, balances: dict[str, Any]) -> dict[str, Any]:
    ledger = BlockLedger(
        {name: Account(value, value) for name, value in balances.items()}
    )
    rule(step, ledger)
    return {name: ledger[name].value for name in balances}


def _plan_partitions(
    rows: DataFrame, blocks: int, split_groups: set[int]
) -> tuple[int, Column] | None:
    """Return the partition count and a partition ID expression, or ``None`` if no group is split.

    Each block of the split groups gets its own partition, since hash partitioning could put several
    full blocks in one. All other groups go to additional partitions.
    """
    if not split_groups:
        return None
    extra_partitions = max(blocks, rows.sparkSession.sparkContext.defaultParallelism)
    partition_id = F.when(F.col("group").isin(*split_groups), F.col("block")).otherwise(
        blocks + F.pmod("group", F.lit(extra_partitions))
    )
    return blocks + extra_partitions, partition_id.cast("int")


def _fold_blocks(
    rows: DataFrame, rule: Rule, result_schema: str, blocks: int, split_groups: set[int]
) -> DataFrame:
    """Apply each block's steps in order, after loading any ``expected`` opening balances from rows with no ``seq``."""

    def fold_block(block_rows: Iterable[dict]) -> Iterator[dict]:
        ledger = BlockLedger()
        for row in block_rows:
            if row["seq"] is None:
                ledger.open(row["account"], json.loads(row["expected"]))
                continue
            for account in row["accounts"]:
                ledger.open(account["name"], account["balance"])
            if result := rule(row, ledger):
                yield {"seq": row["seq"], **result}
        if row["group"] in split_groups:
            ledger.close()
            block_key = {name: row[name] for name in _BLOCK_KEYS}
            yield from (
                {
                    **block_key,
                    "account": name,
                    "summary": json.dumps(vars(ledger[name])),
                }
                for name in ledger
            )

    schema = f"seq long, {result_schema}, group long, block int, account string, summary string"
    return map_groups(
        rows,
        _BLOCK_KEYS,
        ["seq", "part"],
        fold_block,
        schema,
        _plan_partitions(rows, blocks, split_groups),
    )


def _propagate_balances(
    summaries: DataFrame, foreseen: DataFrame | None = None
) -> DataFrame:
    """Propagate each account's balance across blocks, adding the ``expected`` opening and an ``is_stale`` flag.

    A look-ahead closing balance in ``foreseen`` overrides the account's own prediction.
    """

    def propagate_account(account_rows: Iterable[dict]) -> Iterator[dict]:
        for index, row in enumerate(account_rows):
            account = Account(**json.loads(row["summary"]))
            if not index:
                balance = account.opening
            opening_balances = {
                "opening": json.dumps(account.opening),
                "expected": json.dumps(balance),
            }
            yield {
                **row,
                **opening_balances,
                "is_stale": account.is_read and balance != account.opening,
            }
            balance = (
                json.loads(row["foreseen"])
                if row.get("foreseen")
                else account.closing_from(balance)
            )

    summaries = summaries.select(*_BLOCK_KEYS, "account", "summary")
    if foreseen is not None:
        summaries = summaries.join(foreseen, ["block", "account"], "left")
    schema = "group long, block int, account string, summary string, opening string, expected string, is_stale boolean"
    return map_groups(summaries, ["account"], ["block"], propagate_account, schema)


def _assign_blocks(
    steps: DataFrame, blocks: int, has_links: bool
) -> tuple[DataFrame, set[int]]:
    """Add each step's ``group`` and ``block``; also return the groups that span blocks, at most one per boundary."""
    steps = steps.withColumn("group", F.expr("xxhash64(accounts[0].name)"))
    if has_links:
        edges = steps.selectExpr(
            "group AS a",
            "explode(transform(accounts, account -> xxhash64(account.name))) AS b",
        )
        steps = lookup(
            steps,
            numeric_connected_components(edges).withColumnRenamed("node", "group"),
            "group",
        ).selectExpr(
            "* EXCEPT (group, component)", "coalesce(component, group) AS group"
        )
    steps = with_range_block(steps, "group", "seq", "part", blocks=blocks)
    if blocks == 1:
        return steps, set()
    block_bounds = sorted(
        steps.groupBy("block")
        .agg(F.min("group").alias("first"), F.max("group").alias("last"))
        .collect()
    )
    return steps, {
        block.last
        for block, next_block in pairwise(block_bounds)
        if block.last == next_block.first
    }


def apply_steps_in_order(steps: DataFrame, rule: Rule, result_schema: str) -> DataFrame:
    """Apply ``rule`` to the steps in order and return its results as ``seq`` plus the ``result_schema`` columns.

    Steps are ordered by ``seq`` and ``part``. Each lists its ``accounts`` with their initial balances, before
    any step is applied. The rule receives the step and the ledger; it may use those accounts and any that
    their values reference. Steps without accounts are skipped; if all are skipped, no Python UDF runs.
    """
    steps = steps.filter("size(accounts) > 0")
    steps, metrics = materialize_with_metrics(
        steps, steps="count(*)", widest="max(size(accounts))"
    )
    results = [empty_table(steps.sparkSession, f"seq long, {result_schema}")]
    if not metrics["widest"]:
        return results[0]
    steps_per_block = int(
        steps.sparkSession.conf.get(BLOCK_STEPS_SETTING, str(BLOCK_STEPS))
    )
    blocks = -(-metrics["steps"] // steps_per_block)
    steps, split_groups = _assign_blocks(steps, blocks, has_links=metrics["widest"] > 1)

    pending_rows, retained_summaries = steps, []
    for pass_no in count(1):
        folded, metrics = materialize_with_metrics(
            _fold_blocks(pending_rows, rule, result_schema, blocks, split_groups),
            decided="count(seq)",
        )
        log.info("ledger pass %d decided %d requests", pass_no, metrics["decided"])
        decisions = folded.filter("seq IS NOT NULL").select(results[0].columns)
        if not split_groups:
            return decisions
        results.append(decisions.withColumn("pass_no", F.lit(pass_no)))

        summaries = union_by_name([*retained_summaries, folded.filter("seq IS NULL")])
        propagated, metrics = materialize_with_metrics(
            _propagate_balances(summaries),
            unsettled="max(block) - min(IF(is_stale, block, NULL)) + 1",
        )
        if not metrics["unsettled"]:
            return get_latest_version(
                union_by_name(results), ["seq"], ["pass_no"]
            ).drop("pass_no")
        # Try the look-ahead with exponential backoff: after passes 2, 4, 8 and so on.
        if (
            pass_no > 1
            and pass_no.bit_count() == 1
            and metrics["unsettled"] > _LOOK_AHEAD_PASSES
        ):
            propagated = materialize(
                _propagate_balances(
                    propagated,
                    foresee_closings(steps, propagated, partial(_play, rule)),
                )
            )
        stale_blocks = materialize(
            propagated.filter("is_stale").select(*_BLOCK_KEYS).distinct()
        )
        opening_balances = propagated.select(*_BLOCK_KEYS, "account", "expected")
        pending_rows = lookup(
            union_by_name([steps, opening_balances]),
            stale_blocks,
            _BLOCK_KEYS,
            "left_semi",
        )
        retained_summaries = [
            lookup(
                lookup(propagated, stale_blocks, "group", "left_semi"),
                stale_blocks,
                _BLOCK_KEYS,
                "left_anti",
            )
        ]
