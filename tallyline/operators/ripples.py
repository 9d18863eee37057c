"""Predict how cascading conflicts propagate across ledger blocks.

A cart rejected for one product frees a second product for a later cart, which in turn takes a third
from the next cart. Predicting each account independently resolves only one block of this cascade per
pass. Instead, like a carry-select adder, all blocks speculatively compute in parallel the effects of
reversing the last decision on each inherited account. Only these effects (*ripples*) are then
combined sequentially.

The ledger still verifies the prediction, so the limits below never affect the result.
"""

import json
import pickle
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.folds import map_groups
from tallyline.operators.joins import lookup, union_by_name
from tallyline.session import register_module_by_value

register_module_by_value(__name__)

# Propagation stops at accounts with more steps than this in a block; the ledger predicts their balances well.
_HOT_ACCOUNT_STEPS = 8
# Per-block limits across all ripples: replays (as a multiple of the step count) and closing balances reported.
_REPLAYS, _REPORTED_CLOSINGS = 4, 1000
_SHARED_ACCOUNT_FIELDS = {
    "group": "long",
    "block": "int",
    "account": "string",
    "opening": "string",
    "expected": "string",
    "goes_on": "boolean",
    "other": "string",
}

# Maps a step and its input balances to its output balances.
StepFunction = Callable[[dict, dict[str, Any]], dict[str, Any]]


class _BlockTrace:
    """A block's steps with their input and output balances, and the accounts ``shared`` with other blocks."""

    def __init__(self, rows: Iterable[dict], step_fn: StepFunction):
        self.shared = {}
        self._play = step_fn
        self._steps = []
        self._uses = defaultdict(list)
        balances = {}
        for row in rows:
            if row["seq"] is None:
                self.shared[row["account"]] = {
                    name: row[name] for name in _SHARED_ACCOUNT_FIELDS
                }
                balances[row["account"]] = json.loads(row["opening"])
                continue
            before = {
                account["name"]: balances.get(account["name"], account["balance"])
                for account in row["accounts"]
            }
            after = step_fn(row, before)
            balances.update(after)
            for name in before:
                self._uses[name].append(len(self._steps))
            # A pickled step uses a fraction of the memory of the equivalent Python objects.
            self._steps.append(pickle.dumps((row, before, after)))
        self._replays_left = _REPLAYS * len(self._steps)

    def other_closing(self, name: str) -> str | None:
        """Return the account's alternative closing balance as JSON, or None if no step uses the account.

        If its last step changed the balance, undo that step. Otherwise, replay it without contention.
        """
        if not self._uses[name]:
            return None
        step, before, after = pickle.loads(self._steps[self._uses[name][-1]])
        if after[name] != before[name]:
            return json.dumps(before[name])
        initial_balances = {
            account["name"]: account["balance"] for account in step["accounts"]
        }
        return json.dumps(
            self._play(step, initial_balances | {name: before[name]})[name]
        )

    def ripple(self, name: str, opening: Any) -> dict[str, Any]:
        """Return the closing balances changed by a different opening balance, replaying only affected steps."""
        changed = {name: opening}
        pending = self._uses[name][:1]
        while pending:
            if not self._replays_left:
                return {}
            self._replays_left -= 1
            index = heappop(pending)
            step, before, after = pickle.loads(self._steps[index])
            for account, value in self._play(
                step, {key: changed.get(key, before[key]) for key in before}
            ).items():
                step_indices = self._uses[account]
                if value == after[account] or len(step_indices) > _HOT_ACCOUNT_STEPS:
                    changed.pop(account, None)
                    continue
                changed[account] = value
                if (
                    step_indices[-1] > index
                    and (next_index := step_indices[bisect_right(step_indices, index)])
                    not in pending
                ):
                    heappush(pending, next_index)
        return {
            key: value
            for key, value in changed.items()
            if key in self.shared and self.shared[key]["goes_on"]
        }


def _propagate_across_blocks(ripples: Iterable[dict]) -> Iterator[dict]:
    """Scan one group's ripples in block order, applying those whose opening matches the incoming balance."""
    incoming_balances = {}
    for block, block_ripples in groupby(ripples, itemgetter("block")):
        block_ripples, closings = list(block_ripples), {}
        for ripple in block_ripples:
            if incoming_balances.get(
                ripple["account"], json.loads(ripple["expected"])
            ) == json.loads(ripple["tried"]):
                closings.update(json.loads(ripple["closings"]))
        for ripple in block_ripples:
            incoming_balances.pop(ripple["account"], None)
        incoming_balances.update(closings)
        yield from (
            {"block": block, "account": name, "foreseen": json.dumps(closings[name])}
            for name in closings
        )


def foresee_closings(
    steps: DataFrame, carried_balances: DataFrame, step_fn: StepFunction
) -> DataFrame:
    """Predict the closing balances that stale opening balances change through other accounts.

    Returns the prediction as ``foreseen``, keyed by ``block`` and ``account``. For each block and account,
    ``carried_balances`` holds the ``opening`` balance used in the fold and the ``expected`` one, both as JSON.
    Blocks from a group's first stale block onward are read twice; earlier blocks are unaffected.
    """

    def compute_alternative_closings(rows: Iterable[dict]) -> Iterator[dict]:
        trace = _BlockTrace(rows, step_fn)
        return (
            account | {"other": trace.other_closing(name)}
            for name, account in trace.shared.items()
        )

    def compute_ripples(rows: Iterable[dict]) -> Iterator[dict]:
        trace = _BlockTrace(rows, step_fn)
        output_budget = _REPORTED_CLOSINGS
        for name, account in trace.shared.items():
            for candidate_opening in {account["expected"], account["other"]} - {
                account["opening"],
                None,
            }:
                closings = trace.ripple(name, json.loads(candidate_opening))
                if closings.keys() - {name} and len(closings) <= output_budget:
                    output_budget -= len(closings)
                    yield account | {
                        "tried": candidate_opening,
                        "closings": json.dumps(closings),
                    }

    def map_blocks(
        accounts: DataFrame, block_fn: Callable, extra_columns: str = ""
    ) -> DataFrame:
        pending_rows = lookup(
            union_by_name([steps, accounts]), first_stale, "group", "inner"
        ).filter("block >= first_stale")
        schema = (
            ", ".join(
                f"{name} {data_type}"
                for name, data_type in _SHARED_ACCOUNT_FIELDS.items()
            )
            + extra_columns
        )
        return map_groups(
            pending_rows,
            ["group", "block"],
            ["seq", "part", "account"],
            block_fn,
            schema,
        )

    first_stale = (
        carried_balances.filter("is_stale")
        .groupBy("group")
        .agg(F.min("block").alias("first_stale"))
    )
    window = Window.partitionBy("account").orderBy("block")
    shared_accounts = (
        carried_balances.withColumns(
            {
                "goes_on": F.lead("block").over(window).isNotNull(),
                "before": F.lag("block").over(window),
            }
        )
        .filter("goes_on OR before IS NOT NULL")
        .withColumn("other", F.lit(None).cast("string"))
        .select(*_SHARED_ACCOUNT_FIELDS)
    )
    candidate_openings = map_blocks(
        shared_accounts, compute_alternative_closings
    ).withColumn("other", F.lag("other").over(window))
    ripples = map_blocks(
        candidate_openings, compute_ripples, ", tried string, closings string"
    )
    return map_groups(
        ripples,
        ["group"],
        ["block", "account"],
        _propagate_across_blocks,
        "block int, account string, foreseen string",
    )
