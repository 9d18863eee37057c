"""Learn a short, interpretable list of threshold rules by sequential covering, based on Cohen's IREP* (1995).

Each rule is grown on two thirds of the examples not covered by earlier rules, adding one threshold at
a time by information gain, and then pruned on the remaining third. Learning stops at the first rule
that fails validation on the pruning set.
"""

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_COMPARISONS = {"<": operator.lt, ">": operator.gt}

Statistics = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    statistic: str
    comparison: str
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {self.comparison} {self.threshold}"


class Rule(NamedTuple):
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def holds(
        self, statistics: Statistics | Mapping[str, Column]
    ) -> np.ndarray | Column:
        """Return a boolean mask for NumPy arrays, or a boolean expression for Spark columns."""
        predicates = (
            _COMPARISONS[op](statistics[name], threshold)
            for name, op, threshold in self.conditions
        )
        return reduce(operator.and_, predicates)


def first_match(rules: Sequence[Rule], statistics: Mapping[str, Column]) -> Column:
    """Build a ``CASE WHEN`` expression that returns the first matching rule as a string, or null."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(statistics), str(rule))
    return case_expr


def _round_between(low: float, high: float) -> float:
    """Return the number with the fewest digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    digits = -math.ceil(math.log10(high - low))
    while abs(round(midpoint, digits) - midpoint) > (high - low) / 4:
        digits += 1
    return round(midpoint, digits)


def _find_best_condition(
    statistics: Statistics, labels: np.ndarray, covered: np.ndarray
) -> Condition | None:
    """Return the condition with the highest FOIL gain, breaking ties by widest margin, or None if there is no gain."""
    base_log_precision = math.log(labels[covered].mean())
    best_condition, best_score = None, (1e-9, 0.0)
    for name, column in statistics.items():
        values, inverse = np.unique(column[covered].round(9), return_inverse=True)
        cum_pos = np.bincount(inverse, labels[covered]).cumsum()
        cum_total = np.bincount(inverse).cumsum()
        margins = np.diff(values) / (abs(values[1:]) + abs(values[:-1]))
        for op, (n_pos, n_total) in {
            "<": (cum_pos, cum_total),
            ">": (cum_pos[-1] - cum_pos, cum_total[-1] - cum_total),
        }.items():
            gains = (
                n_pos[:-1]
                * (
                    np.log(np.maximum(n_pos[:-1], 1) / n_total[:-1])
                    - base_log_precision
                )
            ).round(9)
            for split_idx in np.lexsort([margins, gains])[-1:]:
                if (gains[split_idx], margins[split_idx]) > best_score:
                    best_score = (gains[split_idx], margins[split_idx])
                    best_condition = Condition(
                        name,
                        op,
                        _round_between(*values[split_idx : split_idx + 2].tolist()),
                    )
    return best_condition


def _grow_rules(
    statistics: Statistics, labels: np.ndarray, covered: np.ndarray
) -> list[Rule]:
    """Return successive refinements of a rule, until it covers only positives or no condition improves it."""
    rules, conditions = [], ()
    while labels[covered].any() and (
        condition := _find_best_condition(statistics, labels, covered)
    ):
        conditions = (
            *(existing for existing in conditions if existing[:2] != condition[:2]),
            condition,
        )
        rules.append(Rule(conditions))
        covered = covered & rules[-1].holds(statistics)
    return rules


def learn_rules(
    statistics: Statistics,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> list[Rule]:
    """Learn rules that cover the positive examples, and return them in the order found.

    Each rule reaches ``min_precision`` on the pruning set and covers at least ``min_support`` of the remaining
    positives. Examples should be shuffled beforehand. Returns no rules if ``labels`` has only one class.
    """
    rules, remaining = [], np.ones(len(labels), bool)
    while True:
        prune_mask = np.zeros_like(remaining)
        for label in (False, True):
            prune_mask[np.flatnonzero(remaining & (labels == label))[2::3]] = True

        def smoothed_precision(rule: Rule) -> float:
            matched_labels = labels[prune_mask & rule.holds(statistics)]
            return (matched_labels.sum() + 1) / (len(matched_labels) + 2)

        rule = max(
            _grow_rules(statistics, labels, remaining & ~prune_mask),
            key=smoothed_precision,
            default=None,
        )
        if rule is None:
            return rules
        covered = remaining & rule.holds(statistics)
        prune_labels = labels[covered & prune_mask]
        if (
            not len(prune_labels)
            or prune_labels.mean() < min_precision
            or labels[covered].sum() < min_support
        ):
            return rules
        rules.append(rule)
        remaining &= ~covered
