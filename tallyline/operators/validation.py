"""Field-level request validation. Invalid rows are annotated with errors and never fail the job."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import is_blank, is_uuid


class Rule(NamedTuple):
    """A validation rule for one field. The rule fails if ``holds`` is false or null."""

    field: str
    holds: Column
    message: str

    def only_for(self, *operations: str) -> "Rule":
        """Return a copy of this rule that applies only to the given operations."""
        return self._replace(holds=~F.col("operation").isin(*operations) | self.holds)


def not_blank(field: str) -> Rule:
    return Rule(field, ~is_blank(field), "must not be blank")


def uuid(field: str) -> Rule:
    return Rule(field, is_uuid(field), "must be a UUID")


def one_of(field: str, allowed_values: Sequence[str]) -> Rule:
    return Rule(
        field,
        F.col(field).isin(*allowed_values),
        f"must be one of {', '.join(allowed_values)}",
    )


def validate(requests: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add validation result columns. Expects at most one rule per field.

    ``is_valid`` is true if all rules pass, ``bad_fields`` is a sorted, comma-separated list of the
    failing fields, and ``errors`` maps each failing field to its message.
    """
    checks = [
        (rule, rule.holds.eqNullSafe(True))
        for rule in sorted(rules, key=lambda rule: rule.field)
    ]
    failures = F.array(*(F.when(~passed, rule.field) for rule, passed in checks))
    messages = F.create_map(
        *(F.lit(text) for rule, _ in checks for text in (rule.field, rule.message))
    )
    bad_fields = F.array_join("_failures", ",")
    # Derive all three columns from the same array so each rule's regexes are evaluated only once.
    result_columns = {
        "is_valid": bad_fields == "",
        "bad_fields": bad_fields,
        "errors": F.map_filter(
            messages, lambda field, _: F.array_contains("_failures", field)
        ),
    }
    return (
        requests.withColumn("_failures", failures)
        .withColumns(result_columns)
        .drop("_failures")
    )


def split_valid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``validate`` into valid and rejected rows."""
    return validated.filter("is_valid").drop(
        "is_valid", "bad_fields", "errors"
    ), validated.filter("NOT is_valid")
