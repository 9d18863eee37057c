"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    nulls_by: str | None = None,
) -> DataFrame:
    """Join ``rows``, whose join key may be heavily skewed, to a lookup ``table``.

    Spark broadcasts the table if its measured size is small. Otherwise adaptive query execution splits
    a hot key across tasks, but only if the join has its own shuffles: not if one side is still
    partitioned from an aggregation on the same key, or if the next operator relies on that
    partitioning. Adding the key's hash to the join keys prevents both cases.

    Rows with a null key never match, but are all shuffled to one partition. ``nulls_by`` names a
    column to salt them with instead.
    """
    keys = [on] if isinstance(on, str) else list(on)
    row_hash = key_hash = f"xxhash64({', '.join(keys)})"
    if nulls_by:
        row_hash = f"IF({' OR '.join(f'{key} IS NULL' for key in keys)}, xxhash64({nulls_by}), {key_hash})"
    rows = rows.selectExpr(f"{row_hash} AS _key_hash", "*")
    table = table.selectExpr(f"{key_hash} AS _key_hash", "*")
    return rows.join(table, ["_key_hash", *keys], how).drop("_key_hash")


def shuffled_lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``lookup`` as a sort-merge join, for two sides that grow with the data and must never be broadcast.

    Spark estimates size from the compressed source files, ignoring rows added by an ``explode`` or by
    Python code, so it could otherwise collect a large side on the driver to broadcast it.
    """
    return lookup(rows, table.hint("merge"), on, how)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
