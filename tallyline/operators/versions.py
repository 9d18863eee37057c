"""Deduplication, upserts and partial updates for keyed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def get_latest_version(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``version_columns``. Nulls sort as oldest.

    Uses an aggregation rather than a window, so each key's versions are reduced map-side before the shuffle.
    """
    value_columns = ", ".join(column for column in df.columns if column not in keys)
    latest = F.expr(
        f"max_by(struct({value_columns}), struct({', '.join(version_columns)})) AS newest"
    )
    return df.groupBy(*keys).agg(latest).select(*keys, "newest.*")


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], version_column: str
) -> DataFrame:
    """Return all rows with the latest version per key. Spark drops each partition's older rows before the shuffle."""
    version_rank = F.rank().over(
        Window.partitionBy(*keys).orderBy(F.desc(version_column))
    )
    return df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    updated_keys: DataFrame | None = None,
) -> DataFrame:
    """Insert ``updates``, replacing all rows with matching keys. ``updated_keys`` can supply those keys more cheaply."""
    return target.join(updated_keys or updates, list(keys), "left_anti").unionByName(
        updates
    )


def apply_patches(
    target: DataFrame,
    patches: DataFrame,
    keys: Sequence[str] = ("id",),
    *,
    nulls_keep: bool = True,
) -> DataFrame:
    """Apply partial updates to ``target`` and return only the patched rows. Expects at most one patch per key.

    A null in a patch keeps the existing value unless ``nulls_keep`` is false. Including
    ``updated_at`` in a patch updates the timestamp of that row only.
    """
    patch_columns = [column for column in patches.columns if column not in keys]

    def patched_column_sql(column: str) -> str:
        value = (
            f"coalesce(_patch.{column}, {column})" if nulls_keep else f"_patch.{column}"
        )
        return f"{value} AS {column}" if column in patch_columns else column

    new_values = patches.selectExpr(
        *keys, f"struct({', '.join(patch_columns)}) AS _patch"
    )
    return target.join(new_values, list(keys)).selectExpr(
        *map(patched_column_sql, target.columns)
    )
