"""Shard rows along a Hilbert curve so that a filter on any of several metadata columns skips most files.

Each dimension is quantised into equal-frequency cells, the cells are indexed along the curve, and the
rows are sorted by that index and split into contiguous ranges. The curve preserves locality in every
dimension, so each shard spans a small range of each.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.columns import (
    make_arrow_udf,
    count_below,
    limit_arrow_batch_size,
    pack_columns,
)
from tallyline.operators.ordered import with_running_aggregates
from tallyline.session import register_module_by_value
from tallyline.sources.scratch import materialize, materialize_with_metrics

register_module_by_value(__name__)

OUTPUT_COLUMNS = ("curve_index", "shard", "slot")


def hilbert_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute the Hilbert curve index of points with coordinates below ``2 ** bits`` (Skilling, 2004)."""
    axes = [axis.astype(np.int64) for axis in cells]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_bits = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_bits)
            axis ^= swap_bits
    # The interleaved bits are the Gray code of the index.
    index = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _build_cell_expressions(df: DataFrame, bits: int) -> list[Column]:
    """Build one expression per column that maps a value to its cell: its midrank, scaled to ``bits`` bits.

    Ranks are exact over all rows, with nulls first. At most ``2 ** bits`` bounds per column are collected.
    """
    names = df.columns
    axis = F.coalesce(*(F.when(F.grouping(name) == 0, name) for name in names))
    counts, metrics = materialize_with_metrics(
        df.groupingSets([[name] for name in names], *names).agg(
            axis.alias("axis"), F.count("*").alias("rows")
        ),
        rows=f"coalesce(sum(rows) DIV {len(names)}, 1)",
    )
    ranked = with_running_aggregates(
        counts, ["axis"], names, {"up_to": (F.sum, F.col("rows"))}
    )
    cell = F.floor((F.col("up_to") - F.col("rows") / 2) / metrics["rows"] * 2**bits)
    maxima = (
        ranked.groupBy("axis", cell.alias("cell"))
        .agg(*(F.max(name).alias(name) for name in names))
        .collect()
    )

    def build_cell_expression(name: str) -> Column:
        bounds = sorted(
            (row["cell"], row[name]) for row in maxima if row[name] is not None
        )
        index = count_below([bound for _, bound in bounds[:-1]], F.col(name))
        return F.when(
            F.col(name).isNotNull(),
            F.lit([cell_id for cell_id, _ in bounds] or [0])[index],
        ).otherwise(0)

    return [build_cell_expression(name) for name in names]


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    weight: Column | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard``, and ``slot``, the gapless zero-based row number within the shard.

    Without ``weight``, shard row counts differ by at most one. With an integer weight such as the size in
    bytes (null or negative counts as 0), each shard's total is within one row's weight of the mean.

    Dimensions may have any sortable atomic type; nulls sort first. Rows in the same cell are ordered by
    ``doc_id`` and may span shards and tasks, so a dominant value does not cause skew. Duplicate rows each
    get their own slot. With fewer rows than shards, some shards are empty; empty input produces an empty result.
    Existing columns with the same name as an output column are replaced.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "needs a shard and a dimension at least, and a curve index of at most 63 bits"
        )
    limit_arrow_batch_size(df.sparkSession)
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    df = df.select(
        pack_columns(df, OUTPUT_COLUMNS).alias("row"),
        "doc_id",
        F.greatest(F.lit(1) if weight is None else weight, F.lit(0))
        .cast("long")
        .alias("weight"),
        *(F.col(name).alias(axis) for name, axis in zip(dimensions, axes)),
    )
    hilbert_udf = make_arrow_udf(
        lambda *cells: pa.array(hilbert_index([c.to_numpy() for c in cells], bits)),
        "long",
    )
    indexed, metrics = materialize_with_metrics(
        df.withColumn(
            "curve_index", hilbert_udf(*_build_cell_expressions(df.select(axes), bits))
        ).drop(*axes),
        weight="greatest(sum(weight), 1)",
    )
    running_sums = {"up_to": (F.sum, F.col("weight")), "rank": (F.sum, F.lit(1))}
    midpoint_shard = f"CAST(2 * up_to - weight AS DECIMAL(20)) * {num_shards} DIV {2 * metrics['weight']}"
    sharded = materialize(
        with_running_aggregates(
            indexed, [], ["curve_index", "doc_id"], running_sums
        ).selectExpr(
            "row",
            "curve_index",
            "rank",
            f"CAST(least({midpoint_shard}, {num_shards - 1}) AS INT) AS shard",
        )
    )
    first_ranks = sharded.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    return sharded.join(F.broadcast(first_ranks), "shard").selectExpr(
        "row.*", "curve_index", "shard", "rank - first_rank AS slot"
    )


def write_shards(sharded: DataFrame, dimensions: Sequence[str], path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory, then per-shard min/max statistics for each dimension."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(f"{path}/rows")
    written_df = sharded.sparkSession.read.schema(sharded.schema).parquet(
        f"{path}/rows"
    )
    ranges = [
        F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    ]
    written_df.groupBy("shard").agg(*ranges).write.parquet(f"{path}/ranges")
    written_df.limit(0).write.parquet(f"{path}/schema")


def read_shards(
    spark: SparkSession, path: str, bounds: Mapping[str, tuple]
) -> DataFrame:
    """Read rows within the inclusive bounds ``{dimension: (low, high)}``, pruning shards that cannot match."""
    ranges = spark.read.parquet(f"{path}/ranges")
    df = spark.read.schema(spark.read.parquet(f"{path}/schema").schema).parquet(
        f"{path}/rows"
    )
    for name, (low, high) in bounds.items():
        ranges = ranges.filter(
            (F.col(name)["low"] <= high) & (F.col(name)["high"] >= low)
        )
        df = df.filter(F.col(name).between(low, high))
    return df.filter(
        F.col("shard").isin([shard for (shard,) in ranges.select("shard").collect()])
    )
