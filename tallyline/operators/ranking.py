"""Top-k rankings and exact percentiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.joins import lookup


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies the limit within each input partition before the shuffle, so even a large group
    shuffles only ``k`` rows per partition.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= k)


def exact_percentile(
    df: DataFrame, keys: Sequence[str], value_col: str, percent: int, output_col: str
) -> DataFrame:
    """Return, per key, the smallest integer in ``value_col`` with at least ``percent``% of rows at or below it.

    Rows are first aggregated into a histogram. Counts over coarse value buckets identify the bucket that
    contains the percentile, and only that bucket is sorted.
    """
    # Both the number of buckets and the values per bucket grow only with the square root of the range.
    bucket = F.expr(
        f"floor(signum({value_col}) * sqrt(abs(CAST({value_col} AS double))))"
    )
    histogram = df.groupBy(*keys, value_col).count().withColumn("_block", bucket)
    key_window = Window.partitionBy(*keys)
    target_bucket = (
        histogram.groupBy(*keys, "_block")
        .agg(F.sum("count").alias("size"))
        .withColumns(
            {
                "below": F.sum("size").over(key_window.orderBy("_block"))
                - F.col("size"),
                "needed": F.sum("size").over(key_window) * percent,
            }
        )
        .filter("below * 100 < needed AND (below + size) * 100 >= needed")
    )
    cumulative_count = F.sum("count").over(key_window.orderBy(value_col))
    return (
        lookup(histogram, target_bucket, [*keys, "_block"], "inner")
        .withColumn("reached", F.col("below") + cumulative_count)
        .filter("reached * 100 >= needed")
        .groupBy(*keys)
        .agg(F.min(value_col).alias(output_col))
    )
