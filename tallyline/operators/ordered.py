"""Skew-resistant window computations that never need all rows of a key in one task.

A plain window does, which fails when one user, server or product accounts for a third of a table. Here
rows are first range-partitioned into equal blocks by key and sort order, so a hot key spans many blocks
while small keys stay together. Each block is processed independently, and only summaries are exchanged
between blocks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyline.operators.joins import union_by_name
from tallyline.operators.ranking import top_k
from tallyline.sources.scratch import materialize, materialize_with_metrics

# An aggregate function (``F.sum``, ``F.min`` or ``F.max``) and its input column.
RunningAggregate = tuple[Callable[[Column | str], Column], Column]


def _partition_by_range(
    df: DataFrame, *order_by: Column | str, blocks: int | None = None
) -> DataFrame:
    partitioned = (
        df.repartitionByRange(blocks, *order_by)
        if blocks
        else df.repartitionByRange(*order_by)
    )
    return partitioned.withColumn("block", F.spark_partition_id())


def with_range_block(
    df: DataFrame, *order_by: Column | str, blocks: int | None = None
) -> DataFrame:
    """Add a ``block`` number that increases with ``order_by``, using Spark's sampled range partitioning.

    The result is materialized, since re-evaluating it would sample different boundaries. By default Spark
    chooses the number of ``blocks``.
    """
    if blocks == 1:
        return df.withColumn("block", F.lit(0))
    return materialize(_partition_by_range(df, *order_by, blocks=blocks))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
    *,
    inclusive: bool = True,
) -> DataFrame:
    """Add running sums, minima or maxima per key. The current row is included only if ``inclusive``."""
    partitioned = with_range_block(df, *keys, *order_by)
    return with_running_aggregates_in_blocks(
        partitioned, keys, order_by, aggregates, inclusive=inclusive
    ).drop("block")


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each key."""
    return with_running_aggregates(
        df, keys, order_by, {output_col: (F.sum, F.expr("1L"))}
    )


def with_running_aggregates_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
    *,
    inclusive: bool = True,
) -> DataFrame:
    """Like ``with_running_aggregates``, but use an existing ``block`` column and keep it for later steps.

    When a key continues in another block, a carry-in row with the aggregate so far is prepended to that block.
    """
    df = df.withColumns({name: value for name, (_, value) in aggregates.items()})
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}

    def build_window_exprs(window: WindowSpec, frame_end: int) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {name: aggregate.over(frame) for name, aggregate in agg_exprs.items()}

    carry_in_rows = (
        df.groupBy(*keys, "block")
        .agg(*(aggregate.alias(name) for name, aggregate in agg_exprs.items()))
        .withColumns(build_window_exprs(Window.partitionBy(*keys).orderBy("block"), -1))
        .dropna(how="all", subset=list(aggregates))
    )
    block_window = Window.partitionBy(*keys, "block").orderBy(
        F.asc_nulls_first("_is_row"), *order_by
    )
    return (
        union_by_name([df.withColumn("_is_row", F.lit(True)), carry_in_rows])
        .withColumns(build_window_exprs(block_window, 0 if inclusive else -1))
        .filter("_is_row")
        .drop("_is_row")
    )


def with_running_balance(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    opening: str,
    delta: str,
    ceiling: str,
) -> DataFrame:
    """Add each key's running ``balance`` after every ``delta``, with increases capped at ``ceiling``.

    The total removed by the cap so far equals the maximum excess of the uncapped running sum over the
    ceiling. If there are no increases, the cap has no effect.
    """
    partitioned, metrics = materialize_with_metrics(
        _partition_by_range(df, *keys, *order_by), increases=f"count_if({delta} > 0)"
    )
    running_sums = with_running_aggregates_in_blocks(
        partitioned, keys, order_by, {"balance": (F.sum, F.col(delta))}
    )
    if not metrics["increases"]:
        return running_sums.selectExpr(*df.columns, f"{opening} + balance AS balance")
    excess = F.expr(f"IF({delta} > 0, {opening} + balance - {ceiling}, 0)")
    return with_running_aggregates_in_blocks(
        running_sums, keys, order_by, {"_excess": (F.max, excess)}
    ).selectExpr(*df.columns, f"{opening} + balance - greatest(_excess, 0) AS balance")


def trailing(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    reach: int,
    measures: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window ``measures`` that look back at most ``reach`` rows of the same key.

    The ``reach`` rows preceding each block are prepended to it as overlap and dropped afterwards.
    They are taken from the tails of the preceding blocks.
    """
    partitioned = with_range_block(df, *keys, *order_by)
    row_struct = F.struct(
        *keys,
        *order_by,
        *(column for column in df.columns if column not in (*keys, *order_by)),
    )
    descending_order = [F.desc(column) for column in (*keys, *order_by)]
    lookback = max(reach, 1)
    tails = top_k(
        partitioned, ["block"], descending_order, lookback, "_from_end"
    ).select(*keys, "block", row_struct.alias("_row"))
    preceding_tails = F.collect_list("_tail").over(
        Window.partitionBy(*keys).orderBy("block").rowsBetween(-lookback, -1)
    )
    overlap_rows = (
        union_by_name([tails, partitioned.select(*keys, "block").distinct()])
        .groupBy(*keys, "block")
        .agg(F.collect_list("_row").alias("_tail"))
        .withColumn("_earlier", preceding_tails)
        .selectExpr(
            "block", f"inline(slice(sort_array(flatten(_earlier), false), 1, {reach}))"
        )
    )
    return (
        union_by_name([partitioned.withColumn("_is_row", F.lit(True)), overlap_rows])
        .withColumns(measures(Window.partitionBy(*keys, "block").orderBy(*order_by)))
        .filter("_is_row")
        .drop("block", "_is_row")
    )


def asof_join(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    fact_time: str,
    *,
    forward: bool = False,
) -> DataFrame:
    """Join each probe row to the latest fact with the same key at or before its time, or nulls if there is none.

    With ``forward``, match the earliest fact at or after that time. Ties are broken by the facts' other
    columns, taking the maximum for a backward join and the minimum for a forward join. The join never fans out.
    """
    value_cols = [
        column for column in facts.columns if column not in (*keys, fact_time)
    ]
    fact_expr = (
        f"struct({', '.join([fact_time, *value_cols])})" if value_cols else fact_time
    )
    facts = facts.dropna(subset=[*keys, fact_time]).distinct()
    # Facts sort before probes with the same timestamp. Tied probes sort by hash so they can be split across blocks.
    timeline = union_by_name(
        [
            probes.selectExpr("*", f"{probe_time} AS _at", "hash(*) AS _probe_order"),
            facts.selectExpr(*keys, f"{fact_time} AS _at", f"{fact_expr} AS _fact"),
        ]
    )
    time_order, agg_func = (
        (F.desc_nulls_first("_at"), F.min)
        if forward
        else (F.asc_nulls_first("_at"), F.max)
    )
    order_by = [time_order, F.asc_nulls_first("_probe_order")]
    matched = with_running_aggregates(
        timeline, keys, order_by, {"_fact": (agg_func, F.col("_fact"))}
    ).filter("_probe_order IS NOT NULL")
    return matched.selectExpr(
        *probes.columns, "_fact.*" if value_cols else f"_fact AS {fact_time}"
    )
