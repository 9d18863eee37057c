"""Test that skew-aware operators match native windows and joins while splitting hot keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyline.operators.joins import lookup
from tallyline.operators.ordered import (
    asof_join,
    with_running_aggregates,
    trailing,
    with_range_block,
)
from tallyline.operators.ranking import exact_percentile
from tallyline.plans.flights.searches import cheapest_itineraries
from tallyline.plans.shop.catalog import list_product_pages, product_change_history
from tallyline.plans.viewing.reports import daily_watch_time, search_to_view
from tallyline.streaming.services import stream_failure_alerts
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    index_by_key,
    settings,
)


@pytest.fixture(params=[7, 60], ids=["long blocks", "blocks shorter than the window"])
def skewed(spark, request):
    """Yield a DataFrame where one hot key has about half the rows, with AQE partition coalescing disabled."""
    rng = random.Random(12)
    rows = [
        (
            rng.choice(["hot"] * 6 + ["a", "b", "x", "y", "", None]),
            position**3,
            rng.choice([None, *range(-9, 9)]),
        )
        for position in range(-60, 90)
    ]
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": str(request.param),
        },
    ):
        yield spark.createDataFrame(rows, "key string, place bigint, value bigint")


def test_hot_key_spans_many_blocks(skewed):
    block_sizes = index_by_key(
        with_range_block(skewed, "key", "place").groupBy("block").count(),
        "block",
        "count",
    )
    assert max(block_sizes.values()) <= skewed.count() / 5


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_match_native_window(skewed, inclusive):
    aggregates = {
        "total": (F.sum, F.col("value")),
        "least": (F.min, F.col("value")),
        "last": (F.max, F.struct("place", "value")),
    }
    window = (
        Window.partitionBy("key")
        .orderBy(F.desc("place"))
        .rowsBetween(Window.unboundedPreceding, inclusive - 1)
    )
    expected = skewed.withColumns(
        {
            name: agg_fn(column).over(window)
            for name, (agg_fn, column) in aggregates.items()
        }
    )
    actual = with_running_aggregates(
        skewed, ["key"], [F.desc("place")], aggregates, inclusive=inclusive
    )
    assert index_by_key(actual, "place", *aggregates) == index_by_key(
        expected, "place", *aggregates
    )


@pytest.mark.parametrize("reach", [0, 1, 6])
def test_trailing_matches_native_window(skewed, reach):
    def build_aggregates(window):
        return {"recent": F.collect_list("place").over(window.rowsBetween(-reach, 0))}

    expected = skewed.withColumns(
        build_aggregates(Window.partitionBy("key").orderBy("place"))
    )
    assert index_by_key(
        trailing(skewed, ["key"], ["place"], reach, build_aggregates), "place", "recent"
    ) == index_by_key(expected, "place", "recent")


@pytest.mark.parametrize(
    "forward, nearest",
    [
        (False, "max(IF(fact_at <= at, struct(fact_at, detail), NULL))"),
        (True, "min(IF(fact_at >= at, struct(fact_at, detail), NULL))"),
    ],
)
def test_asof_join_matches_range_join(skewed, forward, nearest):
    left_df = skewed.selectExpr("key", "place", "value AS at")
    right_df = skewed.filter("place > 0").selectExpr(
        "key", "value * 2 AS fact_at", "place AS detail"
    )
    expected = (
        left_df.join(right_df, "key", "left")
        .groupBy(*left_df.columns)
        .agg(F.expr(f"{nearest} AS match"))
        .select(*left_df.columns, "match.*")
    )
    assert_same_rows(
        asof_join(left_df, right_df, ["key"], "at", "fact_at", forward=forward),
        expected,
    )


def test_exact_percentile_matches_percentile_disc(skewed):
    non_null_df = skewed.dropna()
    expected = non_null_df.groupBy("key").agg(
        F.expr(
            "CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY value) AS bigint) AS middle"
        )
    )
    assert_same_rows(
        exact_percentile(non_null_df, ["key"], "value", 50, "middle"), expected
    )


@pytest.mark.parametrize(
    "job",
    [
        cheapest_itineraries,
        daily_watch_time,
        list_product_pages,
        product_change_history,
        search_to_view,
        stream_failure_alerts,
    ],
)
def test_job_results_are_unchanged_with_many_blocks(
    spark, sample_dir, many_blocks, job
):
    assert_matches_statement(job(spark, sample_dir), sample_dir, job.__name__)


def test_lookup_enables_aqe_skew_join_between_aggregations(spark):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key", "id"
    )
    lookup_df = df.groupBy("key").agg(F.min("id").alias("first"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }

    def uses_skew_join(joined_df) -> bool:
        result = joined_df.groupBy("key").agg(F.expr("sum(id - first)"))
        result.collect()
        return "skew=true" in result._jdf.queryExecution().executedPlan().toString()

    with settings(spark, skew_join_conf):
        assert not uses_skew_join(df.join(lookup_df, "key", "left"))
        assert uses_skew_join(lookup(df, lookup_df, "key"))


def test_lookup_distributes_null_join_keys_across_partitions(spark, many_blocks):
    df = spark.range(800).selectExpr("id", "IF(id % 10 = 0, id, NULL) AS key")
    lookup_df = df.selectExpr("key", "id AS found").hint("merge")
    joined_df = lookup(df, lookup_df, "key", nulls_by="id")
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
    assert (
        max(
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 200
    )
