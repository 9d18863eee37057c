"""LSH candidate pair generation that handles heavily skewed buckets.

The bands form an LSH forest (Bawa, Condie and Ganesan, 2005). Small buckets generate all pairs of members.
Members of an oversized bucket are paired with its first member, then rebucketed on that band combined with
its neighbour. Thousands of documents sharing a passage are therefore fully paired only where they share more.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.restarted_walks import BANDS, NO_BAND
from tallyline.operators.joins import lookup, union_by_name
from tallyline.operators.ranking import top_k
from tallyline.sources.scratch import materialize, materialize_with_metrics

MIN_SHARED_BANDS = 2
# Larger buckets, caused by a common passage or a large duplicate cluster, are split using a wider band.
MAX_BUCKET_SIZE = 16
BAND_WIDTHS = [2**level for level in range(BANDS.bit_length())]


def filter_pairs_by_length(
    pairs: DataFrame, max_edit_ratio: float, *extra_exprs: str
) -> DataFrame:
    """Return pairs ``a`` < ``b`` of a ``node`` and its ``pivot`` struct whose lengths ``n`` allow a near-duplicate."""
    return pairs.filter(
        f"node != pivot.node AND abs(n - pivot.n) <= {max_edit_ratio} * greatest(n, pivot.n)"
    ).selectExpr(
        "least(pivot.node, node) AS a", "greatest(pivot.node, node) AS b", *extra_exprs
    )


def _find_collision_buckets(members: DataFrame) -> DataFrame:
    """Return buckets with multiple members, collecting up to ``MAX_BUCKET_SIZE + 1`` lowest nodes in ``least``.

    Each task emits at most that many rows per bucket, so one shuffle collects small buckets and detects oversized ones.
    """
    return (
        top_k(
            members.select("bucket", "node", "n"),
            ["bucket"],
            ["node"],
            MAX_BUCKET_SIZE + 1,
            "rank",
        )
        .withColumn("size", F.count("*").over(Window.partitionBy("bucket")))
        .filter("size > 1")
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list(F.struct("node", "n"))).alias("least"))
    )


def _pair_bucket_members(buckets: DataFrame) -> DataFrame:
    """Generate all pairs in each bucket within the size limit, with the earlier member as ``pivot``."""
    pivots = buckets.filter(f"size(least) <= {MAX_BUCKET_SIZE}").selectExpr(
        "least", "posexplode(least) AS (place, pivot)"
    )
    return pivots.selectExpr(
        "pivot", f"inline(slice(least, place + 2, {MAX_BUCKET_SIZE}))"
    )


def _build_wider_buckets(
    oversized_members: DataFrame, sketches: DataFrame
) -> DataFrame:
    """Precompute the ``wider`` bucket keys of each oversized band so later levels need not rescan the sketches."""
    key_exprs = (
        f"xxhash64({w}, place DIV {w}, slice(bands, place - place % {w} + 1, {w}))"
        for w in BAND_WIDTHS[1:]
    )
    positions = oversized_members.selectExpr(
        "node", "place - place % 2 AS place"
    ).distinct()
    return materialize(
        sketches.join(positions, "node").selectExpr(
            "node", "n", f"array({', '.join(key_exprs)}) AS wider"
        )
    )


def find_candidate_pairs(
    sketches: DataFrame, max_edit_ratio: float
) -> tuple[DataFrame, DataFrame]:
    """Return node pairs ``a`` < ``b`` with their known ``shared`` band count, and members of unsplittable buckets.

    Each sketch has a unique ``node``, its text length ``n`` and its ``bands``. Members of buckets that remain
    oversized match in all bands and are returned as ``bucket``, ``node`` and ``n`` for the caller to handle.
    """
    bands = sketches.selectExpr(
        "node", "n", "posexplode(bands) AS (place, band)"
    ).filter(f"band != {NO_BAND}")
    members = bands.selectExpr("xxhash64(place, band) AS bucket", "node", "n", "place")
    candidate_dfs = []
    for width in BAND_WIDTHS:
        buckets, metrics = materialize_with_metrics(
            _find_collision_buckets(members),
            crowded=f"count_if(size(least) > {MAX_BUCKET_SIZE})",
        )
        candidate_dfs.append(
            filter_pairs_by_length(
                _pair_bucket_members(buckets), max_edit_ratio, f"{width} AS shared"
            )
        )
        if not metrics["crowded"]:
            oversized_members = members.filter("false")
            break
        oversized_buckets = buckets.filter(
            f"size(least) > {MAX_BUCKET_SIZE}"
        ).selectExpr("bucket", "least[0] AS pivot")
        # Materializing provides size statistics, so Spark need not shuffle all bands to learn this side is small.
        oversized_members = materialize(
            lookup(
                members,
                materialize(oversized_buckets) if width == 1 else oversized_buckets,
                "bucket",
                "inner",
            )
        )
        candidate_dfs.append(
            filter_pairs_by_length(
                oversized_members, max_edit_ratio, f"{width} AS shared"
            )
        )
        next_level = (
            _build_wider_buckets(oversized_members, sketches)
            if width == 1
            else oversized_members.select("node", "n", "wider").distinct()
        )
        members = next_level.selectExpr(
            "get(wider, 0) AS bucket",
            "node",
            "n",
            f"slice(wider, 2, {len(BAND_WIDTHS)}) AS wider",
        )
    pairs = (
        union_by_name(candidate_dfs)
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
        .filter(f"shared >= {MIN_SHARED_BANDS}")
    )
    return materialize(pairs), oversized_members.select("bucket", "node", "n")
