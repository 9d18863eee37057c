"""Graph algorithms built on joins and aggregations. Neighbours are never collected, so high-degree nodes are safe."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.joins import lookup, union_by_name
from tallyline.session import register_module_by_value
from tallyline.sources.scratch import materialize, materialize_with_metrics

register_module_by_value(__name__)

_STEPS_PER_CHECK = 5
# This many numeric edges take 32 MB, which a single task processes faster than further distributed passes would.
_EDGES_IN_A_TASK = 2_000_000


def _compute_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's merge target in two hops, each toward the minimum hash among a node and its neighbours.

    A leaf's first hop is always to its only neighbour, so a whole star merges in one pass.
    """
    hash_exprs = (
        f"struct(xxhash64({seed}, {endpoint}) AS draw, {endpoint} AS id)"
        for endpoint in ("node", "neighbour")
    )
    candidates = (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(
            F.expr(f"min(least({', '.join(hash_exprs)})).id AS best"),
            F.expr("IF(count(*) = 1, min(neighbour), NULL) AS only_neighbour"),
        )
    )
    first_hops = candidates.selectExpr("node", "coalesce(only_neighbour, best) AS via")
    return lookup(
        first_hops,
        candidates.selectExpr("node AS via", "best AS merged"),
        "via",
        "inner",
    ).drop("via")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a ``component`` ID, which is one of its nodes.

    Every pass contracts edges chosen by hash. The graph shrinks by a constant factor per pass in
    expectation regardless of topology, so even a long chain takes few passes (randomised contraction;
    Bögeholz, Brand and Todor, ICDE 2020).
    """
    components = edges.selectExpr("a AS node", "a AS component").filter("false")
    levels = []
    while True:
        edges, metrics = materialize_with_metrics(
            edges.filter("a != b").distinct(), edges="count(*)"
        )
        if not metrics["edges"]:
            break
        levels.append(materialize(_compute_merge_targets(edges, seed=len(levels))))
        for endpoint in "ab":
            edges = lookup(
                edges, levels[-1].toDF(endpoint, f"new_{endpoint}"), endpoint, "inner"
            )
        edges = edges.selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )

    for merge_targets in reversed(levels):
        components = lookup(
            merge_targets, components.toDF("merged", "component"), "merged"
        ).selectExpr("node", "coalesce(component, merged) AS component")
    return components


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Convert a ``(2, num_edges)`` edge array to stars that link each component's minimum node to its other nodes."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
    return np.stack([nodes[parent], nodes])[:, nodes[parent] != nodes]


def numeric_connected_components(edges: DataFrame) -> DataFrame:
    """Compute ``connected_components`` in fewer passes for numeric node IDs.

    Each partition is contracted locally first, leaving only the components that span partitions to be merged.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if edge_arrays := [np.stack(batch.columns) for batch in batches]:
            yield pa.record_batch(
                list(contract_to_stars(np.hstack(edge_arrays))), names=["a", "b"]
            )

    stars = (
        edges.filter("a != b")
        .distinct()
        .mapInArrow(contract_partition, "a long, b long")
    )
    stars = stars.withColumn("task", F.spark_partition_id())
    stars, metrics = materialize_with_metrics(
        stars, apart="min(task) < max(task)", edges="count(*)"
    )
    if metrics["apart"]:
        if metrics["edges"] > _EDGES_IN_A_TASK:
            return connected_components(stars.drop("task"))
        stars = materialize(
            stars.drop("task")
            .coalesce(1)
            .mapInArrow(contract_partition, "a long, b long")
        )
    return stars.selectExpr("explode(array(a, b)) AS node", "a AS component").distinct()


def _run_power_iterations(
    scores: DataFrame, out_links: DataFrame, damping: float, teleport: float
) -> DataFrame:
    """Run a batch of ``score = teleport + damping * inflow`` iterations; ``previous`` is the second-to-last score."""
    teleport_scores = scores.select(
        "node", "in_weight", "out_weight", F.lit(teleport).alias("score")
    )
    sum_exprs = [
        F.expr(f"sum({column}) AS {column}")
        for column in ("in_weight", "out_weight", "score")
    ]
    for _ in range(_STEPS_PER_CHECK):
        previous_scores = scores
        contributions = lookup(out_links, previous_scores, "node", "inner").selectExpr(
            "target AS node", f"score * {damping}D * weight / out_weight AS score"
        )
        scores = (
            union_by_name([teleport_scores, contributions])
            .groupBy("node")
            .agg(*sum_exprs)
        )
    return scores.join(previous_scores.selectExpr("node", "score AS previous"), "node")


def page_rank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute weighted PageRank over ``(source, target, weight)`` links, each score within ``tolerance`` of its limit.

    A row with a null ``source`` only declares its target as a node. Returns ``node``, ``in_weight``,
    ``out_weight`` and a ``score``; the scores sum to 1.

    Scores are proportional to the solution of ``score = teleport + damping * inflow`` for any constant
    ``teleport``. That term is re-estimated at every convergence check to conserve total mass, which
    converges far faster than a fixed value. Once an iteration changes no score by more than
    ``teleport * e``, each is within relative error ``e`` of that solution.
    """
    links = materialize(links)
    endpoints = links.selectExpr(
        "stack(2, target, IF(source IS NULL, 0L, weight), 0L, source, 0L, weight) AS (node, in_weight, out_weight)"
    )
    degrees = (
        endpoints.dropna()
        .groupBy("node")
        .agg(
            F.sum("in_weight").alias("in_weight"),
            F.sum("out_weight").alias("out_weight"),
        )
    )
    metric_exprs = {
        "total": "sum(score)",
        "stranded": "sum(IF(out_weight = 0, score, 0))",
        "nodes": "count(*)",
    }
    nodes, metrics = materialize_with_metrics(
        degrees.selectExpr("*", "in_weight + 1D AS score"), **metric_exprs
    )
    if not metrics["nodes"]:
        return nodes

    out_links = links.dropna().withColumnRenamed("source", "node")
    scores = nodes
    while True:
        teleport = (
            (1 - damping) * metrics["total"] + damping * metrics["stranded"]
        ) / metrics["nodes"]
        scores, metrics = materialize_with_metrics(
            _run_power_iterations(scores, out_links, damping, teleport),
            moved="max(abs(score - previous))",
            **metric_exprs,
        )
        if metrics["moved"] <= teleport * tolerance / 2:
            return scores.select(
                "node",
                "in_weight",
                "out_weight",
                (F.col("score") / metrics["total"]).alias("score"),
            )
