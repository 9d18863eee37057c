"""Tests that hard negative mining returns the same triples as brute-force pairwise scoring."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.llm import jobs
from tallyline.llm.hard_negatives import mine_hard_negatives
from tallyline.llm.threshold_search import HIGHEST, LOWEST, SortedLists
from tests.llm.corpus import get_physical_plan
from tests.support import read_rows


def brute_force(rows: list[tuple], every: int) -> list[tuple]:
    valid_by_id = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            valid_by_id[vec_id] = min(
                valid_by_id.get(vec_id, (label, vector)), (label, vector)
            )
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, (_, vector) in valid_by_id.items()
    }
    triples = []
    for anchor in (vec_id for vec_id in valid_by_id if vec_id % every == 0):
        dot_products = {
            candidate: sum(
                x * y for x, y in zip(quantized[anchor], quantized[candidate])
            )
            for candidate in valid_by_id
            if candidate != anchor
        }
        scores = {
            candidate: min(max(dot_product, LOWEST), HIGHEST)
            for candidate, dot_product in dot_products.items()
        }
        ranked = sorted(scores, key=lambda candidate: (-scores[candidate], candidate))
        negatives = [
            candidate
            for candidate in ranked
            if valid_by_id[candidate][0] != valid_by_id[anchor][0]
        ]
        for positive in [
            candidate
            for candidate in ranked
            if valid_by_id[candidate][0] == valid_by_id[anchor][0]
        ][:5]:
            hard_negatives = [
                negative
                for negative in negatives
                if 50 * scores[positive]
                <= 100 * scores[negative]
                <= 95 * scores[positive]
            ]
            for rank, negative in enumerate(hard_negatives[:3], 1):
                triples.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triples)


def mine_negatives(spark, rows: list[tuple], **options):
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )
    extra_columns = dict.fromkeys(
        ["score", "rank", "is_anchor", "windows", "row_block", "anchor_id"],
        F.lit("extra"),
    )
    return mine_hard_negatives(
        vectors_df.withColumns(extra_columns), F.col("vec_id") % 5 == 0, **options
    )


def edge_case_vectors() -> list[tuple]:
    """Build edge-case embedding rows with few distinct component values to force score ties.

    The data is skewed: one label and one vector each account for roughly a third of the rows.
    """
    rng = random.Random(1)
    rows = [
        (
            vec_id,
            [rng.randint(-2, 3) / 256 for _ in range(4)] if vec_id % 3 else [0.01] * 4,
            rng.choice([0, 0, 1, 2, 3]),
        )
        for vec_id in range(-20, 400)
    ]
    invalid_vectors = [None, [None, 0.1], [math.nan], [math.inf, 0.1], [-math.inf]]
    boundary_vectors = [
        [],
        [0.0] * 4,
        [0.02],
        [0.01] * 9,
        [1e9, 1 / 256],
        [1e9 - 1, 1.0],
        [1e5, 0.5],
        [3e38] * 4,
        [-3e38] * 4,
    ]
    rows += [
        (500 + 5 * i, vector, i % 2)
        for i, vector in enumerate(invalid_vectors + boundary_vectors * 2)
    ]
    return [
        *rows,
        *rows[:30],
        (5, [0.5], 9),
        (None, [0.01] * 4, 1),
        (900, [0.01] * 4, None),
        (905, [0.01] * 4, 77),
    ]


@pytest.mark.parametrize("block_values", [4_000_000, 900])
def test_edge_cases_match_brute_force_across_block_sizes(spark, block_values):
    rows = edge_case_vectors()
    expected = brute_force(rows, every=5)
    assert (
        sorted(
            map(tuple, mine_negatives(spark, rows, block_values=block_values).collect())
        )
        == expected
    )
    assert len(expected) > 500 and max(triple[4] for triple in expected) == HIGHEST


def test_sample_embeddings_match_brute_force_without_cross_join(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_rows(sample_dir, "embeddings")
    ]
    result = jobs.hard_negatives(spark, sample_dir)
    assert sorted(map(tuple, result.collect())) == brute_force(rows, every=50) != []
    assert "Cartesian" not in get_physical_plan(
        result
    ) and "NestedLoop" not in get_physical_plan(result)


@pytest.mark.parametrize("rows", [[], [(1, [0.5], 0), (2, [0.5], 1)], [(5, [0.5], 0)]])
def test_returns_empty_when_no_triples_exist(spark, rows):
    assert mine_negatives(spark, rows).collect() == []


def test_search_terminates_early_in_both_scan_directions():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (20_000, 2)).astype(float)
    full_score_range = np.array([[0], [LOWEST], [HIGHEST]])
    for anchor in ([3.0, 2.0], [-3.0, 2.0]):
        index = SortedLists(vectors, np.zeros(len(vectors)))
        _, rows, _ = index.search(
            np.array([anchor]), np.zeros(1), full_score_range, 3, same_label=True
        )
        assert (
            rows.tolist() == np.argsort(-vectors @ anchor, kind="stable")[:3].tolist()
        )
        assert index.scored < len(vectors) / 10


def test_search_continues_when_threshold_equals_kth_score():
    index = SortedLists(np.ones((500, 1)), np.zeros(500))
    _, rows, _ = index.search(
        np.ones((1, 1)), np.ones(1), np.array([[0], [0], [5]]), 3, same_label=False
    )
    assert rows.tolist() == [0, 1, 2]
