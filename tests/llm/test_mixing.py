"""Tests for source mixing with entropy balancing."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from tallyline.llm.jobs import entropy_balanced_mix
from tallyline.llm.mixing import assign_cyclic_weights, mix_documents, plan_mix
from tests.llm.corpus import documents, edge_case_rows, split_words
from tests.support import assert_same_rows, read_rows, collect_rows


def reference_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = Fraction(
            sizes.total() - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_mix_matches_targets(plan: list[dict], rows: list[tuple]) -> None:
    assert_same_rows(
        [
            {"doc_id": doc_id, "size": len(split_words(text))}
            for doc_id, text, _ in rows
        ],
        plan,
    )
    source_by_id = {doc_id: source for doc_id, _, source in rows}
    rows_by_source = defaultdict(list)
    for row in plan:
        assert (
            math.floor(row["rate"])
            <= row["copies"]
            <= min(math.floor(row["rate"]) + 1, 3)
        )
        assert row["taken"] == row["copies"] * row["size"]
        rows_by_source[source_by_id[row["doc_id"]]].append(row)
    sizes = Counter(
        {
            source: sum(row["size"] for row in source_rows)
            for source, source_rows in rows_by_source.items()
        }
    )
    for source, target in reference_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert sum(row["rate"] * row["size"] for row in source_rows) == pytest.approx(
            float(target), rel=1e-4
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )


def test_sample_mix_meets_targets_and_is_deterministic(spark, sample_dir):
    plan = collect_rows(entropy_balanced_mix(spark, sample_dir))
    assert_mix_matches_targets(
        plan,
        [
            (row["doc_id"], row["text"], row["source"])
            for row in read_rows(sample_dir, "documents")
        ],
    )
    assert_same_rows(plan, entropy_balanced_mix(spark, sample_dir))


def test_handles_edge_cases_with_null_and_empty_sources(spark):
    rows = [
        (doc_id, text, ["", None, "Z", "é", "z"][(doc_id or 0) % 5])
        for doc_id, text in edge_case_rows()
    ]
    rows += [
        (100, None, "silent"),
        *((doc_id, "word " * (doc_id % 90), "hot") for doc_id in range(200, 900)),
    ]
    docs = documents(spark, rows, "source")
    weights = assign_cyclic_weights(docs, (1, 2, 3))
    plan = collect_rows(plan_mix(docs, weights))
    assert_mix_matches_targets(plan, rows)
    mixed_df = mix_documents(docs, weights)
    assert mixed_df.columns == docs.columns
    expected = [row for row in plan for _ in range(row["copies"])]
    actual = [
        {"doc_id": row["doc_id"], "size": len(split_words(row["text"]))}
        for row in collect_rows(mixed_df)
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", None)]])
def test_handles_corpus_without_words(spark, rows):
    docs = documents(spark, rows, "source")
    assert [
        row["taken"]
        for row in collect_rows(plan_mix(docs, assign_cyclic_weights(docs, (1, 2))))
    ] == [0] * len(rows)


def test_entropy_balancing_preserves_mean_log_length(spark):
    lengths = {"short": range(5, 205), "long": range(20, 420, 4), "unlisted": [7]}
    rows = [
        (f"{source} " * length, source)
        for source, source_lengths in lengths.items()
        for length in source_lengths
    ]
    docs = documents(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], "source"
    )
    weights = spark.createDataFrame(
        [("short", 1.0), ("long", 3.0), ("absent", 9.0)], "source string, weight double"
    )

    def compute_drift(**options) -> float:
        plan = plan_mix(docs, weights, **options).toPandas().sort_values("doc_id")
        assert plan["copies"].iloc[-1] == 0
        log_length = np.log1p(plan["size"])
        return np.average(log_length, weights=plan["size"] * plan["rate"]) - np.average(
            log_length, weights=plan["size"]
        )

    assert abs(compute_drift()) < 0.01 < 0.1 < compute_drift(covariates=())
