"""Tests for shards, quality scores, learned thresholds and mixing rates against scalar reference implementations."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from tallyline.llm import jobs
from tallyline.llm.decision_lists import _find_best_condition
from tallyline.llm.mixing import SLACK, TOLERANCE, plan_mix
from tallyline.llm.ordinal_quality import (
    FEATURE_BITS,
    STEM_BYTES,
    OrdinalModel,
    grade_documents,
)
from tallyline.llm.sharding import hilbert_index
from tests.llm.corpus import documents, random_text, split_words
from tests.support import assert_same_rows, index_by_key, read_rows

MULTIPLIER, WRAP = 0x9E3779B97F4A7C15, 2**64


def test_shards_evenly_partition_hilbert_order_of_midranks(spark, sample_dir):
    docs = read_rows(sample_dir, "documents")
    coordinates = []
    for name in ("lang", "source", "n_chars"):
        values = sorted(doc[name] for doc in docs)
        doubled_ranks = (
            bisect_left(values, doc[name]) + bisect_right(values, doc[name])
            for doc in docs
        )
        coordinates.append(
            np.array([rank * 128 // len(docs) for rank in doubled_ranks])
        )
    curve_order = sorted(
        zip(hilbert_index(coordinates, 8).tolist(), (doc["doc_id"] for doc in docs))
    )
    expected = {
        doc_id: (index, *divmod(pos, len(docs) // 40))
        for pos, (index, doc_id) in enumerate(curve_order)
    }
    assert (
        index_by_key(
            jobs.hilbert_shards(spark, sample_dir),
            "doc_id",
            "curve_index",
            "shard",
            "slot",
        )
        == expected
    )


def test_filtered_read_prunes_shard_partitions(spark, sample_dir, tmp_path):
    docs = read_rows(sample_dir, "documents")
    assert jobs.sharded_corpus(spark, sample_dir, tmp_path).count() == len(docs)
    lang, source = docs[0]["lang"], docs[0]["source"]
    filtered_df = jobs.sharded_corpus(
        spark, sample_dir, tmp_path, lang=lang, source=source
    )
    assert_same_rows(
        [doc for doc in docs if (doc["lang"], doc["source"]) == (lang, source)],
        filtered_df,
    )
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numPartitions").value() < 20


def reference_score(text: str | None, weights: np.ndarray) -> float:
    def polynomial_hash(byte_values: list[int]) -> int:
        return sum(
            byte * MULTIPLIER ** (i % 64 + 1) for i, byte in enumerate(byte_values)
        )

    words = split_words(text)
    feature_counts = Counter()
    for prev_word, word in zip([None, *words], words):
        letters = [
            byte for byte in word.lower().encode() if byte > 127 or chr(byte).isalnum()
        ]
        shape = ~polynomial_hash(
            [byte for byte in word.lower().encode() if byte not in letters]
        )
        shape ^= word.isupper() + 2 * (word == prev_word)
        for feature in (
            polynomial_hash(letters) + 1,
            polynomial_hash(letters[:STEM_BYTES]) + 2,
            shape,
        ):
            feature_counts[
                (feature % WRAP ^ feature % WRAP >> 32) * MULTIPLIER % WRAP
                >> 64 - FEATURE_BITS
            ] += 1
    return (
        sum(
            weights[index] * math.sqrt(count / len(words))
            for index, count in feature_counts.items()
        )
        if words
        else weights[0]
    )


def test_grades_match_reference(spark):
    weights = np.random.default_rng(0).normal(size=2**FEATURE_BITS)
    model = OrdinalModel(
        np.array([1, 2, 5]), np.array([-0.5, 1.0]), np.arange(len(weights)), weights
    )
    rows = list(
        enumerate(
            [
                None,
                "LOUD LOUD!! (quiet), 12",
                *(random_text(seed, 80) for seed in range(9)),
            ]
        )
    )
    graded_df = grade_documents(documents(spark, rows), model, min_grade=2)
    actual = index_by_key(
        graded_df, "doc_id", "quality_score", "expected_grade", "tail_probability"
    )
    for doc_id, text in rows:
        score = reference_score(text, weights)
        cdf_low, cdf_mid = (
            1 / (1 + math.exp(score - threshold)) for threshold in model.thresholds
        )
        expected_grade = cdf_low + 2 * (cdf_mid - cdf_low) + 5 * (1 - cdf_mid)
        assert actual[doc_id] == pytest.approx(
            (score, expected_grade, 1 - cdf_low), abs=1e-5
        )


@pytest.mark.parametrize("seed", range(10))
def test_best_condition_maximizes_gain(seed):
    rng = np.random.default_rng(seed)
    statistics = {name: rng.integers(1, 12, 200).astype(float) for name in "abc"}
    positive = rng.random(200) < statistics["b"] / 20
    covered = rng.random(200) < 0.7

    def compute_gain(name: str, comparison: str, threshold: float) -> float:
        matched_labels = positive[
            covered & ((statistics[name] < threshold) == (comparison == "<"))
        ]
        return (
            matched_labels.sum()
            * math.log(matched_labels.mean() / positive[covered].mean())
            if matched_labels.any()
            else 0
        )

    best_gain = max(
        compute_gain(name, comparison, cutoff + 0.5)
        for name in statistics
        for comparison in "<>"
        for cutoff in range(12)
    )
    assert compute_gain(
        *_find_best_condition(statistics, positive, covered)
    ) == pytest.approx(best_gain)


def find_root(increasing_fn) -> float:
    low, high = -1.0, 1.0
    while not increasing_fn(low) < 0 < increasing_fn(high):
        low, high = 2 * low, 2 * high
    while high - low > 1e-10:
        mid = (low + high) / 2
        low, high = (mid, high) if increasing_fn(mid) < 0 else (low, mid)
    return low


def test_mixing_rates_match_nested_bisection(spark):
    sizes = {
        "long": range(60, 400, 20),
        "mixed": range(5, 300, 30),
        "short": range(2, 90, 3),
    }
    weights = (1, 2, 4)
    all_sizes = [size for doc_sizes in sizes.values() for size in doc_sizes]
    total_words = sum(all_sizes)
    log_mean = sum(size * math.log1p(size) for size in all_sizes) / total_words
    log_std = math.sqrt(
        sum(size * (math.log1p(size) - log_mean) ** 2 for size in all_sizes)
        / total_words
    )
    z_scores = {size: (math.log1p(size) - log_mean) / log_std for size in all_sizes}

    def solve_rates(slope: float) -> list[float]:
        def compute_rate(intercept: float, size: int) -> float:
            return 3 * math.exp(min(intercept + slope * z_scores[size], 0))

        rates = []
        for doc_sizes, weight in zip(sizes.values(), weights):
            intercept = find_root(
                lambda intercept: sum(
                    size * compute_rate(intercept, size) for size in doc_sizes
                )
                - total_words * weight / sum(weights)
            )
            rates += [compute_rate(intercept, size) for size in doc_sizes]
        return rates

    def compute_drift(slope: float) -> float:
        return (
            sum(
                size * rate * z_scores[size]
                for size, rate in zip(all_sizes, solve_rates(slope))
            )
            + SLACK * total_words * slope
        )

    expected = solve_rates(find_root(compute_drift))
    rows = [
        (source, "word " * size)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    docs = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, source string, text string",
    )
    plan = plan_mix(
        docs,
        spark.createDataFrame(list(zip(sizes, weights)), "source string, weight long"),
    )
    # The solver may misallocate up to a TOLERANCE fraction of the words, and rounds rates to six decimal places.
    approx_rates = [
        pytest.approx(rate, abs=TOLERANCE * total_words / size + 1e-6)
        for rate, size in zip(expected, all_sizes)
    ]
    assert index_by_key(plan, "doc_id", "rate") == dict(enumerate(approx_rates))
    assert 0 < expected.count(3) < len(sizes["short"])
