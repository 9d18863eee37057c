"""Tests for candidate pair generation from normal and oversized buckets."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from tallyline.llm.band_forest import (
    MAX_BUCKET_SIZE,
    MIN_SHARED_BANDS,
    BAND_WIDTHS,
    find_candidate_pairs,
)
from tallyline.llm.restarted_walks import BANDS, NO_BAND

SKETCH_SCHEMA = "node long, n int, bands array<long>"


def reference_band_forest(bands: list[list[int]]) -> tuple[Counter, list[list[int]]]:
    """Return the number of shared bands detected per pair and the buckets still oversized at the last level."""
    shared_counts = Counter()
    pending = {
        (node, band_index)
        for node, node_bands in enumerate(bands)
        for band_index in range(BANDS)
        if node_bands[band_index] != NO_BAND
    }
    for width in BAND_WIDTHS:
        buckets = defaultdict(list)
        for node, band_index in sorted(pending):
            buckets[
                band_index, *bands[node][band_index * width : (band_index + 1) * width]
            ].append(node)
        oversized = {
            bucket: nodes
            for bucket, nodes in buckets.items()
            if len(nodes) > MAX_BUCKET_SIZE
        }
        for bucket, nodes in buckets.items():
            pairs = (
                ((nodes[0], node) for node in nodes[1:])
                if bucket in oversized
                else combinations(nodes, 2)
            )
            shared_counts.update(dict.fromkeys(pairs, width))
        pending = {
            (node, bucket[0] // 2)
            for bucket, nodes in oversized.items()
            for node in nodes
        }
    return shared_counts, list(oversized.values())


def test_candidate_pairs_match_reference_implementation(spark):
    rng, bands = random.Random(0), []
    for size, match_rate in [
        (MAX_BUCKET_SIZE, 1),
        (MAX_BUCKET_SIZE + 1, 1),
        (90, 0.97),
        (120, 0.5),
        (2, 0.2),
        (3, 0.2),
        (30, 0),
    ]:
        base_bands = [
            rng.choice([NO_BAND, *rng.sample(range(10**9), 9)]) for _ in range(BANDS)
        ]
        bands += [
            [
                band if rng.random() < match_rate else rng.randrange(300)
                for band in base_bands
            ]
            for _ in range(size)
        ]
    rng.shuffle(bands)
    lengths = [rng.choice([89, 90, 100, 500]) for _ in bands]
    sketches = spark.createDataFrame(
        list(zip(range(len(bands)), lengths, bands)), SKETCH_SCHEMA
    )

    pairs, oversized = find_candidate_pairs(sketches, 0.1)
    shared_counts, expected_oversized = reference_band_forest(bands)
    assert {(pair.a, pair.b): pair.shared for pair in pairs.collect()} == {
        (a, b): count
        for (a, b), count in shared_counts.items()
        if count >= MIN_SHARED_BANDS
        and 10 * abs(lengths[a] - lengths[b]) <= max(lengths[a], lengths[b])
    }
    assert expected_oversized and sorted(
        row.node for row in oversized.collect()
    ) == sorted(sum(expected_oversized, []))
