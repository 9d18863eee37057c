"""Tests for SimHash grouping and the underlying Hamming distance join against brute force."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tallyline.llm import pigeonhole
from tallyline.llm.jobs import simhash_components
from tallyline.llm.simhash import drop_near_duplicates, simhash_groups
from tallyline.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    find_connected_components,
    edge_case_rows,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, plan_of, read_rows


def reference_simhash(text: str | None) -> int:
    words = split_words(
        "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def group_near_duplicates(codes: set[int], max_distance: int) -> dict[int, int]:
    pairs = itertools.combinations(codes, 2)
    return find_connected_components(
        codes,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance),
    )


def expected_groups(rows: list[tuple]) -> list[dict]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    group_by_code = group_near_duplicates({code for _, code in fingerprints}, 3)
    min_id_by_group = {}
    for doc_id, code in sorted(row for row in fingerprints if row[0] is not None):
        min_id_by_group.setdefault(group_by_code[code], doc_id)
    return [
        {
            "doc_id": doc_id,
            "fingerprint": f"{code:016x}",
            "component_id": min_id_by_group.get(group_by_code[code]),
        }
        for doc_id, code in fingerprints
    ]


def test_sample_groups_match_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    assert_same_rows(simhash_components(spark, sample_dir), expected_groups(rows))


def test_deduplication_handles_edge_cases_and_keeps_one_row_per_group(spark):
    near_duplicates = [
        (100 + i, random_text(50, 2000) + f" ending{i}") for i in range(20)
    ]
    rows = [*edge_case_rows(), *near_duplicates, (None, near_duplicates[0][1])]
    docs = documents(spark, rows)
    expected = expected_groups(rows)
    assert_same_rows(simhash_groups(docs), expected)
    canonical_rows = {
        row
        for row, group in zip(rows, expected)
        if group["doc_id"] == group["component_id"]
    }
    assert_same_rows(drop_near_duplicates(docs), documents(spark, canonical_rows))
    assert drop_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("partitions, max_distance", [(2, 3), (3, 3), (4, 5), (3, 1)])
def test_hamming_join_preserves_connectivity_in_dense_clusters_and_chains(
    spark, monkeypatch, partitions, max_distance
):
    monkeypatch.setattr(pigeonhole, "TILE_CODES", 16)
    rng, codes = random.Random(partitions), set()
    for chain_index in range(60):
        code = rng.getrandbits(64)
        for _ in range(8 if chain_index else 500):
            code ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(64 if chain_index else 18), rng.randint(1, max_distance + 2)
                )
            )
            codes.add(code - 2**63)
    links = pigeonhole.find_hamming_links(
        spark.createDataFrame(pa.table({"code": list(codes)})), max_distance, partitions
    )
    assert find_connected_components(codes, links.collect()) == group_near_duplicates(
        codes, max_distance
    )


def test_hamming_join_and_deduplication_avoid_broadcast(spark):
    codes = materialize(spark.range(200).toDF("code"))
    docs = documents(spark, [(doc_id, random_text(doc_id, 50)) for doc_id in range(5)])
    for result in (pigeonhole.find_hamming_links(codes, 3), drop_near_duplicates(docs)):
        assert result.collect() and "Broadcast" not in plan_of(result)


def test_group_assignment_avoids_broadcast(spark):
    rows = [
        (doc_id, random_text(50, 2000) + f" ending{doc_id}") for doc_id in range(20)
    ]
    groups = simhash_groups(documents(spark, rows))
    assert_same_rows(groups, expected_groups(rows))
    assert "Broadcast" not in plan_of(groups)


def test_threshold_allocation_minimizes_cost_of_exact_search():
    costs = np.random.default_rng(0).random((3, 5, 50)).cumsum(axis=1)
    thresholds = pigeonhole.allocate_thresholds(costs)
    valid_allocations = [
        allocation
        for allocation in itertools.product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for code in range(50):
        best = min(
            valid_allocations,
            key=lambda allocation: costs[range(3), np.add(allocation, 1), code].sum(),
        )
        assert tuple(thresholds[:, code]) == best


def test_correlated_bits_share_a_partition(spark):
    rng = random.Random(0)
    even_bit_mask = sum(1 << bit for bit in range(0, 64, 2))
    codes = [
        (rng.getrandbits(64) & ~even_bit_mask | rng.choice([0, even_bit_mask])) - 2**63
        for _ in range(500)
    ]
    agreement = pigeonhole.bit_agreement(
        spark.createDataFrame(pa.table({"code": codes}))
    )
    assert sorted(pigeonhole.group_bits(agreement, 2)[0]) == list(range(0, 64, 2))
