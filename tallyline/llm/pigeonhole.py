"""Exact Hamming self-join of 64-bit codes using the generalised pigeonhole principle (Qin et al., ICDE 2018).

Split the bits into ``m`` partitions and assign each a threshold of at least -1. If the thresholds sum to
``max_distance - m + 1``, every code within ``max_distance`` is within the threshold on some partition.
Any such allocation is exact, so each code can use its own lowest-cost allocation. Correlated bits are
grouped deliberately: a partition then has large buckets for some codes, which skip it, and is highly
selective for the others.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.graphs import contract_to_stars
from tallyline.operators.joins import shuffled_lookup
from tallyline.session import register_module_by_value
from tallyline.sources.scratch import materialize

register_module_by_value(__name__)

BITS = 64
# 32-bit keys stay selective for billions of codes. Up to a few million codes, three partitions need fewer probes.
PARTITIONS = 2
# Maximum slice width in bits. Candidate counts are estimated from exact histograms over a partition's slices.
SLICE_BITS = 16
# Approximate cost of shuffling one probe, relative to verifying one candidate.
PROBE_COST = 20
# Skewed buckets are verified as a grid of tiles with roughly this many codes per side.
TILE_CODES = 256
_BATCH_ROWS = 500_000


def _bit_matrix(codes: np.ndarray) -> np.ndarray:
    return np.unpackbits(codes.astype("<i8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def _mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return int(np.uint64(sum(1 << int(bit) for bit in bits)).astype(np.int64))


def _slices(bits: Sequence[int]) -> list[np.ndarray]:
    return np.array_split(bits, -(-len(bits) // SLICE_BITS))


def _slice_values(bit_matrix: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return bit_matrix[:, bits] @ (1 << np.arange(len(bits)))


def bit_agreement(codes: DataFrame) -> np.ndarray:
    """Count agreements minus disagreements for each pair of bits. The diagonal holds the number of codes."""

    def sum_agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            signs = 2.0 * _bit_matrix(batch["code"].to_numpy()) - 1
            total += signs.T @ signs
        yield pa.record_batch({"cell": np.arange(total.size), "excess": total.ravel()})

    sums = (
        codes.mapInArrow(sum_agreement, "cell long, excess double")
        .groupBy("cell")
        .sum("excess")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), BITS**2).reshape(
        BITS, BITS
    )


def group_bits(agreement: np.ndarray, n_partitions: int) -> list[list[int]]:
    """Greedily group the most correlated bits into ``n_partitions`` partitions of near-equal width."""
    affinity = abs(agreement) * (1 - np.eye(BITS))
    unassigned, partitions = list(range(BITS)), []
    for width in map(len, np.array_split(unassigned, n_partitions)):
        members = []
        while len(members) < width:
            members.append(
                unassigned.pop(
                    affinity[np.ix_(unassigned, members or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(members)
    return partitions


def neighbour_shares(
    codes: DataFrame, partitions: Sequence[Sequence[int]], max_distance: int
) -> dict[int, np.ndarray]:
    """Map each slice mask to the fraction of codes at ``[distance, value]``. Output size is independent of row count."""
    slices = {
        _mask(bits): bits for partition in partitions for bits in _slices(partition)
    }
    masks = F.explode(F.array(*(F.lit(mask).cast("long") for mask in slices))).alias(
        "mask"
    )
    slice_counts = (
        codes.select("code", masks)
        .groupBy("mask", F.expr("code & mask AS part"))
        .count()
        .toArrow()
    )
    row_masks, masked_codes, counts = (
        column.to_numpy() for column in slice_counts.columns
    )
    histograms = {}
    for mask, bits in slices.items():
        in_slice = row_masks == mask
        values = np.arange(2 ** len(bits))
        histogram = np.zeros((max_distance + 1, len(values)), np.float32)
        histogram[0, _slice_values(_bit_matrix(masked_codes[in_slice]), bits)] = (
            counts[in_slice] / counts[in_slice].sum()
        )
        for bit in range(len(bits)):
            histogram[1:] += histogram[:-1, values ^ 1 << bit]
        histograms[mask] = histogram
    return histograms


def _estimate_probe_costs(
    bit_matrix: np.ndarray,
    partition: Sequence[int],
    histograms: dict[int, np.ndarray],
    total: int,
) -> np.ndarray:
    """Estimate one partition's probe costs, indexed by ``[threshold + 1, code]``, assuming independent slices."""
    distance_probs, *remaining_probs = (
        histograms[_mask(bits)][:, _slice_values(bit_matrix, bits)]
        for bits in _slices(partition)
    )
    for slice_probs in remaining_probs:
        distance_probs = np.stack(
            [
                (distance_probs[: distance + 1] * slice_probs[distance::-1]).sum(axis=0)
                for distance in range(len(distance_probs))
            ]
        )
    probe_counts = np.array(
        [[comb(len(partition), distance)] for distance in range(len(distance_probs))]
    )
    return np.cumulative_sum(
        total * distance_probs + PROBE_COST * probe_counts, axis=0, include_initial=True
    )


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the lowest-cost exact ``thresholds[partition, code]`` given ``costs[partition, threshold + 1, code]``.

    Uses dynamic programming over the partitions to find the minimum cost of each budget up to the
    ``max_distance + 1`` units that must be allocated.
    """
    _, n_choices, n_codes = costs.shape
    min_costs, backpointers = np.full((n_choices, n_codes), np.inf), []
    min_costs[0] = 0
    for cost in costs:
        options = [
            min_costs[units::-1] + cost[: units + 1] for units in range(n_choices)
        ]
        min_costs = np.stack([option.min(axis=0) for option in options])
        backpointers.append(np.stack([option.argmin(axis=0) for option in options]))
    remaining = np.full(n_codes, n_choices - 1)
    thresholds = []
    for best_units in reversed(backpointers):
        units = best_units[remaining, np.arange(n_codes)]
        remaining = remaining - units
        thresholds.append(units - 1)
    return np.stack(thresholds[::-1])


def _generate_probes(
    codes: DataFrame, partitions: Sequence[Sequence[int]], total: int, max_distance: int
) -> DataFrame:
    """Generate the ``(part, key)`` buckets that each code must probe under its allocated thresholds."""
    histograms = codes.sparkSession.sparkContext.broadcast(
        neighbour_shares(codes, partitions, max_distance)
    )

    def enumerate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_codes = batch["code"].to_numpy()
            costs = np.stack(
                [
                    _estimate_probe_costs(
                        _bit_matrix(batch_codes), bits, histograms.value, total
                    )
                    for bits in partitions
                ]
            )
            for part, (bits, thresholds) in enumerate(
                zip(partitions, allocate_thresholds(costs))
            ):
                for distance in range(thresholds.max() + 1):
                    flip_masks = np.array(
                        [_mask(flipped) for flipped in combinations(bits, distance)],
                        np.int64,
                    )
                    query_codes = batch_codes[thresholds >= distance]
                    for chunk in np.array_split(
                        query_codes,
                        len(query_codes) * len(flip_masks) // _BATCH_ROWS + 1,
                    ):
                        keys = (chunk[:, None] & _mask(bits) ^ flip_masks).ravel()
                        columns = [
                            np.full(len(keys), part, np.int32),
                            keys,
                            chunk.repeat(len(flip_masks)),
                        ]
                        yield pa.record_batch(columns, names=["part", "key", "code"])

    return codes.mapInArrow(enumerate_keys, "part int, key long, code long")


def _verify_candidates(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Compare each code with its tile's ``members``, contracting matches within the task to drop redundant edges."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        star_edges = np.zeros((2, 0), np.int64)
        for batch in batches:
            members = batch["members"]
            pairs = np.stack(
                [batch["code"].take(members.value_parent_indices()), members.flatten()]
            )
            is_match = (
                np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance
            )
            star_edges = contract_to_stars(
                np.hstack([star_edges, pairs[:, is_match & (pairs[1] < pairs[0])]])
            )
            if star_edges.size > _BATCH_ROWS:
                yield pa.record_batch(list(star_edges), names=["a", "b"])
                star_edges = star_edges[:, :0]
        yield pa.record_batch(list(star_edges), names=["a", "b"])

    return tiles.select("code", "members").mapInArrow(find_edges, "a long, b long")


def find_hamming_links(
    codes: DataFrame, max_distance: int, n_partitions: int = PARTITIONS
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct ``code`` values.

    The edges give the same connected components as all pairs within ``max_distance``. ``codes`` is scanned
    several times, so it should be materialized. ``n_partitions`` only affects performance.
    """
    agreement = bit_agreement(codes)
    total = int(agreement[0, 0])
    partitions = group_bits(agreement, n_partitions)

    keys = F.array(*(F.col("code").bitwiseAND(_mask(bits)) for bits in partitions))
    entries = codes.select("code", F.posexplode(keys).alias("part", "key"))
    bucket_keys = ["part", "key"]
    tile_keys = ["part", "key", "row", "column"]
    grid_size = F.ceil(F.count("*") / TILE_CODES).alias("side")
    buckets = materialize(
        entries.groupBy(*bucket_keys).agg(grid_size, F.min("code").alias("least_code"))
    )

    def salt_and_replicate(
        df: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        return df.selectExpr(
            *bucket_keys,
            "code",
            f"pmod(xxhash64(code), side) AS {salt_column}",
            f"explode(sequence(0, side - 1)) AS {replica_column}",
        )

    members = salt_and_replicate(
        shuffled_lookup(entries, buckets, bucket_keys, "inner"), "row", "column"
    )
    tiles = members.groupBy(*tile_keys).agg(F.collect_list("code").alias("members"))
    probes = shuffled_lookup(
        _generate_probes(codes, partitions, total, max_distance),
        buckets,
        bucket_keys,
        "inner",
    )
    # Each edge can be found from either endpoint, so it is enough to probe for smaller codes.
    salted_probes = salt_and_replicate(
        probes.filter("least_code < code"), "column", "row"
    )
    return _verify_candidates(
        shuffled_lookup(salted_probes, tiles, tile_keys, "inner"), max_distance
    )
