"""Fingerprint documents with the edit embedding and detect near-duplicates by edit distance.

Two texts are near-duplicates if their exact edit distance is at most ``max_edit_share`` of the longer
text's length. Explicitly supplied pairs are always verified. Within a corpus, candidate pairs must share
two bands from ``restarted_walks``. This misses a few percent of pairs at the threshold, texts of only a
few words, and edits spread so evenly that they disrupt every walk. There are no false positives.
"""

import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.band_forest import find_candidate_pairs, filter_pairs_by_length
from tallyline.llm.columns import (
    make_arrow_udf,
    limit_arrow_batch_size,
    whole_text,
    with_struct_fields,
)
from tallyline.llm.edit_bounds import is_within_edit_distance
from tallyline.llm.edit_embedding import RandomWalk, edit_distance, likeness
from tallyline.llm.restarted_walks import BANDS, RestartedWalks
from tallyline.llm.words import list_array, struct_array
from tallyline.operators.graphs import numeric_connected_components
from tallyline.operators.joins import lookup, union_by_name
from tallyline.operators.ranking import top_k
from tallyline.session import register_module_by_value
from tallyline.sources.scratch import materialize, materialize_with_metrics

register_module_by_value(__name__)

MAX_EDIT_SHARE = 0.1


def _edit_limit(first: str, second: str, max_edit_share: float) -> int:
    return int(max_edit_share * max(len(first), len(second)))


def _copy_distance(first: str, second: str, max_edit_share: float) -> int | None:
    return edit_distance(first, second, _edit_limit(first, second, max_edit_share))


def fingerprint_documents(
    docs: DataFrame,
    seed: int = 0,
    max_edit_share: float = MAX_EDIT_SHARE,
    **other_texts: Column,
) -> DataFrame:
    """Add a hex ``fingerprint`` of the text and compare it with the ``other_texts`` columns of the same row.

    Each comparison adds a struct with the other text's ``fingerprint``, ``likeness`` (similarity from 0 to 1),
    the number of ``shared_bands``, and ``edits``: the edit distance for near-duplicates, whether or not they
    share a band, and null otherwise. Identical texts have identical fingerprints, null texts are treated as
    empty, and long texts are not truncated. All rows are kept, and columns named like an output are overwritten.
    """
    names = list(other_texts)

    def compare_texts(*columns: pa.Array) -> pa.Array:
        walk = RandomWalk(seed)
        encoded = pa.concat_arrays(columns).dictionary_encode()
        texts, (doc_indices, *other_indices) = (
            encoded.dictionary.to_pylist(),
            encoded.indices.to_numpy().reshape(len(columns), -1).tolist(),
        )
        fingerprints = walk.fingerprints(texts)
        bands = [
            walk.bands(fp, len(text) / (1 - max_edit_share))
            for fp, text in zip(fingerprints, texts)
            if other_indices
        ]

        def compare_pair(doc_idx: int, other_idx: int) -> dict:
            return {
                "fingerprint": fingerprints[other_idx].hex(),
                "likeness": likeness(fingerprints[doc_idx], fingerprints[other_idx]),
                "shared_bands": len(bands[doc_idx] & bands[other_idx]),
                "edits": _copy_distance(
                    texts[doc_idx], texts[other_idx], max_edit_share
                ),
            }

        comparisons = {
            name: list(map(compare_pair, doc_indices, indices))
            for name, indices in zip(names, other_indices)
        }
        return struct_array(
            fingerprint=[fingerprints[doc_idx].hex() for doc_idx in doc_indices],
            **comparisons,
        )

    comparison_type = (
        "struct<fingerprint string, likeness double, shared_bands long, edits long>"
    )
    schema = ", ".join(
        ["fingerprint string", *(f"{name} {comparison_type}" for name in names)]
    )
    text_cols = [whole_text(), *map(whole_text, other_texts.values())]
    return with_struct_fields(docs, make_arrow_udf(compare_texts, schema)(*text_cols))


def _build_sketches(docs: DataFrame, walks: RestartedWalks) -> DataFrame:
    """Return one row per distinct text with its ``digest``, numeric ``node`` id, length ``n`` and ``bands``."""

    def compute_bands(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        bands = walks.bands(encoded.dictionary.to_pylist())[encoded.indices]
        return list_array(bands.ravel(), BANDS * np.arange(len(texts) + 1))

    bands = make_arrow_udf(compute_bands, "array<long>")("text")
    sketches = docs.select(
        "digest", F.length("text").alias("n"), bands.alias("bands")
    ).distinct()
    return materialize(sketches.withColumn("node", F.monotonically_increasing_id()))


def _compress_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one ``text`` per given node, compressed because it is shuffled with every candidate pair."""

    def compress(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        compressed = [
            zlib.compress(text.encode(), 1) for text in encoded.dictionary.to_pylist()
        ]
        return pa.array(compressed, pa.binary()).take(encoded.indices)

    texts = lookup(docs, nodes, "digest", "inner").select(
        "node", make_arrow_udf(compress, "binary")("text").alias("text")
    )
    return materialize(texts.dropDuplicates(["node"]))


def _decompress_texts(texts: pa.Array) -> Iterator[str]:
    return (zlib.decompress(compressed).decode() for compressed in texts.to_pylist())


class _CopyClasses:
    """Near-duplicate clusters: the connected components of the pairs verified so far."""

    def __init__(self, texts: DataFrame, max_edit_share: float):
        self._texts = texts
        self._max_edit_share = max_edit_share
        self._components = texts.selectExpr("node", "node AS component").filter("false")

    def of(self, df: DataFrame, node_col: str = "node") -> DataFrame:
        """Add a ``<node_col>_class`` column with each node's cluster id."""
        joined = lookup(
            df, self._components.toDF(node_col, f"{node_col}_class"), node_col
        )
        return joined.withColumn(
            f"{node_col}_class", F.coalesce(f"{node_col}_class", node_col)
        )

    def join_copies(self, pairs: DataFrame) -> None:
        """Verify the ``(a, b)`` pairs that span two clusters, and merge the clusters of those that match."""
        max_edit_share = self._max_edit_share
        unmerged_pairs = self.of(self.of(pairs, "a"), "b").filter("a_class != b_class")

        def is_near_duplicate(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            text_pairs = zip(
                _decompress_texts(left_texts), _decompress_texts(right_texts)
            )
            return pa.array(
                [
                    is_within_edit_distance(*pair, _edit_limit(*pair, max_edit_share))
                    for pair in text_pairs
                ]
            )

        pairs, metrics = materialize_with_metrics(
            unmerged_pairs.select("a", "b").distinct(), rows="count(*)"
        )
        if metrics["rows"]:
            left_texts = self._texts.toDF("a", "text_a").join(
                pairs.select("a").distinct(), "a", "left_semi"
            )
            pairs = lookup(
                lookup(pairs, self._texts.toDF("b", "text_b"), "b", "inner"),
                left_texts,
                "a",
                "inner",
            )
            matches = pairs.filter(
                make_arrow_udf(is_near_duplicate, "boolean")("text_a", "text_b")
            ).select("a", "b")
            self._components = materialize(
                numeric_connected_components(
                    materialize(matches).union(self._components)
                )
            )


def edited_copy_classes(
    docs: DataFrame, max_edit_share: float = MAX_EDIT_SHARE
) -> DataFrame:
    """Return each input row's ``doc_id`` and ``class_id``, the smallest id in its near-duplicate cluster.

    Exact duplicates are processed once. Each text is first compared with its best candidate, so a cluster
    costs about one comparison per member, and then with candidates still in other clusters. Oversized buckets
    that no band can split are compared against a growing number of pivots, until the bucket is a single
    cluster or every member has been a pivot.

    Null texts are treated as empty, long texts are not truncated, and duplicate rows and null ids are
    preserved. Other columns are ignored, and empty input returns an empty result. A ``max_edit_share``
    that the banding scheme cannot support is rejected.
    """
    limit_arrow_batch_size(docs.sparkSession)
    rows = docs.select(
        "doc_id",
        F.unhex(F.sha2(whole_text(), 224)).alias("digest"),
        whole_text().alias("text"),
    )
    sketches = _build_sketches(rows, RestartedWalks(max_edit_share))
    pairs, oversized_buckets = find_candidate_pairs(sketches, max_edit_share)
    nodes = sketches.select("digest", "node")
    candidate_nodes = union_by_name(
        [pairs.selectExpr("explode(array(a, b)) AS node"), oversized_buckets]
    )
    texts = _compress_texts(
        rows, materialize(nodes.join(candidate_nodes.select("node").distinct(), "node"))
    )

    clusters = _CopyClasses(texts, max_edit_share)
    clusters.join_copies(top_k(pairs, ["b"], [F.desc("shared"), "a"], 1, "place"))
    clusters.join_copies(pairs)
    for iteration in count():
        members = clusters.of(oversized_buckets)
        mixed_buckets = (
            members.groupBy("bucket")
            .agg(F.expr("min(node_class) < max(node_class) AS mixed"))
            .filter("mixed")
        )
        members, metrics = materialize_with_metrics(
            lookup(members, mixed_buckets, "bucket", "left_semi"), rows="count(*)"
        )
        if not metrics["rows"]:
            break
        with_counts = lookup(
            members,
            members.groupBy("bucket", "node_class").count(),
            ["bucket", "node_class"],
            "inner",
        )
        pivots = materialize(
            top_k(with_counts, ["bucket"], ["count", "node"], 4**iteration, "place")
        )
        pivot_pairs = lookup(
            members,
            pivots.selectExpr("bucket", "struct(node, n) AS pivot"),
            "bucket",
            "inner",
        )
        clusters.join_copies(filter_pairs_by_length(pivot_pairs, max_edit_share))
        oversized_buckets = lookup(
            members, pivots, ["bucket", "node"], "left_anti"
        ).select(oversized_buckets.columns)

    rows = materialize(clusters.of(lookup(rows.drop("text"), nodes, "digest", "inner")))
    class_ids = rows.groupBy("node_class").agg(F.min("doc_id").alias("class_id"))
    return lookup(rows, class_ids, "node_class", "inner").select("doc_id", "class_id")
