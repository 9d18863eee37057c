"""Align the tokens of two tokenizers for cross-tokenizer distillation.

A *split point* is a byte offset where both an A token and a B token end, and the tokens between two split points
form a *group*. Groups are found by divide and conquer: binary search locates a split point near the middle of an
interval, both halves are split recursively, and an interval with no split point is a group. A *link* pairs an A token
and a B token whose bytes overlap. Corpus-wide link counts identify the best matching A token for each B token.
"""

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pandas import Index
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.byte_tokenizers import ByteTokenizer
from tallyline.llm.columns import (
    make_arrow_udf,
    limit_arrow_batch_size,
    pack_columns,
    whole_text,
)
from tallyline.llm.words import (
    as_bytes,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    struct_array,
)
from tallyline.operators.joins import lookup
from tallyline.session import register_module_by_value
from tallyline.sources.scratch import materialize, materialize_with_metrics

register_module_by_value(__name__)

ALIGNMENT_SCHEMA = "a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>, links array<long>"
SIZE_FIELDS = {
    "n_a": "a_ids",
    "n_b": "b_ids",
    "n_groups": "a_sizes",
    "n_links": "links",
}
# A link is packed into one integer: the B id in the low ID_BITS bits and the A id in the high bits.
ID_BITS = 32
# Process each batch in chunks of roughly this many bytes to bound the size of intermediate arrays.
_BATCH_BYTES = 1 << 19


def _find_midpoint_splits(
    a_offsets: np.ndarray, b_offsets: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return the A and B token indices after a split point near the middle of each A interval, or -1 if none exists.

    A's boundaries are probed outwards from the midpoint, twice as many each round, by binary search in B's boundaries.
    """
    splits = np.full((2, len(lows)), -1)
    pending = np.arange(len(lows))
    num_probed = 0
    while len(pending):
        probes = np.arange(num_probed, 2 * num_probed + 1)
        low = lows[pending, None]
        high = highs[pending, None]
        a_idx = (
            (low + high) // 2 + (probes + 1) // 2 * np.where(probes % 2, 1, -1)
        ).clip(low + 1, high - 1)
        b_idx = np.searchsorted(b_offsets, a_offsets[a_idx])
        is_shared = b_offsets[b_idx] == a_offsets[a_idx]
        has_split = is_shared.any(axis=1)
        nearest = np.flatnonzero(has_split), is_shared[has_split].argmax(axis=1)
        splits[:, pending[has_split]] = a_idx[nearest], b_idx[nearest]
        num_probed += len(probes)
        pending = pending[~has_split & (high - low - 1 > num_probed).ravel()]
    return splits


def find_group_starts(
    a_offsets: np.ndarray,
    b_offsets: np.ndarray,
    a_text_offsets: np.ndarray,
    b_text_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B token indices where each group starts, followed by the end indices of the last group.

    ``a_offsets`` and ``b_offsets`` are token offsets into the same bytes; the text offsets give each text's first
    token index. All intervals at one recursion level are split in a single vectorised step.
    """
    a_to_b_start = np.full(len(a_offsets), -1)
    a_to_b_start[a_text_offsets] = b_text_offsets
    lows = a_text_offsets[:-1].astype(np.int64)
    highs = a_text_offsets[1:].astype(np.int64)
    while (is_splittable := highs - lows > 1).any():
        lows = lows[is_splittable]
        highs = highs[is_splittable]
        a_idx, b_idx = _find_midpoint_splits(a_offsets, b_offsets, lows, highs)
        to_split = np.flatnonzero(a_idx >= 0)
        a_idx = a_idx[to_split]
        a_to_b_start[a_idx] = b_idx[to_split]
        lows = np.column_stack([lows[to_split], a_idx]).ravel()
        highs = np.column_stack([a_idx, highs[to_split]]).ravel()
    a_starts = np.flatnonzero(a_to_b_start >= 0)
    return a_starts, a_to_b_start[a_starts]


def _find_overlaps(
    a_offsets: np.ndarray, b_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B token indices of every link, in order. A link starts wherever an A or B token starts."""
    is_start = np.zeros((2, a_offsets[-1]), bool)
    is_start[0, a_offsets[:-1]] = is_start[1, b_offsets[:-1]] = True
    starts = np.flatnonzero(is_start[0] | is_start[1])
    return is_start[0, starts].cumsum() - 1, is_start[1, starts].cumsum() - 1


def _align_batch(texts: pa.Array, a: ByteTokenizer, b: ByteTokenizer) -> pa.Array:
    prefixed = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
    )
    a_ids = a.encode(prefixed)
    b_ids = b.encode(prefixed)
    if not (
        is_lossless := a.restores(a_ids, prefixed) & b.restores(b_ids, prefixed)
    ).all():
        return _align_batch(pc.if_else(is_lossless, texts, ""), a, b)
    a_offsets = a.spell(a_ids.values)[1]
    b_offsets = b.spell(b_ids.values)[1]
    a_text_offsets = a_ids.offsets.to_numpy()
    a_starts, b_starts = find_group_starts(
        a_offsets, b_offsets, a_text_offsets, b_ids.offsets.to_numpy()
    )
    first_groups = np.searchsorted(a_starts, a_text_offsets)
    a_idx, b_idx = _find_overlaps(a_offsets, b_offsets)
    links = (
        a_ids.values.to_numpy()[a_idx].astype(np.int64) << ID_BITS
        | b_ids.values.to_numpy()[b_idx]
    )
    return struct_array(
        a_ids=a_ids,
        b_ids=b_ids,
        a_sizes=list_array(np.diff(a_starts).astype(np.int32), first_groups),
        b_sizes=list_array(np.diff(b_starts).astype(np.int32), first_groups),
        links=list_array(links, np.searchsorted(a_idx, a_text_offsets)),
    )


def _slabs(rows: pa.Array, sizes: pa.Array) -> list[pa.Array]:
    _, starts = np.unique(
        lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // _BATCH_BYTES,
        return_index=True,
    )
    return [rows[start:stop] for start, stop in pairwise([0, *starts[1:], len(rows)])]


def _with_alignment(
    docs: DataFrame, a_path: str, b_path: str, postprocess: Callable, schema: str
) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    # Workers retain their copy of a broadcast variable, so the loaded tokenizers and their caches are reused.
    tokenizers = docs.sparkSession.sparkContext.broadcast(
        {"files": [ByteTokenizer.read(a_path), ByteTokenizer.read(b_path)]}
    )

    def align(texts: pa.Array) -> pa.Array:
        if "loaded" not in tokenizers.value:
            tokenizers.value["loaded"] = [
                ByteTokenizer(*file) for file in tokenizers.value["files"]
            ]
        chunks = _slabs(texts, pc.binary_length(texts))
        return pa.concat_arrays(
            [
                postprocess(_align_batch(chunk, *tokenizers.value["loaded"]))
                for chunk in chunks
            ]
        )

    return docs.withColumn("alignment", make_arrow_udf(align, schema)(whole_text()))


def align_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Tokenize each space-prefixed text with two ``ByteTokenizer`` files and add an ``alignment`` struct (no shuffle).

    The struct holds ``a_ids`` and ``b_ids``, the token counts per group in ``a_sizes`` and ``b_sizes``, and
    the ordered ``links``. All are empty if the text is null, empty, or does not round-trip byte for byte through
    both tokenizers. Long texts are aligned in full. All rows, including duplicates, and all other columns are
    preserved; an existing ``alignment`` column is replaced. Empty input produces an empty result.
    """
    return _with_alignment(
        docs, a_path, b_path, lambda alignments: alignments, ALIGNMENT_SCHEMA
    )


def format_groups(alignments: pa.StructArray) -> pa.Array:
    """Format each alignment as a string like ``1,2|7;3|8,9``, listing each group's A ids, a pipe, and its B ids."""
    a_ids, b_ids, a_sizes, b_sizes = (
        column.flatten().to_numpy() for column in alignments.flatten()[:4]
    )
    a_starts = lengths_to_offsets(a_sizes)
    b_starts = lengths_to_offsets(b_sizes)
    num_ids = max(a_ids.max(initial=0), b_ids.max(initial=0)) + 1
    id_strings = pa.array(np.arange(num_ids)).cast(pa.string())
    prefixed_ids = pa.concat_arrays(
        [pc.binary_replace_slice(id_strings, 0, 0, sep) for sep in (",", "|", ";", "")]
    )
    indices = np.empty(len(a_ids) + len(b_ids), np.int32)
    indices[np.arange(len(a_ids)) + b_starts[:-1].repeat(a_sizes)] = a_ids
    indices[np.arange(len(b_ids)) + a_starts[1:].repeat(b_sizes)] = b_ids
    group_offsets = a_starts + b_starts
    text_offsets = group_offsets[
        lengths_to_offsets(pc.list_value_length(alignments.field("a_sizes")).to_numpy())
    ]
    indices[group_offsets[:-1] + a_sizes] += num_ids
    indices[group_offsets[:-1]] += 2 * num_ids
    indices[np.unique(text_offsets)[:-1]] += num_ids
    data, byte_offsets = flatten_bytes(prefixed_ids.take(indices))
    buffers = [
        None,
        pa.py_buffer(byte_offsets[text_offsets].astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.string(), len(alignments), buffers)


def pack_links(links: np.ndarray) -> bytes:
    """Sort, delta-encode and compress links to about two bytes each. Their original order is lost."""
    return zstandard.compress(
        np.diff(np.sort(links), prepend=0).astype(np.int64).tobytes(), 1
    )


def _unpack_links(packed_links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed links into a flat array and per-row offsets."""
    decompress = zstandard.ZstdDecompressor().decompress
    rows = [
        np.frombuffer(decompress(row) if row else b"", np.int64).cumsum()
        for row in packed_links.to_pylist()
    ]
    return np.concatenate([np.zeros(0, np.int64), *rows]), lengths_to_offsets(
        list(map(len, rows))
    )


def _summarise_batch(alignments: pa.StructArray) -> pa.Array:
    return struct_array(
        **{
            name: pc.list_value_length(alignments.field(field)).cast("int64")
            for name, field in SIZE_FIELDS.items()
        },
        links=[
            pack_links(row_links.values.to_numpy())
            for row_links in alignments.field("links")
        ],
        groups_sha256=[
            sha256(groups).hexdigest() if groups else ""
            for groups in as_bytes(format_groups(alignments))
        ],
    )


def describe_alignments(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Like ``align_tokens``, but ``alignment`` holds only ``SIZE_FIELDS``, packed ``links`` and ``groups_sha256``.

    ``groups_sha256`` is the digest of the ``format_groups`` output, or empty if there are no groups. Token ids take
    ten times the space of their text, so they are summarised chunk by chunk and never leave the worker.
    """
    fields = [
        *(f"{name} long" for name in SIZE_FIELDS),
        "links binary",
        "groups_sha256 string",
    ]
    return _with_alignment(docs, a_path, b_path, _summarise_batch, ", ".join(fields))


def count_links(df: DataFrame) -> DataFrame:
    """Count each distinct link in the packed ``links``, returning ``link``, ``a_id``, ``b_id``, ``times`` and ``is_best``.

    ``is_best`` marks the most frequent links for each B id, including ties. Counts are pre-aggregated
    map-side, so a frequent link is shuffled only once per task.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _slabs(batch[0], pc.binary_length(batch[0])):
                yield pa.record_batch(
                    pc.value_counts(_unpack_links(chunk)[0]).flatten(),
                    names=["link", "times"],
                )

    limit_arrow_batch_size(df.sparkSession)
    partial_counts = df.select("links").mapInArrow(
        count_batches, "link long, times long"
    )
    counts = materialize(
        partial_counts.groupBy("link").agg(F.sum("times").alias("times"))
    ).selectExpr(
        "link",
        f"int(shiftright(link, {ID_BITS})) AS a_id",
        f"int(link % {2**ID_BITS}) AS b_id",
        "times",
    )
    max_counts = counts.groupBy("b_id").agg(F.max("times").alias("highest"))
    return lookup(counts, max_counts, "b_id", "inner").selectExpr(
        *counts.columns, "times = highest AS is_best"
    )


def _score_known(df: DataFrame, frequent: pa.Table) -> Column:
    """Score each row's links against the broadcast ``frequent`` table, returning unmatched links as ``rare``."""
    table = df.sparkSession.sparkContext.broadcast(
        {name: frequent[name].to_numpy() for name in frequent.column_names}
    )

    def score_chunk(links: pa.Array) -> pa.Array:
        if "index" not in table.value:
            table.value["index"] = Index(table.value["link"])
        flat_links, offsets = _unpack_links(links)
        indices = table.value["index"].get_indexer(flat_links)
        rare_offsets = lengths_to_offsets(indices < 0)[offsets]
        sums = {
            name: np.diff(
                lengths_to_offsets(table.value[source_col][indices[indices >= 0]])[
                    offsets - rare_offsets
                ]
            )
            for name, source_col in (("n_best", "is_best"), ("count_sum", "times"))
        }
        return struct_array(
            **sums, rare=list_array(flat_links[indices < 0], rare_offsets)
        )

    def score(links: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(score_chunk, _slabs(links, pc.binary_length(links))))
        )

    return make_arrow_udf(score, "n_best long, count_sum long, rare array<long>")(
        "links"
    )


def score_links(df: DataFrame, max_broadcast_links: int = 1_000_000) -> DataFrame:
    """Replace each row's packed ``links`` with scores based on the corpus-wide frequencies from ``count_links``.

    ``n_best`` counts the row's best links, and ``count_sum`` sums the corpus counts of its links. Both are 0 for
    null or empty links, and replace existing columns of the same name. Duplicate rows are kept and counted again.

    Links that account for at least ``1 / max_broadcast_links`` of all occurrences (so at most ``max_broadcast_links``
    of them) are broadcast and looked up map-side. The rest are joined. The limit affects only performance.
    """
    passthrough = pack_columns(df, ["links", "n_best", "count_sum"]).alias("row")
    staged = materialize(df.select(passthrough, "links"))
    counts, metrics = materialize_with_metrics(
        count_links(staged).drop("a_id", "b_id"), links="coalesce(sum(times), 0)"
    )
    is_frequent = F.col("times") >= -(-metrics["links"] // max_broadcast_links)
    scored = staged.select(
        "row", _score_known(staged, counts.where(is_frequent).toArrow()).alias("scores")
    )
    scored = materialize(
        scored.selectExpr("row", "scores.*", "monotonically_increasing_id() AS id")
    )
    rare_scores = (
        lookup(
            scored.selectExpr("id", "explode(rare) AS link"),
            counts.where(~is_frequent),
            "link",
            "inner",
        )
        .groupBy("id")
        .agg(F.count_if("is_best").alias("rare_best"), F.sum("times").alias("rare_sum"))
    )
    return scored.join(rare_scores, "id", "left").selectExpr(
        "row.*",
        "n_best + coalesce(rare_best, 0) AS n_best",
        "count_sum + coalesce(rare_sum, 0) AS count_sum",
    )
