"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models are trained: a target model on the target documents and a background model on all
documents. They share vocabulary, order and smoothing, and background counts are scaled to the target's
size, so they differ only in training text. A document's score is its mean per-token loss under the
target model minus that under the background model. Lower scores mean more similar to the target.

The models are unpruned, so they grow with the corpus and are never broadcast. Documents are
hash-partitioned into blocks and n-grams into buckets. Each block pre-aggregates its counts in batches
(slabs), so even a frequent n-gram is shuffled only once per block. Each bucket responds with the global
counts of n-grams that occur more than once. Blocks exist only to bound memory: a Spark partition holds
as many as fit, so the shuffles are no more fragmented than any other shuffle of the same size.

The vocabulary is every word seen at least twice: each block receives a list of its words that occur only
once in the corpus. Frequent words get short ids from a bounded broadcast, purely to reduce shuffle
size. All other words, and the n-grams containing them, are identified by 63-bit hashes.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyline.llm.columns import make_arrow_udf, limit_arrow_batch_size, whole_text
from tallyline.llm.words import (
    hash_texts,
    flatten_bytes,
    lengths_to_offsets,
    owners,
    split_words,
)
from tallyline.operators.joins import union_by_name
from tallyline.session import register_module_by_value
from tallyline.sources.scratch import materialize_with_metrics

register_module_by_value(__name__)

# Three token ids fit in one key. Ids are nonzero, so keys of different orders differ, and 0 is the empty n-gram.
TOKEN_BITS = 21
BOUNDARY, UNKNOWN, FIRST_WORD = 1, 2, 3
SHORT_IDS = 2**TOKEN_BITS - FIRST_WORD
# Hashed tokens and keys have the sign bit set.
_HASHED_FLAG = np.int64(-(2**63))
# Tokens per slab (processing batch), per block (unit of count exchange) and per task (128 MB of text).
SLAB_TOKENS = 300_000
BLOCK_TOKENS = 4_000_000
TASK_TOKENS = 32_000_000
# Minimum average tokens per message. Every block writes to every bucket, so blocks grow beyond 4 TB to maintain it.
_MESSAGE_TOKENS = 16
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SCORES_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "in_target": "bool",
        "n_tokens": "int64",
        "target_loss": "double",
        "background_loss": "double",
    }
)


class NgramBatch(NamedTuple):
    """N-grams for a batch of documents. ``keys[grams[k, i]]`` is the order-``k`` n-gram ending at token ``i``."""

    doc_ids: pa.ChunkedArray
    in_target: np.ndarray
    offsets: np.ndarray
    keys: np.ndarray
    grams: np.ndarray


class _NgramCounter:
    """Counts aggregated by sorted key, from three-row arrays of keys, target counts and background counts."""

    def __init__(self, chunks: Iterable[np.ndarray]):
        self.rows = [np.zeros(0, np.int64)] * 3
        buffer = [np.zeros((3, 0), np.int64)]
        buffer_size = 0
        for chunk in chunks:
            if buffer_size >= SLAB_TOKENS:
                self._add(np.hstack(buffer))
                buffer, buffer_size = [], 0
            buffer.append(chunk)
            buffer_size += chunk.shape[1]
        self._add(np.hstack(buffer))

    def _add(self, entries: np.ndarray) -> None:
        entries = entries.take(np.argsort(entries[0]), axis=1)
        group_starts = np.flatnonzero(np.diff(entries[0], prepend=~entries[0, :1]))
        keys = entries[0, group_starts]
        counts = np.add.reduceat(entries[1:], group_starts, axis=1)
        indices, exists = self.find(keys)
        for row, increments in zip(self.rows[1:], counts):
            row[indices[exists]] += increments[exists]
        for row_idx, values in enumerate([keys, *counts]):
            self.rows[row_idx] = np.insert(
                self.rows[row_idx], indices[~exists], values[~exists]
            )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's insertion index and a mask of the keys already present."""
        stored_keys = self.rows[0]
        indices = np.searchsorted(stored_keys, keys)
        return indices, (
            stored_keys.take(indices, mode="clip") == keys
            if len(stored_keys)
            else np.zeros(len(keys), bool)
        )

    def at(self, indices: np.ndarray) -> np.ndarray:
        return np.stack([row[indices] for row in self.rows])


def _compress_entries(entries: np.ndarray) -> bytes:
    """Delta-encode the sorted keys and compress the entries by byte plane, as most planes are nearly all zeros."""
    encoded = np.vstack([np.diff(entries[0], prepend=0), entries[1:]]).astype("<i8")
    return zstandard.compress(
        encoded.ravel().view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_entries(packed: pa.BinaryScalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(
        8, -1
    )
    entries = planes.T.copy().view("<i8").reshape(3, -1)
    entries[0] = entries[0].cumsum()
    return entries


def _count_words(docs: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the word counts, the vocabulary size and the total token count.

    Each ``word`` has its frequency (``times``) and, if it occurs once, its document's partition key (``home``).
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch["text"])
            freqs = np.bincount(words.codes)
            doc_keys = np.zeros(len(words.distinct), np.int64)
            doc_keys[words.codes] = batch["home"].to_numpy()[owners(words.offsets)]
            doc_keys[freqs > 1] = 0
            yield pa.record_batch(
                {
                    "word": hash_texts(words.distinct) | _HASHED_FLAG,
                    "times": freqs,
                    "home": doc_keys,
                }
            )

    counts = docs.select("text", "home").mapInArrow(
        count_batches, "word long, times long, home long"
    )
    counts = counts.groupBy("word").agg(
        F.sum("times").alias("times"), F.max("home").alias("home")
    )
    counts, metrics = materialize_with_metrics(
        counts, all="sum(times)", known="count_if(times > 1)"
    )
    return counts, metrics["known"] or 0, (metrics["all"] or 0) + docs.count()


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash."""
    mixed = values.view(np.uint64)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ mixed >> 31).view(np.int64)


def _slabs(rows: pa.Table, order: int) -> Iterator[NgramBatch]:
    """Yield a block's n-grams in batches of whole documents.

    Rows with null ``tokens`` identify a target document or an out-of-vocabulary word.
    """
    target_ids = rows["doc_id"].filter(rows["tokens"].is_null())
    oov_words = rows["word"].drop_null()
    token_counts = pc.binary_length(rows["tokens"]).fill_null(0).to_numpy() // 8 + 1
    _, slab_starts = np.unique(
        lengths_to_offsets(token_counts)[:-1] // SLAB_TOKENS, return_index=True
    )
    for start, end in pairwise([*slab_starts, len(rows)]):
        docs = rows[start:end]
        if len(docs := docs.filter(docs["tokens"].is_valid())):
            yield _build_ngram_batch(docs, target_ids, oov_words, order)


def _build_ngram_batch(
    docs: pa.Table, target_ids: pa.ChunkedArray, oov_words: pa.ChunkedArray, order: int
) -> NgramBatch:
    in_target = pc.is_in(docs["doc_id"], target_ids, skip_nulls=True)
    data, offsets = flatten_bytes(docs["tokens"].combine_chunks())
    words, offsets = data.view(np.int64), offsets // 8
    is_oov = np.asarray(pc.is_in(words, oov_words), bool)
    tokens = np.insert(np.where(is_oov, UNKNOWN, words), offsets[1:], BOUNDARY)
    offsets = offsets + np.arange(len(offsets))

    keys = [np.zeros(1, np.int64)]
    ngram_indices = [np.zeros(len(tokens), np.int32)]
    ngrams = np.zeros_like(tokens)
    for lag in range(order):
        ngrams = np.where(
            ngrams | tokens < 0,
            _splitmix64(_splitmix64(ngrams) + tokens) | _HASHED_FLAG,
            tokens << lag * TOKEN_BITS | ngrams,
        )
        unique_keys, inverse = np.unique(ngrams, return_inverse=True)
        ngram_indices.append(inverse.astype(np.int32) + sum(map(len, keys)))
        keys.append(unique_keys)
        tokens = np.roll(tokens, 1)
        tokens[offsets[:-1]] = BOUNDARY
    return NgramBatch(
        docs["doc_id"],
        np.asarray(in_target, bool),
        offsets,
        np.concatenate(keys),
        np.stack(ngram_indices),
    )


def _count_ngrams(slab: NgramBatch) -> np.ndarray:
    """Return the slab's n-gram keys with their local target and background counts."""
    in_target = slab.in_target[owners(slab.offsets)]
    counts = [
        np.bincount(idx.ravel(), minlength=len(slab.keys))
        for idx in (slab.grams[:, in_target], slab.grams)
    ]
    return np.stack([slab.keys, *counts])


def _build_count_requests(
    block_id: int, slabs: Iterable[NgramBatch], n_buckets: int
) -> pa.Table:
    """Aggregate a block's n-gram counts into one compressed request per non-empty bucket."""
    counter = _NgramCounter(map(_count_ngrams, slabs))
    bucket_ids = (
        (counter.rows[0].view(np.uint64) * _GOLDEN_RATIO >> 32) * n_buckets >> 32
    ).astype(np.min_scalar_type(n_buckets))
    sort_idx = np.argsort(bucket_ids, kind="stable")
    sizes = np.bincount(bucket_ids)
    nonempty = np.flatnonzero(sizes)
    messages = [
        _compress_entries(counter.at(sort_idx[start:end]))
        for start, end in pairwise(lengths_to_offsets(sizes[nonempty]))
    ]
    return pa.table(
        [np.full(len(nonempty), block_id), nonempty, pa.array(messages, pa.binary())],
        ["block", "bucket", "counts"],
    )


def _aggregate_count_requests(requests: pa.Table) -> pa.Table:
    """Sum one bucket's counts for both models and return the totals for each block's keys, omitting singletons."""
    totals = _NgramCounter(map(_decompress_entries, requests["counts"]))

    def build_response(request: pa.BinaryScalar) -> bytes:
        entries = totals.at(totals.find(_decompress_entries(request)[0])[0])
        return _compress_entries(entries[:, entries[2] > 1])

    return requests.set_column(
        2, "counts", [list(map(build_response, requests["counts"]))]
    )


def _score_batch(
    slab: NgramBatch, global_counts: _NgramCounter, vocab_size: int, prior: float
) -> pa.Table:
    """Compute each document's mean loss under both models.

    Uses Dirichlet smoothing: ``p = (count + prior * lower-order p) / (context count + prior)``.
    """
    totals, (indices, found) = _count_ngrams(slab)[1:], global_counts.find(slab.keys)
    totals[:, found] = global_counts.at(indices[found])[1:]
    doc_idx = owners(slab.offsets)
    doc_lengths = np.diff(slab.offsets)
    in_model = np.stack([slab.in_target[doc_idx], np.ones(len(doc_idx), bool)])

    def leave_one_out_counts(ngram_idx: np.ndarray) -> np.ndarray:
        doc_ngram_codes, _ = pd.factorize(
            doc_idx * np.int64(len(slab.keys)) + ngram_idx
        )
        return (
            totals[:, ngram_idx]
            - in_model * np.bincount(doc_ngram_codes)[doc_ngram_codes]
        )

    context_counts = totals[:, slab.grams[0]] - in_model * doc_lengths[doc_idx]
    scale = np.stack(
        [np.ones(len(doc_idx)), context_counts[0] / np.maximum(context_counts[1], 1)]
    )
    doc_counts = (
        totals[:, slab.grams[1, slab.offsets[1:] - 1]] - in_model[:, slab.offsets[:-1]]
    )
    probs = 1 / vocab_size
    for ngram_idx in slab.grams[1:]:
        counts = leave_one_out_counts(ngram_idx)
        probs = (scale * counts + prior * probs) / (scale * context_counts + prior)
        context_counts = np.roll(counts, 1, axis=1)
        context_counts[:, slab.offsets[:-1]] = doc_counts
    losses = [
        np.bincount(doc_idx, -np.log2(model_probs), len(doc_lengths)) / doc_lengths
        for model_probs in probs
    ]
    return pa.table(
        [slab.doc_ids, slab.in_target, doc_lengths, *losses], schema=_SCORES_SCHEMA
    )


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    order: int = 2,
    prior: float = 500.0,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Score each input row, returning ``doc_id``, ``in_target``, ``n_tokens``, both losses and ``score``.

    ``target`` lists the ``doc_id`` of the target documents; null, duplicate and unmatched ids have no effect.
    Losses are in bits per token. Tokens are the unnormalized words, with singletons mapped to one unknown
    token, plus an end-of-document marker, so a null or empty text has one token. Each document is scored
    with its own counts left out, to avoid favouring target documents. If the target is empty, all scores are 0.

    Other columns are dropped. Long texts are not truncated, duplicate rows are each counted, and empty
    input returns an empty result.
    """
    if not 1 <= order * TOKEN_BITS < 64:
        raise ValueError("the order must be 1, 2 or 3")
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    partition_key = F.expr("IF(doc_id IS NULL, xxhash64(text), xxhash64(doc_id))")
    docs = docs.select(
        F.col("doc_id").cast("long"), whole_text().alias("text")
    ).withColumn("home", partition_key)
    target = (
        target.select(F.col("doc_id").cast("long"))
        .dropna()
        .withColumn("home", F.xxhash64("doc_id"))
    )
    word_counts, n_known_words, n_tokens = _count_words(docs)
    oov_words = word_counts.where("times = 1").drop("times")
    vocab_size = n_known_words + FIRST_WORD - 1
    frequent_words = (
        word_counts.where(F.col("times") >= max(2, n_tokens / SHORT_IDS))
        .select("word")
        .toArrow()["word"]
    )
    short_ids = spark.sparkContext.broadcast(
        pd.Index(np.sort(frequent_words.to_numpy()))
    )
    block_tokens = max(block_tokens, math.isqrt(_MESSAGE_TOKENS * n_tokens))
    n_blocks = max(n_tokens // block_tokens + 1, spark.sparkContext.defaultParallelism)
    n_partitions = max(
        n_tokens // TASK_TOKENS + 1, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )

    def tokenize(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        hashes = hash_texts(words.distinct) | _HASHED_FLAG
        indices = short_ids.value.get_indexer(hashes)
        ids = np.where(indices < 0, hashes, indices + FIRST_WORD)[words.codes]
        buffers = [
            None,
            pa.py_buffer((words.offsets * ids.itemsize).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        return pa.Array.from_buffers(pa.binary(), len(texts), buffers)

    def build_requests(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return _build_count_requests(key[0].as_py(), _slabs(rows, order), n_blocks)

    def score_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        global_counts = _NgramCounter(map(_decompress_entries, responses["counts"]))
        slab_scores = (
            _score_batch(slab, global_counts, vocab_size, prior)
            for slab in _slabs(rows, order)
        )
        return pa.concat_tables([_SCORES_SCHEMA.empty_table(), *slab_scores])

    tokenized = docs.select(
        "doc_id", "home", make_arrow_udf(tokenize, "binary")("text").alias("tokens")
    )
    rows = (
        union_by_name([tokenized, target, oov_words])
        .withColumn("block", F.pmod("home", F.lit(n_blocks)))
        .drop("home")
    )
    # Both passes over the blocks reuse the same shuffle output.
    blocks = rows.repartition(n_partitions, "block").groupBy("block")
    message_schema = "block long, bucket long, counts binary"
    requests = blocks.applyInArrow(build_requests, message_schema).repartition(
        n_partitions, "bucket"
    )
    responses = (
        requests.groupBy("bucket")
        .applyInArrow(_aggregate_count_requests, message_schema)
        .repartition(n_partitions, "block")
    )
    scores = blocks.cogroup(responses.groupBy("block")).applyInArrow(
        score_block, from_arrow_schema(_SCORES_SCHEMA)
    )
    return scores.withColumn("score", F.col("target_loss") - F.col("background_loss"))
