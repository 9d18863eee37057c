"""Exact token counts for SentencePiece models and ``tokenizers`` files, using map-side lookups.

Tokens never cross the start of a word, so a text's token count is the sum over its pre-tokens.
Frequent pre-tokens are stored in a small broadcast hash table that supports vectorised batch lookups.
The rest are encoded once per worker and cached there. There is no shuffle by pre-token:
frequent pre-tokens are found by merging one bounded-size summary per task.
"""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyline.llm.columns import (
    make_arrow_udf,
    limit_arrow_batch_size,
    whole_text,
    with_struct_fields,
)
from tallyline.llm.tokenizer_files import (
    SPACE_MARKER,
    detect_bpe_kind,
    load_pretoken_model,
)
from tallyline.llm.words import (
    as_bytes,
    split_bytes,
    flatten_bytes,
    lengths_to_offsets,
    mark_whitespace_starts,
    struct_array,
)
from tallyline.session import register_module_by_value
from tallyline.sources.scratch import materialize_with_metrics

register_module_by_value(__name__)

# Each 16-byte hash table slot holds the pre-token, its length and its token count.
KEY_BYTES = 14
_COUNT_SHIFT = np.uint64(56)
_LOW_BYTES = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SUMMARY_SCHEMA = pa.schema({"pretoken": pa.binary(), "times": pa.int64()})
_SUMMARIES_PER_MERGE = 8


class PieceEncoder:
    """Splits texts into pre-tokens and counts their tokens with a SentencePiece model."""

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)

    @staticmethod
    def read(path: str) -> bytes:
        return load_pretoken_model(path)

    @staticmethod
    def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split before each newline or run of spaces. Return the pre-tokens and per-text offsets."""
        texts = pc.replace_substring(texts, SPACE_MARKER, " ")
        data, offsets = flatten_bytes(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        )
        is_space = data == ord(" ")
        split_mask = np.append(data == ord("\n"), True)
        split_mask[1:-1] |= is_space[1:] & ~is_space[:-1]
        return split_bytes(data, offsets, split_mask)

    def lengths(self, pretokens: Sequence[bytes]) -> list[int]:
        return list(map(len, self._processor.encode(list(pretokens), num_threads=1)))


class JsonEncoder:
    """Splits texts into pre-tokens and counts their tokens with a ``tokenizers`` file."""

    def __init__(self, model: bytes):
        self._tokenizer = Tokenizer.from_buffer(model)

    @staticmethod
    def read(path: str) -> bytes:
        config = json.loads(Path(path).read_bytes())
        detect_bpe_kind(config)
        return json.dumps(config | {"truncation": None, "padding": None}).encode()

    @staticmethod
    def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split before runs of whitespace. Return the pre-tokens and per-text offsets."""
        data, offsets = flatten_bytes(texts)
        return split_bytes(data, offsets, mark_whitespace_starts(data))

    def lengths(self, pretokens: Sequence[bytes]) -> list[int]:
        return [
            len(self._tokenizer.encode(pretoken.decode(), add_special_tokens=False))
            for pretoken in pretokens
        ]


Encoder = PieceEncoder | JsonEncoder


def _compute_keys_and_slots(
    pretokens: pa.Array, num_slots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both halves of each pre-token's key and its initial slot. Keys of oversized pre-tokens never match."""
    data, offsets = flatten_bytes(pretokens)
    sizes = np.diff(offsets)
    uint64_windows = np.ndarray(
        len(data) + 9, "<u8", np.append(data, np.zeros(16, np.uint8)), strides=1
    )
    key_low = uint64_windows[offsets[:-1]] & _LOW_BYTES[sizes.clip(0, 8)]
    key_high = (
        uint64_windows[offsets[:-1] + 8]
        & _LOW_BYTES[(sizes - 8).clip(0, KEY_BYTES - 8)]
    )
    key_high |= sizes.clip(0, KEY_BYTES + 1).astype(np.uint64) << 48
    hashes = (
        key_low * _GOLDEN_RATIO >> 29 ^ key_low ^ key_high * _GOLDEN_RATIO
    ) * _GOLDEN_RATIO
    return key_low, key_high, ((hashes >> 32) * num_slots >> 32).astype(np.int64)


def build_hash_table(pretokens: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Build an open-addressing hash table of distinct short pre-tokens with a load factor of 1/3.

    Full keys are stored, so lookups have no false positives.
    """
    table = np.zeros((2, 3 * len(pretokens) + 1), np.uint64)
    key_low, key_high, slots = _compute_keys_and_slots(pretokens, table.shape[1])
    pending = np.arange(len(pretokens))
    while len(pending):
        candidates = pending[table[1, slots[pending]] == 0]
        target_slots, first_indices = np.unique(slots[candidates], return_index=True)
        inserted = candidates[first_indices]
        table[:, target_slots] = (
            key_low[inserted],
            key_high[inserted] | counts[inserted].astype(np.uint64) << _COUNT_SHIFT,
        )
        pending = np.setdiff1d(pending, inserted, assume_unique=True)
        slots[pending] = (slots[pending] + 1) % table.shape[1]
    return table


def lookup_token_counts(table: np.ndarray, pretokens: pa.Array) -> np.ndarray:
    """Return each pre-token's token count, or 0 if it is not in the table."""
    key_low, key_high, slots = _compute_keys_and_slots(pretokens, table.shape[1])
    counts = np.zeros(len(pretokens), np.int64)
    pending = np.arange(len(pretokens))
    while len(pending):
        stored = table[1].take(slots, mode="wrap")
        is_hit = (stored & _LOW_BYTES[7] == key_high) & (
            table[0].take(slots, mode="wrap") == key_low
        )
        counts[pending] = (stored >> _COUNT_SHIFT) * is_hit
        collisions = np.flatnonzero(~is_hit & (stored != 0))
        pending = pending[collisions]
        key_low = key_low[collisions]
        key_high = key_high[collisions]
        slots = slots[collisions] + 1
    return counts


def _most_frequent(count_tables: Sequence[pa.Table], max_entries: int) -> pa.Table:
    totals = (
        pa.concat_tables(count_tables)
        .group_by("pretoken", use_threads=False)
        .aggregate([("times", "sum")])
    )
    return (
        totals.rename_columns(_SUMMARY_SCHEMA.names)
        .sort_by([("times", "descending")])
        .slice(0, max_entries)
    )


def _build_summary_row(
    count_tables: Iterable[pa.Table], max_entries: int
) -> pa.RecordBatch:
    """Aggregate a stream of counts in bounded memory and serialise the top ``max_entries`` into one binary value."""
    pending = [_SUMMARY_SCHEMA.empty_table()]
    for counts in count_tables:
        pending.append(counts)
        if sum(map(len, pending)) > 2 * max_entries:
            pending = [_most_frequent(pending, max_entries)]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, _SUMMARY_SCHEMA, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write(_most_frequent(pending, max_entries))
    return pa.record_batch({"summary": [sink.getvalue().to_pybytes()]})


def _deserialise_summary(summary: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(summary.as_py()).read_all()


def find_frequent_pretokens(
    docs: DataFrame, encoder_cls: type[Encoder], max_entries: int
) -> pa.Array:
    """Return up to ``max_entries`` frequent short pre-tokens by tree-reducing per-task summaries of all documents."""

    def count_short_pretokens(texts: pa.Array) -> pa.Table:
        counts = pa.table(
            encoder_cls.split(texts)[0].value_counts().flatten(), _SUMMARY_SCHEMA.names
        ).cast(_SUMMARY_SCHEMA)
        return counts.filter(
            pc.less_equal(pc.binary_length(counts["pretoken"]), KEY_BYTES)
        )

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _build_summary_row(
            (count_short_pretokens(batch[0]) for batch in batches), max_entries
        )

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _build_summary_row(
            (
                _deserialise_summary(summary)
                for batch in batches
                for summary in batch[0]
            ),
            max_entries,
        )

    summaries = docs.select(whole_text()).mapInArrow(
        summarise_partition, "summary binary"
    )
    summaries, metrics = materialize_with_metrics(summaries, rows="count(*)")
    num_summaries = metrics["rows"]
    while num_summaries > 1:
        num_summaries = math.ceil(num_summaries / _SUMMARIES_PER_MERGE)
        summaries = summaries.repartition(num_summaries).mapInArrow(
            merge_summaries, "summary binary"
        )
    final_summary = pa.concat_tables(
        [
            _SUMMARY_SCHEMA.empty_table(),
            *map(_deserialise_summary, summaries.toArrow()[0]),
        ]
    )
    return final_summary["pretoken"].combine_chunks()


def _encode_misses(
    worker_state: dict,
    encoder_cls: type[Encoder],
    pretokens: pa.Array,
    cache_entries: int,
) -> np.ndarray:
    """Count tokens for hash table misses. The cache is kept in the worker's copy of the broadcast to outlive the task."""
    if "encoder" not in worker_state:
        worker_state.update(encoder=encoder_cls(worker_state["model"]), cache={})
    cache = worker_state["cache"]
    dict_encoded = pretokens.dictionary_encode()
    distinct = as_bytes(dict_encoded.dictionary)
    counts = np.array([cache.get(pretoken, 0) for pretoken in distinct], np.int64)
    cache_misses = np.flatnonzero(counts == 0)
    counts[cache_misses] = worker_state["encoder"].lengths(distinct[cache_misses])
    if len(cache) + len(cache_misses) > cache_entries:
        cache.clear()
    new_entries = zip(
        distinct[cache_misses[:cache_entries]], counts[cache_misses].tolist()
    )
    cache.update(entry for entry in new_entries if len(entry[0]) <= 4 * KEY_BYTES)
    return counts[dict_encoded.indices.to_numpy()]


def count_tokens(
    docs: DataFrame,
    model_path: str,
    table_entries: int = 200_000,
    cache_entries: int = 400_000,
) -> DataFrame:
    """Add ``n_tokens`` (the tokenizer library's count, without BOS and EOS tokens) and ``n_table_misses``.

    A ``.json`` path is loaded as a ``tokenizers`` file, which counts a special token in the text as one token.
    Any other path is loaded as a SentencePiece model, which treats ``</s>`` as plain text. Null and empty
    texts have zero tokens, and long texts are not truncated.

    A first pass over all documents selects up to ``table_entries`` pre-tokens for the hash table, at 48 bytes
    each. Table and cache sizes affect only where a count comes from, never its value. All rows are preserved,
    including duplicates, and empty input gives empty output. Existing columns with the output names are replaced.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    encoder_cls = JsonEncoder if Path(model_path).suffix == ".json" else PieceEncoder
    model = encoder_cls.read(model_path)
    frequent_pretokens = find_frequent_pretokens(docs, encoder_cls, table_entries)
    table = build_hash_table(
        frequent_pretokens,
        np.array(encoder_cls(model).lengths(as_bytes(frequent_pretokens)), np.int64),
    )
    broadcast_state = spark.sparkContext.broadcast({"model": model, "table": table})

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        pretokens, offsets = encoder_cls.split(texts)
        counts = lookup_token_counts(broadcast_state.value["table"], pretokens)
        is_miss = counts == 0
        counts[is_miss] = _encode_misses(
            broadcast_state.value, encoder_cls, pretokens.filter(is_miss), cache_entries
        )
        return struct_array(
            n_tokens=np.diff(lengths_to_offsets(counts)[offsets]),
            n_table_misses=np.diff(lengths_to_offsets(is_miss)[offsets]),
        )

    return with_struct_fields(
        docs,
        make_arrow_udf(count_batch_tokens, "n_tokens long, n_table_misses long")(
            whole_text()
        ),
    )
