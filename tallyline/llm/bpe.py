"""BPE encoding and decoding with a tokenization automaton, matching the output of the ``tokenizers`` library.

That library is used only for normalization and pre-tokenization; its BPE model is never loaded. The
automaton is compiled once and broadcast, and its size depends only on the tokenizer file. No shuffle
is needed. Supports byte-level BPE, which round-trips losslessly, and BPE with an end-of-word suffix.
"""

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyline.llm.columns import make_arrow_udf, whole_text, with_struct_fields
from tallyline.llm.token_automaton import TokenAutomaton, compile_merges
from tallyline.llm.tokenizer_files import (
    BYTE_LEVEL,
    WORD_ENDS,
    detect_bpe_kind,
    extract_pretokenizer,
)
from tallyline.llm.words import (
    WordBatch,
    split_bytes,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    mark_whitespace_starts,
    split_words,
    struct_array,
)
from tallyline.session import register_module_by_value

register_module_by_value(__name__)

CACHE_ENTRIES = 250_000
_MAX_CACHED_LENGTH = 64
_BATCH_CHARS = 80_000


class Codec(ABC):
    """Per-worker batch encoder and decoder that caches token ids by chunk."""

    def __init__(self, compiled: dict):
        self._automaton = TokenAutomaton(*compiled["automaton"])
        splitter = Tokenizer.from_str(compiled["splitter"])
        self._normalize = (
            splitter.normalizer.normalize_str if splitter.normalizer else str
        )
        self._split = splitter.pre_tokenizer.pre_tokenize_str
        self._special_pattern = "|".join(
            map(re.escape, sorted(compiled["special"], key=len, reverse=True))
        )
        self._labels = self._spell(compiled["labels"])
        # Special tokens are split into their own chunks and are never evicted from the cache.
        self._cache = {
            text: np.int32(token_id).tobytes()
            for text, token_id in compiled["special"].items()
        }

    @abstractmethod
    def _chunks(self, texts: pa.Array) -> WordBatch:
        """Split texts at boundaries that no token can span, and around every special token."""

    @abstractmethod
    def _spell(self, labels: pa.Array) -> pa.Array:
        """Return the decoded value of each arc label."""

    @abstractmethod
    def _join(self, label_lists: pa.ListArray) -> pa.Array:
        """Join each list of decoded labels into a string."""

    def _encode_chunks(self, chunks: Sequence[str]) -> list[bytes]:
        """Encode each chunk as packed token ids. Chunks must not contain special tokens."""
        pretokenized = [self._split(self._normalize(chunk)) for chunk in chunks]
        ids, offsets = self._automaton.encode(
            [word for words in pretokenized for word, _ in words]
        )
        packed = ids.tobytes()
        byte_offsets = (
            offsets[lengths_to_offsets([len(words) for words in pretokenized])]
            * ids.itemsize
        )
        return [packed[start:end] for start, end in pairwise(byte_offsets.tolist())]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks = self._chunks(texts)
        unique_chunks = chunks.distinct.to_numpy(zero_copy_only=False)
        cache_misses = [chunk for chunk in unique_chunks if chunk not in self._cache]
        batch_ids = (
            lengths_to_offsets(list(map(len, cache_misses)))[:-1] // _BATCH_CHARS
        )
        for start, end in pairwise(
            lengths_to_offsets(np.unique(batch_ids, return_counts=True)[1])
        ):
            self._cache.update(
                zip(
                    cache_misses[start:end],
                    self._encode_chunks(cache_misses[start:end]),
                )
            )
        encoded = pa.array([self._cache[chunk] for chunk in unique_chunks], pa.binary())
        # Frequent chunks tend to be cached early, so evict the newest entries first.
        for chunk in reversed(cache_misses):
            if len(self._cache) > CACHE_ENTRIES or len(chunk) > _MAX_CACHED_LENGTH:
                del self._cache[chunk]
        data, offsets = flatten_bytes(encoded.take(chunks.codes))
        return list_array(data.view(np.int32), offsets[chunks.offsets] // 4)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        labels = self._labels.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._labels)))
        )
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        offsets = lengths_to_offsets(labels.is_valid().to_numpy(zero_copy_only=False))[
            lengths_to_offsets(lengths)
        ]
        return self._join(list_array(labels.drop_null(), offsets))


class WordEndCodec(Codec):
    """End-of-word BPE codec. Encoding drops whitespace, and decoding joins the labels with spaces."""

    def _chunks(self, texts: pa.Array) -> WordBatch:
        if self._special_pattern:
            texts = pc.replace_substring_regex(texts, self._special_pattern, r" \0 ")
        return split_words(texts)

    def _spell(self, labels: pa.Array) -> pa.Array:
        return labels

    def _join(self, label_lists: pa.ListArray) -> pa.Array:
        return pc.binary_join(label_lists, " ")


class ByteCodec(Codec):
    """Byte-level BPE codec. Whitespace attaches to the following word, and each label character encodes a byte."""

    def _chunks(self, texts: pa.Array) -> WordBatch:
        data, offsets = flatten_bytes(texts)
        is_chunk_start = mark_whitespace_starts(data)
        if self._special_pattern:
            special_regex = re.compile(self._special_pattern.encode())
            for start, end in pairwise(offsets.tolist()):
                is_chunk_start[
                    [
                        pos
                        for match in special_regex.finditer(data, start, end)
                        for pos in match.span()
                    ]
                ] = True
        chunks, offsets = split_bytes(data, offsets, is_chunk_start)
        dict_encoded = chunks.dictionary_encode()
        return WordBatch(
            dict_encoded.dictionary.cast(pa.large_string()),
            dict_encoded.indices.to_numpy(),
            offsets,
        )

    def _spell(self, labels: pa.Array) -> pa.Array:
        # Printable Latin-1 bytes other than space map to themselves. The rest map, in order, to U+0100 onwards.
        unprintable = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        char_to_byte = {
            chr(256 + unprintable.index(byte) if byte in unprintable else byte): byte
            for byte in range(256)
        }

        def label_to_bytes(label: str) -> bytes:
            return (
                bytes(map(char_to_byte.get, label))
                if char_to_byte.keys() >= set(label)
                else label.encode()
            )

        return pa.array(
            [label and label_to_bytes(label) for label in labels.to_pylist()],
            pa.binary(),
        )

    def _join(self, label_lists: pa.ListArray) -> pa.Array:
        joined = pc.binary_join(label_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


_CODECS = {BYTE_LEVEL: ByteCodec, WORD_ENDS: WordEndCodec}


@cache
def compile_tokenizer(definition: str) -> dict:
    """Compile a tokenizer's JSON definition into the plain data needed to construct a ``Codec``."""
    config = json.loads(definition)
    kind = detect_bpe_kind(config)
    model = config["model"]
    merges = [
        tuple(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model["merges"]
    ]
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    labels = {
        token_id: label for label, token_id in (model["vocab"] | special_tokens).items()
    }
    return {
        "kind": kind,
        "automaton": tuple(
            compile_merges(
                model["vocab"], merges, model.get("end_of_word_suffix") or ""
            )
        ),
        "splitter": extract_pretokenizer(config),
        "special": special_tokens,
        "labels": pa.array(map(labels.get, range(max(labels) + 1)), pa.string()),
    }


def _broadcast_tokenizer(rows: DataFrame, tokenizer_path: str) -> Broadcast:
    compiled = compile_tokenizer(Path(tokenizer_path).read_text(encoding="utf-8"))
    return rows.sparkSession.sparkContext.broadcast({"compiled": compiled})


def _get_codec(shared: Broadcast) -> Codec:
    """Get or create the worker's codec, cached in its copy of the broadcast value for reuse across tasks."""
    if "codec" not in shared.value:
        compiled = shared.value["compiled"]
        shared.value["codec"] = _CODECS[compiled["kind"]](compiled)
    return shared.value["codec"]


def encode(docs: DataFrame, tokenizer_path: str, *, decoded: bool = False) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``. If ``decoded`` is set, also add the ``decode`` output in the same pass.

    Null and empty texts produce no tokens, nor do blank texts if the tokenizer drops whitespace. Special tokens
    are not inserted, but those in the text map to their ids. Texts are never truncated. All rows are preserved,
    including duplicates, so empty input stays empty. Output columns overwrite input columns of the same name.
    """
    shared = _broadcast_tokenizer(docs, tokenizer_path)

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = _get_codec(shared).encode(texts)
        extra_fields = {"decoded": _get_codec(shared).decode(ids)} if decoded else {}
        return struct_array(
            token_ids=ids,
            n_tokens=pc.list_value_length(ids).cast(pa.int64()),
            **extra_fields,
        )

    schema = "token_ids array<int>, n_tokens long" + (
        ", decoded string" if decoded else ""
    )
    return with_struct_fields(docs, make_arrow_udf(encode_batch, schema)(whole_text()))


def decode(rows: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded`` from the arc labels of ``token_ids``: UTF-8 text for byte-level BPE, otherwise space-joined.

    Null and unknown ids are skipped, and a null list decodes to an empty string. Invalid UTF-8 becomes U+FFFD.
    """
    shared = _broadcast_tokenizer(rows, tokenizer_path)
    decode_udf = make_arrow_udf(
        lambda ids: struct_array(decoded=_get_codec(shared).decode(ids)),
        "decoded string",
    )
    return with_struct_fields(rows, decode_udf(F.col("token_ids")))
