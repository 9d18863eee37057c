"""Byte-preserving tokenizers, in which every token maps to a byte span of the source text.

No token spans the start of a whitespace run, so texts are split at those boundaries and only pieces
missing from the worker's cache are passed to the tokenizer library.
"""

import json
from collections.abc import Sequence
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyline.llm.tokenizer_files import (
    BYTE_LEVEL,
    SPACE_MARKER,
    detect_bpe_kind,
    load_pretoken_model,
)
from tallyline.llm.words import (
    as_bytes,
    split_bytes,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    mark_whitespace_starts,
)
from tallyline.session import register_module_by_value

register_module_by_value(__name__)

MAX_CACHED_PIECES = 250_000
_MAX_CACHED_LENGTH = 48
# Bounds memory use: the tokenizer libraries hold several hundred bytes per token until a call returns.
_BATCH_PIECES = 2000
# Bytes that byte-level BPE maps to themselves. The rest map, in order, to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class ByteTokenizer:
    """Wraps a byte-level ``tokenizers`` file (``.json``) or a SentencePiece model, as returned by ``read``."""

    @staticmethod
    def read(path: str) -> tuple[bytes, bool]:
        """Return the serialized model, with no special tokens or prefix space, and whether it is ``tokenizers`` JSON."""
        if Path(path).suffix != ".json":
            return load_pretoken_model(path), False
        config = json.loads(Path(path).read_bytes())
        if detect_bpe_kind(config) != BYTE_LEVEL:
            raise ValueError(f"the tokens of {path} do not keep the bytes of a text")
        overrides = {
            "added_tokens": [],
            "truncation": None,
            "padding": None,
            "post_processor": None,
        }
        return json.dumps(config | overrides).encode(), True

    def __init__(self, model: bytes, is_json: bool):
        self._is_json, self._cache = is_json, {}
        if self._is_json:
            self._library = Tokenizer.from_buffer(model)
            codepoint_to_byte = dict(
                enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)), 0x100)
            )
            vocab = map(
                self._library.id_to_token, range(self._library.get_vocab_size())
            )
            token_bytes = [
                token.translate(codepoint_to_byte).encode("latin-1", "replace")
                for token in vocab
            ]
        else:
            self._library = SentencePieceProcessor(model_proto=model)
            pieces = enumerate(
                self._library.id_to_piece(list(range(len(self._library))))
            )
            token_bytes = [
                (
                    bytes.fromhex(piece[3:5])
                    if self._library.is_byte(token_id)
                    else piece.replace(SPACE_MARKER, " ").encode()
                )
                for token_id, piece in pieces
            ]
        self._token_bytes = pa.array(token_bytes, pa.large_binary())

    def _encode_new(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Encode each piece as packed token ids. Byte-level pieces are encoded in one call, then split by length."""
        if self._is_json:
            encoding = self._library.encode(
                [piece.decode() for piece in pieces], is_pretokenized=True
            )
            ids = np.array(encoding.ids, np.int32)
            offsets = np.searchsorted(
                self.spell(ids)[1], lengths_to_offsets(list(map(len, pieces)))
            )
        else:
            encoded = self._library.encode(list(pieces), num_threads=1)
            ids, offsets = np.fromiter(
                chain.from_iterable(encoded), np.int32
            ), lengths_to_offsets(list(map(len, encoded)))
        packed = ids.tobytes()
        return [
            packed[start:end]
            for start, end in pairwise((ids.itemsize * offsets).tolist())
        ]

    def encode(self, prefixed_texts: pa.Array) -> pa.ListArray:
        """Return token ids for texts that already have a prefix space. Special tokens are treated as plain text."""
        data, offsets = flatten_bytes(prefixed_texts)
        pieces, piece_offsets = split_bytes(data, offsets, mark_whitespace_starts(data))
        dict_encoded = pieces.dictionary_encode()
        unique_pieces = as_bytes(dict_encoded.dictionary)
        packed = list(map(self._cache.get, unique_pieces))
        if miss_indices := [index for index, ids in enumerate(packed) if ids is None]:
            if len(self._cache) + len(miss_indices) > MAX_CACHED_PIECES:
                self._cache.clear()
            encoded = chain.from_iterable(
                map(
                    self._encode_new,
                    batched(unique_pieces[miss_indices], _BATCH_PIECES),
                )
            )
            for index, piece, ids in zip(
                miss_indices, unique_pieces[miss_indices], encoded
            ):
                packed[index] = ids
                if len(piece) <= _MAX_CACHED_LENGTH:
                    self._cache[piece] = ids
        ids, id_offsets = flatten_bytes(
            pa.array(packed, pa.large_binary()).take(dict_encoded.indices)
        )
        return list_array(ids.view(np.int32), id_offsets[piece_offsets] // 4)

    def spell(self, ids: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens' concatenated bytes, and their start offsets followed by the final end offset."""
        return flatten_bytes(self._token_bytes.take(ids))

    def restores(self, ids: pa.ListArray, prefixed_texts: pa.Array) -> np.ndarray:
        """Check whether each text's token ids decode back to exactly its original bytes."""
        data, offsets = self.spell(ids.values)
        buffers = [
            None,
            pa.py_buffer(offsets[ids.offsets.to_numpy()]),
            pa.py_buffer(data),
        ]
        decoded = pa.Array.from_buffers(pa.large_binary(), len(ids), buffers)
        return pc.equal(decoded, prefixed_texts.cast(pa.large_binary())).to_numpy(
            zero_copy_only=False
        )
