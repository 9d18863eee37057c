"""Arrow and numpy views of a batch of texts, for use inside tasks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallyline.session import register_module_by_value

register_module_by_value(__name__)

# The bytes in which a white space character of any script can end in UTF-8. The last one is U+3000.
_IS_WHITESPACE_LAST_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)


class WordBatch(NamedTuple):
    """The words of text ``i`` are ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts at ASCII white space. Work on a word is then needed only once per batch."""
    pieces = pc.ascii_split_whitespace(texts)
    flat = pieces.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    coded = flat.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(pc.list_value_length(pieces).to_numpy())
    ]
    return WordBatch(coded.dictionary, coded.indices.to_numpy(), offsets)


def mark_whitespace_starts(data: np.ndarray) -> np.ndarray:
    """Marks each space or line feed in UTF-8 that is sure to begin a run of white space. The end has a mark too."""
    begins = np.append((data == ord(" ")) | (data == ord("\n")), True)
    begins[1:-1] &= ~_IS_WHITESPACE_LAST_BYTE[data[:-1]]
    return begins


def split_bytes(
    data: np.ndarray, offsets: np.ndarray, begins: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Cut ``joined_bytes`` before every mark and every text. Returns the pieces and each text's offset in them."""
    begins[offsets] = True
    cuts = np.flatnonzero(begins)
    pieces = pa.Array.from_buffers(
        pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]
    )
    return pieces, np.searchsorted(cuts, offsets)


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Each text as a ``bytes`` object in UTF-8."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts or binaries end to end, and their offsets, without copying the bytes."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """A signed 64-bit hash of each text."""
    return np.fromiter(
        map(xxh3_64_intdigest, as_bytes(texts)), np.uint64, len(texts)
    ).view(np.int64)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def struct_array(**fields) -> pa.StructArray:
    return pa.RecordBatch.from_pydict(fields).to_struct_array()
