"""Exact edit distance threshold checks that usually avoid computing the distance.

Any edit script gives an upper bound on the distance, and the difference between the texts' q-gram
counts gives a lower bound (Ukkonen, 1992). Both take linear time, whereas computing the distance
takes O(length * limit).
"""

import numpy as np

from tallyline.llm.edit_embedding import edit_distance
from tallyline.llm.words import code_points
from tallyline.session import register_module_by_value

register_module_by_value(__name__)

_QGRAM_SIZE = 4
# Matching characters required to resync after a mismatch, and the maximum lookahead when searching for them.
_IN_STEP, _REACH = 8, 2000
_COMPARE_CHUNK_SIZE = 256
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


def edit_distance_lower_bound(first: str, second: str) -> int:
    """Return the q-gram lower bound on the edit distance.

    One edit destroys at most ``_QGRAM_SIZE`` q-grams. Hash collisions can only loosen the bound.
    """
    hash_bits = min((4 * max(len(first), len(second), 1)).bit_length(), 20)

    def count_qgrams(text: str) -> np.ndarray:
        codes = code_points(text)
        hashes = np.zeros(max(len(codes) - _QGRAM_SIZE + 1, 0), np.uint32)
        for shift in range(_QGRAM_SIZE):
            hashes = (hashes + codes[shift : shift + len(hashes)]) * _GOLDEN_RATIO
        return np.bincount(hashes >> 32 - hash_bits, minlength=1 << hash_bits)

    count_diff = count_qgrams(first) - count_qgrams(second)
    return -(-int(abs(count_diff).sum() + abs(count_diff.sum())) // (2 * _QGRAM_SIZE))


def _find_resync_offsets(
    first: str, second: str, pos1: int, pos2: int
) -> tuple[int, int]:
    """Return how far to skip in each text to the nearest common substring, or to the end if none is found."""
    skips = len(first) - pos1, len(second) - pos2
    offset, lookahead = 0, min(max(skips), _REACH)
    while offset < lookahead and pos1 + offset + _IN_STEP <= len(first):
        match_pos = second.find(
            first[pos1 + offset : pos1 + offset + _IN_STEP],
            pos2,
            pos2 + lookahead + _IN_STEP - 1,
        )
        if match_pos >= 0:
            skips = offset, match_pos - pos2
            lookahead = max(skips)
        offset += 1 + offset // _IN_STEP
    return skips


def has_short_edit_script(first: str, second: str, limit: int) -> bool:
    """Return whether greedily replacing each mismatched span takes at most ``limit`` edits."""
    codes1 = code_points(first)
    codes2 = code_points(second)
    pos1 = pos2 = edits = 0
    while edits <= limit and (
        chunk_size := min(len(first) - pos1, len(second) - pos2, _COMPARE_CHUNK_SIZE)
    ):
        mismatches = (
            codes1[pos1 : pos1 + chunk_size] != codes2[pos2 : pos2 + chunk_size]
        )
        if not mismatches[prefix_len := int(mismatches.argmax())]:
            pos1, pos2 = pos1 + chunk_size, pos2 + chunk_size
            continue
        skips = _find_resync_offsets(
            first, second, pos1 + prefix_len, pos2 + prefix_len
        )
        pos1 = pos1 + prefix_len + skips[0]
        pos2 = pos2 + prefix_len + skips[1]
        edits = edits + max(skips)
    return edits + max(len(first) - pos1, len(second) - pos2) <= limit


def is_within_edit_distance(first: str, second: str, limit: int) -> bool:
    """Return whether the Levenshtein distance in code points is at most ``limit``."""
    if edit_distance_lower_bound(first, second) > limit:
        return False
    return (
        has_short_edit_script(first, second, limit)
        or edit_distance(first, second, limit) is not None
    )
