"""Text fingerprints that embed edit distance into Hamming distance (the CGK embedding).

A random walk scans the text: each step emits the current character, and a random bit indexed by step and
character decides whether to advance. All texts share the same random bits, so two walks misaligned by
an insertion soon resynchronize (Chakraborty, Goldenberg and Koucký, STOC 2016).

A fingerprint samples the whole walk at a stride of ``2 ** level`` steps. LSH bands of randomly chosen
samples generate candidate pairs, which are verified by exact edit distance (Zhang and Zhang, KDD 2017).
"""

from collections.abc import Sequence

import numpy as np

from tallyline.llm.words import code_points, lengths_to_offsets
from tallyline.session import register_module_by_value

register_module_by_value(__name__)

SAMPLES = 256
BANDS_PER_WALK = 4
BAND_SAMPLES = 10
# The random bits repeat with this period so that their lookup table fits in the CPU cache.
PERIOD = 4096
# With fewer active walks than this, a Python loop is faster than vectorised operations.
_MIN_VECTORISED_WALKS = 24
_WALK_CHUNK_SIZE = 512


def _sampling_level(length: int) -> int:
    """Return the lowest level whose samples span three steps per character; a walk needs two on average."""
    return (max(3 * length - 1, 0) // SAMPLES).bit_length()


def _samples_at(fingerprint: bytes, level: int) -> np.ndarray:
    return np.frombuffer(fingerprint, np.uint8)[1 :: 1 << level - fingerprint[0]]


def encode_symbols(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated texts and their offsets. Characters map to 1-255, and 0 terminates each text."""
    offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    symbols = np.zeros(offsets[-1], np.uint8)
    for start, text in zip(offsets, texts):
        symbols[start : start + len(text)] = code_points(text) % 255 + 1
    return symbols, offsets


class RandomWalk:
    """A seeded embedding: the shared random bits and the sample order of each band."""

    def __init__(self, seed: int):
        rng = np.random.RandomState(seed)
        # Zero the bits for the terminator so that a walk never advances past the end of its text.
        self.coins = rng.randint(0, 2, (PERIOD, 256), np.uint8) * (np.arange(256) > 0)
        self._band_orders = np.stack(
            [rng.permutation(SAMPLES) for _ in range(BANDS_PER_WALK)]
        )

    def fingerprints(self, texts: Sequence[str]) -> list[bytes]:
        """Return each text's fingerprint: a level byte followed by its samples. All walks run in lockstep."""
        symbols, offsets = encode_symbols(texts)
        levels = np.array([_sampling_level(len(text)) for text in texts], np.int64)
        samples = np.zeros((len(texts), SAMPLES), np.uint8)
        coins = list(self.coins)
        coin_bytes = list(map(bytes, self.coins))
        symbol_bytes = symbols.tobytes()

        active, positions, step = np.arange(len(texts)), offsets[:-1].copy(), 0
        while len(active):
            level = levels[active]
            sample_mask = step % (1 << level) == 0
            samples[active[sample_mask], step >> level[sample_mask]] = symbols[
                positions[sample_mask]
            ]
            stride = 1 << int(level.min())
            coin_indices = [
                coin_idx % PERIOD
                for coin_idx in range(step, step - step % stride + stride)
            ]
            if len(active) > _MIN_VECTORISED_WALKS:
                for coin_idx in coin_indices:
                    positions += coins[coin_idx].take(symbols.take(positions))
            else:
                for walk_idx, pos in enumerate(positions.tolist()):
                    for coin_idx in coin_indices:
                        pos += coin_bytes[coin_idx][symbol_bytes[pos]]
                    positions[walk_idx] = pos
            step += len(coin_indices)
            unfinished = (symbols[positions] > 0) & (step >> level < SAMPLES)
            active = active[unfinished]
            positions = positions[unfinished]
        return [
            bytes([level]) + row.tobytes().rstrip(b"\0")
            for level, row in zip(levels.tolist(), samples)
        ]

    def bands(self, fingerprint: bytes, max_match_length: float) -> set[bytes]:
        """Return the LSH band keys, each built from the first available samples in that band's random order.

        If a text of ``max_match_length`` would be sampled at a higher level, keys are emitted for both levels.
        """
        band_keys = set()
        for level in {fingerprint[0], _sampling_level(int(max_match_length))}:
            samples = _samples_at(fingerprint, level)
            for band, order in enumerate(self._band_orders):
                band_keys.add(
                    bytes([level, band])
                    + samples[order[order < len(samples)][:BAND_SAMPLES]].tobytes()
                )
        return band_keys


def likeness(first: bytes, second: bytes) -> float:
    """Return the fraction of matching samples, relative to the longer fingerprint; 1 for two empty texts."""
    level = max(first[0], second[0])
    shorter, longer = sorted(
        (_samples_at(first, level), _samples_at(second, level)), key=len
    )
    return (
        np.count_nonzero(shorter == longer[: len(shorter)]) / len(longer)
        if len(longer)
        else 1.0
    )


def _common_prefix_length(first: str, second: str) -> int:
    min_len = min(len(first), len(second))
    return int(
        np.append(
            code_points(first[:min_len]) != code_points(second[:min_len]), True
        ).argmax()
    )


def edit_distance(first: str, second: str, limit: int) -> int | None:
    """Return the Levenshtein distance in code points, or None if it exceeds ``limit``.

    Uses the bit-parallel algorithm of Myers (1999), which stores a DP matrix column as two bit vectors of
    positive and negative vertical deltas (``vp``, ``vn``). Only rows within ``limit`` of the current chunk
    of columns are kept. Diagonals never decrease, so it exits once the last cell's diagonal exceeds the limit.
    """
    if abs(len(first) - len(second)) > limit:
        return None
    prefix_len = _common_prefix_length(first, second)
    first = first[prefix_len:]
    second = second[prefix_len:]
    if not first or not second:
        return len(first) + len(second)
    top = bottom = top_distance = vp = vn = 0
    chunk_size = min(3 * limit // 2 + 16, _WALK_CHUNK_SIZE)
    for start in range(0, len(second), chunk_size):
        chunk = second[start : start + chunk_size]
        n_dropped = max(start - limit, 0) - top
        n_added = min(start + len(chunk) + limit, len(first)) - bottom
        vp |= (1 << n_added) - 1 << bottom - top
        top_distance += (
            len(chunk)
            + (vp % (1 << n_dropped)).bit_count()
            - (vn % (1 << n_dropped)).bit_count()
        )
        top = top + n_dropped
        bottom = bottom + n_added
        vp = vp >> n_dropped
        vn = vn >> n_dropped

        row_codes, row_mask = code_points(first[top:bottom]), (1 << bottom - top) - 1
        match_masks = {
            c: int.from_bytes(
                np.packbits(row_codes == ord(c), bitorder="little"), "little"
            )
            for c in set(chunk)
        }
        for match_mask in map(match_masks.get, chunk):
            d0 = ((match_mask & vp) + vp ^ vp) | match_mask | vn
            hp = (vn | (d0 | vp) ^ row_mask) << 1 | 1
            hn = (vp & d0) << 1
            vp = (hn | (d0 | hp) ^ row_mask) & row_mask
            vn = hp & d0 & row_mask

        prefix_mask = (
            1 << max(start + len(chunk) + len(first) - len(second) - top, 0)
        ) - 1
        distance = (
            top_distance
            + (vp & prefix_mask).bit_count()
            - (vn & prefix_mask).bit_count()
        )
        if distance > limit:
            return None
    return distance
