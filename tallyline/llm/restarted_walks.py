"""LSH bands for finding near-duplicates by edit distance, using short random walks from content-defined starts.

A single walk over a whole text rarely resynchronises after an inserted line or many typos, so the shared
walk is restarted, run for a few steps, and sampled. The hash of the characters at each position assigns it
to a band, and each band's walk starts at the position with the minimum hash. Two texts therefore select the
same start positions regardless of the preceding content, and walks run only from those positions.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from tallyline.llm.edit_embedding import RandomWalk, encode_symbols
from tallyline.llm.words import owners
from tallyline.session import register_module_by_value

register_module_by_value(__name__)

# Above this edit rate, a walk short enough to be likely to match is too short to distinguish texts.
MAX_SUPPORTED_EDIT_SHARE = 0.1
# Expected edits per walk at the maximum edit rate. Fixing this keeps the match probability similar across limits.
EDITS_PER_WALK = 1.6
BANDS = 64
NO_BAND = np.iinfo(np.int64).max
_MAX_WALK_LENGTH = 64
_SAMPLE_FRACTION = 0.75
_BATCH_STARTS = 1 << 15
# Each position is keyed by its next eight characters, read as a single integer.
_POSITION_DTYPE = np.dtype("<u8")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    return ((values ^ values >> 32) * _GOLDEN_RATIO).view(np.int64)


class RestartedWalks:
    """Band hasher whose walk length is derived from ``max_edit_share``. A character takes two steps on average."""

    def __init__(self, max_edit_share: float, seed: int = 0):
        if not 0 <= max_edit_share <= MAX_SUPPORTED_EDIT_SHARE:
            raise ValueError(
                f"bands can find copies with a share of edits up to {MAX_SUPPORTED_EDIT_SHARE}"
            )
        self.steps = round(
            2
            * EDITS_PER_WALK
            / max(max_edit_share, 2 * EDITS_PER_WALK / _MAX_WALK_LENGTH)
        )
        self.coins = RandomWalk(seed).coins[: self.steps]
        self.is_sampled = (
            np.random.RandomState(seed).permutation(self.steps)
            < _SAMPLE_FRACTION * self.steps
        )

    def bands(self, texts: Sequence[str]) -> np.ndarray:
        """Return hashes indexed by ``[text, band]``. Short texts get ``NO_BAND`` for bands with no start position."""
        symbols, offsets = encode_symbols(texts)
        min_hashes, band_hashes = np.full((2, len(texts) * BANDS), NO_BAND)
        for starts, buckets, hashes in self._places(symbols, offsets):
            previous_min = min_hashes[buckets]
            np.minimum.at(min_hashes, buckets, hashes)
            selected = np.flatnonzero(hashes == min_hashes[buckets])
            band_hashes[
                buckets[selected[hashes[selected] < previous_min[selected]]]
            ] = NO_BAND
            # Break ties between positions with identical characters by taking the minimum walk hash.
            np.minimum.at(
                band_hashes, buckets[selected], self._sampled(symbols, starts[selected])
            )
        return band_hashes.reshape(-1, BANDS)

    def _places(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of candidate start positions, their flat ``[text, band]`` indices, and their hashes."""
        padded = np.append(symbols, np.zeros(_POSITION_DTYPE.itemsize, np.uint8))
        ngrams = np.ndarray(len(symbols), _POSITION_DTYPE, padded, strides=(1,))
        text_indices = owners(offsets)
        for batch_start in range(0, len(symbols), _BATCH_STARTS):
            starts = np.arange(
                batch_start, min(batch_start + _BATCH_STARTS, len(symbols))
            )
            text_idx = text_indices[batch_start : batch_start + len(starts)].astype(
                np.int64
            )
            walk_fits = offsets[1:][text_idx] - starts > self.steps // 2
            hashes = _mix_bits(
                ngrams[batch_start : batch_start + len(starts)]
                * walk_fits
                * _GOLDEN_RATIO
            )
            # A walk that hits the end of the text carries little information, unless it covers the whole text.
            is_valid = walk_fits | (starts == offsets[text_idx])
            yield starts[is_valid], (text_idx * BANDS + (hashes >> 24 & BANDS - 1))[
                is_valid
            ], hashes[is_valid]

    def _sampled(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Run a walk from each start position and hash its sampled symbols."""
        hashes = np.zeros(len(positions), np.uint64)
        for step_bits, is_sampled in zip(self.coins, self.is_sampled):
            emitted = symbols.take(positions)
            positions = positions + step_bits.take(emitted)
            if is_sampled:
                hashes = (hashes + emitted) * _GOLDEN_RATIO
        return _mix_bits(hashes)
