"""Fagin's threshold algorithm for top-k inner product search within score windows (Fagin, Lotem and Naor, 2001).

Each dimension has a list of rows sorted by that component. An anchor scans each list in the direction given
by the sign of its own component, and each row seen is fully scored by random access. The components at the
current depth give an upper bound on the score of all unseen rows. The search of a window stops once this threshold
is strictly below its kth score, so that no tie is missed, or below the window's lower bound.
"""

from itertools import pairwise
from operator import mul

import numpy as np

from tallyline.session import register_module_by_value

register_module_by_value(__name__)

LOWEST, HIGHEST = -(2**63) + 1, 2**63 - 1
# Integer sums below this limit are exact in double precision.
_EXACT_FLOAT_LIMIT = 2.0**52
# Anchors are processed in batches. A row seen by any anchor is scored for all of them in one matrix product.
_BATCH_ANCHORS = 128
_FIRST_ROWS, _ROWS_AT_ONCE = 64, 4096


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compute exact inner products of integer-valued doubles, indexed by ``[anchor, row]`` and clamped to 64 bits."""
    is_large = (
        np.outer(abs(anchors).sum(axis=1), abs(rows).max(axis=1, initial=0))
        >= _EXACT_FLOAT_LIMIT
    )
    scores = np.where(is_large, 0, anchors @ rows.T).astype(np.int64)
    for anchor, row in np.argwhere(is_large):
        score = sum(map(mul, map(int, anchors[anchor]), map(int, rows[row])))
        scores[anchor, row] = min(max(score, LOWEST), HIGHEST)
    return scores


class _TopK:
    """The running top ``k`` rows per window, as columns ``window, row, score``. Ties go to the lower row index."""

    def __init__(self, lower_bounds: np.ndarray, k: int):
        self.floors = lower_bounds.copy()
        self.found = np.zeros((3, 0), np.int64)
        self._k = k

    def offer(self, windows: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        candidates = np.hstack([self.found, [windows, rows, scores]])
        candidates = candidates[
            :, np.lexsort((candidates[1], -candidates[2], candidates[0]))
        ]
        rank = np.arange(candidates.shape[1]) - np.searchsorted(
            candidates[0], candidates[0]
        )
        self.found = candidates[:, rank < self._k]
        full_windows, _, kth_scores = candidates[:, rank == self._k - 1]
        self.floors[full_windows] = kth_scores


class SortedLists:
    """An index over one block of rows, which must be in tie-breaking order. ``scored`` counts the scores computed."""

    def __init__(self, vectors: np.ndarray, labels: np.ndarray):
        self._vectors, self._labels = vectors, labels
        self._ascending = np.argsort(vectors, axis=0).astype(np.int32)
        self.scored = 0

    def search(
        self,
        anchors: np.ndarray,
        labels: np.ndarray,
        windows: np.ndarray,
        k: int,
        *,
        same_label: bool
    ) -> np.ndarray:
        """Return the top ``k`` rows per window as columns ``window, row, score``.

        Rows must have the anchor's label if ``same_label`` is true, and a different label otherwise.
        ``windows`` has the columns ``anchor, low, high``, ordered by anchor; both bounds are inclusive.
        """
        results = [np.zeros((3, 0), np.int64)]
        batch_offsets = np.searchsorted(
            windows[0], range(0, len(anchors) + _BATCH_ANCHORS, _BATCH_ANCHORS)
        )
        with np.errstate(over="ignore", invalid="ignore"):
            for start, stop in pairwise(batch_offsets):
                results.append(
                    self._descend(
                        anchors, labels, windows[:, start:stop], k, same_label
                    )
                )
                results[-1][0] += start
        return np.hstack(results)

    def _descend(
        self,
        anchors: np.ndarray,
        labels: np.ndarray,
        windows: np.ndarray,
        k: int,
        same_label: bool,
    ) -> np.ndarray:
        anchor_ids, lower_bounds, upper_bounds = windows
        top_k = _TopK(lower_bounds, k)
        is_seen = np.zeros(len(self._vectors), bool)
        pending = np.flatnonzero(lower_bounds <= upper_bounds)
        depth = 0
        batch_size = _FIRST_ROWS
        while len(pending) and not is_seen.all():
            active, anchor_idx = np.unique(anchor_ids[pending], return_inverse=True)
            next_depth = min(depth + depth // 2 + 1, len(self._vectors))
            to_score = self._sorted_access(anchors[active], depth, next_depth)
            to_score = to_score[~is_seen[to_score]]
            depth = next_depth
            is_seen[to_score] = True
            while len(to_score):
                rows = to_score[:batch_size]
                to_score = to_score[batch_size:]
                batch_size = min(4 * batch_size, _ROWS_AT_ONCE)
                scores = inner_products(anchors[active], self._vectors[rows])
                self.scored += scores.size
                scores[(labels[active, None] == self._labels[rows]) != same_label] = (
                    LOWEST - 1
                )
                scores = scores[anchor_idx]
                in_range = (scores >= top_k.floors[pending, None]) & (
                    scores <= upper_bounds[pending, None]
                )
                window, row = np.nonzero(in_range)
                top_k.offer(pending[window], rows[row], scores[window, row])
            pending = pending[
                self._thresholds(anchors[active], depth)[anchor_idx]
                >= top_k.floors[pending]
            ]
        return top_k.found

    def _sorted_access(self, anchors: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Return the rows at these depths, scanning descending for non-negative components and ascending otherwise."""
        from_top = self._ascending[::-1][start:stop, (anchors >= 0).any(axis=0)]
        return np.union1d(
            from_top, self._ascending[start:stop, (anchors < 0).any(axis=0)]
        )

    def _thresholds(self, anchors: np.ndarray, depth: int) -> np.ndarray:
        """Return each anchor's upper bound on the score of any row beyond ``depth`` in all lists."""
        bottom, top = np.take_along_axis(
            self._vectors, self._ascending[[depth - 1, -depth]], axis=0
        )
        terms = anchors * np.where(anchors >= 0, top, bottom)
        return np.where(
            abs(terms).sum(axis=1) < _EXACT_FLOAT_LIMIT, terms.sum(axis=1), np.inf
        )
