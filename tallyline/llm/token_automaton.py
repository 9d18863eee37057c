"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024).
The initial DFA has one state and a self-loop for every base symbol. Each merge ``u v`` then adds a
transition ``uv`` alongside every path ``u``, ``v``, and redirects all ``u`` transitions to a copy of
their target state that has no ``v`` transition.

A dense transition table would need one cell per state and token. Two properties allow a compact one.
First, all transitions with the same label share a target state. Second, a state with no ``v`` transition
never gains one for a token later built by extending ``v``, so with a suitable column order each state's
missing transitions form only a few ranges, called gaps.
"""

from array import array
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from tallyline.llm.words import code_points, lengths_to_offsets
from tallyline.session import register_module_by_value

register_module_by_value(__name__)

START_STATE = 0
# A letter packs a code point and an end-of-word bit, which is set only for vocabularies that mark word ends.
_LETTER_BITS = 22


class TokenAutomaton(NamedTuple):
    """Array representation of the DFA. All states are accepting, and labels are identified by column index."""

    # Target state and token id, indexed by column.
    targets: np.ndarray
    token_ids: np.ndarray
    # Sorted bounds of the half-open ranges of cells (``state * columns + column``) that have no transition.
    gaps: np.ndarray
    # Label trie: edge ``i`` is a (node, letter) key leading to node ``i + 1``. ``spelled`` is each node's column or -1.
    edges: pd.Index
    spelled: np.ndarray
    marks_ends: bool

    def has_arc(self, states: np.ndarray, columns: np.ndarray) -> np.ndarray:
        cells = (states * len(self.targets) + columns).astype(self.gaps.dtype)
        return self.gaps.searchsorted(cells, "right") % 2 == 0

    def _labels_in(
        self, letters: np.ndarray, is_word_end: np.ndarray
    ) -> list[np.ndarray]:
        """Return the start, end and column of every label match within a word."""
        matches = []
        starts = np.arange(len(letters))
        nodes = np.zeros(len(letters), np.int64)
        while len(starts) or not matches:
            nodes = (
                self.edges.get_indexer(
                    nodes << _LETTER_BITS | letters[starts + len(matches)]
                )
                + 1
            )
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            is_label = self.spelled[nodes] >= 0
            has_next = ~is_word_end[starts + len(matches)]
            matches.append(
                (
                    starts[is_label],
                    starts[is_label] + len(matches) + 1,
                    self.spelled[nodes[is_label]],
                )
            )
            starts, nodes = starts[has_next], nodes[has_next]
        return [np.concatenate(arrays) for arrays in zip(*matches)]

    def encode(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words and return the flattened token ids with per-word offsets.

        Each word, and each of its prefixes, has exactly one path through the DFA. All words can therefore
        advance together, one letter at a time, recording the transition into each position without backtracking.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        offsets = lengths_to_offsets(lengths)
        depth = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
        is_word_end = np.roll(depth == 0, -1)
        letters = (
            code_points("".join(words)).astype(np.int64) << 1
            | is_word_end & self.marks_ends
        )
        starts, ends, columns = self._labels_in(letters, is_word_end)

        backpointers = np.full(len(letters) + 1, -1)
        depth_order = np.argsort(
            depth[starts].astype(np.min_scalar_type(lengths.max(initial=0))),
            kind="stable",
        )
        for low, high in pairwise(lengths_to_offsets(np.bincount(depth[starts]))):
            candidates = depth_order[low:high]
            states = (
                self.targets[columns[backpointers[starts[candidates]]]]
                if low
                else START_STATE
            )
            accepted = candidates[self.has_arc(states, columns[candidates])]
            backpointers[ends[accepted]] = accepted
        if (backpointers[1:] < 0).any():
            raise ValueError("a word has a character that the vocabulary lacks")

        is_token_end = np.zeros(len(backpointers), bool)
        positions = offsets[1:]
        while len(positions):
            is_token_end[positions] = True
            positions = starts[backpointers[positions]]
            positions = positions[depth[positions] > 0]
        return (
            self.token_ids[columns[backpointers[is_token_end]]],
            is_token_end.cumsum()[offsets],
        )


def _build_trie(labels: Sequence[str], word_suffix: str) -> tuple[pd.Index, np.ndarray]:
    edge_to_node, node_to_column = {}, {}
    for column, label in enumerate(labels):
        letters = [ord(character) << 1 for character in label.removesuffix(word_suffix)]
        letters[-1] |= len(letters) < len(label)
        node = 0
        for letter in letters:
            node = edge_to_node.setdefault(
                node << _LETTER_BITS | letter, len(edge_to_node) + 1
            )
        node_to_column[node] = column
    return pd.Index(list(edge_to_node)), np.array(
        [node_to_column.get(node, -1) for node in range(len(edge_to_node) + 1)],
        np.int32,
    )


def _columns(
    symbols: Sequence[str], merges: Sequence[tuple[str, str]]
) -> tuple[dict[str, int], dict[str, int]]:
    """Return each token's column index and block width. A block is the token, then its extensions, newest first."""
    widths = defaultdict(lambda: 1)
    for left, right in reversed(merges):
        widths[left] += widths[left + right]
    columns, free_ends, total = {}, {}, 0
    for symbol in symbols:
        columns[symbol] = total
        free_ends[symbol] = total = total + widths[symbol]
    for left, right in merges:
        free_ends[left + right] = free_ends[left]
        columns[left + right] = free_ends[left] = free_ends[left] - widths[left + right]
    return columns, widths


def _with_gap(gaps: array, low: int, high: int) -> array:
    """Return a copy of a state's gaps with the column range ``[low, high)`` merged in."""
    low_index = bisect_right(gaps, low - 1)
    high_index = bisect_right(gaps, high)
    bounds = [
        bound
        for bound, in_gap in ((low, low_index & 1), (high, high_index & 1))
        if not in_gap
    ]
    return gaps[:low_index] + array("i", bounds) + gaps[high_index:]


def compile_merges(
    vocabulary: Mapping[str, int], merges: Sequence[tuple[str, str]], word_suffix: str
) -> TokenAutomaton:
    """Build the DFA by applying merges in priority order. Each must combine existing tokens into a new one.

    ``word_suffix`` is the end-of-word suffix, or empty if any token can end a word.
    """
    symbols = [
        token for token in vocabulary if len(token.removesuffix(word_suffix)) == 1
    ]
    known_tokens = set(symbols)
    for left, right in merges:
        if (
            left not in known_tokens
            or right not in known_tokens
            or left + right in known_tokens
        ):
            raise ValueError(
                f"the merge of {left!r} and {right!r} does not make a new token of older ones"
            )
        known_tokens.add(left + right)

    columns, widths = _columns(symbols, merges)
    # A state is represented by its gaps array. Unreachable states are garbage collected.
    start_state = array("i")
    targets = dict.fromkeys(symbols, start_state)
    for left, right in merges:
        left_target, merged = targets[left], left + right
        if bisect_right(left_target, columns[right]) % 2:
            raise ValueError(f"the merge of {left!r} and {right!r} can never apply")
        targets[merged] = targets[right]
        # Future extensions of ``right`` directly follow its column, and include ``merged`` if ``left == right``.
        targets[left] = _with_gap(
            left_target, columns[right], columns[right] + widths[right]
        )
        widths[left] -= widths[merged]

    labels = sorted(columns, key=columns.get)
    states = {id(state): state for state in (start_state, *targets.values())}
    state_indices = {
        object_id: index for index, object_id in enumerate(states, START_STATE)
    }
    cell_dtype = np.min_scalar_type(len(states) * len(labels))
    return TokenAutomaton(
        np.array([state_indices[id(targets[label])] for label in labels]),
        np.array([vocabulary[label] for label in labels], np.int32),
        np.concatenate(
            [
                np.array(gaps, cell_dtype) + state_indices[object_id] * len(labels)
                for object_id, gaps in states.items()
            ]
        ),
        *_build_trie(labels, word_suffix),
        bool(word_suffix),
    )
