"""A deterministic finite automaton (DFA) that accepts exactly the token sequences that BPE produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA"
(2024). It starts with one state that has a self-loop for every byte, and adds one gadget per merge of
``u`` and ``v``: every path ``u, v`` gets a parallel arc ``uv``, and the arcs ``u`` are redirected to a
new copy of their target state without the arc ``v``. Every word then corresponds to exactly one path.

All arcs with the same label share a target state, so the transition table only needs to record which
arcs are missing. Its columns are ordered so that the arcs removed by a gadget are contiguous, and
each row is stored as the boundaries of these gaps.
"""

from array import array
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from riskloom.llm.arrays import lengths_to_offsets, sort_with_indices
from riskloom.llm.texts import TextBlock

START_STATE = 0
NO_LABEL = -1

Merge = tuple[int, int, int]


@dataclass(frozen=True)
class LabelTrie:
    """A trie for finding the arc labels that match at a position in a word, longest first."""

    edges: pd.Index
    longest_at_node: np.ndarray
    shorter: np.ndarray

    @classmethod
    def of(cls, labels: Sequence[bytes], used_labels: Sequence[int]) -> "LabelTrie":
        text_to_label = {labels[label]: label for label in used_labels}
        prefixes = sorted(
            {text[:size] for text in text_to_label for size in range(len(text) + 1)}
        )
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
        longest = [NO_LABEL]
        shorter = np.full(len(labels), NO_LABEL)
        for prefix in prefixes[1:]:
            longest.append(
                text_to_label.get(prefix, longest[prefix_to_node[prefix[:-1]]])
            )
        shorter[used_labels] = [
            longest[prefix_to_node[labels[label][:-1]]] for label in used_labels
        ]
        edges = [
            prefix_to_node[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]
        ]
        return cls(pd.Index(edges), np.array(longest, np.int32), shorter)

    def longest(self, words: TextBlock) -> np.ndarray:
        """Return the longest label matching at each byte position without crossing a word boundary."""
        is_boundary = np.zeros(len(words.data) + 1, bool)
        is_boundary[words.offsets] = True
        deepest_node = np.zeros(len(words.data), np.int32)
        pending = np.arange(len(words.data))
        node = np.zeros(len(words.data), np.int64)
        depth = 0
        while len(pending):
            child = self.edges.get_indexer(node << 8 | words.data[pending + depth]) + 1
            deepest_node[pending] = np.maximum(node, child)
            depth += 1
            active = np.flatnonzero((child > 0) & ~is_boundary[pending + depth])
            pending, node = pending[active], child[active]
        return self.longest_at_node[deepest_node]


@dataclass(frozen=True)
class TokenAutomaton:
    """The DFA's compiled transition tables. Arc labels are token ids."""

    target: np.ndarray
    column: np.ndarray
    gaps: np.ndarray
    length: np.ndarray
    trie: LabelTrie

    @classmethod
    def compile(
        cls, labels: Sequence[bytes], alphabet: Sequence[int], merges: Sequence[Merge]
    ) -> "TokenAutomaton":
        """Build the DFA by applying the gadget for each ``(left, right, merged)`` in priority order."""
        subtree_sizes = _subtree_sizes(len(labels), merges)
        # Columns col_start[t] to col_end[t] hold t and the tokens that later merges form by appending to it.
        col_start = [0] * len(labels)
        col_end = [0] * len(labels)
        next_col = 0
        for label in alphabet:
            col_start[label] = next_col
            col_end[label] = next_col = next_col + subtree_sizes[label]

        rows = [array("I")]
        target = dict.fromkeys(alphabet, START_STATE)
        for left, right, merged in merges:
            gap = array("I", (col_start[right], col_end[right]))
            col_start[merged], col_end[merged] = (
                col_end[left] - subtree_sizes[merged],
                col_end[left],
            )
            col_end[left] = col_start[merged]
            if left not in target or right not in target:
                continue
            row = rows[target[left]]
            insert_idx = bisect_right(row, col_start[right])
            if insert_idx % 2 == 0:
                target[merged] = target[right]
                target[left] = len(rows)
                rows.append(row[:insert_idx] + gap + row[insert_idx:])

        targets = [START_STATE] + [
            target.get(label, START_STATE) for label in range(len(labels))
        ]
        reachable, states = np.unique(targets, return_inverse=True)
        dtype = np.min_scalar_type(len(reachable) * len(labels))
        gaps = [
            np.array(rows[old], dtype) + dtype.type(new * len(labels))
            for new, old in enumerate(reachable)
        ]
        lengths = np.array([len(label) for label in labels])
        return cls(
            states[1:],
            np.array(col_start),
            np.concatenate(gaps),
            lengths,
            LabelTrie.of(labels, list(target)),
        )

    def has_arc(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return whether each transition exists. Lookups are sorted for cache locality."""
        cells, order = sort_with_indices(
            states * len(self.column) + self.column[labels]
        )
        present = np.empty(len(cells), bool)
        present[order] = (
            np.searchsorted(self.gaps, cells.astype(self.gaps.dtype), "right") & 1 == 0
        )
        return present

    def encode(self, words: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, returning the concatenated token ids and each word's offset.

        The search is vectorized across words. It tries the longest matching label first and backtracks
        at dead ends. No position is reached twice, since each prefix also has exactly one path.
        """
        longest = self.trie.longest(words)
        shorter = self.trie.shorter
        label_ending_at = np.full(len(words.data), NO_LABEL, np.int32)
        start, end = words.offsets[:-1], words.offsets[1:]
        pos, label = start.copy(), longest[start]
        while len(pos):
            is_valid = self.has_arc(
                np.where(
                    pos == start, START_STATE, self.target[label_ending_at[pos - 1]]
                ),
                label,
            )
            pos += self.length[label] * is_valid
            label_ending_at[pos[is_valid] - 1] = label[is_valid]
            active = np.flatnonzero(pos < end)
            start = start[active]
            end = end[active]
            pos = pos[active]
            label = np.where(is_valid[active], longest[pos], shorter[label[active]])
            backtrack_idx = np.flatnonzero(label == NO_LABEL)
            while len(backtrack_idx):
                previous_label = label_ending_at[pos[backtrack_idx] - 1]
                label_ending_at[pos[backtrack_idx] - 1] = NO_LABEL
                pos[backtrack_idx] -= self.length[previous_label]
                label[backtrack_idx] = shorter[previous_label]
                backtrack_idx = backtrack_idx[label[backtrack_idx] == NO_LABEL]
        is_token_end = label_ending_at != NO_LABEL
        return (
            label_ending_at[is_token_end],
            lengths_to_offsets(is_token_end)[words.offsets],
        )


def _subtree_sizes(n_labels: int, merges: Sequence[Merge]) -> list[int]:
    """Count the tokens formed by appending to each token, including the token itself."""
    sizes = [1] * n_labels
    for left, _, merged in reversed(merges):
        sizes[left] += sizes[merged]
    return sizes
