"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Each word has one leaf per symbol, storing ``rank * width + position`` for the pair that starts
there. Each internal node stores the minimum of its children, so the root is the leftmost pair with
the lowest rank. A merge updates three leaves and their paths to the root, so a word of n symbols
takes O(n log n) time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from docfill.llm.ragged import RaggedArray, ragged_arange

# Sentinel for a symbol merged into its left neighbour, and for positions past the end of a word.
_REMOVED = -1

# Longer words are too rare for batching to amortize the numpy call overhead.
_MAX_LOCKSTEP_WIDTH = 128


class MergeRules:
    """BPE merge rules ``(left id, right id, merged id)``, in ascending rank order."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]) -> None:
        self._rank_of = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(rules)
        }
        self._no_rank = len(rules)
        self._pairs = pd.Index(list(self._rank_of), dtype=np.int64)
        self._ranks = np.array([*self._rank_of.values(), self._no_rank])
        self._merged = np.array([merged for _, _, merged in rules], np.int64)

    def apply(self, words: RaggedArray) -> RaggedArray:
        """Merge the symbols of each word until no rule applies."""
        symbols = words.values.copy()
        widths = 1 << np.frexp(np.maximum(words.lengths - 1, 0))[1].astype(np.int64)
        for width in np.unique(widths[widths > 1]).tolist():
            width_mask = widths == width
            batch = words.take(np.flatnonzero(width_mask))
            if width <= _MAX_LOCKSTEP_WIDTH:
                merged = self._merge_in_step(batch, width)
            else:
                merged = np.concatenate(
                    [self._merge_word(word, width) for word in batch]
                )
            symbols[np.repeat(width_mask, words.lengths)] = merged
        return RaggedArray(symbols, words.offsets).where(symbols != _REMOVED)

    def _merge_word(self, word: np.ndarray, width: int) -> list[int]:
        symbols = [*word.tolist(), _REMOVED]
        next_index = list(range(1, len(symbols) + 1))
        prev_index = list(range(-1, len(word)))

        def compute_leaf(index: int) -> int:
            pair = symbols[index] << 32 | symbols[next_index[index]]
            return self._rank_of.get(pair, self._no_rank) * width + index

        unmergeable = self._no_rank * width
        tree = [unmergeable] * (2 * width)
        tree[width : width + len(word)] = map(compute_leaf, range(len(word)))
        for node in reversed(range(1, width)):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def update(index: int) -> None:
            node = width + index
            min_value = compute_leaf(index)
            while node and tree[node] != min_value:
                tree[node] = min_value
                min_value = min(min_value, tree[node ^ 1])
                node >>= 1

        while tree[1] < unmergeable:
            rank, left = divmod(tree[1], width)
            right = next_index[left]
            symbols[left], symbols[right] = int(self._merged[rank]), _REMOVED
            next_index[left] = next_index[right]
            prev_index[next_index[left]] = left
            update(right)
            update(left)
            if left:
                update(prev_index[left])
        return symbols[:-1]

    def _merge_in_step(self, words: RaggedArray, width: int) -> np.ndarray:
        """Vectorized :meth:`_merge_word` that applies one merge per word on each pass."""
        symbols = np.append(words.values.astype(np.int64), _REMOVED)
        positions = ragged_arange(words.lengths).values
        tree_starts = words.owners() * (2 * width)
        next_index = np.arange(1, len(symbols) + 1)
        prev_index = np.arange(-1, len(symbols) - 1)
        next_index[words.offsets[1:] - 1] = len(symbols) - 1

        def compute_leaves(indices: np.ndarray) -> np.ndarray:
            pairs = symbols[indices] << 32 | symbols[next_index[indices]]
            return (
                self._ranks[self._pairs.get_indexer(pairs)] * width + positions[indices]
            )

        unmergeable = self._no_rank * width
        trees = np.full((len(words), 2 * width), unmergeable)
        nodes = trees.reshape(-1)
        nodes[tree_starts + width + positions] = compute_leaves(
            np.arange(len(positions))
        )
        for node in reversed(range(1, width)):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])

        def update(indices: np.ndarray) -> None:
            start = tree_starts[indices]
            node = width + positions[indices]
            min_values = compute_leaves(indices)
            for _ in range(width.bit_length()):
                nodes[start + node] = min_values
                min_values = np.minimum(min_values, nodes[start + (node ^ 1)])
                node >>= 1

        active_words = np.arange(len(words))
        while len(active_words := active_words[trees[active_words, 1] < unmergeable]):
            rank, position = np.divmod(trees[active_words, 1], width)
            left = words.offsets[active_words] + position
            right = next_index[left]
            symbols[left], symbols[right] = self._merged[rank], _REMOVED
            next_index[left] = next_index[right]
            prev_index[next_index[left]] = left
            update(right)
            update(left)
            update(prev_index[left[position > 0]])
        return symbols[:-1]
