"""Byte-pair merging of many words at once with segment trees.

Each word has a segment tree over its adjacent pairs of symbols; a leaf holds
the rank of its pair's merge and its place.  The root is thus the leftmost pair
of lowest rank.  Merging it changes three leaves, each updated along its path to
the root, until no pair can be merged.  Words of about one length form the rows
of one array, so every step works on all of them together.
"""

from __future__ import annotations

import numpy as np

_NONE = np.int64(1) << np.int64(62)


class PairMerger:
    """``left``, ``right`` and ``merged`` hold the symbols of each merge, best rank first."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray) -> None:
        keys = (left.astype(np.int64) << 32) | right.astype(np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[order], order.astype(np.int64)
        self._merged = merged.astype(np.int64)

    def _leaves(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
        """Rank and place of pairs; symbols below zero mark the end of a word."""
        keys = (left << 32) | (right & 0xFFFFFFFF)
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where((self._keys[at] == keys) & (right >= 0), self._ranks[at] * width + place, _NONE)

    def merge(self, symbols: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of each word as far as possible.

        Words lie end to end in ``symbols``; ``edges`` has the start of each (and
        the end), before and after.
        """
        sizes = np.diff(edges)
        left = np.ones(len(symbols), bool)
        out = symbols.astype(np.int64)
        widths = 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(int)
        for width in np.unique(widths[sizes > 1]) if len(self._keys) else ():
            rows = np.flatnonzero((widths == width) & (sizes > 1))
            step = max(1, (1 << 18) // int(width))
            for first in range(0, len(rows), step):
                part = rows[first : first + step]
                inside = np.arange(width + 1) < sizes[part, None]
                places = (edges[part, None] + np.arange(width + 1))[inside]
                merged = self._merge_rows(out[places], inside, int(width))[inside]
                out[places] = merged
                left[places] = merged >= 0
        return out[left], np.concatenate([[0], np.cumsum(left)])[edges]

    def _merge_rows(self, values: np.ndarray, inside: np.ndarray, width: int) -> np.ndarray:
        """Words as rows; a symbol that was merged into the one before it becomes negative."""
        words = len(inside)
        symbols = np.full((words, width + 1), -1, np.int64)
        symbols[inside] = values
        after = np.tile(np.arange(1, width + 2), (words, 1))
        before = np.tile(np.arange(-1, width), (words, 1))
        tree = np.full((words, 2 * width), _NONE)
        tree[:, width:] = self._leaves(symbols[:, :-1], symbols[:, 1:], np.arange(width), width)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        rows = np.arange(words)
        while True:
            rows = rows[tree[rows, 1] < _NONE]
            if not len(rows):
                break
            rank, left = np.divmod(tree[rows, 1], width)
            right = after[rows, left]
            following, previous = after[rows, right], before[rows, left]
            merged = self._merged[rank]
            symbols[rows, left] = merged
            symbols[rows, right] = -2
            after[rows, left] = following
            inner = following <= width
            before[rows[inner], following[inner]] = left[inner]
            next_symbols = symbols[rows, np.minimum(following, width)]
            self._update(tree, rows, right, np.full(len(rows), _NONE), width)
            self._update(tree, rows, left, self._leaves(merged, next_symbols, left, width), width)
            some = previous >= 0
            rows_before, previous = rows[some], previous[some]
            leaves = self._leaves(symbols[rows_before, previous], merged[some], previous, width)
            self._update(tree, rows_before, previous, leaves, width)
        return symbols

    @staticmethod
    def _update(tree: np.ndarray, rows: np.ndarray, place: np.ndarray, leaves: np.ndarray, width: int) -> None:
        inside = place < width
        if not inside.all():
            rows, place, leaves = rows[inside], place[inside], leaves[inside]
        node = place + width
        tree[rows, node] = leaves
        while width > 1:
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            width >>= 1
