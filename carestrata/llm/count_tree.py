"""An R-tree over count vectors that generates set similarity candidates with no false negatives.

Each set's elements are hashed into buckets, and its vector holds the count per bucket. Two sets share at most
the smaller count in each bucket, so the sum of element-wise minima is an upper bound on their overlap. Computed
against the upper corner of a node's bounding box, the same sum bounds the overlap with every set in that subtree.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from carestrata.llm.arrays import offsets_to_row_indices
from carestrata.llm.clusters import is_similar

MIN_GROUPS = 64
FAN_OUT = 8


def build_count_vectors(offsets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a matrix of element counts, with one row per set and one column per hash bucket.

    Targets about two elements per bucket. With many more, unrelated sets would also have nearly equal counts.
    """
    n_sets = len(offsets) - 1
    n_buckets = max(MIN_GROUPS, len(hashes) // n_sets // 2)
    flat_indices = offsets_to_row_indices(offsets) * n_buckets + hashes % n_buckets
    return (
        np.bincount(flat_indices, minlength=n_sets * n_buckets)
        .astype(np.int32)
        .reshape(n_sets, n_buckets)
    )


class CountTree:
    """An R-tree bulk-loaded from `points`. The children of node `i` start at ``i * FAN_OUT`` in the next level."""

    def __init__(self, points: np.ndarray, threshold: Fraction):
        self._points, self._threshold = points, threshold
        self._rows = self._leaf_order(np.arange(len(points)))
        upper_corners = points[self._rows]
        min_sizes = upper_corners.sum(axis=1)
        self._levels = [(upper_corners, min_sizes)]
        while len(upper_corners) > FAN_OUT:
            child_starts = np.arange(0, len(upper_corners), FAN_OUT)
            upper_corners = np.maximum.reduceat(upper_corners, child_starts)
            min_sizes = np.minimum.reduceat(min_sizes, child_starts)
            self._levels.insert(0, (upper_corners, min_sizes))

    def _leaf_order(self, rows: np.ndarray) -> np.ndarray:
        """Order rows into leaves by recursively splitting on the highest-variance dimension at a node boundary."""
        if len(rows) <= FAN_OUT:
            return rows
        points = self._points[rows]
        rows = rows[np.argsort(points[:, points.var(axis=0).argmax()], kind="stable")]
        split_index = 1 << (len(rows) - 1).bit_length() - 1
        return np.concatenate(
            (self._leaf_order(rows[:split_index]), self._leaf_order(rows[split_index:]))
        )

    def candidates(self, row: int) -> np.ndarray:
        """Return the rows whose upper bound on overlap with `row` meets the similarity threshold."""
        query = self._points[row]
        query_size = query.sum()
        nodes = np.zeros(1, np.int64)
        for upper_corners, min_sizes in self._levels:
            nodes = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            nodes = nodes[nodes < len(upper_corners)]
            max_overlap = np.minimum(upper_corners[nodes], query).sum(axis=1)
            nodes = nodes[
                is_similar(max_overlap, query_size + min_sizes[nodes], self._threshold)
            ]
        return self._rows[nodes]
