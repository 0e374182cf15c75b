"""A kd-tree for incremental nearest-neighbour search."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

_LEAF_SIZE = 64
_GROWTH_FACTOR = 4


def leaf_order(points: np.ndarray) -> np.ndarray:
    """Return row indices in leaf order, splitting the widest dimension at the full-leaf boundary nearest the median."""
    leaves, stack = [], [np.arange(len(points))]
    while stack:
        rows = stack.pop()
        if len(rows) <= _LEAF_SIZE:
            leaves.append(np.sort(rows))
            continue
        split_dim = np.ptp(points[rows], axis=0).argmax()
        split_index = math.ceil(len(rows) / _LEAF_SIZE) // 2 * _LEAF_SIZE
        rows = rows[np.argpartition(points[rows, split_dim], split_index)]
        stack += [rows[split_index:], rows[:split_index]]
    return np.concatenate(leaves)


class KdTree:
    """The leaves from :func:`leaf_order` and their bounding boxes. Distances use the same dtype as the points."""

    def __init__(self, points: np.ndarray):
        # Pad the last leaf by repeating its last point, and give the padding infinite distance.
        self._size = len(points)
        padding = -len(points) % _LEAF_SIZE
        self._rows = np.pad(leaf_order(points), (0, padding), "edge").reshape(
            -1, _LEAF_SIZE
        )
        self._points = points[self._rows]
        self._lows, self._highs = self._points.min(axis=1), self._points.max(axis=1)
        self._squares = (self._points**2).sum(axis=2)
        self._squares[-1, _LEAF_SIZE - padding :] = np.inf

    def outwards(
        self, query: np.ndarray, initial_batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all row indices and their squared distances to ``query`` in growing batches, nearest batch first.

        Leaves are scanned lazily in order of bounding-box distance. Rows within a batch are not sorted.
        """
        gaps = np.maximum(np.maximum(self._lows - query, query - self._highs), 0)
        lower_bounds = np.einsum("ij,ij->i", gaps, gaps)
        unvisited = np.argsort(lower_bounds, kind="stable")
        rows = np.zeros(0, int)
        distances = np.zeros(0, self._points.dtype)
        remaining = self._size
        batch_size = initial_batch_size
        leaves_to_scan = _GROWTH_FACTOR
        while batch_size := min(batch_size, remaining):
            if (
                len(unvisited)
                and np.count_nonzero(distances <= lower_bounds[unvisited[0]])
                < batch_size
            ):
                new_rows, new_distances = self._open(unvisited[:leaves_to_scan], query)
                rows = np.concatenate([rows, new_rows])
                distances = np.concatenate([distances, new_distances])
                unvisited = unvisited[leaves_to_scan:]
                leaves_to_scan = leaves_to_scan * _GROWTH_FACTOR
                continue
            selected = np.flatnonzero(
                distances <= np.partition(distances, batch_size - 1)[batch_size - 1]
            )
            yield rows[selected], distances[selected]
            distances[selected] = np.inf
            remaining = remaining - len(selected)
            batch_size = batch_size * _GROWTH_FACTOR

    def _open(
        self, leaves: np.ndarray, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        leaves = np.sort(leaves)
        dot_products = self._points.take(leaves, axis=0).reshape(-1, len(query)) @ query
        distances = (
            self._squares.take(leaves, axis=0).ravel()
            - 2 * dot_products
            + query @ query
        )
        return self._rows.take(leaves, axis=0).ravel(), distances
