"""Task-local branch-and-bound search over a bounded number of boxes, vectorised across query points."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# A frontier with more (query, node) pairs than this is split in half, which bounds memory even if little is pruned.
_MAX_FRONT = 2**17


class BoxTree:
    """A balanced k-d tree (Friedman, Bentley and Finkel 1977) of axis-aligned bounding boxes.

    Each entry has corners ``low`` and ``high`` and contains a representative point, given in ``points``. A single
    point is a zero-size box. ``n_visits`` counts query-to-box distance evaluations.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, points: np.ndarray) -> None:
        self.n_visits = 0
        self._depth = (len(points) - 1).bit_length()
        # Pad to a power of two by repeating entries, so that every node splits into equal halves.
        slots = np.arange(2**self._depth)
        for level in range(self._depth):
            nodes = slots.reshape(2**level, -1)
            node_points = points[nodes % len(points)]
            split_coords = node_points[
                np.arange(len(nodes)), :, np.ptp(node_points, axis=1).argmax(axis=1)
            ]
            slots = np.take_along_axis(
                nodes, split_coords.argsort(axis=1), axis=1
            ).ravel()
        self._slots, self._n_entries = slots, len(points)
        levels = [
            slots.reshape(2**level, -1) % len(points)
            for level in range(self._depth + 1)
        ]
        self._low = [low[nodes].min(axis=1) for nodes in levels]
        self._high = [high[nodes].max(axis=1) for nodes in levels]
        self._points = [points[nodes[:, nodes.shape[1] // 2]] for nodes in levels]

    def contenders(
        self,
        queries: np.ndarray,
        reach: np.ndarray,
        tolerance: float,
        nearest_only: bool = True,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, entry) indices where the entry may contain a point within ``reach + tolerance``.

        With ``nearest_only``, each query's ``reach`` is reduced in place to the distance of the nearest point so far.
        """
        frontiers = [(0, np.arange(len(queries)), np.zeros(len(queries), np.int64))]
        while frontiers:
            level, query_idx, node = frontiers.pop()
            if len(query_idx) > _MAX_FRONT:
                frontiers += [
                    (level, *half)
                    for half in zip(
                        np.array_split(query_idx, 2), np.array_split(node, 2)
                    )
                ]
                continue
            positions = queries[query_idx]
            if nearest_only:
                np.minimum.at(
                    reach, query_idx, _lengths(self._points[level][node] - positions)
                )
            in_range = (
                self._least_distance(level, node, positions)
                <= reach[query_idx] + tolerance
            )
            query_idx, node = query_idx[in_range], node[in_range]
            if level < self._depth:
                frontiers.append(
                    (
                        level + 1,
                        np.repeat(query_idx, 2),
                        (2 * node[:, None] + [0, 1]).ravel(),
                    )
                )
            else:
                is_entry = self._slots[node] < self._n_entries
                yield query_idx[is_entry], self._slots[node[is_entry]]

    def _least_distance(
        self, level: int, node: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        self.n_visits += len(node)
        return _lengths(
            positions.clip(self._low[level][node], self._high[level][node]) - positions
        )


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
