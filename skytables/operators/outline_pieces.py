"""Executor-side code that links one tile's boundary edges into ring segments and simplifies them.

A run of corners is replaced by a chord only if the dropped corners are within a tolerance of it (Douglas-Peucker)
and no other corner is as close. No corner then changes sides, so simplification cannot make two rings cross or touch
(Saalfeld, "Topologically consistent line simplification", 1999).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa

from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

SEGMENTS_SCHEMA = """island long, first_edge long, next_edge long, least_edge long, n_corners long, left_turn double,
                   ra_deg array<double>, dec_deg array<double>"""

# Cap the tolerance at this fraction of a segment's length so that small rings keep their shape.
_TOLERANCE_PER_LENGTH = 0.02

# Corners closer than this fraction of a cell's width are treated as identical.
_CORNER_EPSILON = 1e-6


def simplify_segments(
    edges: pa.Table, cell_width_rad: float, tolerance_cells: float
) -> pa.Table:
    """Link a tile's own edges into segments and simplify each one. Edges from other tiles act only as obstacles."""
    columns = {name: edges[name].to_numpy() for name in edges.column_names}
    phi = np.radians(columns["ra_deg"])
    latitude = np.radians(columns["dec_deg"])
    vectors = np.column_stack(
        [
            np.cos(latitude) * np.cos(phi),
            np.cos(latitude) * np.sin(phi),
            np.sin(latitude),
        ]
    )
    corner_index = _CornerIndex(vectors, _CORNER_EPSILON * cell_width_rad)
    owned_rows = np.flatnonzero(columns["is_own"]).tolist()
    row_by_edge = dict(zip(columns["edge"][owned_rows].tolist(), owned_rows))
    segments = []
    for rows in iter_chains_and_cycles(
        {
            row: row_by_edge.get(edge)
            for row, edge in zip(owned_rows, columns["next_edge"][owned_rows].tolist())
        }
    ):
        tolerance = cell_width_rad * min(
            tolerance_cells, _TOLERANCE_PER_LENGTH * len(rows)
        )
        vertex_rows = (
            rows if len(rows) <= 4 else corner_index.shaping(np.array(rows), tolerance)
        )
        segment = {
            "island": columns["island"][rows[0]],
            "first_edge": columns["edge"][rows[0]],
            "next_edge": columns["next_edge"][rows[-1]],
            "least_edge": columns["edge"][rows].min(),
            "n_corners": len(rows),
            "left_turn": columns["left_turn"][rows].sum(),
        }
        segments.append(
            segment
            | {name: columns[name][vertex_rows] for name in ("ra_deg", "dec_deg")}
        )
    return pa.Table.from_pylist(segments)


def iter_chains_and_cycles(successors: Mapping[int, int | None]) -> Iterator[list[int]]:
    """Yield each open chain in a successor mapping from its head, then each cycle from its first key."""
    unvisited = dict(successors)
    has_predecessor = set(successors.values())
    for node in [
        *(start for start in successors if start not in has_predecessor),
        *successors,
    ]:
        path = []
        while node in unvisited:
            path.append(node)
            node = unvisited.pop(node)
        if path:
            yield path


class _CornerIndex:
    """Unit vectors of all corners in and around a tile, indexed by z coordinate for range queries."""

    def __init__(self, vectors: np.ndarray, epsilon: float) -> None:
        self._vectors = vectors
        self._same_within = epsilon
        self._by_height = vectors[np.argsort(vectors[:, 2])]
        self._heights = self._by_height[:, 2].copy()

    def shaping(self, rows: np.ndarray, tolerance: float) -> np.ndarray:
        """Simplify a polyline and return the row indices of the retained corners, including both endpoints."""
        points = self._vectors[rows]
        keep_mask = np.zeros(len(rows), bool)
        stack = [(0, len(rows) - 1)]
        while stack:
            first, last = stack.pop()
            keep_mask[[first, last]] = True
            if last - first > 1:
                deviations = _distances(
                    points[first + 1 : last], points[first], points[last]
                )
                if deviations.max() >= tolerance or self._is_obstructed(
                    points[first : last + 1], deviations.max()
                ):
                    farthest = first + 1 + int(deviations.argmax())
                    stack += [(first, farthest), (farthest, last)]
        return rows[keep_mask]

    def _is_obstructed(self, polyline: np.ndarray, max_deviation: float) -> bool:
        """Return whether any corner not on the polyline is within ``max_deviation`` of the chord between its endpoints."""
        margin = max_deviation + self._same_within
        endpoint_z = polyline[[0, -1], 2]
        low, high = self._heights.searchsorted(
            [endpoint_z.min() - margin, endpoint_z.max() + margin]
        )
        return (
            _distances(self._by_height[low:high], polyline[0], polyline[-1]) <= margin
        ).sum() > len(polyline)


def _distances(points: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return the distance from each point to the line segment between ``start`` and ``end``."""
    direction, offsets = end - start, points - start
    projection = np.clip(offsets @ direction / (direction @ direction or 1.0), 0, 1)
    return np.linalg.norm(offsets - projection[:, None] * direction, axis=1)
