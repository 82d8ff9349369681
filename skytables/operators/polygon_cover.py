"""Compute HEALPix covers for a batch of spherical polygons within a single task.

Cells are recursively subdivided from the base cells, and each retains only nearby polygon edges. Each cell also
tracks whether its *anchor*, a reference point near its centre, is inside the polygon. Containment follows the
even-odd rule: the flag flips for a child if the arc from the parent's anchor to the child's crosses an odd number
of those edges. The same test applies to any other point in the cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from skytables.functions.healpix import cell_radius_deg
from skytables.functions.vectors import dot, grid_vectors, normal, unit_vectors
from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# An edge's shadow is the region it occludes from an anchor, stored as three plane normals. A point is in the
# shadow if its unit vector has a dot product >= 0 with ``first`` and < 0 with both ``last`` and ``edge``.
SHADOW_FIELDS = [
    f"{plane}_{axis}" for plane in ("first", "last", "edge") for axis in "xyz"
]
COVER_COLUMNS = f"""cell_order int, cell long, anchor_inside boolean,
                    shadows array<struct<{', '.join(f'{name} double' for name in SHADOW_FIELDS)}>>"""

# Anchor position within a cell. Offset from the centre to avoid edges along meridians and the equator.
_ANCHOR_OFFSET = (0.4714045207910317, 0.5235987755982988)

# Upper bound, in radians, on the distance from a base cell's anchor to any point in the cell.
_BASE_CELL_REACH = 1.1 * np.radians(cell_radius_deg(0))

# Cells over the edge limit are subdivided past the requested order, up to ``_MAX_COVER_ORDER``.
_MAX_EDGES_PER_CELL = 16
_MAX_COVER_ORDER = 24

# Minimum target size of a boundary cell as a fraction of the perimeter. Limits refinement of thin polygons.
_MIN_BOUNDARY_FRACTION = 1 / 1024

_POLYGONS_PER_BATCH = 256


@dataclass(frozen=True)
class _Edges:
    """Great-circle arcs from ``start`` to ``end`` with their ``ring`` and ``polygon`` indices, sorted by polygon."""

    start: np.ndarray
    end: np.ndarray
    ring: np.ndarray
    polygon: np.ndarray

    def come_near(
        self, edge_idx: np.ndarray, points: np.ndarray, radius: float
    ) -> np.ndarray:
        """Return a mask of edges within ``radius`` radians of their paired point, with a few false positives."""
        start = self.start[edge_idx]
        end = self.end[edge_idx]
        pole, midpoint = normal(start, end), start + end
        midpoint /= np.sqrt(dot(midpoint, midpoint))[:, None]
        near_plane = np.abs(dot(pole, points - start)) <= radius * np.sqrt(
            dot(pole, pole)
        )
        return near_plane & (
            np.linalg.norm(points - midpoint, axis=1)
            <= np.linalg.norm(start - midpoint, axis=1) + radius
        )

    def shadows(self, edge_idx: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Compute the ``SHADOW_FIELDS`` plane normals for each edge and its paired anchor."""
        start = self.start[edge_idx]
        end = self.end[edge_idx]
        anchor_on_left = (dot(normal(start, end), anchors - start) > 0)[:, None]
        first = np.where(anchor_on_left, start, end)
        last = np.where(anchor_on_left, end, start)
        return np.hstack(
            [normal(anchors, first), normal(anchors, last), normal(first, last)]
        )

    def areas_without(self, point: np.ndarray) -> np.ndarray:
        """Compute the area on the side of each ring that excludes ``point``, using a triangle fan from its antipode."""
        start, end = self.start - point, self.end - point
        return np.abs(
            np.bincount(
                self.ring,
                2 * np.arctan2(np.cross(start, end - start) @ point, dot(start, end)),
            )
        )


def cover_batches(
    batches: Iterator[pa.RecordBatch], finest_order: int
) -> Iterator[pa.RecordBatch]:
    """Map batches of ``polygon_id`` and ``rings`` to batches of ``polygon_id`` and ``COVER_COLUMNS``."""
    for batch in batches:
        for offset in range(0, batch.num_rows, _POLYGONS_PER_BATCH):
            chunk = batch.slice(offset, _POLYGONS_PER_BATCH)
            for polygon_idx, columns in _iter_cover_cells(
                _extract_edges(chunk["rings"]), chunk.num_rows, finest_order
            ):
                yield pa.record_batch(
                    {"polygon_id": chunk["polygon_id"].take(polygon_idx), **columns}
                )


def _extract_edges(polygons: pa.ListArray) -> _Edges:
    rings = polygons.flatten()
    points = unit_vectors(*rings.flatten().flatten())
    ring_sizes = rings.value_lengths().to_numpy()
    ring_idx = np.repeat(np.arange(len(rings)), ring_sizes)
    ring_ends = np.cumsum(ring_sizes)
    next_idx = np.arange(1, len(points) + 1)
    next_idx[ring_ends - 1] = ring_ends - ring_sizes
    polygon_idx = np.repeat(
        np.arange(len(polygons)), polygons.value_lengths().to_numpy()
    )[ring_idx]
    has_length = (points != points[next_idx]).any(axis=1)
    return _Edges(
        points[has_length],
        points[next_idx][has_length],
        ring_idx[has_length],
        polygon_idx[has_length],
    )


def _iter_cover_cells(
    edges: _Edges, n_polygons: int, finest_order: int
) -> Iterator[tuple[np.ndarray, dict]]:
    """Yield the finalised cells at each order. ``cell_idx`` and ``edge_idx`` pair active cells with their edges."""
    polygon_idx, cell = np.divmod(np.arange(12 * n_polygons), 12)
    x, y = np.zeros((2, len(cell)), np.int64)
    anchors = grid_vectors(cell, x + _ANCHOR_OFFSET[0], y + _ANCHOR_OFFSET[1], 0)
    inside, target_radius = _init_cover(edges, anchors[:12], n_polygons)
    edge_idx, face = np.divmod(np.arange(12 * len(edges.ring)), 12)
    cell_idx = 12 * edges.polygon[edge_idx] + face

    for order in range(_MAX_COVER_ORDER + 1):
        radius = _BASE_CELL_REACH / 2**order
        is_near = edges.come_near(edge_idx, anchors[cell_idx], radius)
        cell_idx = cell_idx[is_near]
        edge_idx = edge_idx[is_near]
        n_edges = np.bincount(cell_idx, minlength=len(cell))
        in_cover = inside | (n_edges > 0)
        is_refined = (
            (radius <= target_radius[polygon_idx]) | (order >= finest_order)
        ) & (n_edges <= _MAX_EDGES_PER_CELL)
        # Emit only even orders, since each order in use costs one lookup per catalog row.
        is_leaf = (
            in_cover
            & ((n_edges == 0) | is_refined | (order == _MAX_COVER_ORDER))
            & (order % 2 == 0)
        )
        if is_leaf.any():
            leaf_pairs = np.flatnonzero(is_leaf[cell_idx])
            leaf_pairs = leaf_pairs[np.argsort(cell_idx[leaf_pairs], kind="stable")]
            shadows = pa.StructArray.from_arrays(
                edges.shadows(edge_idx[leaf_pairs], anchors[cell_idx[leaf_pairs]]).T,
                SHADOW_FIELDS,
            )
            yield polygon_idx[is_leaf], {
                "cell_order": np.full(is_leaf.sum(), order, np.int32),
                "cell": cell[is_leaf],
                "anchor_inside": inside[is_leaf],
                "shadows": pa.ListArray.from_arrays(
                    np.append(0, np.cumsum(n_edges[is_leaf])).astype(np.int32), shadows
                ),
            }

        should_split = in_cover & ~is_leaf
        if not should_split.any():
            return
        cell_idx, edge_idx = (
            cell_idx[should_split[cell_idx]],
            edge_idx[should_split[cell_idx]],
        )
        first_normal, last_normal, edge_normal = np.hsplit(
            np.repeat(edges.shadows(edge_idx, anchors[cell_idx]), 4, axis=0), 3
        )
        cell_idx = (
            4 * (np.cumsum(should_split) - 1)[cell_idx, None] + np.arange(4)
        ).ravel()
        edge_idx = np.repeat(edge_idx, 4)
        parent = np.repeat(np.flatnonzero(should_split), 4)
        quadrant = np.tile(np.arange(4), should_split.sum())
        polygon_idx = polygon_idx[parent]
        cell = 4 * cell[parent] + quadrant
        x = 2 * x[parent] + (quadrant & 1)
        y = 2 * y[parent] + (quadrant >> 1)
        anchors = grid_vectors(
            cell >> 2 * (order + 1),
            x + _ANCHOR_OFFSET[0],
            y + _ANCHOR_OFFSET[1],
            order + 1,
        )
        points = anchors[cell_idx]
        crossed = (
            (dot(first_normal, points) >= 0)
            & (dot(last_normal, points) < 0)
            & (dot(edge_normal, points) < 0)
        )
        inside = inside[parent] ^ (
            np.bincount(cell_idx[crossed], minlength=len(cell)) % 2 == 1
        )


def _init_cover(
    edges: _Edges, base_anchors: np.ndarray, n_polygons: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each polygon's base anchor containment flags and a boundary cell radius that adds little excess area."""
    opposite_areas = np.array([edges.areas_without(anchor) for anchor in base_anchors])
    ring_to_polygon = np.zeros(opposite_areas.shape[1], np.int64)
    ring_to_polygon[edges.ring] = edges.polygon
    depths = np.array(
        [
            np.bincount(ring_to_polygon[areas > 2 * np.pi], minlength=n_polygons)
            for areas in opposite_areas
        ]
    )
    area = np.bincount(
        ring_to_polygon,
        np.minimum(opposite_areas[0], 4 * np.pi - opposite_areas[0]),
        n_polygons,
    )
    perimeter = np.bincount(
        edges.polygon, np.linalg.norm(edges.end - edges.start, axis=1), n_polygons
    )
    return (depths.T % 2 == 1).ravel(), np.maximum(
        area / np.maximum(perimeter, 1e-300), _MIN_BOUNDARY_FRACTION * perimeter
    )
