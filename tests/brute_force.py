"""Brute-force reference implementations and small synthetic catalogs for tests."""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BELT_EDGE_DEG = math.degrees(math.asin(2 / 3))

# Both poles, RA 0, vertices shared by three and by four base cells, a polar cell boundary and an ordinary position.
EDGE_CASE_POSITIONS = [
    (0, 90),
    (0, -90),
    (0, 10),
    (0, 75),
    (90, BELT_EDGE_DEG),
    (45, 0),
    (180, -60),
    (123.4, 23.4),
]

INVALID_POSITIONS = [
    (None, 1.0),
    (1.0, None),
    (math.nan, 1.0),
    (1.0, math.nan),
    (-0.1, 0.0),
    (360.1, 0.0),
    (5.0, -9999.0),
]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def catalog(
    spark: SparkSession, id_col: str, points: np.ndarray, repeats: int = 0
) -> DataFrame:
    """Build a catalog of ``points`` and invalid positions with sequential IDs, duplicating the first ``repeats`` rows."""
    rows = [
        (row_id, *position)
        for row_id, position in enumerate([*points.tolist(), *INVALID_POSITIONS])
    ]
    return table(
        spark, f"{id_col} long, ra_deg double, dec_deg double", rows + rows[:repeats]
    )


def vectors(points: np.ndarray) -> np.ndarray:
    """Convert (ra, dec) rows to unit vectors."""
    ra, dec = np.radians(np.asarray(points, dtype=float)).T
    return np.column_stack(
        [np.cos(dec) * np.cos(ra), np.cos(dec) * np.sin(ra), np.sin(dec)]
    )


def vectors_to_positions(directions: np.ndarray) -> np.ndarray:
    """Convert direction vectors to (ra, dec) rows."""
    x, y, z = directions.T
    return np.column_stack(
        [np.degrees(np.arctan2(y, x)) % 360, np.degrees(np.arctan2(z, np.hypot(x, y)))]
    )


def sample_gaussian_clusters(
    rng: np.random.Generator, centres: Iterable, cluster_size: int, sigma_deg: float
) -> np.ndarray:
    """Sample a Gaussian cluster of points around each centre."""
    means = np.repeat(vectors(centres), cluster_size, axis=0)
    return vectors_to_positions(
        means + rng.normal(0, math.radians(sigma_deg), means.shape)
    )


def sample_uniform_sky(rng: np.random.Generator, n: int) -> np.ndarray:
    """Sample ``n`` points uniformly on the sphere."""
    return vectors_to_positions(rng.normal(size=(n, 3)))


def pairwise_separations(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the angular separation in degrees between every point in ``a`` and every point in ``b``."""
    u, v = vectors(a)[:, None], vectors(b)[None]
    return np.degrees(
        2 * np.arctan2(np.linalg.norm(u - v, axis=2), np.linalg.norm(u + v, axis=2))
    )


def mask_to_pairs(mask: np.ndarray) -> list[tuple[int, int]]:
    """Return the sorted (row, column) indices of the true entries in a boolean matrix."""
    return [tuple(pair) for pair in np.argwhere(mask).tolist()]


def label_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def cell_offset_positions(
    order: int, cell: int, offsets: Iterable[tuple[float, float]]
) -> np.ndarray:
    """Convert offsets within a cell to sky positions by descending the quadtree in the planar HEALPix projection.

    Cells are diamonds in this projection. Offset (0, 0) is the centre and (1, 0) is the east corner.
    """
    face = cell >> 2 * order
    east, north, half_width = (
        90 * (face % 4) + (0 if face // 4 == 1 else 45),
        45 - 45 * (face // 4),
        45.0,
    )
    for level in reversed(range(order)):
        half_width /= 2
        step_east, step_north = [(0, -1), (1, 0), (-1, 0), (0, 1)][
            cell >> 2 * level & 3
        ]
        east, north = east + step_east * half_width, north + step_north * half_width
    points = []
    for x, y in (
        (east + dx * half_width, north + dy * half_width) for dx, dy in offsets
    ):
        if abs(y) <= 45:
            points.append((x % 360, math.degrees(math.asin(y / 67.5))))
        else:
            polar_scale = 2 - abs(y) / 45
            meridian = 90 * (face % 4) + 45
            dec = math.copysign(
                90 - math.degrees(2 * math.asin(polar_scale / math.sqrt(6))), y
            )
            points.append(
                (meridian + ((x - meridian) / polar_scale if polar_scale else 0), dec)
            )
    return np.array(points)


def cell_centres(order: int, cells: Iterable[int]) -> np.ndarray:
    """Return the centre of each cell."""
    return np.vstack([cell_offset_positions(order, cell, [(0, 0)]) for cell in cells])


def cell_corners(order: int, cell: int) -> np.ndarray:
    """Return the four corners of a cell."""
    return cell_offset_positions(order, cell, [(0, -1), (1, 0), (0, 1), (-1, 0)])


def count_shared_corners(
    order: int, cells: Iterable[int]
) -> dict[tuple[int, int], int]:
    """Count the corners shared by each pair of adjacent cells: two if they share an edge, otherwise one."""
    cells_by_corner: dict[tuple, list[int]] = {}
    for cell in cells:
        for corner in np.round(
            vectors(cell_corners(order, cell)) * math.pi, 8
        ).tolist():
            cells_by_corner.setdefault(tuple(corner), []).append(cell)
    counts: dict[tuple[int, int], int] = {}
    for pair in (
        (a, b)
        for adjacent in cells_by_corner.values()
        for a in adjacent
        for b in adjacent
        if a != b
    ):
        counts[pair] = counts.get(pair, 0) + 1
    return counts


def expand_to_leaf_cells(cells: Iterable[tuple[int, int]], leaf_order: int) -> set[int]:
    """Expand (order, cell) pairs to all their descendants at ``leaf_order``."""
    sizes = ((cell, 4 ** (leaf_order - order)) for order, cell in cells)
    return {
        leaf for cell, size in sizes for leaf in range(cell * size, (cell + 1) * size)
    }


def merged(
    leaves: Iterable[int], leaf_order: int, min_order: int = 0
) -> list[tuple[int, int]]:
    """Merge leaf cells one order at a time and return the sorted footprint."""
    footprint, current_cells = [], set(leaves)
    for order in range(leaf_order, min_order, -1):
        parents = {
            cell // 4
            for cell in current_cells
            if all(cell // 4 * 4 + quadrant in current_cells for quadrant in range(4))
        }
        footprint += [
            (order, cell) for cell in current_cells if cell // 4 not in parents
        ]
        current_cells = parents
    return sorted(footprint + [(min_order, cell) for cell in current_cells])
