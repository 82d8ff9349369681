"""Test islands, outlines, cone covers and random points against cell-corner geometry."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from skytables.functions import healpix
from skytables.operators import cones
from skytables.operators.index import with_pixel
from skytables.operators.islands import footprint_islands
from skytables.operators.outlines import footprint_outlines
from skytables.queries import footprints, neighbourhoods
from skytables.queries import plain_sql as sql
from tests import brute_force as brute
from tests.compare import collect_rows, fetch_sql_rows


def island_labels(order, cells):
    return brute.label_components(
        cells,
        [
            pair
            for pair, count in brute.count_shared_corners(order, cells).items()
            if count == 2
        ],
    )


def expected_islands(order, counts):
    labels = island_labels(order, counts)
    return [
        (
            island,
            n_cells,
            sum(count for cell, count in counts.items() if labels[cell] == island),
        )
        for island, n_cells in sorted(Counter(labels.values()).items())
    ]


def sample_random_cells(order, fraction):
    return np.flatnonzero(
        np.random.default_rng(1).random(healpix.cell_count(order)) < fraction
    ).tolist()


def corner_keys(points):
    return [
        tuple(corner)
        for corner in np.round(brute.vectors(points) * math.pi, 8).tolist()
    ]


@pytest.mark.parametrize("filled_share", [0, 0.5, 1])
def test_islands_connect_only_edge_adjacent_cells(spark, filled_share):
    counts = {cell: cell % 3 + 1 for cell in sample_random_cells(3, filled_share)}
    islands_df = footprint_islands(
        brute.table(spark, "cell long, n long", counts.items()), 3, "n"
    )
    assert sorted(collect_rows(islands_df)) == expected_islands(3, counts)


def test_islands_and_outlines_queries(spark, data_dir):
    counts = dict(
        fetch_sql_rows(
            data_dir,
            f"SELECT pix >> 10, count(*) FROM {sql.DISTINCT_DETECTIONS} GROUP BY 1",
        )
    )
    islands = expected_islands(10, counts)
    assert (
        sorted(collect_rows(footprints.footprint_islands(spark, data_dir))) == islands
    )
    outer_rings = collect_rows(
        footprints.footprint_outlines(spark, data_dir).filter("NOT is_hole"),
        "island_id",
    )
    assert sorted(outer_rings) == [island[:1] for island in islands]


@pytest.mark.parametrize("filled_share", [0, 0.45, 0.8])
def test_unsimplified_rings_match_boundary_exactly(spark, filled_share):
    cells = sample_random_cells(3, filled_share)
    labels = island_labels(3, cells)
    edges = {}
    for cell in cells:
        corners = corner_keys(brute.cell_corners(3, cell))
        edges.update(
            dict.fromkeys(zip(corners, corners[1:] + corners[:1]), labels[cell])
        )
    boundary = sorted(
        (island, start, end)
        for (start, end), island in edges.items()
        if (end, start) not in edges
    )

    rings = footprint_outlines(
        brute.table(spark, "cell long", zip(cells)), 3, tolerance_cells=0
    ).collect()
    ring_edges = []
    for ring in rings:
        corners = corner_keys(np.column_stack([ring.ra_deg, ring.dec_deg]))
        assert (
            corners[0] == corners[-1]
            and len(set(corners)) == ring.n_corners == len(corners) - 1
        )
        ring_edges += [
            (ring.island_id, start, end) for start, end in zip(corners, corners[1:])
        ]
    assert sorted(ring_edges) == boundary
    assert sorted(ring.island_id for ring in rings if not ring.is_hole) == sorted(
        set(labels.values())
    )


@pytest.mark.parametrize("centre", [(0, -90), (0, brute.BELT_EDGE_DEG)])
def test_simplification_preserves_annulus_shape_and_hole(spark, centre):
    distances = brute.pairwise_separations(
        [centre], brute.cell_centres(5, range(healpix.cell_count(5)))
    )[0]
    cells = np.flatnonzero((distances > 12) & (distances < 30)).tolist()
    outer, hole = (
        footprint_outlines(brute.table(spark, "cell long", zip(cells)), 5)
        .orderBy("is_hole")
        .collect()
    )
    assert hole.is_hole and not outer.is_hole
    for ring, radius in ((outer, 30), (hole, 12)):
        vertices = brute.vectors(np.column_stack([ring.ra_deg, ring.dec_deg]))
        outline_points = brute.vectors_to_positions(
            np.vstack([vertices, vertices[1:] + vertices[:-1]])
        )
        assert (
            np.abs(brute.pairwise_separations([centre], outline_points) - radius).max()
            < 3
        )
        assert 5 < len(vertices) < ring.n_corners / 2


@pytest.mark.parametrize("tile_cells", [10, 1000])
def test_simplified_rings_do_not_cross_and_tiling_preserves_corner_count(
    spark, tile_cells
):
    cells = [cell for cell in sample_random_cells(5, 0.65) if cell < 2 * 4**5]
    rings = footprint_outlines(
        brute.table(spark, "cell long", zip(cells)), 5, 3.0, tile_cells
    ).collect()
    n_interior_edges = sum(
        count == 2 for count in brute.count_shared_corners(5, cells).values()
    )
    assert sum(ring.n_corners for ring in rings) == 4 * len(cells) - n_interior_edges

    vertices = [
        brute.vectors(np.column_stack([ring.ra_deg, ring.dec_deg])) for ring in rings
    ]
    starts = np.vstack([ring[:-1] for ring in vertices])
    ends = np.vstack([ring[1:] for ring in vertices])
    assert len(starts) < 0.9 * sum(ring.n_corners for ring in rings)
    normals = np.cross(starts, ends)
    straddles = np.round(normals @ starts.T, 12) * np.round(normals @ ends.T, 12) < 0
    assert not (straddles & straddles.T & (starts @ starts.T > 0)).any()


def test_random_catalog_query_samples_only_unmasked_footprint(spark, data_dir):
    pixels = [
        pix
        for (pix,) in collect_rows(footprints.random_catalog(spark, data_dir), "pix")
    ]
    cell_counts = Counter(
        cell
        for (cell,) in fetch_sql_rows(
            data_dir, f"SELECT pix >> 10 FROM {sql.DISTINCT_DETECTIONS}"
        )
    )
    masks = set(
        fetch_sql_rows(
            data_dir, f"SELECT cell_order, cell FROM {sql.REGIONS} WHERE is_mask"
        )
    )
    assert len(pixels) == cell_counts.total() and all(
        pix >> 10 in cell_counts for pix in pixels
    )
    assert masks.isdisjoint(
        (order, pix >> 2 * (15 - order)) for pix in pixels for order in range(16)
    )


def assert_tight_cover(spark, cone_rows, cover, finest_order, tolerance_deg):
    cells_by_cone = defaultdict(list)
    for cone_id, order, cell in cover:
        cells_by_cone[cone_id].append((order, cell))
    assert sorted(cells_by_cone) == sorted(cone[0] for cone in cone_rows)
    rng = np.random.default_rng(2)
    sample_points = []
    leaf_cells = {}
    for cone_id, ra, dec, radius in cone_rows:
        leaf_cells[cone_id] = brute.expand_to_leaf_cells(
            cells_by_cone[cone_id], finest_order
        )
        assert sorted(cells_by_cone[cone_id]) == brute.merged(
            leaf_cells[cone_id], finest_order
        )
        assert (
            brute.pairwise_separations(
                [(ra, dec)], brute.cell_centres(finest_order, leaf_cells[cone_id])
            ).max()
            <= radius + tolerance_deg
        )
        axis = brute.vectors([(ra, dec)])
        tangents = np.cross(axis, rng.normal(size=(600, 3)))
        angles = np.radians(radius) * np.minimum(rng.uniform(0, 2, (600, 1)), 0.999999)
        interior_xyz = axis * np.cos(angles) + tangents / np.linalg.norm(
            tangents, axis=1, keepdims=True
        ) * np.sin(angles)
        sample_points += [
            (cone_id, *point)
            for point in brute.vectors_to_positions(interior_xyz).tolist()
        ]
    indexed_df = with_pixel(
        brute.table(
            spark, "cone_id long, ra_deg double, dec_deg double", sample_points
        ),
        finest_order,
    )
    assert all(
        pix in leaf_cells[cone_id]
        for cone_id, pix in collect_rows(indexed_df, "cone_id", "pix")
    )


def test_cone_covers_at_edge_case_positions(spark):
    shapes = [
        (float(ra), float(dec), radius)
        for ra, dec in brute.EDGE_CASE_POSITIONS
        for radius in (1e-6, 2.0, 40.0)
    ]
    cone_rows = [
        (cone_id, *shape)
        for cone_id, shape in enumerate(
            [*shapes, (360.0, 5.0, 170.0), (1.0, 1.0, 180.0)]
        )
    ]
    invalid_rows = [(-1, None, 0.0, 1.0), (-2, 0.0, 0.0, 0.0), (-3, 0.0, 0.0, None)]
    cones_df = brute.table(
        spark,
        "cone_id long, ra_deg double, dec_deg double, radius_deg double",
        cone_rows + invalid_rows,
    )
    assert_tight_cover(
        spark,
        cone_rows,
        collect_rows(cones.cone_cells(cones_df, 5)),
        5,
        healpix.cell_radius_deg(5),
    )


def test_cone_cells_query(spark, data_dir):
    cone_rows = fetch_sql_rows(
        data_dir,
        f"FROM search_cones WHERE {sql.VALID_POSITION} AND radius_deg > 0 AND radius_deg <= 180",
    )
    assert_tight_cover(
        spark,
        cone_rows,
        collect_rows(neighbourhoods.cone_cells(spark, data_dir)),
        12,
        0.03,
    )
