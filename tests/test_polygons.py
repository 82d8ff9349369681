"""Test polygon search against ray casting on each polygon's tangent plane."""

import math

import numpy as np
import pytest

from skytables.operators import polygons
from skytables.operators.polygons import polygon_cells, polygon_search
from tests import brute_force as brute
from tests.compare import collect_rows

SCHEMA = "polygon_id long, rings array<array<struct<ra_deg double, dec_deg double>>>"


def create_polygons_df(spark, shapes):
    def to_vertex_dicts(ring):
        return [dict(zip(("ra_deg", "dec_deg"), vertex)) for vertex in ring]

    return brute.table(
        spark,
        SCHEMA,
        [
            (n, rings and [*map(to_vertex_dicts, rings)])
            for n, rings in enumerate(shapes)
        ],
    )


def frame_at(centre):
    """Return the two tangent-plane axes and the unit normal at a sky position."""
    normal = brute.vectors([centre])[0]
    x_axis = np.cross(normal, [0.3, 0.5, 0.8])
    x_axis /= np.linalg.norm(x_axis)
    return np.array([x_axis, np.cross(normal, x_axis), normal])


def generate_irregular_ring(rng, n_vertices, min_radius, max_radius, centre=(0, 0)):
    angles = (
        (np.arange(n_vertices) + 0.5 * rng.random(n_vertices))
        * 2
        * np.pi
        / n_vertices
        * rng.choice([-1, 1])
    )
    return centre + np.column_stack([np.cos(angles), np.sin(angles)]) * rng.uniform(
        min_radius, max_radius, (n_vertices, 1)
    )


def project_to_sky(plane_points, frame):
    return brute.vectors_to_positions(
        np.column_stack([plane_points, np.ones(len(plane_points))]) @ frame
    )


def ray_casting(points, frame, rings):
    local_xyz = brute.vectors(points) @ frame.T
    x = local_xyz[:, 0] / local_xyz[:, 2]
    y = local_xyz[:, 1] / local_xyz[:, 2]
    inside = np.zeros(len(points), bool)
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, np.roll(ring, 1, axis=0)):
            inside ^= ((y1 > y) != (y2 > y)) & (
                x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
            )
    return inside & (local_xyz[:, 2] > 0)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_concave_polygons_with_holes_across_scales_and_edge_case_positions(
    spark, setting, broadcast_limit
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rng, shapes = np.random.default_rng(1), []
    point_sets = [
        brute.sample_uniform_sky(rng, 500),
        np.array(brute.EDGE_CASE_POSITIONS),
        np.array([[360.0, 10.0]]),
    ]
    for frame in map(frame_at, brute.EDGE_CASE_POSITIONS):
        for scale, n_vertices in ((1e-7, 12), (1e-3, 400), (4.0, 25)):
            holes = [
                generate_irregular_ring(rng, 5, 0.05, 0.15, (centre_x, 0))
                for centre_x in (-0.2, 0.2)
            ]
            shapes.append(
                (
                    frame,
                    [
                        scale * ring
                        for ring in (
                            generate_irregular_ring(rng, n_vertices, 0.5, 1),
                            *holes,
                        )
                    ],
                )
            )
            point_sets.append(
                project_to_sky(scale * rng.normal(0, 0.5, (150, 2)), frame)
            )
    points = np.vstack(point_sets)
    polygons_df = create_polygons_df(
        spark,
        [
            [project_to_sky(ring, frame).tolist() for ring in rings]
            for frame, rings in shapes
        ],
    )
    actual = collect_rows(
        polygon_search(polygons_df, brute.catalog(spark, "cell", points)),
        "polygon_id",
        "cell",
    )
    assert sorted(actual) == brute.mask_to_pairs(
        np.array([ray_casting(points, *shape) for shape in shapes])
    )


def test_grid_aligned_edges_closed_rings_and_invalid_polygons(spark):
    octant = [(0, 0), (90, 0), (0, 90)]
    invalid = [
        None,
        [],
        [octant[:2]],
        [octant, []],
        [[*octant, (math.nan, 0)]],
        [[*octant, (None, 0)]],
        [[(5, 5)] * 3],
    ]
    shapes = [
        [octant],
        [[(360, 0), (45, 90), (90, 0), (45, 0), (45, 0), (360, 0)]],
        *invalid,
    ]
    points = brute.sample_uniform_sky(np.random.default_rng(2), 3000)
    actual = collect_rows(
        polygon_search(
            create_polygons_df(spark, shapes), brute.catalog(spark, "id", points)
        ),
        "polygon_id",
        "id",
    )
    assert sorted(actual) == brute.mask_to_pairs(
        np.array([(points[:, 0] < 90) & (points[:, 1] > 0)] * 2)
    )
    assert (
        collect_rows(
            polygon_search(
                create_polygons_df(spark, []), brute.catalog(spark, "id", points)
            )
        )
        == []
    )


def test_stripe_over_180_degrees_has_tight_cover_with_few_edges_per_cell(spark):
    ra_values = np.linspace(200, 500, 3001) % 360
    stripe_df = create_polygons_df(
        spark,
        [[[*((ra, 9) for ra in ra_values), *((ra, 11) for ra in ra_values[::-1])]]],
    )
    area = 300 * math.degrees(math.sin(math.radians(11)) - math.sin(math.radians(9)))
    cells = collect_rows(polygon_cells(stripe_df), "cell_order", "is_interior")
    interior_area, cover_area = (
        sum(
            41253 / 12 / 4**order
            for order, is_interior in cells
            if is_interior or include_boundary
        )
        for include_boundary in (False, True)
    )
    assert 0 < interior_area < area < cover_area < 2.5 * area
    assert (
        polygons._build_cover(stripe_df, 12).selectExpr("max(size(shadows))").first()[0]
        <= 16
    )

    points = brute.sample_uniform_sky(np.random.default_rng(3), 20_000)
    expected = np.flatnonzero(
        (abs(points[:, 1] - 10) < 1) & (abs(points[:, 0] - 170) > 30)
    )
    assert sorted(
        collect_rows(
            polygon_search(stripe_df, brute.catalog(spark, "id", points)), "id"
        )
    ) == list(zip(expected))
