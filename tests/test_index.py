"""Test the HEALPix grid and the catalog indexing operators."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from skytables.functions import healpix
from skytables.operators import index
from skytables.operators.islands import cell_sides
from skytables.plans.stages import derive_columns
from skytables.queries import indexing
from skytables.queries import plain_sql as sql
from tests import brute_force as brute
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows

# (ra, dec, order-15 cell) for a typical position, both poles, both polar caps and either side of ra 0.
KNOWN_CELLS = [
    (353.787764, -0.095083, 4925524131),
    (0.0, 90.0, 1073741823),
    (0.0, -90.0, 8589934592),
    (45.0, 60.0, 859782384),
    (200.0, -60.0, 10933371618),
    (359.999999, 0.001, 5100273664),
    (0.000001, 0.001, 5100273664),
    (360.0, 0.001, 5100273664),
]

# (phi, theta, order-4 cell) reference values from the standard HEALPix library.
KNOWN_ANGLES = [
    (0.3601450701050618, 1.5874289965420452, 1125),
    (0.18082391104499088, 1.58617386963976, 1123),
    (0.47050725285909084, 1.5789050249842687, 1114),
    (0.32655967199906594, 1.579745990452854, 1125),
    (6.071633457316581, 1.5865394497965875, 1171),
]


@st.composite
def any_cell(draw):
    order = draw(st.integers(0, 24))
    return order, draw(st.integers(0, healpix.cell_count(order) - 1))


def test_known_positions_map_to_expected_cells(spark):
    df = brute.table(spark, "ra_deg double, dec_deg double, known long", KNOWN_CELLS)
    assert collect_rows(index.with_pixel(df), "pix") == collect_rows(df, "known")


def test_find_misindexed_rows_returns_only_mismatches(spark):
    df = brute.table(
        spark,
        "phi double, theta double, pix long",
        [*KNOWN_ANGLES, (*KNOWN_ANGLES[0][:2], 7)],
    )
    assert collect_rows(
        index.find_misindexed_rows(df, from_order=4), "pix", "true_pix"
    ) == [(7, 1125)]


@pytest.mark.parametrize("order", [0, 1, 2, 5, 15, 17, 29])
def test_interior_points_map_to_containing_cell(spark, order):
    rng = np.random.default_rng(order)
    face_boundary_cells = [
        face * 4**order + offset for face in range(12) for offset in (0, 4**order - 1)
    ]
    cells = (
        face_boundary_cells + rng.integers(healpix.cell_count(order), size=300).tolist()
    )
    offsets = [(0, 0), (0.9, 0), (-0.9, 0), (0, 0.9), (0, -0.9)]
    rows = [
        (cell, *point)
        for cell in cells
        for point in brute.cell_offset_positions(order, cell, offsets).tolist()
    ]
    indexed_df = index.with_pixel(
        brute.table(spark, "cell long, ra_deg double, dec_deg double", rows), order
    )
    assert collect_rows(indexed_df, "pix") == [(cell,) for cell, _, _ in rows]


def test_cells_are_equal_area_and_nested(spark):
    points_df = brute.catalog(
        spark, "id", brute.sample_uniform_sky(np.random.default_rng(1), 48_000)
    )
    rows = collect_rows(
        index.degrade_catalog(
            index.with_pixel(index.with_pixel(points_df), 1, "direct"), 1
        ),
        "cell",
        "direct",
    )
    assert all(degraded == direct for degraded, direct in rows)
    assert len(Counter(rows)) == 48 and all(
        850 < count < 1150 for count in Counter(rows).values()
    )


@pytest.mark.parametrize("order", [0, 3, 20])
def test_cell_centres(spark, order):
    cells = (
        np.random.default_rng(2).integers(healpix.cell_count(order), size=200).tolist()
    )
    stages = [
        *healpix.grid_stages("cell", order),
        *healpix.position_stages("_face", "_x + 0.5D", "_y + 0.5D", order),
    ]
    centres_df = derive_columns(
        brute.table(spark, "cell long", zip(cells)), stages, ra="_ra", dec="_dec"
    )
    assert np.allclose(
        brute.vectors(collect_rows(centres_df, "ra", "dec")),
        brute.vectors(brute.cell_centres(order, cells)),
        0,
        1e-12,
    )


@pytest.mark.parametrize("order", [0, 1, 3])
def test_neighbours_share_an_edge(spark, order):
    cells = range(healpix.cell_count(order))
    actual = collect_rows(
        cell_sides(brute.table(spark, "cell long", zip(cells)), order),
        "cell",
        "neighbour",
    )
    assert sorted(actual) == sorted(
        pair
        for pair, count in brute.count_shared_corners(order, cells).items()
        if count == 2
    )


@given(any_cell())
def test_radius_and_declination_bounds_hold(order_and_cell):
    order, cell = order_and_cell
    corners = brute.cell_corners(order, cell)
    assert brute.pairwise_separations(
        brute.cell_centres(order, [cell]), corners
    ).max() <= healpix.cell_radius_deg(order)
    assert healpix.declination_range(cell, order) == pytest.approx(
        (corners[:, 1].min(), corners[:, 1].max()), abs=1e-10
    )


@pytest.mark.parametrize("order", [0, 1, 4, 10, 20])
def test_radius_bound_holds_for_most_elongated_cells(order):
    top_of_belt = 5 * 4**order - 1
    west_corner_of_cap = 2 * (4**order - 1) // 3
    for cell in (top_of_belt, west_corner_of_cap):
        radius_deg = brute.pairwise_separations(
            brute.cell_centres(order, [cell]), brute.cell_corners(order, cell)
        ).max()
        assert radius_deg <= healpix.cell_radius_deg(order)


def test_invalid_positions_are_retained_with_null_angles_and_cell(spark):
    df = brute.catalog(spark, "id", np.array([[360.0, 0.0]]))
    valid_row, *invalid_rows = sorted(
        collect_rows(index.index_catalog(df), "id", "phi", "theta", "pix")
    )
    assert valid_row[1:3] == (2 * math.pi, math.pi / 2)
    assert [row[1:] for row in invalid_rows] == [(None, None, None)] * len(
        brute.INVALID_POSITIONS
    )
    assert index.filter_invalid_positions(df).count() == len(brute.INVALID_POSITIONS)


def test_ancestors_and_quadrants(spark):
    df = brute.table(spark, "pix long", [(4988168485,)])
    assert collect_rows(
        index.with_ancestors(df, (0, 1, 2, 5)), "ancestors", "cell_path"
    ) == [([4, 18, 74, 4757], "4/18/74/4757")]
    assert collect_rows(index.with_parent_quadrant(df, 1), "parent", "quadrant") == [
        (18, 2)
    ]


@pytest.mark.parametrize(
    ("cell", "order"), [(0, 0), (4, 0), (15, 2), (128, 2), (77, 2)]
)
def test_select_cell_with_and_without_stored_index(spark, cell, order):
    points_df = brute.catalog(
        spark,
        "id",
        np.vstack(
            [
                brute.sample_uniform_sky(np.random.default_rng(3), 3000),
                brute.EDGE_CASE_POSITIONS,
            ]
        ),
    )
    indexed_df = index.with_pixel(points_df)
    expected = sorted(
        row
        for row in collect_rows(indexed_df, "id", "pix")
        if row[1] >> 2 * (15 - order) == cell
    )
    assert expected
    for df in (points_df, indexed_df):
        assert (
            sorted(collect_rows(index.select_cell(df, cell, order), "id", "pix"))
            == expected
        )


def test_out_of_range_order_or_cell_raises_value_error(spark):
    df = brute.table(spark, "pix long", [(1,)])
    for invalid_call in (
        lambda: index.degrade_catalog(df, 16),
        lambda: index.with_parent_quadrant(df, 15),
        lambda: index.select_cell(df, 12, 0),
    ):
        with pytest.raises(ValueError):
            invalid_call()


def test_valid_lines_get_unique_source_ids(spark, data_dir):
    rows = collect_rows(
        indexing.with_source_id(spark, data_dir),
        "source_id",
        "line_id",
        "pix",
        "phi",
        "theta",
    )
    assert len({row[0] for row in rows}) == len(rows)
    assert_same_rows(
        [row[1:] for row in rows],
        fetch_sql_rows(
            data_dir, f"SELECT line_id, pix, phi, theta FROM {sql.INFRARED_INDEXED}"
        ),
    )
