"""Test footprints and cell set operations against explicit sets of leaf cells."""

import math
from collections import Counter

import numpy as np
import pytest

from skytables.operators import cells, footprint, regions
from skytables.queries import footprints
from skytables.queries import plain_sql as sql
from tests import brute_force as brute
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows

# Order-2 cell IDs for a 59-row catalog.
SMALL_CATALOG = [
    *range(7),
    9,
    *range(11, 32),
    38,
    *range(48, 70),
    0,
    3,
    3,
    3,
    6,
    11,
    16,
]

CELL_SET_SCHEMA = "cell_order int, cell long"
INVALID_CELLS = [(None, 1), (3, None), (-1, 0), (32768, 5), (0, 12), (2, -1)]


def random_cells(seed, orders, n, centre_pix):
    """Sample cells of the given orders near order-15 ``centre_pix`` to produce nested, duplicate and sibling cells."""
    rng = np.random.default_rng(seed)
    max_offset = 2 * 4 ** (15 - min(orders))
    samples = zip(
        rng.choice(orders, n).tolist(),
        rng.integers(centre_pix - max_offset, centre_pix + max_offset, n).tolist(),
    )
    return [(order, pix >> 2 * (15 - order)) for order, pix in samples]


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_small_catalog_matches_hand_computed_results(spark, n_partitions):
    indexed_df = brute.table(spark, "pix long", zip(SMALL_CATALOG)).repartition(
        n_partitions
    )
    histogram_df = cells.flag_complete_cells(
        cells.quadrant_histogram(indexed_df, [0], from_order=2)
    ).drop("parent_order")
    assert sorted(collect_rows(histogram_df)) == [
        (0, 8, 4, 3, 4, True),
        (1, 5, 4, 4, 4, True),
        (2, 0, 1, 0, 0, False),
        (3, 4, 4, 4, 4, True),
        (4, 4, 2, 0, 0, False),
    ]
    merged_df = footprint.footprint(indexed_df, 2, from_order=2)
    assert sorted(collect_rows(merged_df))[:5] == [
        (0, 1, 17),
        (0, 3, 16),
        (1, 0, 8),
        (1, 3, 4),
        (1, 16, 4),
    ]
    assert sorted(collect_rows(footprint.footprint_level_counts(merged_df))) == [
        (0, 2, 33),
        (1, 3, 16),
        (2, 8, 10),
    ]


def test_merge_step_requires_four_distinct_children(spark):
    indexed_df = brute.table(spark, "pix long", zip([*range(1, 25), *range(2, 7)]))
    promoted_counts = Counter(
        collect_rows(footprint.promote_sources(indexed_df, 1, from_order=2), "cell")
    )
    assert promoted_counts == {(1,): 7, (2,): 4, (3,): 4, (4,): 4, (5,): 4}


def test_full_sky_merges_into_base_cells(spark):
    merged_df = footprint.footprint(spark.range(192).toDF("pix"), 2, from_order=2)
    assert sorted(collect_rows(merged_df)) == [(0, cell, 16) for cell in range(12)]


@pytest.mark.parametrize(("levels_per_tile", "min_order"), [(10, 0), (2, 0), (1, 2)])
def test_cells_merge_across_tile_boundaries(
    spark, monkeypatch, levels_per_tile, min_order
):
    monkeypatch.setattr("skytables.functions.healpix.LEVELS_PER_TILE", levels_per_tile)
    leaves = sorted(
        {
            *range(1000, 2400),
            *np.random.default_rng(1).integers(4000, 4400, 900).tolist(),
        }
    )
    indexed_df = brute.table(spark, "pix long", zip(leaves))
    expected = brute.merged(leaves, 5, min_order)
    merged_df = footprint.footprint(indexed_df, 5, min_order, from_order=5)
    assert sorted(collect_rows(merged_df)) == [
        (order, cell, 4 ** (5 - order)) for order, cell in expected
    ]
    assigned = collect_rows(
        footprint.assign_footprint_cells(indexed_df, 5, min_order, from_order=5)
    )
    assert sorted(assigned) == sorted(
        (leaf, *cell)
        for cell in expected
        for leaf in brute.expand_to_leaf_cells([cell], 5)
    )
    ranges = sorted(
        collect_rows(
            footprint.footprint_ranges(
                indexed_df.selectExpr("pix AS cell", "1L AS n"), 5, "n", 5
            )
        )
    )
    assert [
        leaf for first, last, _ in ranges for leaf in range(first, last + 1)
    ] == leaves
    assert all(
        n == last - first + 1 and last + 1 not in leaves for first, last, n in ranges
    )


def test_outside_masks_handles_every_order(spark, either_plan):
    masks = [
        (order, (order % 12) * 4**order + (4**order - 1 if order > 11 else 0))
        for order in range(16)
    ]
    bounds = [
        bound << 2 * (15 - order) for order, cell in masks for bound in (cell, cell + 1)
    ]
    pixels = [
        bound + offset
        for bound in bounds
        for offset in (-1, 0, 0)
        if bound + offset >= 0
    ]
    unmasked_df = regions.outside_masks(
        brute.table(spark, "pix long", zip(pixels)),
        brute.table(spark, CELL_SET_SCHEMA, masks + masks),
    )
    expected = [
        (pix,)
        for pix in pixels
        if not any(pix >> 2 * (15 - order) == cell for order, cell in masks)
    ]
    assert sorted(collect_rows(unmasked_df)) == sorted(expected)


def test_outside_masks_handles_many_fine_masks_in_one_cell(spark, either_plan):
    masks_df = brute.table(
        spark, CELL_SET_SCHEMA, [(15, cell) for cell in range(0, 1024, 2)]
    )
    unmasked_df = regions.outside_masks(
        brute.table(spark, "pix long", zip([*range(1030)] * 2)), masks_df
    )
    assert_same_rows(
        collect_rows(unmasked_df),
        [(pix,) for pix in range(1030) if pix % 2 or pix >= 1024] * 2,
    )


def test_footprint_minus_masks_query(spark, data_dir):
    masks = set(
        fetch_sql_rows(
            data_dir, f"SELECT cell_order, cell FROM {sql.REGIONS} WHERE is_mask"
        )
    )
    covered = fetch_sql_rows(
        data_dir, f"SELECT DISTINCT 10, pix >> 10 FROM {sql.DETECTION_ROWS}"
    )
    unmasked_cells = [
        (10, cell)
        for _, cell in covered
        if not any((k, cell >> 2 * (10 - k)) in masks for k in range(11))
    ]
    remaining_leaves = brute.expand_to_leaf_cells(
        unmasked_cells, 15
    ) - brute.expand_to_leaf_cells([mask for mask in masks if mask[0] > 10], 15)
    assert sorted(
        collect_rows(footprints.footprint_minus_masks(spark, data_dir))
    ) == brute.merged(remaining_leaves, 15)


def assert_valid_cover(cover, counts, max_cells):
    assert len(cover) <= max_cells
    expected_counts = Counter()
    for leaf, count in counts.items():
        [covering_cell] = [
            (order, cell)
            for order, cell, _ in cover
            if leaf >> 2 * (10 - order) == cell
        ]
        expected_counts[covering_cell] += count
    assert expected_counts == {(order, cell): count for order, cell, count in cover}
    cells_per_order = [
        len({leaf >> 2 * (10 - order) for leaf in counts}) for order in range(11)
    ]
    single_order_area = min(
        n_cells / 4**order
        for order, n_cells in enumerate(cells_per_order)
        if n_cells <= max_cells
    )
    assert sum(1 / 4**order for order, _, _ in cover) <= single_order_area


@pytest.mark.parametrize("max_cells", [12, 40, 150])
def test_footprint_within_budget_preserves_coverage(spark, max_cells):
    rng = np.random.default_rng(max_cells)
    counts = Counter(
        [
            *rng.integers(12 * 4**10, size=60).tolist(),
            *rng.integers(5000, 6000, 400).tolist(),
        ]
    )
    leaves_df = brute.table(spark, "cell long, n long", counts.items())
    assert_valid_cover(
        collect_rows(footprint.footprint_within_budget(leaves_df, 10, "n", max_cells)),
        counts,
        max_cells,
    )


def test_footprint_within_budget_query(spark, larger_data_dir):
    counts = dict(
        fetch_sql_rows(
            larger_data_dir,
            f"SELECT pix >> 10, count(*) FROM {sql.DISTINCT_DETECTIONS} GROUP BY 1",
        )
    )
    assert_valid_cover(
        collect_rows(footprints.footprint_within_budget(spark, larger_data_dir)),
        counts,
        1000,
    )
