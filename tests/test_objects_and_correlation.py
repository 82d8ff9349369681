"""Tests for object catalogs and angular correlations on small, manually verifiable inputs."""

import math

import numpy as np
import pytest

from skytables.functions.sphere import ARCSEC
from skytables.jobs.matching import publish_object_catalog
from skytables.operators import objects
from skytables.operators.correlation import angular_correlation
from tests import brute_force as brute
from tests.compare import assert_same_rows, collect_rows

DETECTIONS_SCHEMA = "detection_id long, ra_deg double, dec_deg double, err_deg double, band string, mag double"


@pytest.mark.parametrize("max_rows_per_median", [2, 100])
def test_detection_chain_across_ra_0_merges_into_one_object(
    spark, tmp_path, monkeypatch, max_rows_per_median
):
    monkeypatch.setattr(objects, "MAX_ROWS_PER_MEDIAN", max_rows_per_median)
    chain = [
        (5, 359.99997, 0, 2e-5, " G", 10),
        (3, 360, 0, 2e-5, "g", 13),
        (4, 3e-5, 0, 1e-5, "g", math.nan),
    ]
    high_error_rows = [
        (detection_id, 0.0, 0.0, 1e9, "r", mag)
        for detection_id, mag in ((6, 1.0), (7, 2.0), (8, 9.0))
    ]
    rows = [
        *chain,
        chain[0],
        *high_error_rows,
        (1, 50.0, 5.0, None, None, 7.0),
        (2, None, 0.0, 1.0, "g", 1.0),
    ]
    sources = brute.catalog(
        spark, "source_id", np.array([[359.99999, 0.0], [3e-5, 0.0], [3e-5, 0.0]])
    )
    result = publish_object_catalog(
        sources, brute.table(spark, DETECTIONS_SCHEMA, rows), str(tmp_path)
    )
    assert_same_rows(
        collect_rows(
            result.rows,
            "object_id",
            "n_detections",
            "ra_deg",
            "dec_deg",
            "source_id",
            "mag_g",
            "mag_r",
            "mag_z",
        ),
        [
            (1, 1, 50.0, 5.0, None, None, None, None),
            (3, 6, 1.5e-5, 0.0, 1, 11.5, 2.0, None),
        ],
    )
    members = collect_rows(
        spark.read.parquet(f"{tmp_path}/members"), "detection_id", "object_id"
    )
    assert dict(members) == {1: 1} | dict.fromkeys(range(3, 9), 3)
    assert spark.read.parquet(f"{tmp_path}/rejected/detections").count() == 1


def test_correlation_agrees_with_brute_force_grid_estimate(spark):
    rng = np.random.default_rng(1)
    bin_edges = [30, 60, 120, 240]
    # The corner cell of each of the four base cells that meet at RA 45 on the equator.
    cells = [
        0,
        4 * 4**10 + (4**10 - 1) // 3,
        5 * 4**10 + 2 * (4**10 - 1) // 3,
        9 * 4**10 - 1,
    ]

    def map_to_cell_positions(cell, unit_coords):
        return brute.cell_offset_positions(
            10, cell, [(u - v, u + v - 1) for u, v in unit_coords]
        )

    def count_pairs_by_bin(points):
        return (
            np.histogram(
                brute.pairwise_separations(*[np.vstack(points)] * 2) / ARCSEC, bin_edges
            )[0]
            / 2
        )

    data_points = [
        map_to_cell_positions(cell, rng.random((40 + 10 * n, 2)) ** (1 + n / 2))
        for n, cell in enumerate(cells)
    ]
    grid_points = [
        map_to_cell_positions(
            cell, [((n + 0.5) / 610, (n * 377 + 0.5) / 610 % 1) for n in range(610)]
        )
        for cell in cells
    ]

    def compute_reference(cell_indices):
        n = sum(len(data_points[k]) for k in cell_indices)
        n_pairs = count_pairs_by_bin([data_points[k] for k in cell_indices])
        expected = (
            count_pairs_by_bin([grid_points[k] for k in cell_indices])
            * n
            * (n - 1)
            / (610 * len(cell_indices)) ** 2
        )
        return n_pairs, expected, n_pairs / expected - 1

    footprint_df = brute.table(
        spark,
        "cell_order int, cell long",
        [*((11, n) for n in range(4)), *((10, n) for n in cells[1:])],
    )
    catalog = brute.catalog(
        spark, "source_id", np.vstack([*data_points, [[45.2, 0.0]]])
    )
    _, _, n_pairs, expected, excess, errors = np.transpose(
        collect_rows(angular_correlation(catalog, footprint_df, bin_edges))
    )
    jackknife_samples = [
        compute_reference(set(range(4)) - {left_out})[2] for left_out in range(4)
    ]
    assert n_pairs.tolist() == compute_reference(range(4))[
        0
    ].tolist() and expected == pytest.approx(compute_reference(range(4))[1], rel=0.02)
    assert excess == pytest.approx(n_pairs / expected - 1)
    assert errors == pytest.approx(
        math.sqrt(3) * np.std(jackknife_samples, axis=0), abs=0.01, rel=0.05
    )


def test_empty_footprint_returns_all_bins_with_null_correlation(spark):
    catalog = brute.catalog(spark, "source_id", np.ones((3, 2)))
    footprint_df = brute.table(spark, "cell_order int, cell long", [])
    assert collect_rows(angular_correlation(catalog, footprint_df, [1, 2, 4])) == [
        (1, 2, 0, 0, None, None),
        (2, 4, 0, 0, None, None),
    ]
