"""Tests for spatial partitioning, sampling and approximate aggregations."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from skytables.functions import healpix
from skytables.functions.sphere import ARCSEC
from skytables.operators import cells, diagnostics, layout
from skytables.operators.index import with_pixel
from skytables.queries import density, indexing, match_quality, storage
from skytables.queries import plain_sql as sql
from tests import brute_force as brute
from tests.compare import collect_rows, fetch_sql_rows


@pytest.mark.parametrize(
    ("tile_order", "margin_order"), [(0, 0), (0, 2), (2, 2), (1, 3)]
)
def test_tile_margins_include_each_adjacent_tile_once(spark, tile_order, margin_order):
    all_cells = range(healpix.cell_count(margin_order))
    shift = 2 * (margin_order - tile_order)
    adjacent_pairs = [
        *brute.count_shared_corners(margin_order, all_cells),
        *zip(all_cells, all_cells),
    ]
    expected = {
        (cell, other >> shift, other >> shift != cell >> shift)
        for cell, other in adjacent_pairs
    }
    result_df = layout.tile_margins(
        brute.table(spark, "pix long", zip(all_cells)),
        tile_order,
        margin_order,
        margin_order,
    )
    assert sorted(collect_rows(result_df)) == sorted(expected)


def test_tile_margins_query(spark, data_dir):
    sources = fetch_sql_rows(
        data_dir, f"SELECT source_id, pix >> 10 FROM {sql.SOURCES}"
    )
    offsets = [
        (
            1e-4 * math.cos(step * math.pi / 8 + 0.1),
            1e-4 * math.sin(step * math.pi / 8 + 0.1),
        )
        for step in range(16)
    ]
    probes = []
    for source_id, cell in sources:
        for ra, dec in brute.cell_corners(10, cell).tolist():
            polar_points = [
                (45.0 + 90 * quadrant, math.copysign(89.9999, dec))
                for quadrant in range(4)
            ]
            nearby_points = [
                ((ra + east / math.cos(math.radians(dec))) % 360, dec + north)
                for east, north in offsets
            ]
            probes += [
                (source_id, cell >> 10, *point)
                for point in (polar_points if abs(dec) == 90 else nearby_points)
            ]
    probes_df = brute.table(
        spark, "source_id long, own long, ra_deg double, dec_deg double", probes
    )
    expected = set(
        collect_rows(
            with_pixel(probes_df, 5).selectExpr("pix", "source_id", "pix != own")
        )
    )
    assert sorted(collect_rows(storage.tile_margins(spark, data_dir))) == sorted(
        expected
    )


def test_adaptive_tiles_split_down_to_finest_order(spark):
    pixels = [0] * 9 + [1] * 2 + [4**14] * 3 + [4**15] * 4
    tiles = layout.adaptive_sky_tiles(
        brute.table(spark, "pix long", zip(pixels)), max_rows=4
    )
    assert sorted(collect_rows(tiles)) == [(0, 1, 4), (1, 1, 3), (15, 0, 9), (15, 1, 2)]


def assert_balanced(ranges, pixels):
    range_ids, first_pixels, last_pixels, counts = zip(*sorted(ranges))
    assert range_ids == tuple(range(16))
    assert (*first_pixels, healpix.cell_count(15)) == (
        0,
        *(last + 1 for last in last_pixels),
    )
    tolerance = 0.005 * len(pixels) + 2 * max(Counter(pixels).values(), default=0)
    for first, last, count in zip(first_pixels, last_pixels, counts):
        assert first <= last and count == sum(first <= pix <= last for pix in pixels)
        assert abs(count - len(pixels) / 16) <= tolerance


@pytest.mark.parametrize(
    "pixels",
    [
        [],
        [0] * 50,
        [healpix.cell_count(15) - 1] * 50,
        [*range(0, 6000, 3), *[777] * 1000],
    ],
    ids=["empty", "first cell", "last cell", "hot cell"],
)
def test_balanced_ranges_cover_index_regardless_of_skew(spark, pixels):
    assert_balanced(
        collect_rows(
            layout.balanced_sky_ranges(brute.table(spark, "pix long", zip(pixels)), 16)
        ),
        pixels,
    )


def test_balanced_ranges_query(spark, larger_data_dir):
    pixels = [
        pix
        for pix, in fetch_sql_rows(
            larger_data_dir, f"SELECT pix FROM {sql.DETECTION_ROWS}"
        )
    ]
    assert_balanced(
        collect_rows(storage.balanced_sky_ranges(spark, larger_data_dir)), pixels
    )


def test_sample_depends_only_on_seed(spark):
    ids = spark.range(40).toDF("source_id")
    samples = [collect_rows(layout.sample_sources(ids, 10, seed)) for seed in range(25)]
    assert collect_rows(layout.sample_sources(ids.repartition(7), 10, 0)) == samples[0]
    sample_counts = Counter(row for sample in samples for row in sample)
    assert len(sample_counts) == 40 and max(sample_counts.values()) < 16
    assert layout.sample_sources(ids.limit(3), 10).count() == 3


def test_sample_query(spark, data_dir):
    sampled_rows = set(collect_rows(indexing.sample_sources(spark, data_dir)))
    assert len(sampled_rows) == 10 and sampled_rows <= set(
        fetch_sql_rows(
            data_dir, f"SELECT source_id, ra_deg, dec_deg, pix FROM {sql.SOURCES}"
        )
    )


def test_deduplicate_by_cell_preserves_nulls_in_selected_row(spark):
    df = brute.table(
        spark,
        "source_id long, pix long, mag double",
        [(1, 0, None), (2, 1, 5.0), (3, 2, None)],
    )
    for keep, source_id in (("first", 1), ("last", 3)):
        assert collect_rows(
            cells.deduplicate_by_cell(df, 14, keep=keep), "source_id", "mag"
        ) == [(source_id, None)]


def test_approx_cell_counts_are_within_tolerance(spark, larger_data_dir):
    exact = fetch_sql_rows(
        larger_data_dir,
        f"""SELECT k, area, count(DISTINCT pix >> 2 * (15 - k))
            FROM {sql.DETECTION_ROWS}, unnest([5, 10, 15]) orders(k), unnest([pix >> 30, -1]) areas(area)
            GROUP BY 1, 2""",
    )
    estimates = sorted(
        collect_rows(density.approx_occupied_cells(spark, larger_data_dir))
    )
    assert [row[:2] for row in estimates] == [row[:2] for row in sorted(exact)]
    assert [row[2] for row in estimates] == pytest.approx(
        [row[2] for row in sorted(exact)], rel=0.05, abs=2
    )


def test_approx_percentiles_are_within_tolerance(spark, larger_data_dir):
    seps_by_cell = defaultdict(list)
    for base_cell, sep_arcsec in sorted(
        fetch_sql_rows(
            larger_data_dir,
            f"SELECT s.pix >> 30, sep_deg * 3600 FROM {sql.matches('(2 / 3600)')}",
        )
    ):
        seps_by_cell[base_cell].append(sep_arcsec)
    rows = sorted(
        collect_rows(match_quality.approx_separation_quantiles(spark, larger_data_dir))
    )
    assert [row[:3] for row in rows] == [
        (cell, pct, len(seps))
        for cell, seps in seps_by_cell.items()
        for pct in (50, 90, 99)
    ]
    for base_cell, pct, n_pairs, estimate in rows:
        min_rank = max(1, math.floor((pct - 0.5) * n_pairs / 100))
        max_rank = min(n_pairs, math.ceil((pct + 0.5) * n_pairs / 100) + 1)
        assert (
            seps_by_cell[base_cell][min_rank - 1] - 1e-7
            <= estimate
            <= seps_by_cell[base_cell][max_rank - 1] + 1e-7
        )


def test_percentiles_count_all_sources_at_duplicate_positions(spark):
    rng = np.random.default_rng(1)
    sources = np.repeat(
        brute.sample_gaussian_clusters(rng, [(45, 45)], 4, ARCSEC),
        [1, 2, 7, 300],
        axis=0,
    )
    detections = brute.sample_gaussian_clusters(rng, [(45, 45)], 3000, ARCSEC)
    seps = brute.pairwise_separations(sources, detections).ravel() / ARCSEC
    catalogs = brute.catalog(spark, "source_id", sources), brute.catalog(
        spark, "detection_id", detections, repeats=500
    )
    rows = sorted(
        collect_rows(
            diagnostics.approx_separation_quantiles(
                *catalogs, 60 * ARCSEC, (50, 90, 99)
            )
        )
    )
    assert [row[:3] for row in rows] == [(0, pct, len(seps)) for pct in (50, 90, 99)]
    assert [100 * np.mean(seps < row[3]) for row in rows] == pytest.approx(
        [50, 90, 99], abs=0.25
    )
