"""Tests for distance joins and counterpart matching against a brute-force reference."""

import math

import numpy as np
import pytest

from skytables.functions.sphere import ARCSEC, MATCH_RADIUS_DEG
from skytables.operators import (
    cones,
    counterparts,
    measurements,
    one_to_one,
    range_counts,
    same_cell,
)
from skytables.operators.crowds import DENSE_THRESHOLD_SETTING
from skytables.operators.index import with_pixel
from skytables.operators.one_to_one import one_to_one_matches, resolve_matches
from skytables.queries import sky_matches
from tests import brute_force as brute
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows


def generate_edge_case_points(seed, n_per_cluster, sigma_deg):
    points = brute.sample_gaussian_clusters(
        np.random.default_rng(seed), brute.EDGE_CASE_POSITIONS, n_per_cluster, sigma_deg
    )
    return np.vstack([points, points[::5], brute.EDGE_CASE_POSITIONS])


def greedy_match(matches):
    accepted = []
    matched_sources = set()
    matched_detections = set()
    for source_id, detection_id, sep_deg in sorted(
        matches, key=lambda match: (match[2], *match[:2])
    ):
        if source_id not in matched_sources and detection_id not in matched_detections:
            accepted.append((source_id, detection_id, sep_deg))
            matched_sources.add(source_id)
            matched_detections.add(detection_id)
    return accepted


@pytest.mark.parametrize("radius_deg", [1e-8, MATCH_RADIUS_DEG, 0.7, 50.0, 181.0])
def test_match_across_cells_finds_all_pairs_at_any_radius(
    spark, either_plan, radius_deg
):
    a = generate_edge_case_points(1, 12, min(radius_deg, 30))
    b = np.vstack([generate_edge_case_points(2, 15, min(radius_deg, 30)), (360, 10)])
    result_df = counterparts.match_across_cells(
        brute.catalog(spark, "source_id", a),
        brute.catalog(spark, "detection_id", b, 30),
        radius_deg,
    )
    rows = sorted(collect_rows(result_df))
    distances = brute.pairwise_separations(a, b)
    assert [row[:2] for row in rows] == brute.mask_to_pairs(distances < radius_deg)
    assert all(
        math.isclose(sep_deg, distances[i, j], rel_tol=1e-7, abs_tol=1e-12)
        for i, j, sep_deg in rows
    )


def test_nearest_and_mutual_matches_break_ties_by_smallest_id(spark, either_plan):
    a = generate_edge_case_points(3, 6, MATCH_RADIUS_DEG)
    b = generate_edge_case_points(4, 10, MATCH_RADIUS_DEG)
    catalogs = brute.catalog(spark, "source_id", a), brute.catalog(
        spark, "detection_id", b, 20
    )
    distances = brute.pairwise_separations(a, b)
    n_matches = (distances < MATCH_RADIUS_DEG).sum(axis=1)
    best_detection = distances.argmin(axis=1)
    best_source = distances.argmin(axis=0)
    nearest = collect_rows(
        counterparts.nearest_counterpart(*catalogs),
        "source_id",
        "detection_id",
        "n_matches",
    )
    assert sorted(nearest) == [
        (i, best_detection[i] if n_matches[i] else None, n_matches[i])
        for i in range(len(a))
    ]
    mutual = collect_rows(
        counterparts.mutual_best_matches(*catalogs), "source_id", "detection_id"
    )
    assert sorted(mutual) == [
        (i, j)
        for i, j in enumerate(best_detection)
        if n_matches[i] and best_source[j] == i
    ]


def test_match_by_error_does_not_cap_large_errors(spark, either_plan):
    def create_catalog_with_errors(id_col, seed):
        points = generate_edge_case_points(seed, 30, 1e-4)
        errors = 10 ** np.random.default_rng(seed).normal(-5, 0.3, len(points))
        errors[seed : seed + 7] = [0.003, 25.0, 0.0, -1.0, math.nan, math.inf, 2e-4]
        rows = [
            (row_id, *point, error)
            for row_id, (point, error) in enumerate(
                zip(points.tolist(), errors.tolist())
            )
        ]
        rows = brute.table(
            spark, f"{id_col} long, ra_deg double, dec_deg double, err_deg double", rows
        )
        return (
            rows,
            points,
            np.where(np.isfinite(errors) & (errors > 0), errors, math.nan),
        )

    (sources, a, a_errors), (detections, b, b_errors) = create_catalog_with_errors(
        "source_id", 5
    ), create_catalog_with_errors("detection_id", 66)
    actual = collect_rows(
        counterparts.match_by_error(sources, detections), "source_id", "detection_id"
    )
    assert sorted(actual) == brute.mask_to_pairs(
        brute.pairwise_separations(a, b) < 3 * np.hypot(a_errors[:, None], b_errors)
    )


def test_cone_search_with_mixed_radii(spark, either_plan):
    rng = np.random.default_rng(7)
    centres = np.vstack(
        [generate_edge_case_points(7, 4, 0.01), brute.sample_uniform_sky(rng, 20)]
    )
    radii = 10 ** rng.uniform(-4, 2.2, len(centres))
    radii[:6] = [180.0, 0.0, -1.0, math.nan, 180.5, 1e-12]
    points = np.vstack(
        [generate_edge_case_points(8, 20, 0.02), brute.sample_uniform_sky(rng, 300)]
    )
    rows = [
        (cone_id, *centre, radius)
        for cone_id, (centre, radius) in enumerate(
            zip(centres.tolist(), radii.tolist())
        )
    ]
    cones_df = brute.table(
        spark,
        "cone_id long, ra_deg double, dec_deg double, radius_deg double",
        [*rows, (-1, 0.0, 0.0, None)],
    )
    actual = collect_rows(
        cones.cone_search(cones_df, brute.catalog(spark, "source_id", points)),
        "cone_id",
        "source_id",
    )
    assert sorted(actual) == brute.mask_to_pairs(
        brute.pairwise_separations(centres, points)
        < np.where(radii <= 180, radii, 0)[:, None]
    )


def test_flat_metric_does_not_wrap_ra_and_radius_is_exclusive(spark):
    a = with_pixel(brute.catalog(spark, "source_id", np.array([[359.999999, 0.001]])))
    b = with_pixel(brute.catalog(spark, "detection_id", np.array([[0.000001, 0.001]])))
    assert same_cell.match_catalogs(a, b).count() == 0
    [(sep_deg,)] = collect_rows(
        same_cell.match_catalogs(a, b, metric="haversine"), "sep_deg"
    )
    assert sep_deg == pytest.approx(2e-6)
    assert same_cell.match_catalogs(a, b, sep_deg, "haversine").count() == 0


def test_empty_detections_return_zero_counts_and_empty_arrays(spark):
    a = with_pixel(
        brute.catalog(spark, "source_id", np.array([[1.0, 2.0], [1.0, 2.0]]))
    )
    b = with_pixel(brute.catalog(spark, "detection_id", np.empty((0, 2))))
    assert collect_rows(same_cell.match_stats(a, b)) == [(2, 0, 0, 0)]
    assert collect_rows(same_cell.match_report(a, b), "n_candidates", "seps_rad") == [
        (0, []),
        (0, []),
    ]


@pytest.mark.parametrize("pairs_per_walk", [4, 1000])
def test_resolve_matches_agrees_with_greedy_reference(spark, pairs_per_walk):
    rng = np.random.default_rng(9)
    random_edges = {
        tuple(pair): float(rng.integers(4))
        for pair in rng.integers(25, size=(120, 2)).tolist()
    }
    chain_edges = {
        (100 + step // 2, 100 + (step + 1) // 2): float(step) for step in range(9)
    }
    matches = [
        (*pair, sep_deg) for pair, sep_deg in (random_edges | chain_edges).items()
    ]
    result_df = resolve_matches(
        brute.table(
            spark, "source_id long, detection_id long, sep_deg double", matches
        ),
        pairs_per_walk,
    )
    assert_same_rows(collect_rows(result_df), greedy_match(matches))


def test_long_conflict_chain_resolves_in_one_pass(spark, monkeypatch):
    original_fn, calls = one_to_one._walk_tangles, []
    monkeypatch.setattr(
        one_to_one,
        "_walk_tangles",
        lambda *args: calls.append(None) or original_fn(*args),
    )
    chain_edges = [(step // 2, (step + 1) // 2, float(step)) for step in range(10_000)]
    result_df = resolve_matches(
        brute.table(
            spark, "source_id long, detection_id long, sep_deg double", chain_edges
        )
    )
    assert sorted(collect_rows(result_df)) == chain_edges[::2] and len(calls) == 1


def create_crowded_catalogs(spark, n_sources):
    rng = np.random.default_rng(n_sources)
    a, b = (
        brute.sample_gaussian_clusters(rng, [(0, 10)], n, MATCH_RADIUS_DEG / 4)
        for n in (n_sources, 2 * n_sources)
    )
    return brute.catalog(spark, "source_id", a), brute.catalog(
        spark, "detection_id", b, repeats=50
    )


@pytest.mark.parametrize("radius_deg", [1e-8, MATCH_RADIUS_DEG, 50.0, 181.0])
def test_partial_counts_sum_to_total_at_any_radius(spark, setting, radius_deg):
    setting(DENSE_THRESHOLD_SETTING, "2")
    a = np.unique(generate_edge_case_points(1, 5, min(radius_deg, 30)), axis=0)
    b = generate_edge_case_points(2, 60, min(radius_deg / 2, 30))
    catalogs = brute.catalog(spark, "source_id", a), brute.catalog(
        spark, "detection_id", b
    )
    result_df = (
        range_counts.partial_counts(*catalogs, radius_deg)
        .groupBy("a_ra", "a_dec")
        .sum("n_matches")
    )
    n_matches = (brute.pairwise_separations(a, b) < radius_deg).sum(axis=1)
    assert sorted(collect_rows(result_df)) == [
        (*centre, n) for centre, n in zip(a.tolist(), n_matches) if n
    ]


def test_dense_region_matches_are_counted_without_enumerating_pairs(
    spark, setting, monkeypatch
):
    setting(DENSE_THRESHOLD_SETTING, "16")
    original_fn = range_counts._opened
    expanded_dfs = []
    monkeypatch.setattr(
        range_counts,
        "_opened",
        lambda *args: expanded_dfs.append(original_fn(*args)) or expanded_dfs[-1],
    )
    rng = np.random.default_rng(11)
    a, b = (
        brute.sample_gaussian_clusters(rng, [(0, 10)], n, MATCH_RADIUS_DEG / 2)
        for n in (500, 8000)
    )
    result_df = counterparts.nearest_counterpart(
        brute.catalog(spark, "source_id", a),
        brute.catalog(spark, "detection_id", b, repeats=50),
    )
    distances = brute.pairwise_separations(a, b)
    best_detection = distances.argmin(axis=1)
    n_matches = (distances < MATCH_RADIUS_DEG).sum(axis=1)
    assert sorted(
        collect_rows(result_df, "source_id", "detection_id", "n_matches")
    ) == list(zip(range(500), best_detection, n_matches))
    assert 0 < sum(df.count() for df in expanded_dfs) < n_matches.sum() / 3


def test_one_to_one_in_dense_region_agrees_with_greedy_reference(spark):
    catalogs = create_crowded_catalogs(spark, 600)
    assert len(one_to_one._growing_radii(catalogs[0], MATCH_RADIUS_DEG)) > 1
    expected = greedy_match(collect_rows(counterparts.match_across_cells(*catalogs)))
    assert_same_rows(collect_rows(one_to_one_matches(*catalogs)), expected)


def test_one_to_one_with_duplicate_positions_agrees_with_greedy_reference(spark):
    rng = np.random.default_rng(10)
    positions = [(0.0, 0.0), (0.0, MATCH_RADIUS_DEG / 2), (50.0, 50.0)]
    a, b = (
        rng.permutation(
            np.vstack(
                [
                    np.repeat(positions, counts, axis=0),
                    brute.sample_gaussian_clusters(rng, positions, 5, 1e-5),
                ]
            )
        )
        for counts in ([20, 6, 9], [8, 12, 0])
    )
    catalogs = brute.catalog(spark, "source_id", a), brute.catalog(
        spark, "detection_id", b, repeats=10
    )
    expected = greedy_match(collect_rows(counterparts.match_across_cells(*catalogs)))
    assert_same_rows(collect_rows(one_to_one_matches(*catalogs, pile_size=3)), expected)


def test_one_to_one_query(spark, data_dir):
    expected = greedy_match(
        fetch_sql_rows(data_dir, sky_matches.MATCH_ACROSS_CELLS_SQL)
    )
    assert_same_rows(
        collect_rows(sky_matches.one_to_one_matches(spark, data_dir)), expected
    )


def test_clipping_drops_outliers_and_keeps_zero_variance_fields(spark):
    north_arcsec = {1: [0.1] * 3, 2: [0.1, 0.11] * 15 + [0.9], 3: [0.2]}
    rows = [
        (100 * field_id + i, field_id, 360.0, offset * ARCSEC)
        for field_id, offsets in north_arcsec.items()
        for i, offset in enumerate(offsets)
    ]
    detections = brute.table(
        spark, "detection_id long, field_id long, ra_deg double, dec_deg double", rows
    )
    result_df = measurements.clipped_field_offsets(
        brute.catalog(spark, "source_id", np.zeros((1, 2))), detections
    )
    assert_same_rows(
        collect_rows(result_df),
        [
            (1, 3, 3, 0.0, 0.1, 0.0),
            (2, 31, 30, 0.0, 0.105, 0.005),
            (3, 1, 1, 0.0, 0.2, 0.0),
        ],
    )
