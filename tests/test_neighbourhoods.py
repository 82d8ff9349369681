"""Tests for neighbour search, pair counts and clustering against a brute-force reference."""

from collections import Counter

import numpy as np
import pytest

from skytables.functions.sphere import ARCSEC
from skytables.operators import clustering, crowds, neighbours, proximity
from skytables.operators.index import with_pixel
from skytables.queries import inputs
from tests import brute_force as brute
from tests.compare import collect_rows


def generate_clustered_points(seed, scale_deg):
    """Generate sparse clusters at edge-case positions, two adjacent dense clusters, a chain, duplicates and noise."""
    rng = np.random.default_rng(seed)
    dense_points = brute.sample_gaussian_clusters(
        rng, [(10, 20), (10, 20 + 1.5 * scale_deg)], 120, scale_deg / 9
    )
    chain = [((step - 20) * 0.9 * scale_deg % 360, -5) for step in range(40)]
    sparse_points = brute.sample_gaussian_clusters(
        rng, brute.EDGE_CASE_POSITIONS, 25, 1.3 * scale_deg
    )
    points = np.vstack(
        [
            sparse_points,
            dense_points,
            chain,
            [sparse_points[0]] * 9,
            [(77, 77)] * 3,
            brute.sample_uniform_sky(rng, 15),
        ]
    )
    return rng.permutation(points)


def test_close_pairs_appear_once(spark):
    points = generate_clustered_points(1, ARCSEC)
    actual = collect_rows(
        neighbours.close_pairs(brute.catalog(spark, "source_id", points)),
        "a_id",
        "b_id",
    )
    assert sorted(actual) == brute.mask_to_pairs(
        np.triu(brute.pairwise_separations(points, points) < ARCSEC, 1)
    )


def test_pair_counts_are_exact(spark, either_plan):
    points = generate_clustered_points(2, 8 * ARCSEC)
    bin_edges = [1, 2, 4, 8, 16]
    actual = sorted(
        collect_rows(
            neighbours.angular_pair_counts(
                brute.catalog(spark, "source_id", points), bin_edges
            )
        )
    )
    counts, _ = np.histogram(
        brute.pairwise_separations(points, points)[np.triu_indices(len(points), 1)]
        / ARCSEC,
        [0, *bin_edges],
    )
    assert actual == list(zip([0, *bin_edges], bin_edges, counts))


def test_dense_cluster_pairs_are_counted_in_bulk(spark):
    cluster_df = brute.catalog(
        spark,
        "id",
        brute.sample_gaussian_clusters(
            np.random.default_rng(3), [(10, 20)], 5000, 0.02 * ARCSEC
        ),
    )
    positions_df = with_pixel(
        cluster_df.selectExpr("*", "1L AS copies"),
        crowds.cell_order_for(8 * ARCSEC),
        "cell",
    )
    partial_counts = collect_rows(
        crowds.partial_pair_counts(positions_df, [ARCSEC, 8 * ARCSEC]), "n_pairs"
    )
    assert (
        len(partial_counts) < 20
        and sum(n_pairs for n_pairs, in partial_counts) == 5000 * 4999 // 2
    )


def test_pair_counts_at_bin_edge_for_clusters_smaller_than_finest_cell(
    spark, as_if_large
):
    edge_deg = 0.004 * ARCSEC
    points = brute.sample_gaussian_clusters(
        np.random.default_rng(8), [(10, 20), (10, 20 + edge_deg)], 40, edge_deg / 1000
    )
    positions_df = brute.catalog(spark, "id", points).selectExpr("*", "1L AS copies")
    partial_counts_df = crowds.partial_pair_counts(
        with_pixel(positions_df, crowds.cell_order_for(edge_deg), "cell"), [edge_deg]
    )
    expected = np.triu(brute.pairwise_separations(points, points) < edge_deg, 1).sum()
    assert (
        2 * 780
        < expected
        == sum(n_pairs for _, n_pairs in collect_rows(partial_counts_df))
        < 3160
    )


@pytest.mark.parametrize("k", [1, 3])
def test_nearest_neighbours_at_any_distance(spark, either_plan, k):
    points = generate_clustered_points(4, ARCSEC)
    distances = brute.pairwise_separations(points, points) + np.diag(
        np.full(len(points), np.inf)
    )
    actual = sorted(
        collect_rows(
            neighbours.nearest_neighbours(brute.catalog(spark, "source_id", points), k)
        )
    )
    assert [row[:2] for row in actual] == [
        (i, rank) for i in range(len(points)) for rank in range(1, k + 1)
    ]
    assert np.allclose(
        [row[3] * ARCSEC for row in actual],
        np.sort(distances)[:, :k].ravel(),
        1e-7,
        1e-12,
    )
    assert np.allclose(
        [distances[i, j] for i, _, j, _ in actual],
        np.sort(distances)[:, :k].ravel(),
        1e-7,
        1e-12,
    )
    ranking = np.argsort(distances, kind="stable")
    assert all(
        j == ranking[i, rank - 1]
        for i, rank, j, sep_arcsec in actual
        if sep_arcsec == 0
    )


def test_nearest_neighbours_candidate_count_is_bounded(
    spark, larger_data_dir, monkeypatch
):
    original_fn = proximity.circle_candidates
    candidate_dfs = []
    monkeypatch.setattr(
        proximity,
        "circle_candidates",
        lambda *args: candidate_dfs.append(original_fn(*args)) or candidate_dfs[-1],
    )
    n_rows = neighbours.nearest_neighbours(
        inputs.sources(spark, larger_data_dir)
    ).count()
    assert candidate_dfs[0].count() < 20 * n_rows


@pytest.mark.parametrize(
    ("points", "expected"),
    [([], []), ([(5, 5)], []), ([(0, 90), (0, -90)], [(0, 1, 1), (1, 1, 0)])],
)
def test_nearest_neighbours_in_tiny_catalogs(spark, points, expected):
    result_df = neighbours.nearest_neighbours(
        brute.catalog(spark, "source_id", np.array(points, dtype=float))
    )
    assert (
        sorted(collect_rows(result_df, "source_id", "neighbour_no", "neighbour_id"))
        == expected
    )


@pytest.mark.parametrize("seed", [5, 6])
def test_friends_of_friends(spark, either_plan, seed):
    points = generate_clustered_points(seed, ARCSEC)
    labels = brute.label_components(
        range(len(points)),
        brute.mask_to_pairs(brute.pairwise_separations(points, points) < ARCSEC),
    )
    component_sizes = Counter(labels.values())
    result_df = clustering.friends_of_friends(
        brute.catalog(spark, "detection_id", points, repeats=40), ARCSEC
    )
    assert sorted(collect_rows(result_df)) == [
        (i, label, component_sizes[label]) for i, label in labels.items()
    ]


def test_density_clusters(spark, either_plan):
    points = generate_clustered_points(7, 10 * ARCSEC)
    adjacency = brute.pairwise_separations(points, points) < 10 * ARCSEC
    is_core = adjacency.sum(axis=1) >= 5
    labels = brute.label_components(
        np.flatnonzero(is_core),
        brute.mask_to_pairs(adjacency & is_core & is_core[:, None]),
    )
    clusters = [
        min((labels[j] for j in np.flatnonzero(row & is_core)), default=None)
        for row in adjacency
    ]
    point_types = [
        "core" if core else "noise" if cluster is None else "border"
        for core, cluster in zip(is_core, clusters)
    ]
    assert set(point_types) == {"core", "border", "noise"}
    result_df = clustering.density_clusters(
        brute.catalog(spark, "source_id", points), 10 * ARCSEC, min_neighbours=4
    )
    assert sorted(collect_rows(result_df)) == list(
        zip(range(len(points)), point_types, clusters)
    )
