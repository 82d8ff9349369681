"""Test matching of overlapping or slightly offset dense clusters without any one task processing all their pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytables.functions.sphere import ARCSEC, MATCH_RADIUS_DEG, chord_length
from skytables.operators import (
    box_tree,
    counterparts,
    nearest_search,
    one_to_one,
    piles,
    same_cell,
)
from skytables.operators.box_tree import BoxTree
from skytables.operators.crowds import CHORD_TOLERANCE
from skytables.operators.index import with_pixel
from skytables.operators.nearest import nearest_pairs
from skytables.plans.scratch import materialize
from tests import brute_force as brute
from tests.compare import assert_same_rows, collect_rows
from tests.test_matching import greedy_match

SEPARATION_DEG = 0.06 * ARCSEC


def generate_dense_clusters(n_sources, apart_deg, shape="cloud", centre=(123.4, 23.4)):
    """Generate a source cluster and a cluster of twice as many detections, each about 0.02 arcseconds wide."""
    rng = np.random.default_rng(n_sources)
    clusters = []
    for n, shift in ((n_sources, 0), (2 * n_sources, apart_deg)):
        offsets = rng.normal(size=(n, 2)) / 2
        if shape == "disc":
            offsets *= np.sqrt(rng.random((n, 1))) / np.linalg.norm(
                offsets, axis=1, keepdims=True
            )
        clusters.append(
            np.mod(centre + 0.01 * ARCSEC * offsets + shift * np.array([0.6, 0.8]), 360)
        )
    return clusters


def create_catalogs(spark, source_points, detection_points):
    return brute.catalog(spark, "source_id", source_points), brute.catalog(
        spark, "detection_id", detection_points, repeats=50
    )


def run_tree_search(query_points, candidate_points):
    vectors = brute.vectors(candidate_points)
    tree = BoxTree(vectors, vectors, vectors)
    radii = np.full(len(query_points), chord_length(MATCH_RADIUS_DEG))
    pairs = {
        pair
        for batch in tree.contenders(
            brute.vectors(query_points), radii, CHORD_TOLERANCE
        )
        for pair in zip(*batch)
    }
    return pairs, tree.n_visits


@pytest.mark.parametrize(
    "match",
    [
        same_cell.candidate_pairs,
        same_cell.match_catalogs,
        counterparts.match_across_cells,
    ],
)
def test_hot_key_is_split_across_tasks_despite_broadcast_join(spark, match):
    a, b = generate_dense_clusters(4000, 0)
    catalogs = (
        brute.catalog(spark, id_col, points[:4000])
        for id_col, points in (("source_id", a), ("detection_id", b))
    )
    pairs_df = match(*(materialize(with_pixel(df).coalesce(1)) for df in catalogs))
    partition_sizes = [
        n for _, n in collect_rows(pairs_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 16_000_000 and max(partition_sizes) <= 4_000_000


@pytest.mark.parametrize("shape", ["cloud", "disc"])
@pytest.mark.parametrize("apart_deg", [0, SEPARATION_DEG])
def test_distance_computations_scale_near_linearly_with_cluster_size(apart_deg, shape):
    counts = []
    for n_sources in (1500, 3000, 6000):
        a, b = generate_dense_clusters(n_sources, apart_deg, shape)
        counts.append(run_tree_search(a, b)[1] + run_tree_search(b, a)[1])
    assert (
        counts[1] < 2.6 * counts[0]
        and counts[2] < 2.6 * counts[1]
        and counts[1] < 0.02 * 2 * 3000 * 6000
    )


@pytest.mark.parametrize("n_partners", [1, 2, 3, 777])
def test_box_tree_finds_all_nearest_neighbours_with_bounded_frontier(
    monkeypatch, n_partners
):
    monkeypatch.setattr(box_tree, "_MAX_FRONT", 50)
    a, b = generate_dense_clusters(400, SEPARATION_DEG, "disc")
    pairs, _ = run_tree_search(a, b[:n_partners])
    assert (
        pairs
        >= set(enumerate(brute.pairwise_separations(a, b[:n_partners]).argmin(axis=1)))
        and len(pairs) < 500
    )


@pytest.mark.parametrize("apart_deg", [0, SEPARATION_DEG])
def test_dense_clusters_yield_only_nearest_pairs(spark, apart_deg):
    assert (
        9000
        <= nearest_pairs(
            *create_catalogs(spark, *generate_dense_clusters(3000, apart_deg)),
            MATCH_RADIUS_DEG,
            "both",
        ).count()
        < 9100
    )


def test_multilevel_search_on_offset_clusters_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest_search, "ENTRIES_PER_PAGE", 24)
    a, b = map(
        np.vstack,
        zip(
            generate_dense_clusters(400, SEPARATION_DEG, "disc"),
            generate_dense_clusters(300, 2 * SEPARATION_DEG, centre=(0, 75)),
        ),
    )
    a = np.vstack([a, a[::3]])
    b = np.vstack([b, b[::3]])
    distances = brute.pairwise_separations(a, b)
    nearest_detection = distances.argmin(axis=1)
    nearest_source = distances.argmin(axis=0)
    in_radius = distances < MATCH_RADIUS_DEG
    catalogs = create_catalogs(spark, a, b)
    nearest = collect_rows(
        counterparts.nearest_counterpart(*catalogs),
        "source_id",
        "detection_id",
        "n_matches",
    )
    assert sorted(nearest) == [
        (i, j if in_radius[i, j] else None, in_radius[i].sum())
        for i, j in enumerate(nearest_detection)
    ]
    labelled = collect_rows(
        counterparts.label_detections(*catalogs, MATCH_RADIUS_DEG),
        "detection_id",
        "source_id",
    )
    assert sorted(labelled) == [
        (j, i if in_radius[i, j] else None) for j, i in enumerate(nearest_source)
    ]


def test_cluster_without_nearby_detections_stays_unmatched(spark):
    catalogs = create_catalogs(spark, *generate_dense_clusters(1000, apart_deg=5))
    assert (
        collect_rows(
            counterparts.nearest_counterpart(*catalogs), "detection_id", "n_matches"
        )
        == [(None, 0)] * 1000
    )


def test_one_to_one_on_offset_clusters_prunes_pairs_and_matches_greedy(
    spark, monkeypatch
):
    original_pruned_pairs = one_to_one.pruned_pairs
    candidate_dfs = []
    monkeypatch.setattr(
        one_to_one,
        "pruned_pairs",
        lambda *args: candidate_dfs.append(original_pruned_pairs(*args))
        or candidate_dfs[-1],
    )
    monkeypatch.setattr(
        one_to_one, "_growing_radii", lambda _, radius_deg: [radius_deg]
    )
    catalogs = create_catalogs(spark, *generate_dense_clusters(400, SEPARATION_DEG))
    expected = greedy_match(collect_rows(counterparts.match_across_cells(*catalogs)))
    assert_same_rows(collect_rows(one_to_one.one_to_one_matches(*catalogs)), expected)
    assert sum(df.count() for df in candidate_dfs) < 400 * 800 / 2


def test_offset_groups_of_coincident_points_yield_one_candidate_per_match(
    spark, monkeypatch
):
    original_resolve = one_to_one.resolve_matches
    candidate_dfs = []
    monkeypatch.setattr(
        one_to_one,
        "resolve_matches",
        lambda pairs: candidate_dfs.append(pairs) or original_resolve(pairs),
    )
    a = np.repeat([(10.0, 0.0)], 5000, axis=0)
    b = np.repeat(
        [(10.0, SEPARATION_DEG), (10.0, -1.5 * SEPARATION_DEG)], [2000, 4000], axis=0
    )
    actual = collect_rows(
        one_to_one.one_to_one_matches(*create_catalogs(spark, a, b)),
        "source_id",
        "detection_id",
    )
    assert sorted(actual) == [(rank, rank) for rank in range(5000)]
    assert sum(df.count() for df in candidate_dfs) == 5000


@pytest.mark.parametrize(("piled", "n_rivals"), [("sources", 0), ("detections", 2)])
def test_coincident_points_match_dense_cluster_in_rank_order(
    spark, monkeypatch, piled, n_rivals
):
    original_resolve = one_to_one.resolve_matches
    candidate_dfs = []
    monkeypatch.setattr(
        one_to_one,
        "resolve_matches",
        lambda pairs: candidate_dfs.append(pairs) or original_resolve(pairs),
    )
    nearby, cluster = generate_dense_clusters(300, SEPARATION_DEG)
    coincident = np.random.default_rng(4).permutation(
        np.vstack([nearby[:n_rivals], np.repeat(nearby[-1:], 500, axis=0)])
    )
    a, b = (coincident, cluster) if piled == "sources" else (cluster, coincident)
    catalogs = create_catalogs(spark, a, b)
    expected = greedy_match(collect_rows(counterparts.match_across_cells(*catalogs)))
    assert_same_rows(collect_rows(one_to_one.one_to_one_matches(*catalogs)), expected)
    assert sum(df.count() for df in candidate_dfs) <= 500 + n_rivals * (
        500 + len(cluster)
    )


def test_ties_between_equidistant_groups_are_broken_by_id(spark):
    a = np.repeat([(10.0, 0.0)], 500, axis=0)
    b = np.random.default_rng(5).permutation(
        np.repeat([(10.0, 2.0**-16), (10.0, -(2.0**-16))], 400, axis=0)
    )
    candidates_df = piles.contending_pairs(
        *create_catalogs(spark, a, b), MATCH_RADIUS_DEG, pile_size=100
    )
    assert sorted(collect_rows(candidates_df, "source_id", "detection_id")) == [
        (rank, rank) for rank in range(500)
    ]


def test_pruning_preserves_greedy_matches_for_chained_tied_and_ungrouped_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(piles, "_PAIRS_PER_BLOCK", 7)
    # Power-of-two steps across the equator produce exact distance ties.
    positions = np.array(
        [
            (ra, step * 2.0**-17)
            for ra in range(1, 80)
            for step in (-4, -2, -1, 0, 1, 3, 4)
        ]
    )
    rng = np.random.default_rng(3)
    a, b = (
        rng.permutation(
            np.repeat(
                positions,
                rng.choice([0, 0, 0, 0, 1, 2, 5, 9, 20], len(positions)),
                axis=0,
            )
        )
        for _ in "ab"
    )
    sources_df, detections_df = create_catalogs(spark, a, b)
    all_pairs = collect_rows(counterparts.match_across_cells(sources_df, detections_df))
    projected_dfs = sources_df.select(
        "source_id", *piles.POSITION
    ), detections_df.select("detection_id", *piles.POSITION)
    candidates = collect_rows(
        piles.contending_pairs(*projected_dfs, MATCH_RADIUS_DEG, pile_size=3)
    )
    assert len(set(candidates)) == len(candidates) and set(candidates) < set(all_pairs)
    assert greedy_match(candidates) == greedy_match(all_pairs)
