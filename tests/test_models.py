"""Tests for fitted models: optimality, parameter recovery and accuracy on held-out labels."""

import json
import math
from collections import Counter
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from skytables.cli import main
from skytables.functions.sphere import ARCSEC
from skytables.models import match_probability
from skytables.models.association import joint_association
from skytables.models.separation_mixture import (
    break_even_radius,
    fit_mixture,
    fit_separation_mixture,
)
from skytables.models.sky_patches import assign_sky_patches
from skytables.queries import inputs, match_quality, storage
from skytables.queries import plain_sql as sql
from skytables.sources.tables import load
from tests import brute_force as brute
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows

CLOSE_PAIRS_SQL = f"SELECT source_id, detection_id, sep_deg * 3600 AS sep_arcsec FROM {sql.matches('(2 / 3600)')}"
LABELLED_PAIRS_SQL = f"""SELECT source_id, detection_id, sep_arcsec, same_object
    FROM ({CLOSE_PAIRS_SQL}) JOIN vetted_pairs USING (source_id, detection_id) WHERE same_object IS NOT NULL"""


def area_under_roc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return np.mean(np.sign(scores[labels, None] - scores[~labels]) + 1) / 2


def test_mixture_recovers_true_parameters():
    rng = np.random.default_rng(1)
    seps = np.concatenate([rng.rayleigh(0.08, 3500), 2 * np.sqrt(rng.random(1500))])
    assert fit_mixture(
        seps**2, np.ones(len(seps)), 2.0, (0.01, 0.5)
    ) == pytest.approx((0.7, 0.08), rel=0.03)


@pytest.mark.parametrize(("sep", "share"), [(0.05, 1.0), (1.9, 0.0)])
def test_single_component_sample_has_no_break_even_radius(sep, share):
    fitted_share, sigma = fit_mixture(
        np.array([sep**2]), np.array([10]), 2.0, (0.01, 0.5)
    )
    assert fitted_share == share and break_even_radius(fitted_share, sigma, 2.0) is None


def test_mixture_without_pairs_returns_null_parameters(spark):
    unmatched_catalogs = [
        brute.catalog(spark, id_col, np.array([[ra, 0.0]]))
        for id_col, ra in (("source_id", 1), ("detection_id", 2))
    ]
    assert collect_rows(fit_separation_mixture(*unmatched_catalogs)) == [
        (0, None, None, None)
    ]


def test_mixture_query_agrees_with_expectation_maximisation(spark, data_dir):
    seps = np.array(
        [
            sep
            for _, _, sep in fetch_sql_rows(data_dir, CLOSE_PAIRS_SQL)
            if sep > 0.00001
        ]
    )
    share, sigma = 0.5, 0.1
    for _ in range(300):
        match_density = share * seps / sigma**2 * np.exp(-(seps**2) / (2 * sigma**2))
        weights = match_density / (match_density + (1 - share) * seps / 2)
        share = weights.mean()
        sigma = math.sqrt(weights @ seps**2 / (2 * weights.sum()))
    [(n_pairs, *fitted_params, radius)] = collect_rows(
        match_quality.separation_mixture(spark, data_dir)
    )
    assert n_pairs == len(seps) and fitted_params == pytest.approx(
        [share, sigma], rel=1e-3
    )
    assert share / sigma**2 * math.exp(
        -(radius**2) / (2 * sigma**2)
    ) == pytest.approx((1 - share) / 2, rel=1e-2)


def assert_patches_converged(rows, points, n_patches):
    rows = sorted(rows)
    assert len(rows) == len(points)
    patch_ids = np.array([row[1] for row in rows])
    centres = np.array([centre for _, *centre in sorted({row[1:] for row in rows})])
    assert (
        sorted(set(patch_ids)) == list(range(n_patches)) and len(centres) == n_patches
    )
    distances = brute.pairwise_separations(points, centres)
    assert np.all(
        distances[np.arange(len(points)), patch_ids] <= distances.min(axis=1) + 1e-6
    )
    vectors = brute.vectors(points)
    centroids = brute.vectors_to_positions(
        np.array(
            [vectors[patch_ids == patch].sum(axis=0) for patch in range(n_patches)]
        )
    )
    cost, best_cost = (
        np.sum((vectors - brute.vectors(positions)[patch_ids]) ** 2)
        for positions in (centres, centroids)
    )
    assert cost - best_cost <= 0.01 * cost + 1e-24


@pytest.mark.parametrize(
    ("points", "n_patches"),
    [
        (
            brute.sample_gaussian_clusters(
                np.random.default_rng(2), brute.EDGE_CASE_POSITIONS, 1500, 8
            ),
            16,
        ),
        (
            np.vstack(
                [
                    brute.sample_gaussian_clusters(
                        np.random.default_rng(3), [(0, 0)], 16, 1e-5
                    ),
                    [(0, 0)] * 500,
                ]
            ),
            16,
        ),
        (np.array([(0, 5), (360, 5), (10, 90), (20, 90), (7, 7)], dtype=float), 3),
    ],
    ids=["clouds", "one tiny knot", "three places"],
)
def test_patches_converge_and_are_non_empty(spark, points, n_patches):
    assert_patches_converged(
        collect_rows(assign_sky_patches(brute.catalog(spark, "source_id", points))),
        points,
        n_patches,
    )


def test_patches_query(spark, data_dir):
    points = fetch_sql_rows(
        data_dir, f"SELECT ra_deg, dec_deg FROM {sql.SOURCES} ORDER BY source_id"
    )
    assert_patches_converged(
        collect_rows(storage.sky_patches(spark, data_dir)), points, 16
    )


def test_probabilities_meet_baseline_auc_and_are_calibrated_and_reproducible(
    spark, larger_data_dir, tmp_path
):
    catalog_paths = [
        f"{larger_data_dir}/{name}.parquet"
        for name in ("infrared_sources", "optical_detections")
    ]
    assert (
        main(
            [
                "learn-probability",
                *catalog_paths,
                f"{larger_data_dir}/vetted_pairs.parquet",
                str(tmp_path),
            ]
        )
        == 0
    )
    scored = collect_rows(spark.read.parquet(f"{tmp_path}/scored"))
    assert_same_rows(
        [row[:3] for row in scored], fetch_sql_rows(larger_data_dir, CLOSE_PAIRS_SQL)
    )
    probability_by_pair = {row[:2]: row[3] for row in scored}
    assert all(0 <= value <= 1 for value in probability_by_pair.values())

    scores, baseline_scores, labels = zip(
        *(
            (probability_by_pair[row[:2]], -row[2], row[3])
            for row in fetch_sql_rows(larger_data_dir, LABELLED_PAIRS_SQL)
        )
    )
    assert area_under_roc(scores, labels) >= area_under_roc(baseline_scores, labels)
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.01)
    report, saved_model = (
        json.loads((tmp_path / name).read_text())
        for name in ("report.json", "model.json")
    )
    assert sorted(report["features"]) == sorted(saved_model["weights"])
    assert report["all_labels"]["auc"] == pytest.approx(
        area_under_roc(scores, labels), abs=1e-3
    )
    held_out = report["held_out"]
    assert (
        0 < held_out["n_labels"] < len(labels) / 3
        and held_out["auc"] > held_out["closeness_auc"] - 0.02
    )

    assert (
        main(
            [
                "score-pairs",
                *catalog_paths,
                f"{tmp_path}/model.json",
                f"{tmp_path}/again",
            ]
        )
        == 0
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/again/scored")), scored
    )


@pytest.mark.parametrize(
    ("kept_labels", "expected"),
    [("false", 0.5), ("same_object", 1.0), ("NOT same_object", 0.0)],
)
def test_probabilities_with_empty_or_single_class_labels(
    spark, data_dir, kept_labels, expected
):
    pairs = match_probability.build_candidate_pairs(
        *inputs.load_catalogs(spark, data_dir)
    )
    model, report = match_probability.train(
        pairs, load(spark, data_dir, "vetted_pairs").filter(kept_labels)
    )
    assert report["held_out"]["auc"] is None
    assert all(
        value == pytest.approx(expected, abs=0.01)
        for value, in collect_rows(model.score(pairs), "probability")
    )


def test_association_resolves_double_star_fits_proper_motion_and_flags_spurious_detection(
    spark, either_plan
):
    rng = np.random.default_rng(4)
    start = datetime(2021, 1, 1, tzinfo=timezone.utc)
    # Synthetic objects as (ra, dec, northward arcsec/year): a double star across RA 0, a moving star and a pole star.
    objects = [
        (0.2 * ARCSEC, 0.0, 0.0),
        (360 - 0.2 * ARCSEC, 0.0, 0.0),
        (50.0, 30.0, 0.25),
        (0.0, 90.0, 0.0),
    ]
    sources = [
        (source_id, ra, dec, 0.03 * ARCSEC)
        for source_id, (ra, dec, _) in enumerate(objects)
    ]
    detections = [
        (900, 50.0, 30.0 + 3 * ARCSEC, None, None),
        (901, None, 0.0, 1e-5, start),
    ]
    for source_id, (ra, dec, proper_motion) in enumerate(objects):
        for visit, years in enumerate(np.linspace(-1.5, 1.5, 20)):
            [position] = brute.sample_gaussian_clusters(
                rng, [(ra, dec + proper_motion * years * ARCSEC)], 1, 0.03 * ARCSEC
            ).tolist()
            detections.append(
                (
                    100 * source_id + visit,
                    *position,
                    0.03 * ARCSEC,
                    start + timedelta(days=365.25 * (years + 1.5)),
                )
            )
    rows = joint_association(
        brute.table(
            spark,
            "source_id long, ra_deg double, dec_deg double, err_deg double",
            sources,
        ),
        brute.table(
            spark,
            "detection_id long, ra_deg double, dec_deg double, err_deg double, observed_at timestamp",
            detections * 2,
        ),
    ).collect()

    rows_by_source = {row.source_id: row for row in rows if row.source_id is not None}
    assert (
        len(rows) == 85 and len({row.object_id for row in rows_by_source.values()}) == 4
    )
    for row in rows:
        assert (
            row.is_spurious == (row.detection_id == 900) and 0.9 < row.probability <= 1
        )
        if row.detection_id not in (None, 900):
            assert (
                row.object_id == rows_by_source[row.detection_id // 100].object_id
                and row.n_members == 21
            )
    assert [
        rows_by_source[source_id].north_per_year for source_id in range(4)
    ] == pytest.approx([0, 0, 0.25, 0], abs=0.03)


def test_association_radius_scales_with_errors_and_scores_are_leave_one_out(spark):
    # Synthetic pairs as (error, separation) in arcseconds, each at a different right ascension.
    cases = [(1.0, 0.99), (1.0, 1.01), (1.0, 4.0), (5.0, 6.0), (0.03, 1.01)]
    schema_suffix = (
        "long, ra_deg double, dec_deg double, err_deg double, observed_at timestamp"
    )
    sources, detections = (
        [
            (n, 20.0 + n, 30.003 + side * sep * ARCSEC, error * ARCSEC, None)
            for n, (error, sep) in enumerate(cases)
        ]
        for side in (0, 1)
    )
    result_df = joint_association(
        brute.table(spark, f"source_id {schema_suffix}", sources),
        brute.table(spark, f"detection_id {schema_suffix}", detections),
    )
    rows = (
        result_df.filter("detection_id IS NOT NULL").orderBy("detection_id").collect()
    )
    assert [row.n_members for row in rows] == [2, 2, 2, 2, 1]
    odds = [row.probability / (1 - row.probability) for row in rows[:3]]
    assert odds[0] < 1000 and 10 < odds[0] / odds[2] < 100


def test_association_outperforms_fixed_radius_on_held_out_pairs(spark, larger_data_dir):
    rows = collect_rows(
        match_quality.joint_association(spark, larger_data_dir),
        "source_id",
        "detection_id",
        "object_id",
        "n_members",
    )
    members_sql = f"SELECT source_id, NULL FROM {sql.SOURCES} UNION ALL SELECT NULL, detection_id FROM {sql.DISTINCT_DETECTIONS}"
    assert_same_rows(
        [row[:2] for row in rows], fetch_sql_rows(larger_data_dir, members_sql)
    )
    member_counts = Counter(row[2] for row in rows)
    assert all(
        member_counts[object_id] == n_members for _, _, object_id, n_members in rows
    )

    object_by_member = {row[:2]: row[2] for row in rows}
    labelled_pairs = fetch_sql_rows(larger_data_dir, LABELLED_PAIRS_SQL)
    accuracy = np.mean(
        [
            (object_by_member[source, None] == object_by_member[None, detection])
            == label
            for source, detection, _, label in labelled_pairs
        ]
    )
    baseline_accuracy = max(
        np.mean([(sep < radius) == label for _, _, sep, label in labelled_pairs])
        for radius in np.arange(0.05, 1, 0.01)
    )
    assert accuracy > baseline_accuracy > 0.9
