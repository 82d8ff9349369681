"""Test that association matches a single all-sky search, however the work is split between patches and joins."""

from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from skytables.functions import healpix, sphere
from skytables.functions.sphere import ARCSEC
from skytables.models import association, patch_search
from skytables.operators.index import with_pixel
from skytables.plans import scratch
from skytables.plans.stages import derive_columns
from tests import brute_force as brute
from tests.compare import collect_rows

SOURCES_SCHEMA = "source_id long, ra_deg double, dec_deg double, err_deg double"
DETECTIONS_SCHEMA = "detection_id long, ra_deg double, dec_deg double, err_deg double, observed_at timestamp"


@pytest.fixture(scope="module")
def catalogs(spark):
    # Synthetic clusters: on corners shared by four patches, inside a patch, and a dense one near a corner.
    rng = np.random.default_rng(7)
    start = datetime(2021, 1, 1, tzinfo=timezone.utc)
    centres = [(0.0, 0.0), (45.0, 0.0), (0.0, 90.0), (50.0, 30.0)]
    objects = [
        position
        for centre in centres
        for position in brute.sample_gaussian_clusters(
            rng, [centre], 12, 2 * ARCSEC
        ).tolist()
    ]
    objects += brute.sample_gaussian_clusters(
        rng, [(45.0, 12 * ARCSEC)], 60, 2 * ARCSEC
    ).tolist()
    sources = [
        (source_id, *position, 0.05 * ARCSEC)
        for source_id, position in enumerate(objects)
    ]
    detections = []
    for position in objects * 5:
        error = rng.uniform(0.02, 0.08) * (20 if rng.random() < 0.02 else 1) * ARCSEC
        [observed] = brute.sample_gaussian_clusters(rng, [position], 1, error).tolist()
        detections.append(
            (
                len(detections),
                *observed,
                error,
                start + timedelta(days=rng.uniform(0, 1000)),
            )
        )
    sources += [*sources[::9], (None, *objects[0], None)]
    return brute.table(spark, SOURCES_SCHEMA, sources), brute.table(
        spark, DETECTIONS_SCHEMA, detections + detections[::7]
    )


def collect_associations(catalogs):
    rows = collect_rows(association.joint_association(*catalogs))
    associations = {row[:2]: row[2:] for row in rows}
    assert len(rows) == len(associations) == 108 * 6 + 1
    return associations


@pytest.fixture(scope="module")
def by_joins_alone(catalogs):
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(patch_search, "MAX_PAIRS", 0)
        return collect_associations(catalogs)


@pytest.mark.parametrize(
    "limit",
    [None, (association, "MAX_ROWS_PER_PATCH", 200), (patch_search, "MAX_PAIRS", 1500)],
    ids=["no_crowd", "too_many_rows", "too_many_pairs"],
)
def test_patch_search_matches_join_only_search(
    catalogs, by_joins_alone, monkeypatch, limit
):
    original_search = association._search_by_joins
    join_inputs = []
    monkeypatch.setattr(
        association,
        "_search_by_joins",
        lambda *args: join_inputs.append(args[0]) or original_search(*args),
    )
    if limit:
        monkeypatch.setattr(*limit)
    actual = collect_associations(catalogs)
    assert bool(join_inputs) == bool(limit) and all(
        0 < df.count() < len(actual) for df in join_inputs
    )
    for key, expected in by_joins_alone.items():
        assert actual[key][0] == expected[0] and actual[key][1:] == pytest.approx(
            expected[1:], abs=1e-6
        )


def test_association_materializes_each_measurement_about_once(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path))
    # Synthetic catalog: 5,000 objects with four detections each.
    detections_df = spark.range(20_000).selectExpr(
        "id AS detection_id",
        "10 + (id DIV 4) * 0.0137D + randn(1) * 1E-5 AS ra_deg",
        "20 + randn(2) * 1E-5 AS dec_deg",
        "(1 + rand(3)) * 1E-5 AS err_deg",
        "timestamp_seconds(1.6E9 + rand(4) * 9E7) AS observed_at",
    )
    assert (
        association.joint_association(
            brute.table(spark, SOURCES_SCHEMA, []), detections_df
        ).count()
        == 20_000
    )
    assert (
        0
        < sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
        < 120 * 20_000
    )


@pytest.mark.parametrize("max_mean_strip", [0, 10_000], ids=["by_tree", "by_strips"])
def test_radius_search_matches_brute_force_for_any_radius(monkeypatch, max_mean_strip):
    monkeypatch.setattr(patch_search, "_MAX_MEAN_STRIP", max_mean_strip)
    rng = np.random.default_rng(3)
    clusters = np.repeat(np.vstack([np.eye(3), -np.eye(3)]), 100, axis=0) + rng.normal(
        0, 1e-5, (600, 3)
    )
    points = patch_search._normalise(clusters)
    radii = 10 ** rng.uniform(-2, 6, 600)
    separations = np.array(
        [patch_search._separation_arcsec(centre, points) for centre in points]
    )
    actual = patch_search._pairs_in_circles(points, radii, points)
    assert (
        sorted(actual.T.tolist()) == np.argwhere(separations < radii[:, None]).tolist()
    )


def test_association_handles_empty_input(spark):
    empty_dfs = (
        brute.table(spark, schema, []) for schema in (SOURCES_SCHEMA, DETECTIONS_SCHEMA)
    )
    assert association.joint_association(*empty_dfs).collect() == []


def test_offset_by_min_edge_distance_stays_in_ancestor_cell(spark):
    points_df = spark.range(200_000).selectExpr(
        "rand(1) * 360 AS ra_deg",
        "rand(2) * 180 - 90 AS dec_deg",
        "rand(3) * 360 AS bearing",
    )
    start_df = with_pixel(points_df, 9, "start").selectExpr(
        "*", f"{healpix.min_edge_distance_deg('start', 9, 2)} AS step"
    )
    start_df = start_df.withColumnsRenamed({"ra_deg": "ra", "dec_deg": "dec"})
    end_df = derive_columns(
        start_df,
        [sphere.offset_unit_vector("ra", "dec", "bearing", "step")],
        **sphere.vector_to_radec(*"xyz"),
    )
    outside_count_expr = f"count_if(pix != {healpix.ancestor('start', 9, 2)})"
    [(n_outside, max_step)] = collect_rows(
        with_pixel(end_df, 2).selectExpr(outside_count_expr, "max(step)")
    )
    assert n_outside == 0 and max_step > 4
