"""Angular two-point correlation of a catalog, corrected for its footprint, with jackknife errors.

Observed pairs are counted exactly. The expected count for uniform points depends only on the footprint, through
the probability that a random point offset by a given distance stays inside it. That probability is estimated by
Monte Carlo sampling, which avoids self-joining a random catalog. Both counts are grouped by the base cells of
the two endpoints, so every jackknife sample can be derived without another pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from skytables.functions import healpix, sphere
from skytables.functions.healpix import BASE_CELLS, INDEX_ORDER, ancestor
from skytables.functions.sphere import ARCSEC
from skytables.operators import crowds
from skytables.operators.index import with_pixel
from skytables.operators.randoms import hashed_fraction, place_in_pixel
from skytables.operators.regions import join_cells
from skytables.plans.scratch import materialize
from skytables.plans.sizing import spread
from skytables.plans.stages import add_columns, derive_columns, aliased_columns
from skytables.plans.tasks import run_concurrently

# Start points sampled per pass: a uniform sample over the footprint, plus extra points in each base cell.
_N_START_POINTS = 150_000
_START_POINTS_PER_BASE_CELL = 5_000

# Sample until every bin has this many endpoints inside the footprint, for a relative error of about 0.7%.
_TARGET_HITS = 20_000
_MAX_PASSES = 8

_SCHEMA = "from_arcsec int, to_arcsec int, n_pairs long, n_expected double, w double, w_error double"


def angular_correlation(
    catalog: DataFrame, footprint: DataFrame, edges_arcsec: Sequence[int], seed: int = 0
) -> DataFrame:
    """Compute the angular correlation of the catalog rows inside ``footprint``, a set of disjoint cells.

    Returns one row per bin. ``edges_arcsec`` must be in ascending order.

    ``n_pairs`` is the observed pair count and ``n_expected`` the mean for the same number of uniform points. ``w`` is
    ``n_pairs / n_expected - 1``, or null if no pairs are expected. ``w_error`` is the leave-one-out jackknife error
    over the occupied base cells. It is null if there are fewer than two, or if ``w`` is undefined for any sample.
    """
    footprint, edges_deg = materialize(footprint.select("cell_order", "cell")), [
        edge * ARCSEC for edge in edges_arcsec
    ]
    areas = _sum_by_base_cell(
        footprint, ancestor("cell", "cell_order", 0), "pi() / 3D / pow(4D, cell_order)"
    )
    (n_rows, n_pairs), overlaps = run_concurrently(
        catalog.sparkSession,
        lambda: _count_pairs(
            join_cells(with_pixel(catalog.select("ra_deg", "dec_deg")), footprint),
            edges_deg,
        ),
        lambda: _overlaps(footprint, areas, edges_deg, seed),
    )

    def estimate_correlation(
        mask: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n, (observed, overlap) = n_rows[mask].sum(), (
            totals[mask][:, mask].sum((0, 1)) for totals in (n_pairs, overlaps)
        )
        expected = overlap * n * (n - 1) / 2 / (areas[mask].sum() ** 2 or 1)
        return (
            observed,
            expected,
            observed / np.where(expected > 0, expected, np.nan) - 1,
        )

    samples = [
        estimate_correlation(np.arange(BASE_CELLS) != excluded_cell)[2]
        for excluded_cell in np.flatnonzero(n_rows)
    ]
    observed, expected, correlation = estimate_correlation(np.ones(BASE_CELLS, bool))
    errors = (
        math.sqrt(len(samples) - 1) * np.std(samples, axis=0)
        if len(samples) > 1
        else np.full(len(observed), np.nan)
    )
    columns = [
        edges_arcsec[:-1],
        edges_arcsec[1:],
        *(values.tolist() for values in (observed, expected, correlation, errors)),
    ]
    rows = [
        [None if math.isnan(value) else value for value in row] for row in zip(*columns)
    ]
    return catalog.sparkSession.createDataFrame(rows, _SCHEMA)


def _sum_by_base_cell(
    df: DataFrame, base_cell_expr: str, value_expr: str
) -> np.ndarray:
    totals = dict(
        df.groupBy(*aliased_columns(base_cell=base_cell_expr))
        .agg(*aliased_columns(total=f"sum({value_expr})"))
        .collect()
    )
    return np.array(
        [totals.get(base_cell, 0) for base_cell in range(BASE_CELLS)], float
    )


def _sum_by_cell_pair_and_bin(
    df: DataFrame, a_cell_expr: str, b_cell_expr: str, value_expr: str, n_bins: int
) -> np.ndarray:
    totals = np.zeros((BASE_CELLS, BASE_CELLS, n_bins), np.int64)
    for *index, total in (
        df.groupBy(*aliased_columns(a=a_cell_expr, b=b_cell_expr), "bin")
        .agg(*aliased_columns(total=f"sum({value_expr})"))
        .collect()
    ):
        totals[tuple(index)] = total
    return totals


def _count_pairs(
    catalog: DataFrame, edges_deg: list[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return row counts by base cell, and pair counts by base cell pair and bin."""
    order = crowds.cell_order_for(edges_deg[-1])
    sites = materialize(
        with_pixel(
            catalog.groupBy("ra_deg", "dec_deg").agg(
                *aliased_columns(copies="count(*)")
            ),
            order,
            "cell",
        )
    )
    partial_counts = crowds.partial_pair_counts(sites, edges_deg, "a_cell", "b_cell")
    partial_counts = partial_counts.filter("bin > 0").selectExpr(
        "* EXCEPT (bin)", "bin - 1 AS bin"
    )
    base_cell_exprs = (
        ancestor(cell_col, order, 0) for cell_col in ("a_cell", "b_cell")
    )
    n_pairs = _sum_by_cell_pair_and_bin(
        partial_counts, *base_cell_exprs, "n_pairs", len(edges_deg) - 1
    )
    return _sum_by_base_cell(sites, ancestor("cell", order, 0), "copies"), n_pairs


def _overlaps(
    footprint: DataFrame, areas: np.ndarray, edges_deg: list[float], seed: int
) -> np.ndarray:
    """Estimate the geometric measure of point pairs in the footprint, by base cell pair and separation bin."""
    n_starts = np.zeros(BASE_CELLS)
    hits = np.zeros((BASE_CELLS, BASE_CELLS, len(edges_deg) - 1))
    for pass_index in range(_MAX_PASSES if areas.any() else 0):
        start_points = materialize(
            _sample_start_points(footprint, areas, seed * _MAX_PASSES + pass_index)
        )
        n_starts += _sum_by_base_cell(start_points, "origin", "1")
        hit_points = join_cells(
            with_pixel(_sample_annulus_points(start_points, edges_deg)), footprint
        )
        hits += _sum_by_cell_pair_and_bin(
            hit_points,
            "origin",
            ancestor("pix", INDEX_ORDER, 0),
            "1",
            len(edges_deg) - 1,
        )
        if hits.sum((0, 1)).min() >= _TARGET_HITS:
            break
    annulus_areas = np.diff(
        [math.pi * sphere.chord_length(edge) ** 2 for edge in edges_deg]
    )
    return hits * (areas / np.maximum(n_starts, 1))[:, None, None] * annulus_areas


def _sample_start_points(
    footprint: DataFrame, areas: np.ndarray, seed: int
) -> DataFrame:
    """Sample footprint points uniformly within each base cell (``origin``), each with a random hash ``draw``."""
    densities = _N_START_POINTS / areas.sum() + _START_POINTS_PER_BASE_CELL / np.where(
        areas > 0, areas, 1
    )
    cells = add_columns(
        spread(footprint), origin=f"int({ancestor('cell', 'cell_order', 0)})"
    )
    mean_count_expr = f"array({', '.join(map(sphere.double, densities))})[origin] * pi() / 3D / pow(4D, cell_order)"
    sample_counts = add_columns(
        cells,
        n=f"floor({mean_count_expr} + {hashed_fraction('cell_order', 'cell', seed)})",
    ).filter("n > 0")
    samples = add_columns(sample_counts, start_no="explode(sequence(1, n))")
    hashed_samples = add_columns(
        samples, draw=f"xxhash64(cell_order, cell, start_no, {seed})"
    )
    first_pixel, n_pixels = (
        healpix.first_descendant(cell, "cell_order", INDEX_ORDER)
        for cell in ("cell", "1")
    )
    return place_in_pixel(
        hashed_samples.selectExpr(
            "origin", "draw", f"{first_pixel} + pmod(draw, {n_pixels}) AS pix"
        ),
        "draw",
    )


def _sample_annulus_points(
    start_points: DataFrame, edges_deg: list[float]
) -> DataFrame:
    """For each start point and ``bin``, sample one point uniformly from that bin's annulus around it."""
    edge_haversines = [
        sphere.double((sphere.chord_length(edge) / 2) ** 2) for edge in edges_deg
    ]
    annulus_structs = ", ".join(
        f"struct({inner} AS low, {outer} AS high)"
        for inner, outer in pairwise(edge_haversines)
    )
    annuli = start_points.selectExpr(
        "*", f"posexplode(array({annulus_structs})) AS (bin, ring)"
    )
    stages = [
        {
            "_share": hashed_fraction("draw", "bin", 3),
            "_bearing": f"360D * {hashed_fraction('draw', 'bin', 4)}",
        },
        {
            "_distance": "degrees(2D * asin(sqrt(ring.low + _share * (ring.high - ring.low))))"
        },
        {
            f"_{axis}": value
            for axis, value in sphere.offset_unit_vector(
                "ra_deg", "dec_deg", "_bearing", "_distance"
            ).items()
        },
    ]
    radec_exprs = sphere.vector_to_radec("_x", "_y", "_z")
    endpoints = derive_columns(
        annuli, stages, end_ra=radec_exprs["ra_deg"], end_dec=radec_exprs["dec_deg"]
    )
    return endpoints.selectExpr(
        "origin", "bin", "end_ra AS ra_deg", "end_dec AS dec_deg"
    )
