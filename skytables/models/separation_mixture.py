"""Unsupervised estimation of the match radius with a mixture model.

Separations of true counterparts follow a Rayleigh distribution with scale sigma, while chance neighbours
are uniformly distributed over the search circle. The match radius is the separation at which both are
equally likely; beyond it, a match is more likely false than true.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame

from skytables.functions import sphere
from skytables.functions.sphere import ARCSEC, ARCSEC_PER_DEG
from skytables.operators.counterparts import detection_pairs
from skytables.operators.proximity import deduplicate_to_sites
from skytables.plans.stages import aliased_columns

# Logarithmic separation bins are 0.2% wide, giving at most a few thousand bins.
_BINS_PER_E_FOLD = 500
_GRID_POINTS = 65
_GRID_ZOOMS = 4
_BISECTIONS = 40


def fit_separation_mixture(
    sources: DataFrame,
    detections: DataFrame,
    min_arcsec: float = 0.00001,
    max_arcsec: float = 2.0,
    sigma_range: tuple[float, float] = (0.01, 0.5),
) -> DataFrame:
    """Fit the mixture by maximum likelihood to the pairs within the separation range.

    Returns one row with ``n_pairs``, ``true_share``, ``sigma_arcsec`` and ``radius_arcsec``. ``min_arcsec``
    excludes positions that were copied from one catalog into the other. The pairs are aggregated in a single
    pass into a fine-grained histogram, on which the fit runs.
    """
    pairs = detection_pairs(
        deduplicate_to_sites(sources), detections, max_arcsec * ARCSEC
    )
    pairs = pairs.selectExpr("copies", f"sep_deg * {ARCSEC_PER_DEG}D AS sep").filter(
        f"sep > {sphere.double(min_arcsec)}"
    )
    bins = pairs.groupBy(*aliased_columns(bin=f"floor(ln(sep) * {_BINS_PER_E_FOLD})"))
    histogram = bins.agg(
        *aliased_columns(
            n="sum(copies)", square="sum(copies * sep * sep) / sum(copies)"
        )
    ).toArrow()
    counts = histogram["n"].to_numpy()
    squared_seps = histogram["square"].to_numpy()

    fit = dict.fromkeys(("true_share", "sigma_arcsec", "radius_arcsec"))
    if len(counts):
        true_share, sigma = fit_mixture(squared_seps, counts, max_arcsec, sigma_range)
        fit.update(
            true_share=true_share,
            sigma_arcsec=sigma,
            radius_arcsec=break_even_radius(true_share, sigma, max_arcsec),
        )
    columns = (
        f"{'double(NULL)' if value is None else sphere.double(value)} AS {name}"
        for name, value in fit.items()
    )
    return sources.sparkSession.sql(
        f"SELECT {counts.sum()}L AS n_pairs, {', '.join(columns)}"
    )


def fit_mixture(
    squared_seps: np.ndarray,
    counts: np.ndarray,
    max_sep: float,
    sigma_range: tuple[float, float],
) -> tuple[float, float]:
    """Return the maximum-likelihood share of true matches and sigma for a histogram of squared separations.

    The likelihood can be multimodal in sigma, so sigma is found by a coarse-to-fine grid search. For a
    fixed sigma the log-likelihood is concave in the share, which is found by bisection.
    """
    low, high = sigma_range
    for _ in range(_GRID_ZOOMS):
        sigmas = np.geomspace(low, high, _GRID_POINTS)
        variances = sigmas[:, None] ** 2
        likelihood_ratios = (
            np.exp(-squared_seps / (2 * variances)) * max_sep**2 / (2 * variances)
            + 1e-200
        )
        shares = _estimate_true_shares(likelihood_ratios, counts)
        log_likelihoods = (
            np.log(shares[:, None] * likelihood_ratios + (1 - shares[:, None])) @ counts
        )
        best = int(log_likelihoods.argmax())
        low = sigmas[max(best - 1, 0)]
        high = sigmas[min(best + 1, _GRID_POINTS - 1)]
    return float(shares[best]), float(sigmas[best])


def break_even_radius(true_share: float, sigma: float, max_sep: float) -> float | None:
    """Return the separation at which true and chance pairs have equal density, or None if there is none."""
    odds_at_zero = (
        true_share * max_sep**2 / (2 * sigma**2 * (1 - true_share))
        if true_share < 1
        else 0
    )
    return sigma * math.sqrt(2 * math.log(odds_at_zero)) if odds_at_zero > 1 else None


def _estimate_true_shares(
    likelihood_ratios: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    def has_positive_gradient(shares: np.ndarray) -> np.ndarray:
        return (likelihood_ratios - 1) / (
            shares[:, None] * likelihood_ratios + (1 - shares[:, None])
        ) @ counts > 0

    low = np.zeros(len(likelihood_ratios))
    high = np.ones(len(likelihood_ratios))
    is_max_at_upper_bound = has_positive_gradient(high)
    for _ in range(_BISECTIONS):
        middle = (low + high) / 2
        is_increasing = has_positive_gradient(middle)
        low = np.where(is_increasing, middle, low)
        high = np.where(is_increasing, high, middle)
    return np.where(is_max_at_upper_bound, 1.0, low)
