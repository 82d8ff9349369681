"""Tests for whitening against a dense eigendecomposition of the covariance matrix."""

import math

import numpy as np
import pytest

from skytables.llm import whitening
from skytables.llm.lanczos import leading_singular_vectors
from skytables.llm.whitening import fit_whitening, whitening_report
from tests import brute_force as brute
from tests.compare import collect_rows
from tests.llm.samples import with_clashing_columns

SPECTRA = {
    "flat": np.linspace(2, 1, 40),
    "steep": 0.6 ** np.arange(40),
    "tied": np.repeat([3.0, 2.0, 1.0, 0.5], [3, 4, 13, 20]),
    "all equal": np.ones(40),
    "low rank": np.append([5, 4, 4, 1e-3], np.zeros(36)),
    "half rank": np.append(np.linspace(2, 1, 25), np.zeros(15)),
    "one dominant": np.append(1e4, np.linspace(2, 1, 39)),
    "zero": np.zeros(40),
}


def embeddings(spark, vectors, element_type="double", extra_rows=()):
    df = brute.table(
        spark,
        f"vec_id long, embedding array<{element_type}>",
        [*enumerate(vectors), *extra_rows],
    )
    return with_clashing_columns(df).repartition(3)


def compute_truncated_svd(matrix, n_components):
    pass_results = []

    def compute_products(weights):
        pass_results.append(left := matrix @ weights)
        return left @ matrix, left @ left

    return *leading_singular_vectors(
        compute_products, matrix.shape[1], np.square(matrix).sum(), n_components
    ), len(pass_results)


@pytest.mark.parametrize("name", SPECTRA)
@pytest.mark.parametrize("seed", range(5))
def test_bidiagonalisation_finds_leading_singular_vectors(name, seed):
    rng = np.random.default_rng(seed)
    spectrum = SPECTRA[name]
    left, right = (np.linalg.qr(rng.normal(size=(n, 40)))[0] for n in (90, 40))
    matrix = left * spectrum @ right.T
    values, vectors, n_passes = compute_truncated_svd(matrix, 8)
    assert values == pytest.approx(spectrum[spectrum > 0][:8], rel=1e-8)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-13, rtol=0)
    residuals = vectors @ matrix.T @ matrix - values[:, None] ** 2 * vectors
    assert np.abs(residuals).max(initial=0) <= 1e-12 * spectrum[0] ** 2
    assert n_passes <= (20 if name in ("steep", "low rank") else 40)


def test_whitening_matches_covariance_eigendecomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "_MIN_ENTRIES_PER_TASK", 100)
    rng = np.random.default_rng(1)
    vectors = 7 + rng.normal(size=(300, 9)) @ rng.normal(size=(9, 9))
    invalid_vectors = [
        None,
        [],
        [1.0] * 8,
        [None] * 9,
        [math.nan] * 9,
        [1.0] * 8 + [-math.inf],
    ]
    model = fit_whitening(
        embeddings(spark, [*vectors.tolist(), *invalid_vectors]), 4, distinct=False
    )

    variances, components = np.linalg.eigh(np.cov(vectors.T, ddof=0))
    components = components[:, :-5:-1]
    components *= np.sign(components[np.abs(components).argmax(axis=0), range(4)])
    actual = sorted(
        collect_rows(
            embeddings(spark, vectors.tolist()).select(
                "vec_id", model.whiten("embedding")
            )
        )
    )
    expected = (
        (vectors - vectors.mean(axis=0)) @ components / np.sqrt(variances[:-5:-1])
    )
    assert np.allclose(
        [whitened for _, whitened in actual], expected, atol=1e-11, rtol=0
    )
    assert model.explained == pytest.approx(
        variances[:-5:-1] / variances.sum(), rel=1e-12
    )
    assert model.n_vectors == 300 and model.identity_error < 1e-12


def test_fit_deduplicates_vectors_and_preserves_precision_with_large_offset(spark):
    offset = 10**15
    corners = [[offset + x, offset + y, offset] for x in (0, 6) for y in (1, 2)]
    report_df = whitening_report(
        embeddings(spark, corners, "long", [(0, corners[0])] * 5 + [(None, corners[3])])
    )
    rows = collect_rows(report_df, "component", "n", "deviation", "explained")
    assert (
        sorted(rows)
        == [(1, 4, 148, pytest.approx(36 / 37))] * 10
        + [(2, 4, 148, pytest.approx(1 / 37))] * 10
    )
    assert [
        abs(value) for (value,) in collect_rows(report_df, "whitened")
    ] == pytest.approx([1] * 20, abs=1e-13)


@pytest.mark.parametrize("vectors", [[], [None, []], [[1, 2]] * 3])
def test_zero_variance_yields_no_components(spark, vectors):
    assert collect_rows(whitening_report(embeddings(spark, vectors, "long"))) == []
