"""Golub-Kahan-Lanczos bidiagonalisation of a tall matrix X, using only matrix-vector products.

The steps alternate between ``alpha u = X v - beta u`` and ``beta v = X'u - alpha v``, which gives ``X V = U B``
with a small upper bidiagonal B (Golub and Kahan, "Calculating the singular values and pseudo-inverse of a
matrix", 1965). A left vector has one entry per row of X, so it is never materialized. It is represented by the
short vector ``w`` with ``u = X w``, from which each task computes its own rows. Both products then take a single
pass over X.

If X were rank-deficient, ``w`` would grow without bound, so X is augmented with a scaled identity block, as in
damped least squares. This preserves the right singular vectors and shifts each squared singular value by a
known amount.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Maps w to (X'u, u'u), where u = X w.
MatVecFn = Callable[[np.ndarray], tuple[np.ndarray, float]]

# Squared singular values below this fraction of their sum are within rounding error and are treated as 0.
_RELATIVE_ZERO_TOLERANCE = 1e-11

_RESIDUAL_TOLERANCE = 1e-14


def leading_singular_vectors(
    matvec: MatVecFn, n_cols: int, squared_norm: float, n_components: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``n_components`` positive singular values in descending order, and their right vectors as rows.

    X has ``n_cols`` columns and squared Frobenius norm ``squared_norm``. Runs at most ``n_cols`` steps, stopping
    early once the requested vectors have converged and the remaining norm rules out a larger singular value.
    """
    if not squared_norm:
        return np.zeros(0), np.zeros((0, n_cols))
    solver = _Bidiagonalisation(matvec, n_cols, squared_norm, seed)
    zero_tolerance = _RELATIVE_ZERO_TOLERANCE * squared_norm
    for n_steps in range(1, n_cols + 1):
        solver.step()
        left, damped_values, right = np.linalg.svd(
            np.diag(solver.alphas) + np.diag(solver.betas[:-1], 1)
        )
        squared_values = damped_values**2 - solver.damping
        n_found = min(n_components, np.count_nonzero(squared_values > zero_tolerance))
        converged = np.all(
            np.abs(solver.betas[-1] * left[-1, :n_found]) <= solver.rounding
        )
        if converged and squared_norm - squared_values.sum() <= (
            squared_values[n_found - 1] if n_found == n_components else zero_tolerance
        ):
            break
    return np.sqrt(squared_values[:n_found]), right[:n_found] @ solver.right[:n_steps]


class _Bidiagonalisation:
    """Iteration state: the diagonal ``alphas`` and superdiagonal ``betas`` of B, and the ``right`` vectors as rows."""

    def __init__(
        self, matvec: MatVecFn, n_cols: int, squared_norm: float, seed: int
    ) -> None:
        self._products = matvec
        self._random = np.random.default_rng(seed)
        self.damping = squared_norm / n_cols
        self.rounding = _RESIDUAL_TOLERANCE * np.sqrt(squared_norm)
        self.alphas: list[float] = []
        self.betas: list[float] = []
        # For each left vector u, _weights stores its w and _images stores X'u.
        self.right, self._weights, self._images = np.zeros((3, n_cols, n_cols))
        self._next = np.zeros(n_cols)

    def step(self) -> None:
        """Compute the next right and left Lanczos vectors, with full reorthogonalisation."""
        k = len(self.alphas)
        beta = self.betas[-1] if k else 0.0
        # On breakdown (beta = 0), restart from a random direction so that repeated singular values are found.
        direction = self._orthogonal(
            self._next if beta else self._random.normal(size=len(self._next))
        )
        self.right[k] = direction / np.linalg.norm(direction)

        weights = self.right[k] - beta * self._weights[k - 1]
        xt_u, u_squared_norm = self._products(weights)
        xt_u = xt_u + self.damping * weights
        u_squared_norm = u_squared_norm + self.damping * weights @ weights
        projections = self._weights @ xt_u
        self.alphas.append(alpha := np.sqrt(u_squared_norm - projections @ projections))
        self._weights[k] = (weights - projections @ self._weights) / alpha
        self._images[k] = (xt_u - projections @ self._images) / alpha

        self._next = self._orthogonal(self._images[k] - alpha * self.right[k])
        beta = np.linalg.norm(self._next)
        self.betas.append(beta if beta > self.rounding else 0.0)

    def _orthogonal(self, vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - (self.right @ vector) @ self.right
        return vector
