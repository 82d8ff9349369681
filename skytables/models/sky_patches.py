"""Clustering of a catalog into compact sky patches with spherical k-means.

Centres are initialised by running Spark's k-means on the unit vectors of all rows. Further full passes
then move each centre to the mean direction of its members until convergence. Each pass shuffles one
row per patch per task.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytables.functions import sphere
from skytables.operators.proximity import normalise_positions
from skytables.plans.stages import add_columns, derive_columns, aliased_columns, quoted

# A squared chord distance below this is floating-point noise.
_COST_EPSILON = 1e-28

_AXES = ("x", "y", "z")


def assign_sky_patches(
    catalog: DataFrame,
    n_patches: int = 16,
    tolerance: float = 0.005,
    seed: int = 0,
    id_col: str = "source_id",
) -> DataFrame:
    """Assign each valid row to the nearest fitted centre, returning ``patch_id``, ``centre_ra`` and ``centre_dec``.

    Iteration stops once another step would reduce the total squared chord distance by at most the fraction
    ``tolerance``. No patch is empty; a catalog with fewer than ``n_patches`` distinct positions gets one per position.
    """
    points = add_columns(normalise_positions(catalog, id_col), **sphere.unit_vector())
    centres = _init_centres(points, n_patches, seed)
    while (new_centres := _update_centres(points, centres, tolerance)) is not None:
        centres = new_centres
    components = (
        f"array({', '.join(map(sphere.double, values))})[patch_id]"
        for values in centres.T
    )
    centre = sphere.vector_to_radec(*components)
    return _with_patch(points, centres).selectExpr(
        f"id AS {quoted(id_col)}",
        "patch_id",
        f"{centre['ra_deg']} AS centre_ra",
        f"{centre['dec_deg']} AS centre_dec",
    )


def _with_patch(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the ``patch_id`` of the nearest centre and the squared chord distance to it as ``cost``."""
    costs = (
        " + ".join(
            f"pow({axis} - {sphere.double(value)}, 2D)"
            for axis, value in zip(_AXES, centre)
        )
        for centre in centres
    )
    stages = [{"_costs": f"array({', '.join(costs)})"}, {"_least": "array_min(_costs)"}]
    return derive_columns(
        points,
        stages,
        patch_id="int(array_position(_costs, _least) - 1)",
        cost="_least",
    )


def _update_centres(
    points: DataFrame, centres: np.ndarray, tolerance: float
) -> np.ndarray | None:
    """Run one k-means iteration and return the updated centres, or None if they have converged."""
    assigned = _with_patch(points, centres)
    aggregates = aliased_columns(
        n="count(*)", cost="sum(cost)", total="array(sum(x), sum(y), sum(z))"
    )
    patches = assigned.groupBy("patch_id").agg(*aggregates).collect()
    new_centres, cost_reduction = centres.copy(), 0.0
    for patch in patches:
        norm = np.linalg.norm(patch.total)
        if norm > 0 and patch.cost > _COST_EPSILON * patch.n:
            new_centres[patch.patch_id] = np.array(patch.total) / norm
            cost_reduction += norm * np.sum(
                (new_centres[patch.patch_id] - centres[patch.patch_id]) ** 2
            )
    cost = sum(patch.cost for patch in patches)
    noise_floor = _COST_EPSILON * sum(patch.n for patch in patches)
    empty_patch_ids = sorted(
        set(range(len(centres))) - {patch.patch_id for patch in patches}
    )
    if empty_patch_ids and cost > noise_floor:
        new_centres[empty_patch_ids[0]] = (
            assigned.orderBy(F.desc("cost"), *_AXES).select(*_AXES).first()
        )
        return new_centres
    return new_centres if cost_reduction > tolerance * cost + noise_floor else None


def _init_centres(points: DataFrame, n_patches: int, seed: int) -> np.ndarray:
    """Return one unit vector per patch. If k-means finds fewer, the rest copy the first and start as empty patches."""
    centres = np.array([[0.0, 0.0, 1.0]])
    if n_patches > 1 and not points.isEmpty():
        vectors = points.select(array_to_vector(F.array(*_AXES)).alias("features"))
        means = np.array(
            KMeans(k=n_patches, seed=seed, tol=1e-3).fit(vectors).clusterCenters()
        )
        norms = np.linalg.norm(means, axis=1, keepdims=True)
        centres = np.divide(
            means, norms, out=centres.repeat(len(means), axis=0), where=norms > 0
        )
    return np.vstack([centres, centres[:1].repeat(n_patches - len(centres), axis=0)])
