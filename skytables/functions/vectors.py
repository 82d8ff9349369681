"""NumPy vector operations for code that runs on executors. Each array row is one vector."""

from __future__ import annotations

import numpy as np

from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)


def unit_vectors(ra_deg: np.ndarray, dec_deg: np.ndarray) -> np.ndarray:
    """Convert sky positions to unit vectors."""
    ra, dec = np.radians(ra_deg), np.radians(dec_deg)
    return np.column_stack(
        [np.cos(dec) * np.cos(ra), np.cos(dec) * np.sin(ra), np.sin(dec)]
    )


def grid_vectors(
    face: np.ndarray, x: np.ndarray, y: np.ndarray, order: int
) -> np.ndarray:
    """Convert points inside HEALPix faces to unit vectors, consistent with :func:`~skytables.functions.healpix.position_stages`."""
    north = (x + y) / 2**order - (face >> 2)
    east = (x - y) / 2**order
    ring_width = np.minimum(1, 2 - np.abs(north))
    polar_dec = np.copysign(np.pi / 2 - 2 * np.arcsin(ring_width / np.sqrt(6)), north)
    dec = np.where(np.abs(north) <= 1, np.arcsin(north.clip(-1, 1) * 2 / 3), polar_dec)
    return unit_vectors(
        90 * (face & 3) + 45 * (face >> 2 != 1) + 45 * east / ring_width,
        np.degrees(dec),
    )


def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the row-wise dot product."""
    return np.einsum("ij,ij->i", a, b)


def normal(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the row-wise cross product, in a form that is numerically stable for nearly identical vectors."""
    return np.cross(a, b - a)
