"""Embedding columns: choosing the usable vectors, making them whole numbers, and reading them as matrices."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytables.llm.arrays import to_list_array
from skytables.plans.stages import quoted
from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)


def filter_valid_vectors(
    df: DataFrame, vector_col: str = "embedding"
) -> tuple[DataFrame, int]:
    """Return the rows whose vector has only finite entries and the expected length, along with that length.

    The expected length is the most common nonzero one, with ties going to the shorter, or 0 if no vector qualifies.
    """
    vector = F.col(quoted(vector_col))
    finite_df = df.filter(F.forall(vector, _is_finite) & (F.size(vector) > 0))
    length_counts = finite_df.groupBy(F.size(vector).alias("length")).count()
    length, _ = length_counts.orderBy(F.desc("count"), "length").first() or (0, 0)
    return finite_df.filter(F.size(vector) == length), length


def quantise(vector: Column | str, scale: float) -> Column:
    """Multiply each entry by ``scale`` and floor it to a long. Non-finite entries become null."""
    return F.transform(
        vector,
        lambda entry: F.when(
            _is_finite(entry), F.floor(entry.cast("double") * float(scale))
        ),
    )


def as_matrix(vectors: pa.Array, length: int) -> np.ndarray:
    """Convert an Arrow array of valid vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), length)


def apply_to_valid_vectors(
    func: Callable[[np.ndarray], pa.Array], vectors: pa.Array, length: int
) -> pa.Array:
    """Apply ``func`` to the matrix of vectors that have ``length`` finite entries. Invalid vectors yield null."""
    is_valid = pc.list_value_length(vectors).fill_null(0).to_numpy() == (length or -1)
    matrix = (
        vectors.filter(is_valid)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(is_valid.sum(), length)
    )
    is_valid[is_valid] = np.isfinite(matrix).all(axis=1)
    return expand_with_nulls(
        func(as_matrix(vectors.filter(is_valid), length)), is_valid
    )


def expand_with_nulls(values: pa.Array, is_valid: np.ndarray) -> pa.Array:
    """Scatter ``values`` to the positions where ``is_valid`` is true, filling the rest with null."""
    return values.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array of its rows. Inverse of :func:`as_matrix`."""
    return to_list_array(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))


def _is_finite(entry: Column) -> Column:
    return F.abs(entry.cast("double")) < float("inf")
