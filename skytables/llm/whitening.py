"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

The components are the right singular vectors of the centred matrix, from :mod:`skytables.llm.lanczos`. The
matrix is stored in row blocks, and each iteration is one pass over them that returns a single vector per
task. The input covariance matrix is never formed, and the data is centred before any multiplication.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytables.llm.lanczos import leading_singular_vectors
from skytables.llm.vectors import (
    as_matrix,
    as_vectors,
    apply_to_valid_vectors,
    filter_valid_vectors,
)
from skytables.plans.scratch import materialize, materialize_with_total
from skytables.plans.stages import quoted
from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

_ENTRIES_PER_BLOCK = 2**13

# Minimum task size and maximum task count per pass. The cap limits how much is collected to the driver.
_MIN_ENTRIES_PER_TASK = 2**21
_MAX_TASKS = 4096


@dataclass(frozen=True)
class Whitening:
    """A whitening transform fitted to ``n_vectors`` vectors with per-dimension ``sums``.

    The rows of ``components`` are the unit eigenvectors of the covariance matrix, ordered by descending
    ``variances`` and signed so that the largest-magnitude entry is positive. ``identity_error`` is the maximum
    absolute difference between the whitened covariance of all training vectors and the identity matrix.
    """

    n_vectors: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def whiten(self, vector: Column | str) -> Column:
        """Project a vector onto the components, in standard deviations from the mean.

        Returns null if the vector is null, has the wrong length, or contains a null or non-finite entry.
        """

        def whiten(vectors: pa.Array) -> pa.Array:
            return apply_to_valid_vectors(
                lambda matrix: as_vectors(self.scaled(self.centred(matrix))),
                vectors,
                len(self.sums),
            )

        return F.arrow_udf(whiten, "array<double>")(vector)

    def scaled_deviation(self, vector: Column | str) -> Column:
        """Return the squared distance from the mean, multiplied by ``n_vectors`` squared.

        For integer vectors the result is exact, or null if it overflows a long.
        """
        n = F.lit(self.n_vectors).cast("long")
        diffs = F.zip_with(
            vector,
            F.lit(self.sums),
            lambda x, total: F.try_subtract(F.try_multiply(n, x), total),
        )
        zero = F.lit(0).cast("long" if self.sums.dtype.kind == "i" else "double")
        return F.aggregate(
            diffs, zero, lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff))
        )

    def centred(self, matrix: np.ndarray) -> np.ndarray:
        """Rows less the mean. Its whole part goes first, so that a large offset costs whole numbers no digit."""
        rounded_mean = np.rint(self.sums / self.n_vectors).astype(self.sums.dtype)
        return (matrix - rounded_mean) - (
            self.sums - self.n_vectors * rounded_mean
        ) / self.n_vectors

    def scaled(self, centred: np.ndarray) -> np.ndarray:
        """Project centred rows onto the components and scale them to unit variance."""
        return centred @ self.components.T / np.sqrt(self.variances)


def fit_whitening(
    df: DataFrame,
    n_components: int = 16,
    *,
    distinct: bool = True,
    vector_col: str = "embedding",
    seed: int = 0,
) -> Whitening:
    """Fit up to ``n_components`` principal components to all vectors, using the population variance.

    With ``distinct``, vectors are deduplicated first. Only rows that pass
    :func:`~skytables.llm.vectors.filter_valid_vectors` are used, and other columns are ignored. Zero-variance
    directions cannot be whitened, so there may be fewer components, and none for an empty table or a single vector.
    Components with equal variance form an arbitrary orthonormal basis of their eigenspace, determined by ``seed``.
    """
    if n_components < 1:
        raise ValueError(f"n_components must be at least 1, got {n_components}")
    vectors, length = filter_valid_vectors(
        df.select(F.col(quoted(vector_col)).alias("vector")), "vector"
    )
    vectors, n_vectors = materialize_with_total(
        vectors.distinct() if distinct else vectors
    )
    sums = (
        vectors.select(F.posexplode("vector"))
        .groupBy("pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
    )
    model = Whitening(
        n_vectors,
        sums.sort_by("pos")["total"].to_numpy(),
        np.zeros((0, length)),
        np.zeros(0),
    )
    if not n_vectors:
        return model

    n_tasks = min(_MAX_TASKS, 1 + n_vectors * length // _MIN_ENTRIES_PER_TASK)
    blocks = materialize(
        vectors.coalesce(n_tasks).mapInArrow(
            partial(_iter_centred_blocks, model=model), "block binary"
        )
    )
    sum_blocks = partial(_sum_over_blocks, blocks.coalesce(n_tasks), length)

    def compute_products(weights: np.ndarray) -> tuple[np.ndarray, float]:
        total = sum_blocks(partial(_compute_block_products, weights=weights))
        return total[:-1], total[-1]

    (squared_norm,) = sum_blocks(lambda block: np.square(block).sum())
    singular_values, components = leading_singular_vectors(
        compute_products, length, squared_norm, n_components, seed
    )
    signs = np.sign(
        components[np.arange(len(singular_values)), np.abs(components).argmax(axis=1)]
    )
    variances = singular_values**2 / n_vectors
    total_variance = squared_norm / n_vectors
    model = replace(
        model,
        components=components * signs[:, None],
        variances=variances,
        total_variance=total_variance,
    )
    covariance = (
        sum_blocks(lambda block: (whitened := model.scaled(block)).T @ whitened)
        / n_vectors
    )
    return replace(
        model,
        identity_error=float(
            np.abs(covariance - np.eye(len(singular_values)).ravel()).max(initial=0)
        ),
    )


def whitening_report(
    df: DataFrame,
    n_components: int = 16,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Fit a model to the distinct vectors and return one row per valid input row and 1-based ``component``.

    Each row has the id, the ``whitened`` coordinate, the scaled ``deviation``, the component's ``explained``
    variance ratio, and the model's ``n`` and ``identity_error``. Rows with null or duplicate ids are preserved.
    """
    vectors, _ = filter_valid_vectors(
        df.select(*map(quoted, (id_col, vector_col))).toDF("id", "vector"), "vector"
    )
    model = fit_whitening(vectors, n_components, vector_col="vector")
    deviation_df = vectors.select(
        "id", model.scaled_deviation("vector").alias("deviation"), "vector"
    )
    exploded_df = deviation_df.select(
        "id", "deviation", F.posexplode(model.whiten("vector"))
    )
    return exploded_df.select(
        F.col("id").alias(id_col),
        (F.col("pos") + 1).alias("component"),
        F.lit(model.n_vectors).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.lit(model.explained)[F.col("pos")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def _iter_centred_blocks(
    batches: Iterator[pa.RecordBatch], model: Whitening
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        centred = model.centred(as_matrix(batch["vector"], len(model.sums)))
        blocks = np.array_split(centred, 1 + centred.size // _ENTRIES_PER_BLOCK)
        yield pa.record_batch({"block": [block.tobytes() for block in blocks]})


def _compute_block_products(block: np.ndarray, weights: np.ndarray) -> np.ndarray:
    projection = block @ weights
    return np.append(projection @ block, projection @ projection)


def _sum_over_blocks(
    blocks: DataFrame, length: int, of_block: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``of_block`` to every block of the centred matrix in one pass and return the flattened sum."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = of_block(np.zeros((0, length)))
        for batch in batches:
            for block in batch["block"]:
                total = total + of_block(
                    np.frombuffer(block.as_buffer()).reshape(-1, length)
                )
        yield pa.record_batch({"total": [np.ravel(total).tobytes()]})

    return np.sum(
        [
            np.frombuffer(row.total)
            for row in blocks.mapInArrow(sum_partition, "total binary").collect()
        ],
        axis=0,
    )
