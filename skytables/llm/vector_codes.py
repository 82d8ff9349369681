"""Compress integer vectors to one byte per subvector, using product quantisation with exact arithmetic.

Based on Jegou, Douze and Schmid, "Product quantization for nearest neighbor search" (2011). Quantised vectors
have low cardinality in each dimension, so each dimension of a batch is dictionary-encoded and the squared
differences between its values and all centroids are precomputed in a lookup table. A subvector's distances
to all centroids are then the sum of one table row per dimension, with no multiplication per vector.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from skytables.llm.vector_sums import (
    ENTRIES_SCHEMA,
    to_sparse_entries,
    sum_sparse_entries,
)
from skytables.llm.vectors import (
    as_matrix,
    as_vectors,
    apply_to_valid_vectors,
    filter_valid_vectors,
    expand_with_nulls,
)
from skytables.plans.scratch import materialize
from skytables.plans.skew import lookup_join
from skytables.plans.stages import quoted
from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

MAX_ENTRIES = 256

# Batches are split in half until their lookup tables have at most this many cells, which bounds task memory.
_MAX_TABLE_CELLS = 2**23

# Distances for this many rows stay in the CPU cache while they are accumulated.
_ROWS_PER_GATHER = 256


@dataclass(frozen=True)
class Codebooks:
    """Codebooks for vectors of size ``length``. ``entries[part, index]`` is centroid ``index`` of subvector ``part``.

    Vectors are zero-padded if their length is not divisible by the number of subvectors.
    """

    entries: np.ndarray
    length: int

    @property
    def sha256(self) -> str:
        """A digest of all entries as comma-separated decimals, used to match codes to their codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def encode(self, vector: Column | str) -> Column:
        """Encode a vector as a struct of ``code`` (one byte per subvector) and squared reconstruction ``error``.

        Returns null if the vector is null, has the wrong length or contains a null element.
        """

        def encode_matrix(matrix: np.ndarray) -> pa.Array:
            indices, errors = (
                self.assign(_split_subvectors(matrix, len(self.entries)))
                if len(matrix)
                else (matrix, [])
            )
            codes = pa.array(map(bytes, indices.astype(np.uint8)), pa.binary())
            return pa.StructArray.from_arrays(
                [codes, pa.array(errors, pa.int64())], ["code", "error"]
            )

        def encode(vectors: pa.Array) -> pa.Array:
            return apply_to_valid_vectors(encode_matrix, vectors, self.length)

        return F.arrow_udf(encode, "struct<code binary, error long>")(vector)

    def decode(self, code: Column | str) -> Column:
        """Reconstruct a vector from its code. Returns null if the code is null or invalid for these codebooks."""
        n_parts, n_entries, subvector_dim = self.entries.shape

        def decode(codes: pa.Array) -> pa.Array:
            is_valid = pc.binary_length(codes).fill_null(0).to_numpy() == n_parts
            indices = np.frombuffer(
                b"".join(codes.filter(is_valid).to_pylist()), np.uint8
            ).reshape(-1, n_parts)
            is_valid[is_valid] = in_range = (indices < n_entries).all(axis=1)
            padded = self.entries[np.arange(n_parts), indices[in_range]].reshape(
                is_valid.sum(), n_parts * subvector_dim
            )
            return expand_with_nulls(as_vectors(padded[:, : self.length]), is_valid)

        return F.arrow_udf(decode, "array<long>")(code)

    def parts_of(self, vectors: pa.Array) -> np.ndarray:
        """Split vectors into an array indexed by subvector, row and dimension."""
        return _split_subvectors(as_matrix(vectors, self.length), len(self.entries))

    def assign(self, subvectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's nearest centroid per subvector (lowest index on ties) and its total squared distance."""
        span = int(max(subvectors.max(), self.entries.max())) - int(
            min(subvectors.min(), self.entries.min())
        )
        if self.length * span**2 >= 2**63:
            raise ValueError(
                f"squared distances between values {span} apart overflow; quantise more coarsely"
            )
        distance_dtype = np.int32 if subvectors.shape[2] * span**2 < 2**31 else np.int64
        indices, distances = zip(
            *(
                _nearest(rows, centroids, distance_dtype)
                for rows, centroids in zip(subvectors, self.entries)
            )
        )
        return np.column_stack(indices), np.sum(distances, axis=0)


def fit_codebooks(
    rows: DataFrame,
    *,
    n_parts: int = 4,
    n_entries: int = MAX_ENTRIES,
    n_rounds: int = 4,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Codebooks:
    """Fit a codebook to each part of all vectors, which are whole numbers, by Lloyd's algorithm.

    A codebook starts as the parts of the ``n_entries`` smallest ids, with null ids last and ties in the order of
    the vectors; fewer rows give fewer entries, and an empty table none. Each round moves every entry to the mean
    of its parts, rounded down, and leaves an unused one alone. Repeated rows count each time, and no result
    depends on the partitioning. Rows are left out unless their vector is among the
    :func:`~skytables.llm.vectors.usable_vectors`, and other columns are ignored.
    """
    return _run_lloyd(
        *_materialize_vectors(rows, id=id_col, vector=vector_col),
        n_parts,
        n_entries,
        n_rounds,
    )


def compress_vectors(
    rows: DataFrame,
    *,
    n_parts: int = 4,
    n_entries: int = MAX_ENTRIES,
    n_rounds: int = 4,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str = "label",
) -> tuple[DataFrame, Codebooks]:
    """Return each valid row's id, ``code`` and ``error``, along with codebooks fitted as in :func:`fit_codebooks`.

    Rows with null or duplicate ids are kept. ``group_error`` is the total error per ``group_col`` value, with
    nulls forming one group. It shows which kinds of vector the codebooks reconstruct poorly.
    """
    vectors, length = _materialize_vectors(
        rows, id=id_col, vector=vector_col, group=group_col
    )
    codebooks = _run_lloyd(vectors, length, n_parts, n_entries, n_rounds)
    # Wrap the join key in a struct to make the join null-safe.
    encoded = vectors.select(
        "id",
        F.struct("group").alias("group"),
        codebooks.encode("vector").alias("encoded"),
    )
    codes = materialize(encoded.select("id", "group", "encoded.*"))
    group_errors = materialize(
        codes.groupBy("group").agg(F.sum("error").alias("group_error"))
    )
    joined = lookup_join(codes, group_errors, ["group"])
    return (
        joined.select(F.col("id").alias(id_col), "code", "error", "group_error"),
        codebooks,
    )


def _materialize_vectors(rows: DataFrame, **columns: str) -> tuple[DataFrame, int]:
    projected = rows.select(*map(quoted, columns.values())).toDF(*columns)
    if not isinstance(projected.schema["vector"].dataType.elementType, IntegralType):
        raise ValueError(
            "the vectors must be whole numbers; see skytables.llm.vectors.quantised"
        )
    vectors, length = filter_valid_vectors(projected, "vector")
    return materialize(vectors), length


def _run_lloyd(
    vectors: DataFrame, length: int, n_parts: int, n_entries: int, n_rounds: int
) -> Codebooks:
    if n_parts < 1 or not 1 <= n_entries <= MAX_ENTRIES:
        raise ValueError(
            f"need n_parts >= 1 and 1 <= n_entries <= {MAX_ENTRIES}, got {n_parts} and {n_entries}"
        )
    seed_rows = (
        vectors.orderBy(F.asc_nulls_last("id"), "vector")
        .limit(n_entries)
        .select("vector")
        .collect()
    )
    matrix = np.array([row.vector for row in seed_rows], np.int64).reshape(
        len(seed_rows), length
    )
    codebooks = Codebooks(_split_subvectors(matrix, n_parts), length)
    for _ in range(n_rounds if seed_rows else 0):
        codebooks = _update_centroids(vectors, codebooks)
    return codebooks


def _update_centroids(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one Lloyd iteration. Tasks pre-aggregate sums and counts per centroid, so only those totals are shuffled."""
    n_parts, n_entries, subvector_dim = codebooks.entries.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_parts, n_entries, subvector_dim + 1), np.int64)
        for batch in batches:
            subvectors = codebooks.parts_of(batch["vector"])
            for codebook_totals, rows, indices in zip(
                totals, subvectors, codebooks.assign(subvectors)[0].T
            ):
                np.add.at(
                    codebook_totals,
                    indices,
                    np.column_stack([rows, np.ones_like(indices)]),
                )
        yield to_sparse_entries(totals.ravel())

    partial_totals = vectors.select("vector").mapInArrow(
        aggregate_partition, ENTRIES_SCHEMA
    )
    totals = sum_sparse_entries(
        partial_totals, n_parts * n_entries * (subvector_dim + 1)
    ).reshape(n_parts, n_entries, subvector_dim + 1)
    sums = totals[:, :, :-1]
    counts = totals[:, :, -1:]
    return Codebooks(
        np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries),
        codebooks.length,
    )


def _split_subvectors(matrix: np.ndarray, n_parts: int) -> np.ndarray:
    padded = np.pad(matrix.astype(np.int64), [(0, 0), (0, -matrix.shape[1] % n_parts)])
    return padded.reshape(len(matrix), n_parts, padded.shape[1] // n_parts).swapaxes(
        0, 1
    )


def _nearest(
    rows: np.ndarray, centroids: np.ndarray, distance_dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest centroid index and squared distance. Distances must fit in ``distance_dtype``."""
    dictionaries, codes = zip(
        *(np.unique(column, return_inverse=True) for column in rows.T)
    )
    if (
        sum(map(len, dictionaries)) * len(centroids) > _MAX_TABLE_CELLS
        and len(rows) > 1
    ):
        indices, distances = zip(
            *(
                _nearest(half, centroids, distance_dtype)
                for half in np.array_split(rows, 2)
            )
        )
        return np.concatenate(indices), np.concatenate(distances)

    lookup_tables = [
        np.square((values[:, None] - column).astype(distance_dtype))
        for values, column in zip(dictionaries, centroids.T)
    ]
    indices, distances = np.zeros((2, len(rows)), np.int64)
    for start in range(0, len(rows), _ROWS_PER_GATHER):
        chunk = slice(start, start + _ROWS_PER_GATHER)
        distance_matrix = lookup_tables[0].take(codes[0][chunk], axis=0)
        for table, column in zip(lookup_tables[1:], codes[1:]):
            distance_matrix += table.take(column[chunk], axis=0)
        indices[chunk], distances[chunk] = distance_matrix.argmin(
            axis=1
        ), distance_matrix.min(axis=1)
    return indices, distances
