"""Tests for product quantisation against a brute-force implementation of Lloyd's algorithm."""

import hashlib
import math

import numpy as np
import pytest

from skytables.llm import corpus, queries, vector_codes
from skytables.llm.vector_codes import Codebooks, compress_vectors, fit_codebooks
from skytables.llm.vectors import quantise
from tests import brute_force as brute
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import query_dataframes, with_clashing_columns


def embeddings(spark, rows):
    df = brute.table(spark, "vec_id long, embedding array<long>, kind int", rows)
    return with_clashing_columns(df).repartition(3)


def reference_codebook(subvectors, n_centroids, n_iterations):
    centroids = subvectors[:n_centroids].copy()
    for _ in range(n_iterations):
        assignments = (
            np.square(subvectors[:, None] - centroids).sum(axis=2).argmin(axis=1)
        )
        for index in set(assignments):
            centroids[index] = (
                subvectors[assignments == index].sum(axis=0)
                // (assignments == index).sum()
            )
    return centroids, np.square(subvectors[:, None] - centroids).sum(axis=2).argmin(
        axis=1
    )


@pytest.mark.parametrize(("reach", "length"), [(2, 6), (300, 6), (10**8, 5)])
def test_codes_match_brute_force_and_decode_to_centroids(
    spark, either_plan, reach, length
):
    vectors = np.random.default_rng(length).integers(-reach, reach, (400, length))
    vectors[100:250] = vectors[1] = vectors[0]
    ids = [*range(399), None]
    groups = [None if index % 3 else index % 2 for index in range(400)]
    invalid_rows = [(-1, None, 0), (-2, [None] * length, 0), (-3, [1], 0), (-4, [], 0)]
    embeddings_df = embeddings(
        spark, [*zip(ids, vectors.tolist(), groups), *invalid_rows]
    )
    codes_df, codebooks = compress_vectors(
        embeddings_df, n_parts=3, n_entries=12, n_rounds=3, group_col="kind"
    )

    subspaces = np.split(np.pad(vectors, [(0, 0), (0, 6 - length)]), 3, axis=1)
    centroids, assignments = zip(
        *(reference_codebook(subvectors, 12, 3) for subvectors in subspaces)
    )
    decoded = np.hstack(
        [codebook[indices] for codebook, indices in zip(centroids, assignments)]
    )[:, :length]
    errors = np.square(vectors - decoded).sum(axis=1).tolist()
    group_errors = [
        sum(error for error, error_group in zip(errors, groups) if error_group == group)
        for group in groups
    ]
    assert codebooks.entries.tolist() == np.array(centroids).tolist()
    assert_same_rows(
        collect_rows(codes_df.select("*", codebooks.decode("code"))),
        zip(
            ids,
            map(bytes, np.transpose(assignments).tolist()),
            errors,
            group_errors,
            decoded.tolist(),
        ),
    )


def test_assign_batches_oversized_tables_and_raises_on_overflow(monkeypatch):
    rng = np.random.default_rng(1)
    codebooks = Codebooks(rng.integers(1000, size=(2, 9, 3)), 6)
    subvectors = rng.integers(1000, size=(2, 700, 3))
    unbatched_result = codebooks.assign(subvectors)
    monkeypatch.setattr(vector_codes, "_MAX_TABLE_CELLS", 500)
    assert all(map(np.array_equal, codebooks.assign(subvectors), unbatched_result))
    with pytest.raises(ValueError, match="overflow"):
        codebooks.assign(subvectors * 10**8)


def test_codebook_initialisation_orders_duplicate_ids_by_vector(spark):
    embeddings_df = embeddings(
        spark, [(None, [0, 0]), (5, [4, 1]), (5, [3, 9]), (5, [3, 9])]
    )
    assert fit_codebooks(embeddings_df, n_parts=2, n_rounds=1).entries[
        :, :, 0
    ].tolist() == [[3, 3, 4, 0], [9, 9, 1, 0]]


def test_empty_table_yields_empty_codes_and_codebooks(spark):
    codes_df, codebooks = compress_vectors(embeddings(spark, []))
    assert (
        collect_rows(codes_df) == []
        and codebooks.sha256 == hashlib.sha256(b"").hexdigest()
    )


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    embeddings_df = brute.table(
        spark,
        "embedding array<float>",
        [([-0.3, 0.3, math.nan, math.inf, None],), (None,)],
    )
    assert collect_rows(embeddings_df.select(quantise("embedding", 4))) == [
        ([-2, 1, None, None, None],),
        (None,),
    ]
    with pytest.raises(ValueError, match="whole numbers"):
        fit_codebooks(embeddings_df.selectExpr("*", "0 AS vec_id"))


def test_embedding_codes_query_matches_sql(spark, data_dir):
    expected = query_dataframes(
        queries.EMBEDDING_CODES_SQL,
        embeddings=corpus.load(spark, data_dir, "embeddings"),
    )
    assert_same_rows(collect_rows(queries.embedding_codes(spark, data_dir)), expected)
