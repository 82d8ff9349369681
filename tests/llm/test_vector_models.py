"""Tests for saving whitening models and codebooks and applying them to new vectors, including invalid ones."""

import math

import numpy as np
import pytest

from skytables.llm.vector_codes import Codebooks, fit_codebooks
from skytables.llm.vector_models import load_model, save_model
from skytables.llm.whitening import Whitening, fit_whitening
from tests import brute_force as brute
from tests.compare import collect_rows

WHITENING = Whitening(
    4, np.array([4, 8]), np.array([[0.0, 1.0]]), np.array([4.0]), 13 / 3, 1e-16 / 3
)
CODEBOOKS = Codebooks(np.array([[[0], [10]], [[0], [100]]]), 2)
INVALID_VECTORS = [None, [], [1], [1, 2, 3], [1, None]]


def vectors(spark, embeddings, element_type="long"):
    return brute.table(
        spark, f"vec_id long, embedding array<{element_type}>", enumerate(embeddings)
    )


@pytest.mark.parametrize(
    "model", [WHITENING, CODEBOOKS, Codebooks(np.zeros((4, 0, 0), np.int64), 0)]
)
def test_save_and_load_round_trip(spark, tmp_path, model):
    save_model(spark, model, f"{tmp_path}/model.json")
    loaded_model = load_model(spark, type(model), f"{tmp_path}/model.json")
    for name, value in vars(model).items():
        np.testing.assert_array_equal(getattr(loaded_model, name), value, strict=True)


def test_load_raises_on_missing_file_or_wrong_model_type(spark, tmp_path):
    save_model(spark, CODEBOOKS, f"{tmp_path}/codebooks.json")
    for filename in ("codebooks.json", "absent.json"):
        with pytest.raises(ValueError, match="no saved Whitening"):
            load_model(spark, Whitening, f"{tmp_path}/{filename}")


@pytest.mark.parametrize("rows_per_batch", [1, 100])
def test_invalid_vectors_yield_null_without_affecting_other_rows(
    spark, setting, rows_per_batch
):
    double_df = vectors(
        spark,
        [[1, 6], *INVALID_VECTORS, [math.nan, 1], [1, math.inf], [9, 0]],
        "double",
    ).coalesce(1)
    long_df = vectors(spark, [[1, 6], *INVALID_VECTORS, [9, 0]]).coalesce(1)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    assert collect_rows(double_df.select(WHITENING.whiten("embedding"))) == [
        ([2.0],),
        *[(None,)] * 7,
        ([-1.0],),
    ]
    encoded_df = long_df.select(CODEBOOKS.encode("embedding").alias("encoded")).select(
        "encoded.*"
    )
    assert collect_rows(encoded_df) == [
        (b"\0\0", 37),
        *[(None, None)] * 5,
        (b"\1\0", 1),
    ]


def test_invalid_codes_decode_to_null(spark):
    codes_df = brute.table(
        spark, "code binary", [(None,), (b"",), (b"\0",), (b"\0\2",), (b"\1\0",)]
    ).coalesce(1)
    assert collect_rows(codes_df.select(CODEBOOKS.decode("code"))) == [
        *[(None,)] * 4,
        ([10, 0],),
    ]


def test_models_fitted_on_empty_table_return_null_for_all_vectors(spark):
    empty_df = vectors(spark, [])
    inference_df = vectors(spark, [None, [], [1, 2]]).coalesce(1)
    result_df = inference_df.select(
        fit_whitening(empty_df).whiten("embedding"),
        fit_codebooks(empty_df).encode("embedding"),
    )
    assert collect_rows(result_df) == [(None, None)] * 3
