"""Save and load fitted whitening models and codebooks, which are needed to interpret stored coordinates and codes."""

from __future__ import annotations

from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

from skytables.llm.vector_codes import Codebooks
from skytables.llm.whitening import Whitening
from skytables.sources import files

Model = TypeVar("Model", Whitening, Codebooks)


def save_model(spark: SparkSession, model: Whitening | Codebooks, path: str) -> None:
    """Serialize a model to a single JSON file on any file system that Spark supports."""
    arrays = {name: np.asarray(value) for name, value in vars(model).items()}
    fields = {
        name: {
            "type": array.dtype.name,
            "shape": array.shape,
            "values": array.ravel().tolist(),
        }
        for name, array in arrays.items()
    }
    files.write_json(spark, path, {"kind": type(model).__name__, "fields": fields})


def load_model(spark: SparkSession, model_cls: type[Model], path: str) -> Model:
    """Load a model written by :func:`save_model`. The round trip is bit-exact."""
    payload = files.read_json(spark, path) or {}
    if payload.get("kind") != model_cls.__name__:
        raise ValueError(f"{path} holds no saved {model_cls.__name__}")
    arrays = {
        name: np.array(field["values"], field["type"]).reshape(field["shape"])
        for name, field in payload["fields"].items()
    }
    return model_cls(
        **{
            name: array if array.ndim else array.item()
            for name, array in arrays.items()
        }
    )
