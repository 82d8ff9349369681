"""Aggregate per-task integer vectors on the cluster, so that only their sum is collected to the driver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

ENTRIES_SCHEMA = "place long, value long"


def to_sparse_entries(vector: np.ndarray) -> pa.RecordBatch:
    """Return one row with the index and value of each nonzero entry."""
    indices = np.flatnonzero(vector)
    return pa.record_batch({"place": indices, "value": vector[indices]})


def sum_sparse_entries(entries: DataFrame, size: int) -> np.ndarray:
    """Sum sparse entries by index into a dense vector of length ``size``."""
    sums = entries.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    vector = np.zeros(size, np.int64)
    vector[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return vector
