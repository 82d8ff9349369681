"""Materialize intermediate results on shared storage, so that they survive executor loss.

Everything is written under the directory configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession

from skytables.plans.sizing import fits_broadcast
from skytables.plans.stages import aliased_columns
from skytables.sources import files
from skytables.sources.tables import write_table


def _new_run_folder() -> str:
    return f"skytables-{uuid.uuid4().hex}"


_run_folder = ContextVar("run_folder", default=_new_run_folder())


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skytables-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path on shared storage."""
    return files.join(
        _shared_folder(spark), _run_folder.get(), f"{label}-{uuid.uuid4().hex[:12]}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory within the block and delete it on exit.

    DataFrames built in the block may read from the directory, so they must be saved or collected before it exits.
    Other threads are not affected.
    """
    dir_name = _new_run_folder()
    token = _run_folder.set(dir_name)
    try:
        yield
    finally:
        _run_folder.reset(token)
        file_system, scratch_dir = files.resolve_hadoop_path(
            spark, files.join(_shared_folder(spark), dir_name)
        )
        file_system.delete(scratch_dir, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet table and return a scan of it.

    Unlike a checkpoint, the table gives downstream joins accurate size statistics and supports column pruning.
    """
    return write_table(df, new_scratch_path(df.sparkSession, "step"))


def materialize_with_total(
    df: DataFrame, aggregate_sql: str = "count(*)"
) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and also return an aggregate observed during the write, avoiding a second job."""
    observation = Observation()
    table = materialize(df.observe(observation, *aliased_columns(total=aggregate_sql)))
    return table, observation.get["total"] or 0


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize an aggregate unless its estimated size is already within the broadcast threshold.

    Spark estimates an aggregate to be as large as its input, so it would shuffle a whole catalog to join
    it with its own aggregate. Once written, the aggregate is broadcast if its actual size allows.
    """
    return df if fits_broadcast(df) else materialize(df)


def checkpoint_in_order(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint, preserving the partitioning and row order that a table would lose."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = _shared_folder(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()
