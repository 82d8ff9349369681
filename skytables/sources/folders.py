"""Helpers for reading and writing Hive-style partitioned tables."""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from skytables.plans.sizing import fits_broadcast, task_count

_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_LOCK = threading.Lock()


def repartition_for_write(
    df: DataFrame, partition_cols: Sequence[str], sort_by: Sequence[str] = ()
) -> DataFrame:
    """Repartition so that a typical output partition gets one sorted file and a skewed one is split across tasks."""
    if fits_broadcast(df):
        # AQE would coalesce this little data into one task, which would then write every file sequentially.
        repartitioned_df = df.repartition(task_count(df), *partition_cols)
    else:
        repartitioned_df = df.hint("rebalance", *partition_cols)
    return repartitioned_df.sortWithinPartitions(*partition_cols, *sort_by)


def sorted_partitioned_writer(
    df: DataFrame, partition_cols: Sequence[str], sort_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a partitioned writer that produces a small number of sorted files per partition."""
    return partitioned_writer(
        repartition_for_write(df, partition_cols, sort_by), partition_cols
    )


def partitioned_writer(df: DataFrame, partition_cols: Sequence[str]) -> DataFrameWriter:
    """Return a partitioned writer that does not shuffle. Overwrites are static, so they leave no stale partitions."""
    return df.write.partitionBy(*partition_cols).option(
        "partitionOverwriteMode", "static"
    )


def write_partitioned_table(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    sort_by: Sequence[str] = (),
    mode: str = "error",
) -> DataFrame:
    """Write ``df`` as Parquet partitioned by ``partition_cols`` and read it back."""
    sorted_partitioned_writer(df, partition_cols, sort_by).parquet(path, mode=mode)
    return read_partitioned_table(df.sparkSession, path, df.schema)


def read_partitioned_table(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a partitioned table, limiting partition discovery to one task per core instead of one per directory."""
    with _LISTING_LOCK:
        original_parallelism = spark.conf.get(_LISTING_TASKS_SETTING)
        spark.conf.set(
            _LISTING_TASKS_SETTING,
            min(int(original_parallelism), spark.sparkContext.defaultParallelism),
        )
        try:
            return spark.read.load(path, file_format, schema, **options)
        finally:
            spark.conf.set(_LISTING_TASKS_SETTING, original_parallelism)


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each file's ``path``, ``length``, ``modificationTime`` and partition columns without reading its contents."""
    return read_partitioned_table(spark, path, file_format="binaryFile").drop("content")
