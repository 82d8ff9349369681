"""Size checks for choosing between query plans. They read plan statistics and do not trigger Spark jobs."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

BYTES_PER_TASK = 128 * 1024**2


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``. It uses file sizes for scans and overestimates joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_limit_bytes(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold``; negative if broadcasts are off."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit_prefix = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit_prefix)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough for Spark to broadcast automatically in a join."""
    return estimated_bytes(df) <= broadcast_limit_bytes(df.sparkSession)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, before adaptive query execution coalesces small partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(df: DataFrame) -> int:
    """Return a task count that uses every core and grows with data size, up to the shuffle partition count."""
    spark = df.sparkSession
    n_tasks_by_size = min(
        estimated_bytes(df) // BYTES_PER_TASK, shuffle_partitions(spark)
    )
    return max(spark.sparkContext.defaultParallelism, n_tasks_by_size)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row work. Large tables are already distributed."""
    return df.repartition(task_count(df)) if fits_broadcast(df) else df
