"""Streaming file sources, and a helper that replays a stored table as a file stream for backfills."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from skytables.plans.sizing import BYTES_PER_TASK, estimated_bytes
from skytables.sources import files
from skytables.sources.lines import read_lines_with_reader

_MIN_FILE_BYTES = 2 * 1024**2


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a directory."""
    return (
        _create_stream_reader(spark, files_per_batch).schema(schema).parquet(input_dir)
    )


def read_line_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``file_name`` and ``raw_line`` from text files as they arrive in a directory."""
    return read_lines_with_reader(
        _create_stream_reader(spark, files_per_batch), input_dir
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


def replay_as_stream(
    df: DataFrame, staging_dir: str, order_by: list[str], n_batches: int
) -> DataFrame:
    """Write a DataFrame to a new staging directory and stream it back in ``n_batches`` micro-batches."""
    spark = df.sparkSession
    batch_bytes = estimated_bytes(df) // n_batches
    target_parallelism = min(
        spark.sparkContext.defaultParallelism, 1 + batch_bytes // _MIN_FILE_BYTES
    )
    files_per_batch = max(target_parallelism, batch_bytes // BYTES_PER_TASK)
    df.repartitionByRange(n_batches * files_per_batch, *order_by).write.parquet(
        staging_dir
    )
    # The file source reads the oldest files first. File names follow the replay order, so set modification times to match.
    now_millis = int(time.time() * 1000)
    for index, name in enumerate(files.list_names(spark, staging_dir, "part-*")):
        files.set_modification_time(
            spark, files.join(staging_dir, name), now_millis + index
        )
    return read_parquet_stream(spark, staging_dir, df.schema, files_per_batch)


def configure_stream_writer(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> DataStreamWriter:
    """Set the checkpoint location and trigger: every ``interval`` (e.g. ``"1 minute"``), or available-now if unset."""
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
