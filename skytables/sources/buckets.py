"""Tables partitioned by ``cell`` and bucketed by a join key for shuffle-free joins."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skytables.plans.stages import add_columns
from skytables.sources import files
from skytables.sources.folders import repartition_for_write, partitioned_writer


def write_bucketed_table(
    df: DataFrame, path: str, key: str, n_buckets: int, mode: str = "error"
) -> None:
    """Write ``df`` partitioned by ``cell`` and bucketed by ``key`` into ``n_buckets`` sorted buckets."""
    repartitioned_df = repartition_for_write(
        add_columns(df, _bucket=f"pmod(hash({key}), {n_buckets})"), ["cell", "_bucket"]
    )
    writer = (
        partitioned_writer(repartitioned_df.drop("_bucket"), ["cell"])
        .bucketBy(n_buckets, key)
        .sortBy(key)
    )
    with _temporary_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name,
            format="parquet",
            mode=mode,
            path=_qualify_path(df.sparkSession, path),
        )


@contextmanager
def opened_buckets(
    spark: SparkSession, path: str, columns: str, key: str, n_buckets: int
) -> Iterator[DataFrame]:
    """Yield the output of :func:`write_bucketed_table`, registered as a bucketed table until the context exits."""
    with _temporary_table_name(spark) as table_name:
        location = _qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""CREATE TABLE {table_name} ({columns}) USING parquet PARTITIONED BY (cell)
                CLUSTERED BY ({key}) SORTED BY ({key}) INTO {n_buckets} BUCKETS LOCATION '{location}'"""
        )
        spark.catalog.recoverPartitions(table_name)
        yield spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark stores bucketing metadata only in its catalog. The table is external, so dropping it keeps the files.
    """
    table_name = f"skytables_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _qualify_path(spark: SparkSession, path: str) -> str:
    # The Spark catalog would resolve a relative path against its warehouse directory.
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()
