"""Write footprints with one ``cell_order=<n>`` partition per level, and merge the levels into a single table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skytables.sources.folders import partitioned_writer
from skytables.sources.tables import write_table


def write_footprint_levels(df: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write ``df`` partitioned by ``cell_order`` in one pass, then read back all files of all levels."""
    partitioned_writer(df, ["cell_order"]).parquet(path, mode=mode)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def merge_outputs(
    levels: DataFrame, path: str, n_files: int = 1, mode: str = "error"
) -> DataFrame:
    """Merge the stored levels into ``n_files`` files sorted by level and cell, then read them back.

    One file is enough for footprint cells, whose count is bounded by the leaf order. Use more for catalog rows.
    """
    sorted_df = levels.repartitionByRange(
        n_files, "cell_order", "cell"
    ).sortWithinPartitions("cell_order", "cell")
    return write_table(sorted_df, path, mode)
