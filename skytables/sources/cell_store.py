"""Indexed catalog storage, partitioned by sky cell and bucketed for shuffle-free cross-matching."""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skytables.operators.index import degrade_catalog
from skytables.sources import files
from skytables.sources.buckets import opened_buckets, write_bucketed_table
from skytables.sources.folders import read_partitioned_table

_COLUMNS = (
    "pix long, phi double, theta double, ra_deg double, dec_deg double, cell long"
)
_LAYOUT_KEYS = ("index_order", "cell_order", "n_buckets")


@dataclass(frozen=True)
class CellStore:
    """A catalog at ``path``, partitioned by ``cell`` and bucketed by ``pix`` into ``n_buckets`` buckets.

    A cross-match runs one task per bucket, so even a skewed cell is spread across all tasks.
    """

    spark: SparkSession
    path: str
    index_order: int
    cell_order: int
    n_buckets: int

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> CellStore:
        """Open a fully written store using the layout recorded in its manifest."""
        layout = files.read_manifest(spark, path) or {}
        if set(layout) != set(_LAYOUT_KEYS):
            raise ValueError(f"there is no catalog stored by cell at {path}")
        return cls(spark, path, **layout)

    @property
    def layout(self) -> dict[str, int]:
        """The layout parameters that two stores must share to be cross-matched."""
        return {name: getattr(self, name) for name in _LAYOUT_KEYS}

    def write(self, indexed_df: DataFrame, mode: str = "error") -> DataFrame:
        """Write rows that have ``pix`` and coordinates in both radians and degrees, and read them back."""
        with_cell_df = degrade_catalog(indexed_df, self.cell_order, self.index_order)
        with files.recording(self.spark, self.path, mode, **self.layout):
            write_bucketed_table(with_cell_df, self.path, "pix", self.n_buckets, mode)
        return read_partitioned_table(self.spark, self.path, _COLUMNS)

    def opened(self) -> AbstractContextManager[DataFrame]:
        """Return a context manager that yields the store as a temporarily registered bucketed table."""
        return opened_buckets(self.spark, self.path, _COLUMNS, "pix", self.n_buckets)
