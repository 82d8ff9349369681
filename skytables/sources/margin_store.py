"""A bucketed catalog stored with margin copies, so that two stores can be fully cross-matched without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skytables.operators.index import with_pixel
from skytables.operators.proximity import margin_copies, pairs_in_margins
from skytables.sources import files
from skytables.sources.buckets import opened_buckets, write_bucketed_table
from skytables.sources.folders import read_partitioned_table


@dataclass(frozen=True)
class MarginStore:
    """The :func:`~skytables.operators.proximity.margin_copies` of a catalog, partitioned by ``cell`` at ``path``.

    Each box of the zone grid maps to one of the ``n_buckets`` files in a partition. A cross-match runs one task
    per bucket, so even a dense sky region is distributed across all tasks.
    """

    spark: SparkSession
    path: str
    margin_deg: float
    n_buckets: int
    columns: str

    @classmethod
    def write(
        cls,
        catalog: DataFrame,
        path: str,
        margin_deg: float,
        cell_order: int = 0,
        n_buckets: int = 8,
    ) -> MarginStore:
        """Overwrite the store with the distinct valid rows of a catalog, keeping all columns."""
        margin_df = margin_copies(
            with_pixel(catalog.distinct(), cell_order, "cell"), margin_deg
        )
        layout = {
            "margin_deg": margin_deg,
            "n_buckets": n_buckets,
            "columns": margin_df.schema.toNullable().toDDL(),
        }
        with files.recording(catalog.sparkSession, path, "overwrite", **layout):
            write_bucketed_table(margin_df, path, "box", n_buckets, "overwrite")
        return cls(catalog.sparkSession, path, **layout)

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> MarginStore:
        """Open a fully written store using the layout in its manifest."""
        layout = files.read_manifest(spark, path) or {}
        if "margin_deg" not in layout:
            raise ValueError(f"there is no catalog stored with margins at {path}")
        return cls(spark, path, **layout)

    def read(self) -> DataFrame:
        """Read all stored rows, including margin copies."""
        return read_partitioned_table(self.spark, self.path, self.columns)

    @contextmanager
    def paired_with(self, other: MarginStore, radius_deg: float) -> Iterator[DataFrame]:
        """Yield the pairs of rows from this store (side a) and ``other`` that lie strictly within the radius.

        Use the result only inside the ``with`` block.
        """
        layouts = [(store.margin_deg, store.n_buckets) for store in (self, other)]
        if layouts[0] != layouts[1]:
            raise ValueError(
                f"the stores must have the same margin and number of buckets, got {layouts}"
            )
        if not 0 < radius_deg <= self.margin_deg:
            raise ValueError(
                f"the radius must be above 0 and within the margin of {self.margin_deg}, got {radius_deg}"
            )
        with self._opened() as a, other._opened() as b:
            yield pairs_in_margins(a.drop("cell"), b.drop("cell"), radius_deg)

    def _opened(self) -> AbstractContextManager[DataFrame]:
        return opened_buckets(
            self.spark, self.path, self.columns, "box", self.n_buckets
        )
