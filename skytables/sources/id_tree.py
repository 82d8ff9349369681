"""A sky tree with a secondary index from ID to leaf partition, for fetching rows by ID as well as by position."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skytables.operators.index import with_pixel
from skytables.plans.scratch import materialize, materialize_with_total
from skytables.plans.tasks import run_concurrently
from skytables.sources import files
from skytables.sources.id_lookup import IdLookup, filter_by_ids
from skytables.sources.sky_tree import SkyTree
from skytables.sources.stored_table import StoredTable


@dataclass(frozen=True)
class IdIndexedTree:
    """Leaf partitions in ``<path>/rows`` and their ID index in ``<path>/lookup``. One manifest marks both as complete."""

    leaves: StoredTable
    lookup: IdLookup

    @classmethod
    def write(
        cls, catalog: DataFrame, path: str, id_col: str, layout: SkyTree = SkyTree()
    ) -> IdIndexedTree:
        """Overwrite the store with the valid rows of a catalog. Rows that share an integer ID are treated as duplicates."""
        spark = catalog.sparkSession
        partition_cols = list(layout.folder_orders)
        if layout.leaf_format != "parquet":
            raise ValueError("text leaves have no ids")
        indexed_df, n_rows = materialize_with_total(
            with_pixel(catalog.dropDuplicates([id_col]), layout.index_order)
        )
        partitioned_df = layout.with_folders(indexed_df)
        lookup = IdLookup(spark, files.join(path, "lookup"), id_col, partition_cols)
        with files.recording(
            spark,
            path,
            "overwrite",
            id_col=id_col,
            folders=partition_cols,
            schema=partitioned_df.schema.toDDL(),
        ):
            run_concurrently(
                spark,
                lambda: layout.write(indexed_df, files.join(path, "rows"), "overwrite"),
                lambda: lookup.write(partitioned_df, n_rows),
            )
        return cls.at(spark, path)

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> IdIndexedTree:
        """Open a store whose tree and index were both fully written."""
        manifest = files.read_manifest(spark, path) or {}
        if "id_col" not in manifest:
            raise ValueError(f"there is no tree with an id lookup at {path}")
        lookup = IdLookup(
            spark, files.join(path, "lookup"), manifest["id_col"], manifest["folders"]
        )
        return cls(
            StoredTable(spark, path, manifest["schema"], manifest["folders"]), lookup
        )

    def fetch(self, requests: DataFrame) -> tuple[DataFrame, int]:
        """Return the distinct requested IDs left-joined to their stored rows, and the number of leaf partitions read."""
        ids = materialize(requests.select(self.lookup.id_col).distinct())
        partitions = self.lookup.folders_of(ids)
        return ids.join(
            filter_by_ids(self.leaves.read(partitions), ids), self.lookup.id_col, "left"
        ), len(partitions)
