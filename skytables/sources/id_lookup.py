"""A secondary index that maps IDs to partitions for a table partitioned by other columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytables.plans.skew import lookup_join
from skytables.plans.stages import add_columns, quoted
from skytables.sources import files
from skytables.sources.folders import sorted_partitioned_writer
from skytables.sources.stored_table import PartitionValues, StoredTable

IDS_PER_BUCKET = 4_000_000

# Up to this many IDs are pushed down as a scan filter, which lets Parquet skip most pages of a file sorted by ID.
_MAX_IDS_IN_FILTER = 200


@dataclass(frozen=True)
class IdLookup:
    """An index of (integer ID, partition) pairs at ``path``, hashed into ``bucket=<n>`` directories and sorted by ID.

    An entry means that a partition *may* contain the ID. Entries are therefore append-only and are written
    before the rows they point to.
    """

    spark: SparkSession
    path: str
    id_col: str
    folder_columns: Sequence[str]

    def write(self, df: DataFrame, n_rows: int) -> None:
        """Rebuild the index from ``df``, deriving the bucket count from ``n_rows``."""
        files.write_json(
            self.spark,
            files.join(self.path, "buckets.json"),
            1 + n_rows // IDS_PER_BUCKET,
        )
        sorted_partitioned_writer(self._entries(df), ["bucket"], [self.id_col]).parquet(
            self._table.rows_path, mode="overwrite"
        )

    def add(self, df: DataFrame) -> None:
        """Append entries for ``df``, skipping (ID, partition) pairs that are already indexed."""
        self._table.append_new(self._entries(df), [self.id_col, *self.folder_columns])

    def folders_of(self, ids: DataFrame) -> list[PartitionValues]:
        """Return the partitions that may contain any of the given distinct IDs, reading only those IDs' buckets."""
        entries = self._table.read(self._table.folders_of(self._with_bucket(ids)))
        return [
            tuple(row)
            for row in filter_by_ids(entries, ids)
            .select(*self.folder_columns)
            .distinct()
            .collect()
        ]

    def compact(self) -> None:
        """Compact the small files created by :meth:`add`."""
        self._table.compact()

    def recover(self) -> None:
        """Complete an interrupted compaction."""
        self._table.recover()

    @property
    def _table(self) -> StoredTable:
        schema = ", ".join(
            f"{quoted(name)} long"
            for name in (self.id_col, *self.folder_columns, "bucket")
        )
        return StoredTable(self.spark, self.path, schema, ["bucket"], [self.id_col])

    def _entries(self, df: DataFrame) -> DataFrame:
        columns = (
            F.col(name).cast("long") for name in (self.id_col, *self.folder_columns)
        )
        return self._with_bucket(df.select(*columns).distinct())

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        n_buckets = files.read_json(self.spark, files.join(self.path, "buckets.json"))
        return add_columns(
            df, bucket=f"pmod(xxhash64(bigint({quoted(self.id_col)})), {n_buckets})"
        )


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ID is in ``ids``, a single column of distinct IDs named like the ID column of ``df``."""
    (id_col,), id_rows = ids.columns, ids.take(_MAX_IDS_IN_FILTER + 1)
    if len(id_rows) <= _MAX_IDS_IN_FILTER:
        return df.filter(F.col(id_col).isin([value for (value,) in id_rows]))
    return lookup_join(df, ids, [id_col], "left_semi").select(*map(quoted, df.columns))
