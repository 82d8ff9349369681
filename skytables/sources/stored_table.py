"""A Hive-style partitioned Parquet table whose updates can be safely interrupted at any point.

The data is plain Parquet under ``<path>/rows``, which any tool can read. A table supports one writer at a
time, and readers should not run while partitions are being replaced.
"""

from __future__ import annotations

import secrets
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.types import StructType

from skytables.plans.stages import aliased_columns
from skytables.plans.tasks import run_concurrently
from skytables.sources import files
from skytables.sources.folders import (
    list_data_files,
    sorted_partitioned_writer,
    read_partitioned_table,
)
from skytables.sources.tables import create_empty_df

PartitionValues = tuple[int, ...]

# A partition is worth compacting if its average file size is below this threshold.
SMALL_FILE_BYTES = 16 * 1024**2

_PARTITIONS_PER_GLOB = 200


@dataclass(frozen=True)
class StoredTable:
    """The table at ``path``. Its folder columns are whole numbers and never null."""

    spark: SparkSession
    path: str
    schema: StructType | str
    folder_columns: Sequence[str]
    sort_by: Sequence[str] = ()

    @property
    def rows_path(self) -> str:
        """The directory that contains the data files."""
        return files.join(self.path, "rows")

    def is_created(self) -> bool:
        """Return whether :meth:`create` has completed."""
        return files.exists(self.spark, files.join(self.path, "created.json"))

    def create(self, df: DataFrame) -> None:
        """Write the initial rows, overwriting any partial output from an interrupted attempt."""
        if self.is_created():
            raise FileExistsError(f"there is already a table at {self.path}")
        self._writer(df).parquet(self.rows_path, mode="overwrite")
        files.write_json(self.spark, files.join(self.path, "created.json"), {})

    def read(self, partitions: Sequence[PartitionValues] | None = None) -> DataFrame:
        """Read the whole table, or only the given ``partitions`` without listing any others."""
        patterns = (
            [self.rows_path] if partitions is None else self._patterns(partitions)
        )
        matched_patterns = [
            pattern for pattern in patterns if files.glob_exists(self.spark, pattern)
        ]
        if not matched_patterns:
            return create_empty_df(self.spark, self.schema)
        return read_partitioned_table(
            self.spark, matched_patterns, self.schema, basePath=self.rows_path
        )

    def folders_of(self, df: DataFrame) -> list[PartitionValues]:
        """Return the distinct partition values in ``df``."""
        return [
            tuple(row) for row in df.select(*self.folder_columns).distinct().collect()
        ]

    def append(self, df: DataFrame) -> None:
        """Append rows as new files."""
        # Hadoop's committer commits everything under the attempt's temporary directory. A unique attempt
        # ID prevents this write from committing the completed tasks of an interrupted write.
        attempt_id = 1 + secrets.randbelow(2**30)
        writer = self._writer(df).option(
            "mapreduce.job.application.attempt.id", attempt_id
        )
        writer.parquet(self.rows_path, mode="append")

    def not_stored(
        self, df: DataFrame, key: Sequence[str]
    ) -> tuple[DataFrame, list[PartitionValues]]:
        """Return the deduplicated rows whose ``key`` is not in the table, and the partitions of all input rows.

        Rows that share a key must be exact duplicates. Only the input's partitions are scanned, and only over
        its range of the first key column, which lets Parquet skip older files.
        """
        key_ranges = (
            df.groupBy(*self.folder_columns)
            .agg(*aliased_columns(low=f"min({key[0]})", high=f"max({key[0]})"))
            .collect()
        )
        if not key_ranges:
            return df, []
        partitions = [tuple(key_range)[:-2] for key_range in key_ranges]
        existing_df = self.read(partitions)
        in_range = existing_df[key[0]].between(
            min(key_range.low for key_range in key_ranges),
            max(key_range.high for key_range in key_ranges),
        )
        existing_keys = existing_df.filter(in_range).select(*key)
        return (
            df.dropDuplicates(list(key)).join(existing_keys, list(key), "left_anti"),
            partitions,
        )

    def append_new(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append only the rows returned by :meth:`not_stored`, so that reloading a batch is idempotent."""
        new_df, _ = self.not_stored(df, key)
        self.append(new_df)

    def overwrite_folder(self, partition: PartitionValues, df: DataFrame) -> None:
        """Overwrite one partition without a shuffle. ``df`` must not be derived from this table."""
        df.drop(*self.folder_columns).write.parquet(
            self._folder_path(partition), mode="overwrite"
        )

    def overwrite_folders(self, df: DataFrame) -> None:
        """Dynamically overwrite the partitions present in ``df``, which must not be derived from this table."""
        self._writer(df).option("partitionOverwriteMode", "dynamic").parquet(
            self.rows_path, mode="overwrite"
        )

    def replace_folders(
        self,
        partitions: Sequence[PartitionValues],
        df: DataFrame,
        change: str | None = None,
    ) -> None:
        """Replace the contents of ``partitions`` with ``df``, which may be derived from their current contents.

        The rows are staged before any partition is modified, so :meth:`recover` can complete an interrupted
        change. Once the change is committed, :meth:`last_change` returns its name.
        """
        if not partitions:
            return
        staging_dir = f"rows-{uuid.uuid4().hex}"
        observation = Observation()
        metrics = aliased_columns(
            folders=f"collect_set(struct({', '.join(self.folder_columns)}))"
        )
        df.observe(observation, *metrics).write.parquet(self._change_path(staging_dir))
        emptied_partitions = sorted(
            set(partitions) - set(map(tuple, observation.get["folders"]))
        )
        commit_plan = {
            "change": change,
            "staged": staging_dir,
            "emptied": emptied_partitions,
        }
        files.write_json(self.spark, self._change_path("begun.json"), commit_plan)
        self._publish(commit_plan)
        file_system, staging_path = files.resolve_hadoop_path(
            self.spark, self._change_path(staging_dir)
        )
        file_system.delete(staging_path, True)

    def last_change(self) -> str | None:
        """Return the name of the latest committed change."""
        return (
            files.read_json(self.spark, self._change_path("completed.json")) or {}
        ).get("change")

    def recover(self) -> None:
        """Complete an interrupted change. Every job that replaces partitions calls this first."""
        commit_plan = files.read_json(self.spark, self._change_path("begun.json"))
        if commit_plan and commit_plan != files.read_json(
            self.spark, self._change_path("completed.json")
        ):
            self._publish(commit_plan)

    def count_files(self) -> int:
        """Return the number of data files."""
        return len(self.read().inputFiles())

    def compact(self) -> None:
        """Compact each partition that has multiple small files. Other partitions are not read."""
        self.recover()
        if self.count_files() == 0:
            return
        files_by_partition = list_data_files(self.spark, self.rows_path).groupBy(
            *self.folder_columns
        )
        fragmented_df = files_by_partition.agg(
            *aliased_columns(
                scattered=f"count(*) > 1 AND avg(length) < {SMALL_FILE_BYTES}"
            )
        ).filter("scattered")
        partitions = self.folders_of(fragmented_df)
        self.replace_folders(partitions, self.read(partitions))

    def _publish(self, commit_plan: dict) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(
            self._change_path(commit_plan["staged"])
        )
        self.overwrite_folders(staged_df)
        empty_df = staged_df.limit(0)
        run_concurrently(
            self.spark,
            *(
                partial(self.overwrite_folder, partition, empty_df)
                for partition in commit_plan["emptied"]
            ),
        )
        files.write_json(self.spark, self._change_path("completed.json"), commit_plan)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return sorted_partitioned_writer(df, self.folder_columns, self.sort_by)

    def _folder_path(self, partition: PartitionValues) -> str:
        return f"{self.rows_path}/{self._folder_name(partition)}"

    def _folder_name(self, partition: PartitionValues) -> str:
        return "/".join(
            f"{name}={int(value)}"
            for name, value in zip(self.folder_columns, partition)
        )

    def _patterns(self, partitions: Sequence[PartitionValues]) -> list[str]:
        """Batch partitions into glob patterns to avoid one JVM call per partition."""
        names = [self._folder_name(partition) for partition in partitions]
        batches = (
            names[start : start + _PARTITIONS_PER_GLOB]
            for start in range(0, len(names), _PARTITIONS_PER_GLOB)
        )
        return [f"{self.rows_path}/{{{','.join(batch)}}}" for batch in batches]

    def _change_path(self, name: str) -> str:
        return files.join(self.path, "changes", name)
