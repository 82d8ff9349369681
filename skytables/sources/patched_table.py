"""A merge-on-read table: changes are appended as small patches and eventually compacted into the base table.

A change writes only the rows it upserts or deletes, however many partitions they span. A patch is committed
once its metadata file is written, so an interrupted patch is ignored and later overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession

from skytables.plans.scratch import materialize_with_total
from skytables.plans.stages import add_columns, aliased_columns, quoted
from skytables.sources import files
from skytables.sources.id_lookup import IdLookup, filter_by_ids
from skytables.sources.stored_table import StoredTable

# Compaction is due once the patches exceed this fraction of the base table's row count. This bounds write
# amplification: rewriting the table costs a fixed multiple of what the patches themselves wrote.
_MAX_PATCHED_SHARE = 0.25

# Once this many patches are active, they are all merged into the next patch.
MAX_PATCHES = 16


@dataclass(frozen=True)
class _PatchMetadata:
    """Commit metadata: the patch ``number``, the active patches (``in_force``) and their total row count."""

    number: int = 0
    in_force: Sequence[int] = ()
    n_rows: int = 0


@dataclass(frozen=True)
class PatchedTable:
    """A ``base`` table with its ``patches`` and a ``lookup`` index from the first ``key`` column to partitions."""

    base: StoredTable
    key: Sequence[str]

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> PatchedTable:
        """Open an existing table using the schema and key in its metadata."""
        table_metadata = files.read_json(spark, files.join(path, "shape.json"))
        if table_metadata is None:
            raise ValueError(f"there is no patched table at {path}")
        return cls(
            StoredTable(
                spark,
                path,
                table_metadata["schema"],
                table_metadata["folder_columns"],
                table_metadata["sort_by"],
            ),
            table_metadata["key"],
        )

    def create(self, df: DataFrame) -> None:
        """Write the initial rows and build their ID index."""
        if self.base.is_created():
            raise FileExistsError(f"there is already a table at {self.base.path}")
        df, n_rows = materialize_with_total(df)
        table_metadata = {
            "key": self.key,
            "folder_columns": self.base.folder_columns,
            "sort_by": self.base.sort_by,
        }
        files.write_json(
            self.base.spark,
            self._path("shape.json"),
            table_metadata | {"schema": df.schema.toDDL()},
        )
        files.write_json(self.base.spark, self._path("size.json"), n_rows)
        self._lookup.write(df, n_rows)
        self.base.create(df)

    def recover(self) -> None:
        """Complete an interrupted compaction. Every job that modifies the table calls this first."""
        self.base.recover()
        self._lookup.recover()

    def read(self) -> DataFrame:
        """Read all current rows, with active patches applied."""
        return self._patched(self.base.read())

    def find(self, ids: DataFrame) -> DataFrame:
        """Return the current rows for the given distinct IDs, reading only the patches and those IDs' partitions."""
        return filter_by_ids(
            self._patched(self.base.read(self._lookup.folders_of(ids))), ids
        )

    def last_patch(self) -> int:
        """Return the 1-based number of the latest committed patch."""
        return self._note().number

    def patch(self, upserts: DataFrame, removed: DataFrame) -> None:
        """Atomically delete the ``removed`` rows, identified by key and partition, and then apply ``upserts``.

        A row that moves to another partition must be removed from its old one.
        """
        previous_metadata = self._note()
        observation = Observation()
        changes = add_columns(upserts, _stays="true").unionByName(
            add_columns(removed.select(*self._identity), _stays="false"),
            allowMissingColumns=True,
        )
        patch_number = previous_metadata.number + 1
        changes = add_columns(changes, _patch=f"{patch_number}L")
        if len(previous_metadata.in_force) >= MAX_PATCHES:
            changes = self._latest(
                changes.unionByName(self._patches(previous_metadata))
            )
            previous_metadata = _PatchMetadata()
        changes.observe(observation, *aliased_columns(n_rows="count(*)")).write.parquet(
            self._patch_path(patch_number), mode="overwrite"
        )
        if n_rows := observation.get["n_rows"]:
            metadata = _PatchMetadata(
                patch_number,
                [*previous_metadata.in_force, patch_number],
                previous_metadata.n_rows + n_rows,
            )
            files.write_json(
                self.base.spark,
                f"{self._patch_path(patch_number)}.json",
                asdict(metadata),
            )

    def is_due(self) -> bool:
        """Return whether the patches exceed the compaction threshold."""
        n_base_rows = files.read_json(self.base.spark, self._path("size.json")) or 0
        return self._note().n_rows > _MAX_PATCHED_SHARE * n_base_rows

    def compact(self) -> int:
        """Merge the active patches into the base table and return the number of partitions rewritten."""
        metadata = self._note()
        if not metadata.in_force:
            return 0
        patches = self._patches(metadata)
        partitions = self.base.folders_of(patches)
        self._lookup.add(patches.filter("_stays"))
        self.base.replace_folders(
            partitions,
            self._patched(self.base.read(partitions)),
            change=str(metadata.number),
        )
        self._lookup.compact()
        files.write_json(
            self.base.spark, self._path("size.json"), self.base.read().count()
        )
        return len(partitions)

    @property
    def _lookup(self) -> IdLookup:
        return IdLookup(
            self.base.spark, self._path("lookup"), self.key[0], self.base.folder_columns
        )

    @property
    def _identity(self) -> list[str]:
        return [*self.key, *self.base.folder_columns]

    def _note(self) -> _PatchMetadata:
        for name in reversed(
            files.list_names(self.base.spark, self._path("patches"), "*.json")
        ):
            if metadata := files.read_json(
                self.base.spark, self._path("patches", name)
            ):
                return (
                    _PatchMetadata(metadata["number"])
                    if str(metadata["number"]) == self.base.last_change()
                    else _PatchMetadata(**metadata)
                )
        return _PatchMetadata()

    def _patched(self, base_df: DataFrame) -> DataFrame:
        metadata = self._note()
        if not metadata.in_force:
            return base_df
        patches = self._patches(metadata)
        columns = [quoted(name) for name in base_df.columns]
        unchanged_df = base_df.join(patches, self._identity, "left_anti")
        return unchanged_df.select(*columns).union(
            self._latest(patches).filter("_stays").select(*columns)
        )

    def _patches(self, metadata: _PatchMetadata) -> DataFrame:
        return self.base.spark.read.parquet(*map(self._patch_path, metadata.in_force))

    def _latest(self, patches: DataFrame) -> DataFrame:
        return (
            patches.groupBy(*self._identity)
            .agg(*aliased_columns(_row="max_by(struct(*), (_patch, _stays))"))
            .select("_row.*")
        )

    def _patch_path(self, patch_number: int) -> str:
        return self._path("patches", f"{patch_number:09}")

    def _path(self, *names: str) -> str:
        return files.join(self.base.path, *names)
