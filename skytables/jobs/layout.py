"""Jobs that write a catalog partitioned by sky region."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from skytables.functions import dates
from skytables.jobs.common import (
    INVALID_CELL,
    OVERWRITE_MODE,
    JobResult,
    Report,
    finalize_job,
    take_in_indexed,
)
from skytables.operators import layout
from skytables.operators.cells import occupied_cells
from skytables.operators.index import filter_invalid_positions, with_pixel
from skytables.plans.stages import add_columns
from skytables.plans.tasks import run_concurrently
from skytables.sources import files
from skytables.sources.folders import write_partitioned_table
from skytables.sources.indexed_text import IndexedText
from skytables.sources.sky_tree import SkyTree
from skytables.sources.stored_table import StoredTable


def partition_by_sky(
    text: IndexedText,
    output: str,
    order: int = 2,
    n_partitions: int | None = None,
    strict: bool = False,
) -> JobResult:
    """Write indexed text to ``partitions``, co-locating rows that share a cell at ``order``.

    ``n_partitions`` defaults to the number of occupied cells.
    """
    text.check_layout(order)
    indexed_df, line_counts = take_in_indexed(text, output, "catalog", strict)
    saved_df, counts = save_partitions(
        indexed_df, text.order, output, order, n_partitions
    )
    return finalize_job(
        output, saved_df, lines=line_counts, n_rows=line_counts["n_good"], **counts
    )


def save_partitions(
    indexed_df: DataFrame,
    index_order: int,
    output: str,
    order: int,
    n_partitions: int | None = None,
) -> tuple[DataFrame, Report]:
    """Write validated rows to ``partitions`` and return the saved table and counts. See :func:`partition_by_sky`."""
    n_cells = occupied_cells(indexed_df, order, index_order).count()
    n_partitions = max(1, n_cells) if n_partitions is None else n_partitions
    partitioned_df = layout.partition_by_sky(
        indexed_df, order, n_partitions, index_order
    )
    saved_df = write_partitioned_table(
        partitioned_df,
        files.join(output, "partitions"),
        ["partition_id"],
        ["pix"],
        OVERWRITE_MODE,
    )
    return saved_df, {"n_cells": n_cells, "n_partitions": n_partitions}


def write_sky_tree(
    text: IndexedText, output: str, tree_spec: SkyTree, strict: bool = False
) -> JobResult:
    """Write indexed text to partition directories under ``tree``, preserving its unit and index order."""
    text.check_layout(tree_spec.orders[-1])
    indexed_df, line_counts = take_in_indexed(text, output, "catalog", strict)
    return finalize_job(
        output, save_tree(indexed_df, text, output, tree_spec), lines=line_counts
    )


def save_tree(
    indexed_df: DataFrame, text: IndexedText, output: str, tree_spec: SkyTree
) -> DataFrame:
    """Write the validated rows of ``text`` to ``tree`` and return the saved table. See :func:`write_sky_tree`."""
    tree = replace(tree_spec, index_order=text.order, unit=text.unit)
    tree_path = files.join(output, "tree")
    tree.write(indexed_df, tree_path, OVERWRITE_MODE)
    return tree.read(text.spark, tree_path, indexed_df.schema.toDDL())


def split_by_delivery_year(detections: DataFrame) -> list[DataFrame]:
    """Split detections by the UTC year of ``delivered_at``, oldest first. The filters support predicate pushdown."""
    years = (
        detections.selectExpr(f"year({dates.utc_date('delivered_at')}) AS year")
        .distinct()
        .collect()
    )
    year_start_expr = "make_timestamp({}, 1, 1, 0, 0, 0, 'UTC')".format
    return [
        detections.filter(
            f"delivered_at >= {year_start_expr(year)} AND delivered_at < {year_start_expr(year + 1)}"
        )
        for year in sorted(row.year for row in years)
    ]


class IncrementalSkyTree:
    """A sky tree of detections in ``<output>/tree``, loaded incrementally in batches.

    Detections without a valid position are stored in ``<output>/unplaced``.
    """

    def __init__(self, template_df: DataFrame, output: str, tree: SkyTree) -> None:
        """Initialize the tables. ``template_df`` provides the schema of incoming batches."""
        spark = template_df.sparkSession
        path = files.join(output, "tree")
        files.pin_settings(
            spark, path, orders=list(tree.orders), index_order=tree.index_order
        )
        self._output, self._tree = output, tree
        valid_df, invalid_df = self._split(template_df)
        self.placed = StoredTable(
            spark, path, valid_df.schema, list(tree.folder_orders), ["pix"]
        )
        self.unplaced = StoredTable(
            spark, files.join(output, "unplaced"), invalid_df.schema, ["base_cell"]
        )

    def append(self, batch_df: DataFrame) -> None:
        """Append a batch, skipping detections that are already stored."""
        self.placed.recover()
        valid_df, invalid_df = self._split(batch_df)
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.placed.append_new(valid_df, ["detection_id"]),
            lambda: self.unplaced.append_new(invalid_df, ["detection_id"]),
        )

    def compact(self) -> JobResult:
        """Compact the small files in each leaf partition and report the file counts before and after."""
        files_before = self.placed.count_files()
        self.placed.compact()
        compacted_df = self.placed.read()
        return finalize_job(
            self._output,
            compacted_df,
            files_before=files_before,
            files_after=len(compacted_df.inputFiles()),
        )

    def _split(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        valid_df = self._tree.with_folders(with_pixel(batch_df, self._tree.index_order))
        return valid_df, add_columns(
            filter_invalid_positions(batch_df), base_cell=str(INVALID_CELL)
        )


def append_and_compact_tree(
    detections: DataFrame, output: str, tree: SkyTree
) -> JobResult:
    """Append detections to an :class:`IncrementalSkyTree` in yearly batches, then compact it."""
    incremental_tree = IncrementalSkyTree(detections, output, tree)
    for batch_df in split_by_delivery_year(detections):
        incremental_tree.append(batch_df)
    return incremental_tree.compact()
