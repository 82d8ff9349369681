"""Jobs that compute and write the sky coverage of a catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skytables.jobs.common import (
    OVERWRITE_MODE,
    JobResult,
    finalize_job,
    take_in_indexed,
)
from skytables.operators.footprint import (
    assign_footprint_cells,
    footprint,
    footprint_level_counts,
)
from skytables.operators.index import with_parent_quadrant, with_pixel, with_source_id
from skytables.plans.stages import aliased_columns
from skytables.sources import files, levels
from skytables.sources.indexed_text import IndexedText
from skytables.sources.tables import write_table


def save_footprint(
    catalog: DataFrame, output: str, leaf_order: int = 10, n_files: int = 1
) -> JobResult:
    """Write a catalog's footprint to ``levels``, partitioned by order, and merge the levels into ``merged``."""
    cells = footprint(
        with_pixel(catalog, leaf_order), leaf_order, from_order=leaf_order
    )
    levels_df = levels.write_footprint_levels(
        cells, files.join(output, "levels"), OVERWRITE_MODE
    )
    merged_df = levels.merge_outputs(
        levels_df, files.join(output, "merged"), n_files, OVERWRITE_MODE
    )
    return finalize_job(output, merged_df, leaf_order=leaf_order)


def write_footprint_levels(
    text: IndexedText,
    output: str,
    leaf_order: int = 14,
    min_order: int = 12,
    strict: bool = False,
) -> JobResult:
    """Write indexed text rows to ``levels``, partitioned by the order of their fully merged footprint cell.

    Each row also includes its leaf cell's ``parent`` and the leaf's ``quadrant`` within that parent.
    """
    text.check_layout(leaf_order)
    indexed_df, line_counts = take_in_indexed(text, output, "catalog", strict)
    return finalize_job(
        output,
        save_levels(indexed_df, text.order, output, leaf_order, min_order),
        lines=line_counts,
    )


def save_levels(
    indexed_df: DataFrame,
    index_order: int,
    output: str,
    leaf_order: int,
    min_order: int,
) -> DataFrame:
    """Write validated rows to ``levels`` and return the saved table. See :func:`write_footprint_levels`."""
    df = assign_footprint_cells(indexed_df, leaf_order, min_order, index_order)
    df = with_parent_quadrant(df, leaf_order - 1, index_order)
    return levels.write_footprint_levels(
        df, files.join(output, "levels"), OVERWRITE_MODE
    )


def coarse_footprint(
    text: IndexedText, output: str, leaf_order: int = 2, strict: bool = False
) -> JobResult:
    """Write the footprint of indexed text to ``cells`` and report the source count per level.

    ``members`` assigns each row an ID and a footprint cell. It stores one row per source rather than an array
    per cell, because a single cell can cover a twelfth of the sky.
    """
    text.check_layout(leaf_order)
    indexed_df, line_counts = take_in_indexed(text, output, "catalog", strict)
    members = assign_footprint_cells(
        with_source_id(indexed_df), leaf_order, from_order=text.order
    )
    members = write_table(members, files.join(output, "members"), OVERWRITE_MODE)
    cells = members.groupBy("cell_order", "cell").agg(
        *aliased_columns(n_sources="count(*)")
    )
    cells = write_table(cells, files.join(output, "cells"), OVERWRITE_MODE)
    level_counts = [
        level.asDict() for level in sorted(footprint_level_counts(cells).collect())
    ]
    return finalize_job(output, cells, lines=line_counts, levels=level_counts)
