"""Jobs that store, cross-match, compare and publish full releases."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skytables.functions.healpix import INDEX_ORDER
from skytables.functions.sphere import MATCH_RADIUS_DEG
from skytables.jobs.common import (
    OVERWRITE_MODE,
    JobResult,
    finalize_job,
    with_radians_and_degrees,
    ingest_csv,
    take_in_indexed,
    ingest_match_inputs,
)
from skytables.jobs.footprints import save_levels
from skytables.jobs.ingest import RawRelease
from skytables.jobs.layout import save_partitions, save_tree
from skytables.operators import same_cell
from skytables.operators.index import degrade_catalog, index_catalog
from skytables.plans.scratch import materialize, materialize_if_large
from skytables.plans.stages import aliased_columns
from skytables.plans.tasks import run_concurrently
from skytables.sources import files
from skytables.sources.cell_store import CellStore
from skytables.sources.folders import write_partitioned_table
from skytables.sources.indexed_text import (
    IndexedText,
    read_indexed_text,
    write_indexed_text,
)
from skytables.sources.sky_tree import SkyTree
from skytables.sources.tables import write_table


@dataclass(frozen=True)
class ReleaseLayouts:
    """Settings for the three output layouts of a published release."""

    partition_order: int = 2
    tree: SkyTree = SkyTree((0, 5), "text")
    footprint_order: int = 10


def store_catalog(
    text: IndexedText,
    output: str,
    order: int = 2,
    n_buckets: int = 8,
    distinct: bool = False,
    strict: bool = False,
) -> JobResult:
    """Write indexed text to ``store`` as a :class:`CellStore` at ``order``, deduplicating if ``distinct`` is set."""
    text.check_layout(order)
    indexed_df, line_counts = take_in_indexed(text, output, "catalog", strict)
    store = CellStore(
        text.spark, files.join(output, "store"), text.order, order, n_buckets
    )
    saved_df = store.write(
        with_radians_and_degrees(indexed_df.distinct() if distinct else indexed_df),
        OVERWRITE_MODE,
    )
    return finalize_job(output, saved_df, lines=line_counts, **store.layout)


def match_stored_catalogs(
    a: CellStore, b: CellStore, output: str, radius_deg: float = MATCH_RADIUS_DEG
) -> JobResult:
    """Write the same-cell, flat-sky matches of two stores to ``matches``, using the same ``cell`` partitioning."""
    if a.layout != b.layout:
        raise ValueError(
            f"the stores must have the same layout, got {a.layout} and {b.layout}"
        )
    with a.opened() as a_df, b.opened() as b_df:
        matches = materialize_if_large(
            same_cell.match_catalogs(a_df.drop("cell"), b_df.drop("cell"), radius_deg)
        )
        matches_with_cell = degrade_catalog(matches, a.cell_order, a.index_order)
        saved_df = write_partitioned_table(
            matches_with_cell,
            files.join(output, "matches"),
            ["cell"],
            ["pix"],
            OVERWRITE_MODE,
        )
    return finalize_job(output, saved_df, radius_deg=radius_deg, **a.layout)


def compare_releases(
    new: IndexedText,
    old: IndexedText,
    output: str,
    radius_deg: float = MATCH_RADIUS_DEG,
    strict: bool = False,
) -> JobResult:
    """Write the diff of two releases to ``comparison`` and report counts of retained, added and removed entries."""
    catalogs, line_counts = ingest_match_inputs(output, strict, new=new, old=old)
    saved_df = write_table(
        same_cell.compare_catalogs(*catalogs, radius_deg),
        files.join(output, "comparison"),
        OVERWRITE_MODE,
    )
    count_exprs = aliased_columns(
        **{
            f"n_{status}": f"count_if(status = '{status}')"
            for status in ("kept", "new", "lost")
        }
    )
    return finalize_job(
        output,
        saved_df,
        lines=line_counts,
        **saved_df.agg(*count_exprs).first().asDict(),
    )


def publish_release(
    spark: SparkSession,
    release: RawRelease,
    output: str,
    order: int = INDEX_ORDER,
    unit: str = "degrees",
    layouts: ReleaseLayouts = ReleaseLayouts(),
    strict: bool = False,
) -> JobResult:
    """Write a raw release as text to ``indexed``, then derive ``partitions``, ``tree`` and ``levels`` from it.

    The text is parsed once for all three layouts. The result is the union of their rows, each labelled with its
    ``layout``, the ``cell`` that determines its partition, and its top-level partition value in ``folder``.
    """
    text = IndexedText(spark, files.join(output, "indexed"), unit, order)
    text.check_layout(
        max(layouts.partition_order, layouts.tree.orders[-1], layouts.footprint_order)
    )
    valid_df, line_counts = ingest_csv(
        spark, release.path, release.layout, output, release.survey, strict
    )
    write_indexed_text(
        index_catalog(valid_df, order), text.path, unit, OVERWRITE_MODE, order
    )
    indexed_df = materialize(read_indexed_text(spark, text.path, strict=False))
    (partitions_df, counts), tree_df, levels_df = run_concurrently(
        spark,
        lambda: save_partitions(indexed_df, order, output, layouts.partition_order),
        lambda: save_tree(indexed_df, text, output, layouts.tree),
        lambda: save_levels(
            indexed_df, order, output, layouts.footprint_order, min_order=0
        ),
    )

    def select_layout_columns(
        df: DataFrame, layout: str, partition_col: str, cell_col: str
    ) -> DataFrame:
        return df.select(
            *aliased_columns(
                layout=f"'{layout}'", folder=f"int({partition_col})", cell=cell_col
            ),
            *indexed_df.columns,
        )

    published_df = (
        select_layout_columns(partitions_df, "partitions", "partition_id", "cell")
        .union(
            select_layout_columns(
                tree_df, "tree", next(iter(layouts.tree.folder_orders)), "leaf_cell"
            )
        )
        .union(select_layout_columns(levels_df, "footprint", "cell_order", "cell"))
    )
    return finalize_job(
        output, published_df, lines=line_counts, unit=unit, index_order=order, **counts
    )
