"""Jobs that write a typed catalog to a reusable store, and jobs that query those stores directly."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skytables.functions.sphere import ARCSEC, MATCH_RADIUS_DEG
from skytables.jobs.common import (
    OVERWRITE_MODE,
    JobResult,
    finalize_job,
    quarantine_invalid_positions,
)
from skytables.plans.stages import aliased_columns
from skytables.sources import files
from skytables.sources.id_tree import IdIndexedTree
from skytables.sources.margin_store import MarginStore
from skytables.sources.sky_tree import SkyTree
from skytables.sources.tables import write_table


def store_with_lookup(
    catalog: DataFrame, output: str, id_col: str, tree_spec: SkyTree = SkyTree()
) -> IdIndexedTree:
    """Write a catalog to ``store`` as a sky tree with a lookup index from ID to leaf partition."""
    quarantine_invalid_positions(catalog, output, "catalog")
    return IdIndexedTree.write(catalog, files.join(output, "store"), id_col, tree_spec)


def fetch_by_id(store: IdIndexedTree, requests: DataFrame, output: str) -> JobResult:
    """Look up each requested ID and write its row to ``fetched``, with nulls for IDs that are not found."""
    fetched_df, n_leaves = store.fetch(requests)
    saved_df = write_table(fetched_df, files.join(output, "fetched"), OVERWRITE_MODE)
    counts = saved_df.agg(
        *aliased_columns(
            n_found="count(leaf_cell)", n_missing="count_if(leaf_cell IS NULL)"
        )
    ).first()
    return finalize_job(output, saved_df, n_leaves_opened=n_leaves, **counts.asDict())


def store_with_margins(
    catalog: DataFrame,
    output: str,
    margin_deg: float = ARCSEC,
    order: int = 0,
    n_buckets: int = 8,
) -> MarginStore:
    """Write a catalog to ``store``, partitioned by cell at ``order``, for matching at any radius up to ``margin_deg``."""
    quarantine_invalid_positions(catalog, output, "catalog")
    return MarginStore.write(
        catalog, files.join(output, "store"), margin_deg, order, n_buckets
    )


def match_with_margins(
    a: MarginStore, b: MarginStore, output: str, radius_deg: float = MATCH_RADIUS_DEG
) -> JobResult:
    """Write all pairs within the radius to ``matches``, including cross-cell pairs, with columns from both stores."""
    with a.paired_with(b, radius_deg) as pairs:
        saved_df = write_table(pairs, files.join(output, "matches"), OVERWRITE_MODE)
    return finalize_job(
        output, saved_df, radius_deg=radius_deg, n_matches=saved_df.count()
    )
