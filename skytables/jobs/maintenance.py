"""Jobs that incrementally apply corrections to a stored catalog and its matches.

Both maintain a :class:`~skytables.sources.patched_table.PatchedTable`. After the initial load, they read only the
leaf partitions containing updated sources and write only the changes. They are safe to interrupt and rerun at any point.
Patches are merged into the table's base ``rows`` when ``compact`` is set or compaction is due.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skytables.functions import healpix, sphere
from skytables.functions.sphere import MATCH_RADIUS_DEG
from skytables.jobs.common import INVALID_CELL, OVERWRITE_MODE, JobResult, finalize_job
from skytables.operators.cones import covering_cells
from skytables.operators.counterparts import detection_pairs
from skytables.operators.index import index_catalog, with_pixel
from skytables.operators.proximity import select_positions
from skytables.operators.updates import (
    MEASURED_COLUMNS,
    get_latest_updates,
    diff_matches,
)
from skytables.plans.scratch import materialize, materialize_with_total
from skytables.plans.stages import add_columns
from skytables.plans.tasks import run_concurrently
from skytables.sources import files
from skytables.sources.patched_table import PatchedTable
from skytables.sources.sky_tree import SkyTree
from skytables.sources.stored_table import StoredTable
from skytables.sources.tables import write_table

_PARTITION_COLUMNS = ["base_cell", "leaf_cell"]
_MATCH_KEY_COLUMNS = ["source_id", "detection_id"]
_LOCATION_SCHEMA = "ra_deg double, dec_deg double, base_cell long, leaf_cell long"
_MATCHES_SCHEMA = (
    f"source_id long, detection_id long, sep_deg double, {_LOCATION_SCHEMA}"
)


def apply_source_updates(
    sources: DataFrame,
    updates: DataFrame,
    output: str,
    leaf_order: int | None = None,
    compact: bool = False,
) -> JobResult:
    """Upsert updates into the indexed catalog in ``<output>/catalog``, initialized from ``sources`` on the first run.

    A source that moves is removed from its previous partition. A withdrawn source is soft-deleted: it remains
    stored with ``withdrawn`` set and no position. This prevents a late-arriving older update from restoring it,
    and preserves its other columns for a newer update.
    """
    spark = sources.sparkSession
    path = files.join(output, "catalog")
    tree = SkyTree.for_updates(sources, path, leaf_order)
    initial_df = add_columns(
        sources,
        issued_at="timestamp(NULL)",
        update_id="bigint(NULL)",
        withdrawn="false",
    )
    indexed_df = _index_with_partition_columns(initial_df, tree)
    table = PatchedTable(
        StoredTable(spark, path, indexed_df.schema, _PARTITION_COLUMNS, ["pix"]),
        ["source_id"],
    )
    files.pin_settings(spark, path, leaf_order=tree.orders[-1], patched=True)
    if not table.base.is_created():
        table.create(indexed_df)
    table.recover()

    latest_updates = materialize(get_latest_updates(updates))
    partition_expr = f"struct({', '.join(_PARTITION_COLUMNS)})"
    preserved_columns = [
        name for name in sources.columns if name not in MEASURED_COLUMNS
    ]
    existing_df = table.find(latest_updates.select("source_id")).selectExpr(
        *preserved_columns,
        "nvl2(update_id, struct(issued_at, update_id), NULL) AS old_version",
        f"{partition_expr} AS old_folder",
    )
    pending_updates = latest_updates.join(existing_df, "source_id", "left")
    pending_updates = pending_updates.filter(
        "old_version IS NULL OR old_version < struct(issued_at, update_id)"
    ).drop("old_version")
    changed_df, n_changed = materialize_with_total(
        _index_with_partition_columns(pending_updates, tree)
    )
    if n_changed:
        moved_df = changed_df.filter(f"old_folder != {partition_expr}").select(
            "source_id", "old_folder.*"
        )
        table.patch(changed_df.drop("old_folder"), removed=moved_df)

    n_rewritten = table.compact() if compact or table.is_due() else 0
    active_df = (
        table.read()
        .filter("NOT withdrawn")
        .select(*sources.columns, "pix", "update_id")
    )
    return finalize_job(
        output, active_df, n_changed=n_changed, n_folders_rewritten=n_rewritten
    )


def refresh_matches(
    sources: DataFrame,
    updates: DataFrame,
    detections: DataFrame,
    output: str,
    radius_deg: float = MATCH_RADIUS_DEG,
    leaf_order: int | None = None,
    compact: bool = False,
) -> JobResult:
    """Incrementally refresh ``<output>/matches`` and write the changes since the last report to ``last_changes``.

    Changes from an interrupted run are included. The first run stores the matches of the original ``sources``
    and the positions of ``detections``, partitioned by leaf. Only updated sources are rematched, against nearby
    leaf partitions. ``updates`` must contain the full history of every source it references.
    """
    spark = sources.sparkSession
    path = files.join(output, "matches")
    changes_path = files.join(output, "last_changes")
    tree = SkyTree.for_updates(detections, path, leaf_order)
    table = PatchedTable(
        StoredTable(spark, path, _MATCHES_SCHEMA, _PARTITION_COLUMNS, ["source_id"]),
        _MATCH_KEY_COLUMNS,
    )
    detections_table = StoredTable(
        spark,
        files.join(path, "detections"),
        f"detection_id long, {_LOCATION_SCHEMA}",
        _PARTITION_COLUMNS,
    )
    files.pin_settings(
        spark, path, radius_deg=radius_deg, leaf_order=tree.orders[-1], patched=True
    )
    run_concurrently(
        spark,
        lambda: table.base.is_created()
        or table.create(
            _match_with_partition_columns(sources, detections, radius_deg, tree)
        ),
        lambda: detections_table.is_created()
        or detections_table.create(
            _with_partition_columns(select_positions(detections, "detection_id"), tree)
        ),
    )
    table.recover()

    latest_updates = materialize(get_latest_updates(updates))
    nearby_detections = detections_table.read(
        detections_table.folders_of(
            _nearby_leaf_partitions(latest_updates, radius_deg, tree.orders[-1])
        )
    )
    existing_matches = materialize(table.find(latest_updates.select("source_id")))
    changes, n_changes = materialize_with_total(
        diff_matches(
            existing_matches,
            _match_with_partition_columns(
                latest_updates, nearby_detections, radius_deg, tree
            ),
        )
    )
    checkpoint_path = files.join(path, "reported.json")
    if table.last_patch() == (files.read_json(spark, checkpoint_path) or 0):
        saved_df = write_table(changes, changes_path, OVERWRITE_MODE)
    else:
        saved_df = write_table(
            changes.exceptAll(spark.read.parquet(changes_path)), changes_path, "append"
        )
    if n_changes:
        upserts = changes.filter("change_kind != 'removed'").drop("change_kind")
        stale_matches = existing_matches.join(changes, _MATCH_KEY_COLUMNS, "left_semi")
        table.patch(
            upserts,
            removed=stale_matches.join(
                upserts, [*_MATCH_KEY_COLUMNS, *_PARTITION_COLUMNS], "left_anti"
            ),
        )

    n_rewritten = table.compact() if compact or table.is_due() else 0
    changelog_df = saved_df.select(*_MATCH_KEY_COLUMNS, "change_kind", "sep_deg")
    result = finalize_job(
        output, changelog_df, n_changed=n_changes, n_folders_rewritten=n_rewritten
    )
    files.write_json(spark, checkpoint_path, table.last_patch())
    return result


def _index_with_partition_columns(sources: DataFrame, tree: SkyTree) -> DataFrame:
    return tree.with_folders(index_catalog(sources).drop("phi", "theta")).fillna(
        INVALID_CELL, _PARTITION_COLUMNS
    )


def _with_partition_columns(df: DataFrame, tree: SkyTree) -> DataFrame:
    return tree.with_folders(with_pixel(df)).drop("pix")


def _match_with_partition_columns(
    sources: DataFrame, detections: DataFrame, radius_deg: float, tree: SkyTree
) -> DataFrame:
    """Return one row per matching pair, with the source position and its partition columns."""
    pairs = detection_pairs(
        select_positions(sources, "source_id"), detections, radius_deg
    )
    return _with_partition_columns(
        pairs.selectExpr(
            *_MATCH_KEY_COLUMNS, "sep_deg", "a_ra AS ra_deg", "a_dec AS dec_deg"
        ),
        tree,
    )


def _nearby_leaf_partitions(
    sources: DataFrame, radius_deg: float, leaf_order: int
) -> DataFrame:
    """Return the leaf partitions that may overlap the search radius of any source."""
    cones = add_columns(
        sources, cone_id="source_id", radius_deg=sphere.double(min(radius_deg, 180))
    )
    leaf_cells_expr = (
        f"explode({healpix.overlapping_cells('cell', 'cell_order', leaf_order)})"
    )
    leaf_cells = add_columns(
        covering_cells(cones, leaf_order), leaf_cell=leaf_cells_expr
    )
    return add_columns(
        leaf_cells, base_cell=healpix.ancestor("leaf_cell", leaf_order, 0)
    )
