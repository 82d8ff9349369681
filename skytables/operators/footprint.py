"""Build footprints: minimal cell sets covering the occupied sky, with four occupied siblings merged into their parent.

This is the normal form of a multi-order coverage map (Fernique et al. 2014). It does not need one pass per
order: a cell's descendants have consecutive ids, so a leaf's footprint cell is its coarsest ancestor
that fits inside the leaf's run of consecutive occupied leaves. Runs are found with window functions over
the distinct leaves of each tile, which bounds the window partition size regardless of the catalog's row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skytables.functions import healpix
from skytables.functions.healpix import INDEX_ORDER, ancestor
from skytables.operators.cells import (
    cell_counts,
    occupied_cells,
    occupied_quadrants,
    filter_by_cells,
)
from skytables.operators.index import degrade_catalog
from skytables.plans.scratch import materialize, materialize_if_large
from skytables.plans.skew import lookup_join
from skytables.plans.stages import add_columns, explode_values_sql, aliased_columns


def merge_leaves(
    leaves: DataFrame,
    leaf_order: int,
    min_order: int = 0,
    by: Sequence[str] = (),
    **aggregates: str,
) -> DataFrame:
    """Merge distinct cells of the same order into one footprint per ``by`` group.

    Each aggregate must be named after the input column it aggregates, such as ``n="sum(n)"``.
    """
    tile_order = healpix.tile_order(leaf_order, min_order)
    keys = [*by, "_tile", "cell_order", "cell"]
    assigned = _with_full_ancestor(leaves, leaf_order, tile_order, by)
    merged = (
        assigned.groupBy(*keys).agg(*aliased_columns(**aggregates))
        if aggregates
        else assigned.select(*keys).distinct()
    )
    return merge_full_tiles(
        merged.drop("_tile"), tile_order, min_order, by, **aggregates
    )


def merge_full_tiles(
    cells: DataFrame,
    tile_order: int,
    min_order: int = 0,
    by: Sequence[str] = (),
    **aggregates: str,
) -> DataFrame:
    """Merge the fully occupied tiles of a footprint that is already merged within each tile."""
    if tile_order == min_order:
        return cells
    full_tiles = cells.filter(f"cell_order = {tile_order}").drop("cell_order")
    merged_tiles = merge_leaves(full_tiles, tile_order, min_order, by, **aggregates)
    return cells.filter(f"cell_order > {tile_order}").unionByName(merged_tiles)


def footprint(
    indexed: DataFrame,
    leaf_order: int,
    min_order: int = 0,
    from_order: int = INDEX_ORDER,
) -> DataFrame:
    """Build the footprint of the occupied cells at ``leaf_order``, with ``n_sources`` per cell."""
    leaves = cell_counts(indexed, leaf_order, from_order=from_order)
    return merge_leaves(leaves, leaf_order, min_order, n_sources="sum(n_sources)")


def footprint_level_counts(cells: DataFrame) -> DataFrame:
    """Compute ``n_cells`` and total ``n_sources`` for each ``cell_order`` of a footprint."""
    return cells.groupBy("cell_order").agg(
        *aliased_columns(n_cells="count(*)", n_sources="sum(n_sources)")
    )


def assign_footprint_cells(
    indexed: DataFrame,
    leaf_order: int,
    min_order: int = 0,
    from_order: int = INDEX_ORDER,
) -> DataFrame:
    """Add the ``cell_order`` and ``cell`` of the footprint cell that contains each row."""
    leaves = occupied_cells(indexed, leaf_order, from_order).select("cell")
    promoted = materialize_if_large(
        _place(leaves, leaf_order, min_order).filter(f"cell_order < {leaf_order}")
    )
    joined = lookup_join(
        degrade_catalog(indexed, leaf_order, from_order, "_leaf"),
        promoted,
        ["_leaf"],
        "left",
    )
    return joined.selectExpr(
        "* EXCEPT (_leaf, cell_order, cell)",
        f"coalesce(cell_order, {leaf_order}) AS cell_order",
        "coalesce(cell, _leaf) AS cell",
    )


def promote_sources(
    indexed: DataFrame, parent_order: int, from_order: int = INDEX_ORDER
) -> DataFrame:
    """Run one merge step: keep rows in fully occupied parents and add the parent as ``cell_order`` and ``cell``."""
    full_parents = (
        occupied_quadrants(indexed, parent_order, from_order)
        .filter("complete")
        .selectExpr("parent AS cell")
    )
    promoted = filter_by_cells(
        indexed, full_parents, parent_order, from_order=from_order
    )
    return promoted.selectExpr(
        "* EXCEPT (cell)", f"{parent_order} AS cell_order", "cell"
    )


def footprint_ranges(
    leaves: DataFrame,
    leaf_order: int,
    count_col: str | None = None,
    index_order: int = INDEX_ORDER,
    by: Sequence[str] = (),
) -> DataFrame:
    """Merge consecutive leaves into maximal inclusive ranges (``first_pix``, ``last_pix``) per ``by`` group.

    If ``count_col`` is given, it is summed over each range.
    """
    healpix.check_orders(leaf_order, index_order)
    tile_order = healpix.tile_order(leaf_order)
    aggregates = {count_col: f"sum({count_col})"} if count_col else {}
    runs = _with_runs(leaves, leaf_order, tile_order, by).groupBy(*by, "_tile", "_run")
    runs = runs.agg(
        *aliased_columns(start="min(cell)", stop="max(cell) + 1", **aggregates)
    )

    # Only runs that touch a tile boundary can extend into another tile, so at most two per tile are compared.
    tile_size = 4 ** (leaf_order - tile_order)
    runs = add_columns(
        runs, chain=f"if(start % {tile_size} = 0 OR stop % {tile_size} = 0, -1, start)"
    )
    chain_window = f"OVER (PARTITION BY {', '.join([*by, 'chain'])} ORDER BY start)"
    runs = add_columns(runs, gaps_before=f"stop - sum(stop - start) {chain_window}")
    first_pix = healpix.first_descendant("min(start)", leaf_order, index_order)
    last_pix = f"{healpix.first_descendant('max(stop)', leaf_order, index_order)} - 1"
    merged = runs.groupBy(*by, "chain", "gaps_before").agg(
        *aliased_columns(first_pix=first_pix, last_pix=last_pix, **aggregates)
    )
    return merged.drop("chain", "gaps_before")


def footprint_within_budget(
    leaves: DataFrame, leaf_order: int, count_col: str, max_cells: int
) -> DataFrame:
    """Cover all leaves with at most ``max_cells`` disjoint cells, summing ``count_col`` per cell.

    Starts from the finest order whose occupied cells fit the budget, then uses the remaining budget to
    greedily split the cells with the largest area reduction per added cell. Finally, shrinks each cell
    to the smallest one that still contains its leaves.
    """
    if max_cells < healpix.BASE_CELLS:
        raise ValueError(
            f"the budget must allow the {healpix.BASE_CELLS} base cells, got {max_cells}"
        )
    levels = add_columns(leaves, level=explode_values_sql(range(leaf_order + 1)))
    nodes = levels.groupBy(
        "level", *aliased_columns(node=ancestor("cell", leaf_order, "level"))
    )
    nodes = materialize(
        nodes.agg(
            *aliased_columns(
                first="min(cell)", last="max(cell)", **{count_col: f"sum({count_col})"}
            )
        )
    )
    level_sizes = dict(nodes.groupBy("level").count().collect())
    order = max(
        (level for level, size in level_sizes.items() if size <= max_cells), default=0
    )
    child_order = min(order + 1, leaf_order)

    def bounding_order_expr(first: str, last: str) -> str:
        return f"({leaf_order} - if({first} = {last}, 0, shiftright(length(bin({first} ^ {last})) + 1, 1)))"

    # The remaining steps process at most 4 * max_cells rows.
    children = nodes.filter(f"level = {child_order}").repartition("level")
    children = add_columns(children, parent=ancestor("node", child_order, order))
    parent_window = "OVER (PARTITION BY level, parent)"
    unsplit_area = healpix.cell_area_deg2(
        bounding_order_expr(f"min(first) {parent_window}", f"max(last) {parent_window}")
    )
    split_area = f"sum({healpix.cell_area_deg2(bounding_order_expr('first', 'last'))}) {parent_window}"
    scored = add_columns(
        children,
        gain=f"({unsplit_area} - {split_area}) / greatest(count(*) {parent_window} - 1, 1)",
        added=f"int(node > min(node) {parent_window})",
    )
    scored = add_columns(
        scored, spent="sum(added) OVER (PARTITION BY level ORDER BY gain DESC, parent)"
    )
    selected = scored.groupBy(
        "parent",
        *aliased_columns(
            child=f"if(spent <= {max_cells - level_sizes.get(order, 0)}, node, NULL)"
        ),
    )
    selected = selected.agg(
        *aliased_columns(
            first="min(first)",
            cell_order=bounding_order_expr("min(first)", "max(last)"),
            **{count_col: f"sum({count_col})"},
        )
    )
    return selected.selectExpr(
        "cell_order",
        f"{ancestor('first', leaf_order, 'cell_order')} AS cell",
        count_col,
    )


def _with_runs(
    leaves: DataFrame, leaf_order: int, tile_order: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``_tile`` and ``_run``, a group key shared by consecutive leaves within a tile."""
    tiled = add_columns(leaves, _tile=ancestor("cell", leaf_order, tile_order))
    return add_columns(
        tiled,
        _run=f"cell - row_number() OVER (PARTITION BY {', '.join([*by, '_tile'])} ORDER BY cell)",
    )


def _with_full_ancestor(
    leaves: DataFrame, leaf_order: int, tile_order: int, by: Sequence[str] = ()
) -> DataFrame:
    """Rename ``cell`` to ``_leaf`` and add its coarsest fully occupied ancestor, no coarser than its tile."""
    run_window = f"OVER (PARTITION BY {', '.join([*by, '_tile', '_run'])})"
    runs = add_columns(
        _with_runs(leaves, leaf_order, tile_order, by),
        _first=f"min(cell) {run_window}",
        _last=f"max(cell) {run_window}",
    )
    ancestor_sizes = [4**levels for levels in range(1, leaf_order - tile_order + 1)]
    fits_run = [
        f"int(cell & -{size} >= _first AND cell | {size - 1} <= _last)"
        for size in ancestor_sizes
    ]
    assigned = runs.selectExpr(
        "* EXCEPT (cell, _run, _first, _last)",
        "cell AS _leaf",
        f"{' - '.join([str(leaf_order), *fits_run])} AS cell_order",
    )
    return add_columns(assigned, cell=ancestor("_leaf", leaf_order, "cell_order"))


def _place(leaves: DataFrame, leaf_order: int, min_order: int) -> DataFrame:
    """Map each ``_leaf`` to the ``cell_order`` and ``cell`` of its footprint cell."""
    tile_order = healpix.tile_order(leaf_order, min_order)
    assigned = _with_full_ancestor(leaves, leaf_order, tile_order)
    if tile_order == min_order:
        return assigned.drop("_tile")
    full_tiles = assigned.filter(f"cell_order = {tile_order}").select("cell").distinct()
    tile_ancestors = _place(full_tiles, tile_order, min_order).toDF(
        "_tile", "_coarse_order", "_coarse_cell"
    )
    return assigned.join(tile_ancestors, "_tile", "left").selectExpr(
        "_leaf",
        "coalesce(_coarse_order, cell_order) AS cell_order",
        "coalesce(_coarse_cell, cell) AS cell",
    )
