"""Aggregations and filters by sky cell. Partial aggregation before the shuffle keeps skewed cells cheap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skytables.functions import healpix
from skytables.functions.healpix import INDEX_ORDER, ancestor
from skytables.operators.index import degrade_catalog, with_parent_quadrant
from skytables.plans.numbering import with_row_number_in_group
from skytables.plans.scratch import materialize_if_large, materialize_with_total
from skytables.plans.skew import lookup_join
from skytables.plans.stages import (
    add_columns,
    explode_values_sql,
    aliased_columns,
    quoted,
)

QUADRANTS = range(4)

# 2^14 registers give a standard error of 0.8% in at most 16 KB per sketch.
_SKETCH_PRECISION = 14


def cell_counts(
    indexed_df: DataFrame,
    order: int,
    count_col: str = "n_sources",
    distinct_col: str | None = None,
    from_order: int = INDEX_ORDER,
) -> DataFrame:
    """Count the rows in each occupied ``cell``, or the distinct values of ``distinct_col`` if given."""
    count_expr = (
        f"count(DISTINCT {quoted(distinct_col)})" if distinct_col else "count(*)"
    )
    return indexed_df.groupBy(
        *aliased_columns(cell=ancestor("pix", from_order, order))
    ).agg(*aliased_columns(**{count_col: count_expr}))


def occupied_cells(
    indexed_df: DataFrame, order: int, from_order: int = INDEX_ORDER
) -> DataFrame:
    """Return the cells at ``order`` that contain at least one row, as a cell set."""
    return indexed_df.selectExpr(
        f"{order} AS cell_order", f"{ancestor('pix', from_order, order)} AS cell"
    ).distinct()


def deduplicate_sources(
    indexed_df: DataFrame, coordinate_cols: Sequence[str] = ("ra_deg", "dec_deg")
) -> DataFrame:
    """Return the distinct combinations of ``pix`` and position."""
    return indexed_df.select("pix", *coordinate_cols).distinct()


def deduplicate_by_cell(
    indexed_df: DataFrame,
    order: int,
    id_col: str = "source_id",
    keep: str = "first",
    from_order: int = INDEX_ORDER,
) -> DataFrame:
    """Keep the row with the smallest (``first``) or largest (``last``) id in each ``cell``.

    Adds ``first_id`` and ``last_id``. Rows that share an id must be exact duplicates.
    """
    if keep not in ("first", "last"):
        raise ValueError(f"keep must be 'first' or 'last', got {keep!r}")
    agg_func = "min_by" if keep == "first" else "max_by"
    quoted_id = quoted(id_col)
    agg_exprs = {
        name: f"{agg_func}({quoted(name)}, {quoted_id})" for name in indexed_df.columns
    }
    by_cell = degrade_catalog(indexed_df, order, from_order).groupBy("cell")
    return by_cell.agg(
        *aliased_columns(
            **agg_exprs, first_id=f"min({quoted_id})", last_id=f"max({quoted_id})"
        )
    )


def quadrant_histogram(
    indexed_df: DataFrame, parent_orders: Sequence[int], from_order: int = INDEX_ORDER
) -> DataFrame:
    """Return the child cell row counts ``n0`` to ``n3`` for each ``parent_order`` and occupied ``parent``."""
    finest_order = max(parent_orders) + 1
    healpix.check_orders(min(parent_orders), finest_order, from_order)
    counts = add_columns(
        cell_counts(indexed_df, finest_order, "n", from_order=from_order),
        parent_order=explode_values_sql(parent_orders),
    )
    quadrant_expr = f"{ancestor('cell', finest_order, 'parent_order + 1')} & 3"
    by_parent = counts.groupBy(
        "parent_order",
        *aliased_columns(parent=ancestor("cell", finest_order, "parent_order")),
    )
    return by_parent.agg(
        *aliased_columns(
            **{
                f"n{quadrant}": f"sum(if({quadrant_expr} = {quadrant}, n, 0))"
                for quadrant in QUADRANTS
            }
        )
    )


def flag_complete_cells(histogram: DataFrame) -> DataFrame:
    """Add a ``complete`` flag to a quadrant histogram, true when all four children are occupied."""
    return add_columns(histogram, complete="least(n0, n1, n2, n3) > 0")


def occupied_quadrants(
    indexed_df: DataFrame, parent_order: int, from_order: int = INDEX_ORDER
) -> DataFrame:
    """Return the sorted occupied ``quadrants`` and a ``complete`` flag for each occupied ``parent``."""
    by_parent = with_parent_quadrant(indexed_df, parent_order, from_order).groupBy(
        "parent"
    )
    quadrant_arrays = ", ".join(
        f"if(_occupied & {1 << quadrant} > 0, array({quadrant}), array())"
        for quadrant in QUADRANTS
    )
    return by_parent.agg(
        *aliased_columns(_occupied="bit_or(shiftleft(1, quadrant))")
    ).selectExpr(
        "parent",
        f"concat({quadrant_arrays}) AS quadrants",
        "bit_count(_occupied) = 4 AS complete",
    )


def cell_members(
    indexed_df: DataFrame,
    order: int,
    id_col: str = "source_id",
    from_order: int = INDEX_ORDER,
) -> DataFrame:
    """Collect the ``ids`` of each ``cell`` in ascending order, including duplicates.

    Each cell's array must fit in a single row. Use :func:`cell_member_pages` if it might not.
    """
    by_cell = degrade_catalog(indexed_df, order, from_order).groupBy("cell")
    return by_cell.agg(
        *aliased_columns(ids=f"sort_array(collect_list({quoted(id_col)}))")
    )


def cell_member_pages(
    indexed_df: DataFrame,
    order: int,
    page_size: int,
    id_col: str = "source_id",
    from_order: int = INDEX_ORDER,
) -> DataFrame:
    """Return :func:`cell_members` in pages of ``page_size`` ids, with a zero-based ``page_no``.

    No task holds more than one page of a cell, regardless of the cell's row count.
    """
    members = indexed_df.selectExpr(
        f"{ancestor('pix', from_order, order)} AS cell", f"{quoted(id_col)} AS id"
    )
    numbered_members = with_row_number_in_group(members, ["cell"], ["id"], "place")
    by_page = numbered_members.groupBy(
        "cell", *aliased_columns(page_no=f"place DIV {page_size}")
    )
    return by_page.agg(*aliased_columns(ids="sort_array(collect_list(id))"))


def dense_cells(
    indexed_df: DataFrame,
    order: int = 14,
    threshold: int = 2,
    from_order: int = INDEX_ORDER,
) -> DataFrame:
    """Return ``cell`` and ``n_sources`` for cells with strictly more than ``threshold`` rows."""
    return cell_counts(indexed_df, order, from_order=from_order).filter(
        f"n_sources > {threshold}"
    )


def crowded_sources(
    indexed_df: DataFrame,
    order: int = 15,
    threshold: int = 3,
    from_order: int = INDEX_ORDER,
) -> DataFrame:
    """Return the rows in dense cells, with their ``cell`` and its row count ``n_in_cell``.

    The counts are joined back because a window would put all rows of a hot cell into one task.
    """
    dense_counts = dense_cells(
        indexed_df, order, threshold, from_order
    ).withColumnRenamed("n_sources", "n_in_cell")
    return lookup_join(
        degrade_catalog(indexed_df, order, from_order),
        materialize_if_large(dense_counts),
        ["cell"],
    )


def filter_by_cells(
    indexed_df: DataFrame,
    cells: DataFrame,
    order: int,
    keep: bool = True,
    from_order: int = INDEX_ORDER,
) -> DataFrame:
    """Return the rows inside ``cells``, or outside them if ``keep`` is false, with their ``cell``.

    All of ``cells`` must be at ``order``.
    """
    distinct_cells = materialize_if_large(cells.select("cell").distinct())
    degraded_df = degrade_catalog(indexed_df, order, from_order)
    return lookup_join(
        degraded_df, distinct_cells, ["cell"], "left_semi" if keep else "left_anti"
    )


def find_hot_cells(
    indexed_df: DataFrame,
    order: int,
    min_fraction: float,
    from_order: int = INDEX_ORDER,
) -> DataFrame:
    """Return ``cell`` and ``n_rows`` for cells with at least ``min_fraction`` of all rows, in a single scan.

    At the coarse orders where skew matters, exact counts take about as little space as a sketch.
    """
    counts, total_rows = materialize_with_total(
        cell_counts(indexed_df, order, "n_rows", from_order=from_order), "sum(n_rows)"
    )
    return counts.filter(f"n_rows >= {min_fraction!r}BD * {total_rows}")


def approx_occupied_cells(
    indexed_df: DataFrame, orders: Sequence[int], from_order: int = INDEX_ORDER
) -> DataFrame:
    """Estimate ``n_cells`` per ``cell_order`` and ``base_cell``, with base cell -1 for the whole sky.

    Only HyperLogLog sketches are shuffled. Base cells are disjoint, so their estimates can be summed.
    """

    def build_estimate_expr(order: int) -> str:
        sketch_expr = (
            f"hll_sketch_agg({ancestor('pix', from_order, order)}, {_SKETCH_PRECISION})"
        )
        return f"struct({order} AS cell_order, hll_sketch_estimate({sketch_expr}) AS n_cells)"

    by_base_cell = degrade_catalog(indexed_df, 0, from_order, "base_cell").groupBy(
        "base_cell"
    )
    estimates = by_base_cell.agg(
        *aliased_columns(
            estimates=f"array({', '.join(map(build_estimate_expr, orders))})"
        )
    )
    region_estimates = estimates.selectExpr(
        "estimates", "explode(array(base_cell, -1L)) AS base_cell"
    )
    return (
        region_estimates.selectExpr("base_cell", "inline(estimates)")
        .groupBy("cell_order", "base_cell")
        .agg(*aliased_columns(n_cells="sum(n_cells)"))
    )
