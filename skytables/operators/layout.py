"""Planning how an indexed catalog is divided over the sky, and drawing small previews from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytables.functions import healpix, sphere
from skytables.functions.healpix import INDEX_ORDER, ancestor
from skytables.operators.cells import QUADRANTS, cell_counts, occupied_cells
from skytables.operators.index import degrade_catalog
from skytables.operators.pyramid import roll_up
from skytables.plans.scratch import materialize_with_total
from skytables.plans.stages import (
    add_columns,
    derive_columns,
    create_values_df,
    aliased_columns,
    quoted,
)

# The rank error of a range boundary is at most one part in this many.
_BOUNDARY_ACCURACY = 2000


def partition_by_sky(
    indexed: DataFrame, order: int, n: int | None = None, from_order: int = INDEX_ORDER
) -> DataFrame:
    """Add each row's ``cell`` and its ``partition_id``, the cell modulo ``n``.

    ``n`` defaults to the number of occupied cells. A partition is a unit of storage, not a task, so a
    crowded one can still be written by many tasks.
    """
    if n is None:
        n = max(1, occupied_cells(indexed, order, from_order).count())
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    return add_columns(
        degrade_catalog(indexed, order, from_order),
        partition_id=f"int(coalesce(pmod(cell, {n}), 0))",
    )


def partition_profile(
    indexed: DataFrame, order: int, n: int | None = None, from_order: int = INDEX_ORDER
) -> DataFrame:
    """``n_rows``, ``n_cells``, ``min_pix`` and ``max_pix`` of each partition of :func:`partition_by_sky`."""
    cells = degrade_catalog(indexed, order, from_order).groupBy("cell")
    cells, n_cells = materialize_with_total(
        cells.agg(
            *aliased_columns(n_rows="count(*)", min_pix="min(pix)", max_pix="max(pix)")
        )
    )
    partitions = partition_by_sky(
        cells.withColumnRenamed("cell", "pix"), order, n or max(1, n_cells), order
    )
    return partitions.groupBy("partition_id").agg(
        *aliased_columns(
            n_rows="sum(n_rows)",
            n_cells="count(*)",
            min_pix="min(min_pix)",
            max_pix="max(max_pix)",
        )
    )


def adaptive_sky_tiles(
    indexed: DataFrame, max_rows: int, from_order: int = INDEX_ORDER
) -> DataFrame:
    """The coarsest disjoint cells that hold at most ``max_rows`` rows each, with their ``n_rows``.

    A cell of the finest order stays a tile however many rows it holds.
    """
    healpix.check_orders(1, from_order)
    leaves = cell_counts(indexed, from_order, "n", from_order=from_order)
    per_child = ", ".join(f"sum(if(quadrant = {number}, n, 0))" for number in QUADRANTS)
    parents = roll_up(
        leaves,
        from_order,
        range(from_order),
        total="sum(n)",
        children=f"array({per_child})",
    )
    overloaded = f"total > {max_rows}"
    pieces = parents.filter(f"{overloaded} OR cell_order = 0").selectExpr(
        "*",
        f"posexplode(if({overloaded}, children, array(total))) AS (quadrant, n_rows)",
    )
    pieces = pieces.selectExpr(
        f"cell_order + int({overloaded}) AS cell_order",
        f"if({overloaded}, 4 * cell + quadrant, cell) AS cell",
        "n_rows",
    )
    return pieces.filter(
        f"n_rows > 0 AND (n_rows <= {max_rows} OR cell_order = {from_order})"
    )


def tile_margins(
    indexed: DataFrame,
    tile_order: int,
    margin_order: int,
    from_order: int = INDEX_ORDER,
) -> DataFrame:
    """Each row in its own ``tile`` and, with ``is_margin``, in every other tile that its margin cell touches.

    The margin cell is the row's cell at ``margin_order``; sharing a corner counts as touching.
    """
    healpix.check_orders(tile_order, margin_order, from_order)
    levels = margin_order - tile_order
    last = 2**levels - 1

    def steps(axis: str) -> str:
        return f"sequence(-int({axis} & {last} = 0), int({axis} & {last} = {last}))"

    on_grid = derive_columns(
        indexed,
        healpix.grid_stages(ancestor("pix", from_order, margin_order), margin_order),
        _tile_face="_face",
        _tile_x=f"shiftright(_x, {levels})",
        _tile_y=f"shiftright(_y, {levels})",
        _steps_x=steps("_x"),
        _steps_y=steps("_y"),
    )
    stages = [
        {"_step_x": "explode(_steps_x)"},
        {"_step_y": "explode(_steps_y)"},
        *healpix.neighbour_stages(
            "_tile_face", "_tile_x + _step_x", "_tile_y + _step_y", tile_order
        ),
    ]
    copies = derive_columns(
        on_grid, stages, tile="_neighbour", is_margin="_step_x != 0 OR _step_y != 0"
    )
    return copies.filter("tile IS NOT NULL").select(
        *indexed.columns, "tile", "is_margin"
    )


def balanced_sky_ranges(
    indexed: DataFrame, n_ranges: int, from_order: int = INDEX_ORDER
) -> DataFrame:
    """Cut the whole index into ``n_ranges`` adjoining ranges of nearly equal, exactly counted ``n_rows``.

    A quantile sketch gives the cuts and a second scan the counts, so no catalog row is shuffled.
    """
    n_cells = healpix.cell_count(from_order)
    if not 1 <= n_ranges <= n_cells:
        raise ValueError(f"n_ranges must be between 1 and {n_cells}, got {n_ranges}")
    shares = ", ".join(sphere.double(number / n_ranges) for number in range(n_ranges))
    quantiles = indexed.agg(
        F.expr(f"percentile_approx(pix, array({shares}), {_BOUNDARY_ACCURACY})")
    ).first()[0]
    starts = [0]
    for number in range(1, n_ranges):
        wanted = quantiles[number] + 1 if quantiles else number * n_cells // n_ranges
        starts.append(min(max(wanted, starts[-1] + 1), n_cells - n_ranges + number))
    rows = indexed.selectExpr(f"{_range_index_expr(starts)} AS range_no", "pix")
    every_range = rows.unionByName(
        create_values_df(indexed.sparkSession, "range_no", range(n_ranges)),
        allowMissingColumns=True,
    )
    bounds = f"array({', '.join(f'{start}L' for start in [*starts, n_cells])})"
    counts = every_range.groupBy("range_no").agg(*aliased_columns(n_rows="count(pix)"))
    return counts.selectExpr(
        "range_no",
        f"{bounds}[range_no] AS first_pix",
        f"{bounds}[range_no + 1] - 1 AS last_pix",
        "n_rows",
    )


def _range_index_expr(starts: list[int], first: int = 0) -> str:
    """A binary search for ``pix`` among the starts of the ranges, as nested conditions."""
    if len(starts) == 1:
        return str(first)
    half = len(starts) // 2
    below = _range_index_expr(starts[:half], first)
    above = _range_index_expr(starts[half:], first + half)
    return f"if(pix < {starts[half]}, {below}, {above})"


def head_sources(
    indexed: DataFrame, n: int = 5, id_col: str = "source_id"
) -> DataFrame:
    """The first ``n`` rows by ``pix`` and id, with ``row_no`` from 1. Each task passes on only its own first ``n``."""
    first = indexed.orderBy("pix", id_col).limit(n)
    return add_columns(
        first, row_no=f"row_number() OVER (ORDER BY pix, {quoted(id_col)})"
    )


def sample_sources(
    catalog: DataFrame, n: int = 10, seed: int = 0, id_col: str = "source_id"
) -> DataFrame:
    """Exactly ``n`` rows drawn without replacement: those with the smallest seeded hash of their unique id.

    The draw depends only on the seed and the ids, not on how the input is ordered or split.
    """
    return catalog.orderBy(F.xxhash64(F.lit(seed), id_col), id_col).limit(n)
