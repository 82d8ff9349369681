"""Multi-order HEALPix counts. The catalog is scanned and aggregated once, regardless of the number of orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skytables.functions import healpix
from skytables.functions.healpix import INDEX_ORDER, ancestor
from skytables.operators.cells import cell_counts
from skytables.plans.stages import add_columns, explode_values_sql, aliased_columns

# A cell has 64 descendants three orders down, which fit in one 64-bit mask.
_LEVELS_PER_MASK = 3


def roll_up(
    leaves: DataFrame, leaf_order: int, orders: Sequence[int], **aggregates: str
) -> DataFrame:
    """Roll up ``leaves`` to their ancestors, returning one row per ``cell_order`` in ``orders`` and occupied ``cell``.

    ``leaves`` has one row per ``cell``, and its other columns are counts. Each aggregate must sum those counts
    and may reference ``quadrant``, the child cell a count came from. Leaves are repartitioned by tile before
    being replicated for each order, so the replicated rows are never shuffled.
    """
    healpix.check_orders(min(orders), max(orders), leaf_order)
    tile_order = healpix.tile_order(leaf_order, min(orders))
    count_cols = [name for name in leaves.columns if name != "cell"]
    tiled = add_columns(
        leaves, _tile=ancestor("cell", leaf_order, tile_order)
    ).repartition("_tile")
    levels = add_columns(
        tiled,
        cell_order=explode_values_sql(order for order in orders if order >= tile_order),
    )
    levels = levels.selectExpr(
        "* EXCEPT (cell)",
        f"{ancestor('cell', leaf_order, 'cell_order')} AS cell",
        f"{ancestor('cell', leaf_order, f'least(cell_order + 1, {leaf_order})')} & 3 AS quadrant",
    )
    fine_rollup = (
        levels.groupBy("_tile", "cell_order", "cell")
        .agg(*aliased_columns(**aggregates))
        .drop("_tile")
    )
    coarse_orders = [order for order in orders if order < tile_order]
    if not coarse_orders:
        return fine_rollup
    tile_counts = tiled.groupBy(*aliased_columns(cell="_tile")).agg(
        *aliased_columns(**{name: f"sum({name})" for name in count_cols})
    )
    return fine_rollup.unionByName(
        roll_up(tile_counts, tile_order, coarse_orders, **aggregates)
    )


def density_pyramid(
    indexed: DataFrame,
    max_order: int,
    once_per: str | None = None,
    from_order: int = INDEX_ORDER,
) -> DataFrame:
    """Build density maps for orders 0 to ``max_order``, with ``n_rows`` and ``per_deg2`` for each occupied cell."""
    leaves = cell_counts(indexed, max_order, "n_rows", once_per, from_order)
    levels = roll_up(leaves, max_order, range(max_order + 1), n_rows="sum(n_rows)")
    return add_columns(
        levels, per_deg2=f"n_rows / {healpix.cell_area_deg2('cell_order')}"
    )


def count_occupied_cells(
    indexed: DataFrame, from_order: int = INDEX_ORDER
) -> DataFrame:
    """Return the exact occupied cell count ``n_cells`` and ``n_sources`` for each ``cell_order`` up to ``from_order``.

    Each step aggregates three orders into bitmasks and keeps only their bit counts, so even the first
    shuffle has up to 64 times fewer rows than there are occupied cells.
    """
    healpix.check_orders(from_order)
    cells = indexed.selectExpr("pix AS cell", "1L AS n_sources")
    order, count_cols = from_order, ["n_sources"]
    while order > 0:
        parent_order = max(0, order - _LEVELS_PER_MASK)
        occupancy_exprs = {
            f"n_at_{level}": f"bit_count(bit_or(shiftleft(1L, int({ancestor('cell', order, level)} & 63))))"
            for level in range(parent_order + 1, order + 1)
        }
        sum_exprs = {name: f"sum({name})" for name in count_cols}
        cells = cells.groupBy(
            *aliased_columns(cell=ancestor("cell", order, parent_order))
        ).agg(*aliased_columns(**sum_exprs, **occupancy_exprs))
        order, count_cols = parent_order, [*count_cols, *occupancy_exprs]
    totals = cells.agg(
        *aliased_columns(
            n_at_0="count(*)",
            **{name: f"coalesce(sum({name}), 0L)" for name in count_cols},
        )
    )
    order_counts_sql = ", ".join(f"n_at_{level}" for level in range(from_order + 1))
    return totals.selectExpr(
        f"posexplode(array({order_counts_sql})) AS (cell_order, n_cells)", "n_sources"
    )
