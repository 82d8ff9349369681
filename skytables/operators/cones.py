"""Cone search and coverage. A cone is a circle on the sky with a ``cone_id``, a centre and a ``radius_deg``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skytables.functions import healpix, sphere
from skytables.operators import coverage
from skytables.operators.proximity import pairs_in_circles, select_positions
from skytables.plans.sizing import spread
from skytables.plans.stages import derive_columns

_ORDERS_PER_STEP = 2


def filter_valid_cones(cones: DataFrame) -> DataFrame:
    """Return the cones with a valid centre and a radius in (0, 180]."""
    return select_positions(
        cones.filter("radius_deg > 0D AND radius_deg <= 180D"), "cone_id", "radius_deg"
    )


def cone_search(
    cones: DataFrame, catalog: DataFrame, id_col: str = "source_id"
) -> DataFrame:
    """Return ``cone_id``, ``id_col`` and ``sep_deg`` for every row strictly inside a valid cone."""
    return pairs_in_circles(
        filter_valid_cones(cones), select_positions(catalog, id_col)
    ).select("cone_id", id_col, "sep_deg")


def cone_cells(cones: DataFrame, finest_order: int = 12) -> DataFrame:
    """Return a normalized cell set for each valid cone that is guaranteed to cover it.

    The only excess cells are those at ``finest_order`` whose centre is within one cell radius of the
    cone. Only boundary cells are refined, so the cost scales with the cone's perimeter, not its area.
    """
    return coverage.normalize(
        covering_cells(cones, finest_order), ["cone_id"], finest_order
    )


def covering_cells(cones: DataFrame, finest_order: int) -> DataFrame:
    """Return the :func:`cone_cells` coverage as disjoint cells, leaving siblings unmerged to avoid a shuffle."""
    healpix.check_orders(finest_order)
    face_structs = ", ".join(
        f"struct({face}L AS cell, 0L AS x, 0L AS y)"
        for face in range(healpix.BASE_CELLS)
    )
    cells = _filter_cells_near_cone(
        spread(filter_valid_cones(cones)).selectExpr(
            "*", "0 AS cell_order", f"inline(array({face_structs}))"
        )
    )
    for order in range(0, finest_order, _ORDERS_PER_STEP):
        cells = _filter_cells_near_cone(
            _subdivide_boundary_cells(
                cells, min(_ORDERS_PER_STEP, finest_order - order)
            )
        )
    return cells.select("cone_id", "cell_order", "cell")


def _filter_cells_near_cone(cells: DataFrame) -> DataFrame:
    """Keep cells that may intersect their cone, and flag those not guaranteed to be inside it as ``on_rim``."""
    face_expr = healpix.ancestor("cell", "cell_order", 0)
    stages = [
        *healpix.position_stages(face_expr, "x + 0.5D", "y + 0.5D", "cell_order"),
        {
            "_beyond_rim": f"{sphere.haversine_distance('ra_deg', 'dec_deg', '_ra', '_dec')} - radius_deg",
            "_cell_radius": f"{sphere.double(healpix.cell_radius_deg(0))} / shiftleft(1L, cell_order)",
        },
    ]
    flagged_cells = derive_columns(
        cells,
        stages,
        near="_beyond_rim <= _cell_radius",
        on_rim="_beyond_rim > -_cell_radius",
    )
    return flagged_cells.filter("near")


def _subdivide_boundary_cells(cells: DataFrame, levels: int) -> DataFrame:
    """Replace each boundary cell with its descendants ``levels`` orders finer."""
    cells_per_side = 2**levels
    child_structs = ", ".join(
        f"struct({levels} AS levels, {dx} AS dx, {dy} AS dy)"
        for dx in range(cells_per_side)
        for dy in range(cells_per_side)
    )
    exploded_cells = cells.selectExpr(
        "*",
        f"inline(if(on_rim, array({child_structs}), array(struct(0 AS levels, 0 AS dx, 0 AS dy))))",
    )
    return exploded_cells.selectExpr(
        "cone_id",
        "radius_deg",
        "ra_deg",
        "dec_deg",
        "cell_order + levels AS cell_order",
        f"shiftleft(cell, 2 * levels) + {healpix.cell_number('0', 'dx', 'dy', levels)} AS cell",
        "shiftleft(x, levels) + dx AS x",
        "shiftleft(y, levels) + dy AS y",
    )
