"""Find connected components (islands) of sky cells. Cells of the same order are adjacent if they share an edge."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skytables.functions import healpix
from skytables.plans.components import connected_components, with_component
from skytables.plans.scratch import materialize
from skytables.plans.stages import derive_columns, aliased_columns

# Grid offset (dx, dy) to the neighbour on each side of a cell. With north up and east to the right, the
# sides run anticlockwise from the south corner: south-east, north-east, north-west, south-west.
SIDE_STEPS = ((0, -1), (1, 0), (0, 1), (-1, 0))


def cell_sides(leaves: DataFrame, order: int) -> DataFrame:
    """Explode each ``cell`` into one row per ``side``, with its ``neighbour`` and the cell's ``face``, ``x`` and ``y``."""
    with_coords = derive_columns(
        leaves, healpix.grid_stages("cell", order), face="_face", x="_x", y="_y"
    )
    offsets = ", ".join(
        f"struct({side} AS side, {dx} AS dx, {dy} AS dy)"
        for side, (dx, dy) in enumerate(SIDE_STEPS)
    )
    sides = with_coords.selectExpr("*", f"inline(array({offsets}))")
    stages = healpix.neighbour_stages("face", "x + dx", "y + dy", order)
    return derive_columns(sides, stages, neighbour="_neighbour").drop("dx", "dy")


def with_island_label(leaves: DataFrame, order: int) -> DataFrame:
    """Add a ``component`` label identifying each cell's island. Cells must be distinct and of the same order."""
    leaves = materialize(leaves)
    candidate_edges = (
        cell_sides(leaves.select("cell"), order)
        .filter("cell < neighbour")
        .selectExpr("cell AS a", "neighbour AS b")
    )
    edges = candidate_edges.join(leaves.selectExpr("cell AS b"), "b", "left_semi")
    return with_component(leaves, "cell", connected_components(edges))


def footprint_islands(leaves: DataFrame, order: int, count_col: str) -> DataFrame:
    """Return one row per island with ``island_id`` (its minimum cell id), ``n_cells`` and the sum of ``count_col``."""
    islands = with_island_label(leaves, order).groupBy("component")
    return islands.agg(
        *aliased_columns(
            island_id="min(cell)",
            n_cells="count(*)",
            **{count_col: f"sum({count_col})"},
        )
    ).drop("component")
