"""HEALPix covers and point-in-polygon searches for spherical polygons.

A polygon table has a ``polygon_id`` and ``rings``: arrays of vertices with ``ra_deg`` and ``dec_deg``. The first
ring is the exterior, and any others are non-overlapping holes. Rings are implicitly closed, may use either winding
order and enclose the smaller of their two sides. Edges are the shorter great-circle arcs and must not cross.
Polygons may be concave and of any size, and may span RA 0 or contain a pole.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from skytables.functions import healpix, sphere
from skytables.functions.healpix import MAX_ORDER
from skytables.operators.index import with_pixel
from skytables.operators.polygon_cover import COVER_COLUMNS, cover_batches
from skytables.operators.regions import join_cells
from skytables.plans.scratch import materialize
from skytables.plans.sizing import spread
from skytables.plans.stages import derive_columns, quoted


def filter_valid_polygons(polygons: DataFrame) -> DataFrame:
    """Keep polygons with at least one ring, where every ring has three or more vertices, all of them valid."""
    is_valid_vertex = sphere.is_valid_position("vertex.ra_deg", "vertex.dec_deg")
    is_valid_ring = f"size(ring) > 2 AND forall(ring, vertex -> {is_valid_vertex})"
    return polygons.filter(
        f"size(rings) > 0 AND forall(rings, ring -> {is_valid_ring})"
    )


def polygon_cells(polygons: DataFrame, finest_order: int = 12) -> DataFrame:
    """Return disjoint cells that fully cover each valid polygon. ``is_interior`` marks cells entirely inside it.

    Only boundary cells are refined, until they are small relative to the polygon's width or reach ``finest_order``.
    Cost therefore scales with perimeter rather than area, and a long stripe gets a tight cover.
    """
    cover = _build_cover(polygons, finest_order)
    return cover.selectExpr(
        "polygon_id", "cell_order", "cell", "size(shadows) = 0 AS is_interior"
    )


def polygon_search(
    polygons: DataFrame, catalog: DataFrame, finest_order: int = 12
) -> DataFrame:
    """Return ``polygon_id`` and the catalog columns for every row with a valid position inside a valid polygon.

    Rows are joined to the cover from :func:`polygon_cells`. Rows in interior cells need no further test. Rows in
    boundary cells get an exact test against only the few nearby edges, regardless of the polygon's edge count.
    A row exactly on an edge may or may not be included.
    """
    rows = catalog.selectExpr(
        "ra_deg", "dec_deg", f"struct({', '.join(map(quoted, catalog.columns))}) AS row"
    )
    rows = derive_columns(with_pixel(rows, MAX_ORDER), [], **sphere.unit_vector()).drop(
        "ra_deg", "dec_deg"
    )
    first_dot, last_dot, edge_dot = (
        f"s.{plane}_x * x + s.{plane}_y * y + s.{plane}_z * z"
        for plane in ("first", "last", "edge")
    )
    n_crossings = f"size(filter(shadows, s -> {edge_dot} < 0D AND {first_dot} >= 0D AND {last_dot} < 0D))"
    candidates = join_cells(
        rows, materialize(_build_cover(polygons, finest_order)), MAX_ORDER
    )
    return candidates.filter(f"anchor_inside = ({n_crossings} % 2 = 0)").select(
        "polygon_id", "row.*"
    )


def _build_cover(polygons: DataFrame, finest_order: int) -> DataFrame:
    healpix.check_orders(finest_order)
    vertices = "transform(ring, vertex -> struct(double(vertex.ra_deg), double(vertex.dec_deg)))"
    geometries = filter_valid_polygons(polygons).selectExpr(
        "polygon_id", f"transform(rings, ring -> {vertices}) AS rings"
    )
    schema = f"polygon_id {geometries.schema['polygon_id'].dataType.simpleString()}, {COVER_COLUMNS}"
    return spread(geometries).mapInArrow(
        partial(cover_batches, finest_order=finest_order), schema
    )
