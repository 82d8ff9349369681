"""Boundary tracing of occupied cells into simplified sky polygons with holes.

Boundary edges are found and linked with joins, then simplified per tile. Segments are assembled into rings only
after simplification, so no task holds more of a ring than the vertices in its output row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from skytables.functions import healpix, sphere, zones
from skytables.operators.islands import cell_sides, with_island_label
from skytables.operators.outline_pieces import (
    SEGMENTS_SCHEMA,
    simplify_segments,
    iter_chains_and_cycles,
)
from skytables.operators.proximity import with_box
from skytables.plans.components import connected_components, with_component
from skytables.plans.scratch import materialize
from skytables.plans.sizing import task_count
from skytables.plans.skew import lookup_join
from skytables.plans.stages import add_columns, derive_columns, aliased_columns
from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

_TRACED_SCHEMA = """island long, ring_id long, n_corners long, left_area double,
                    ra_deg array<double>, dec_deg array<double>"""


def footprint_outlines(
    cells: DataFrame, order: int, tolerance_cells: float = 0.75, tile_cells: int = 128
) -> DataFrame:
    """Return one row per boundary ring of the distinct ``cells``, with its vertices as ``ra_deg`` and ``dec_deg``.

    Each island, identified by its smallest cell, has one outer ring and one ``is_hole`` ring per hole. Rings
    are closed, with the covered sky on their left when north is up and ra increases to the right. All of
    a ring's ``n_corners`` cell corners lie within ``tolerance_cells`` cell widths of it. Rings
    never cross, and touch only where their cells share a corner. Tiles are about ``tile_cells`` cells wide.
    """
    labelled = materialize(
        with_island_label(cells.select("cell"), order).withColumnRenamed(
            "component", "island"
        )
    )
    edges = materialize(_with_successor(_find_boundary_edges(labelled, order)))
    segments = materialize(_pieces(edges, order, tolerance_cells, tile_cells))
    links = segments.filter("first_edge != next_edge").selectExpr(
        "first_edge AS a", "next_edge AS b"
    )
    rings = with_component(segments, "first_edge", connected_components(links)).groupBy(
        "island", "component"
    )
    ring_aggs = aliased_columns(
        ring_id="min(least_edge)",
        n_corners="sum(n_corners)",
        left_area="2D * pi() - sum(left_turn)",
        pieces="sort_array(collect_list(struct(first_edge, next_edge, ra_deg, dec_deg)))",
    )
    traced = materialize(
        rings.agg(*ring_aggs)
        .drop("component")
        .mapInArrow(_assemble_rings, _TRACED_SCHEMA)
    )

    # On a sphere, every ring bounds two regions. The outer ring is the one with the smallest area on its left.
    islands = traced.groupBy("island").agg(
        *aliased_columns(outer_ring="min_by(ring_id, left_area)")
    )
    islands = islands.join(
        labelled.groupBy("island").agg(*aliased_columns(island_id="min(cell)")),
        "island",
    )
    return lookup_join(traced, islands, ["island"], "left").selectExpr(
        "island_id",
        "ring_id",
        "ring_id != outer_ring AS is_hole",
        "n_corners",
        "ra_deg",
        "dec_deg",
    )


def _find_boundary_edges(labelled: DataFrame, order: int) -> DataFrame:
    """Return the cell sides with no occupied neighbour, with the key and position of their start and end corners."""
    sides = cell_sides(labelled, order).join(
        labelled.selectExpr("cell AS neighbour"), "neighbour", "left_anti"
    )
    for endpoint, corner in (("from", "side"), ("to", "(side + 1) % 4")):
        x = f"(x + int({corner} IN (1, 2)))"
        y = f"(y + int({corner} IN (2, 3)))"
        corner_cols = {
            f"{endpoint}_key": healpix.corner_key("face", x, y, order),
            f"{endpoint}_ra": "_ra",
            f"{endpoint}_dec": "_dec",
        }
        sides = derive_columns(
            sides, healpix.position_stages("face", x, y, order), **corner_cols
        )
    return sides.selectExpr(
        "4 * cell + side AS edge", "* EXCEPT (neighbour, face, x, y, side)"
    )


def _with_successor(boundary: DataFrame) -> DataFrame:
    """Return each edge with the ``next_edge`` in its ring, their shared corner and the ``left_turn`` angle there.

    Where two cells of an island touch only at a corner, the ring continues along the other cell, so
    that no ring touches itself.
    """
    successors = boundary.selectExpr(
        "island",
        "from_key AS to_key",
        "struct(edge, to_ra AS ra, to_dec AS dec) AS next",
        "cell AS next_cell",
    )
    candidates = boundary.join(successors, ["island", "to_key"]).groupBy(
        "island", "edge", "from_ra", "from_dec", "to_ra", "to_dec"
    )
    forward_bearing = sphere.bearing("to_ra", "to_dec", "next.ra", "next.dec")
    back_bearing = sphere.bearing("to_ra", "to_dec", "from_ra", "from_dec")
    return candidates.agg(
        *aliased_columns(next="max_by(next, next_cell != cell)")
    ).selectExpr(
        "island",
        "edge",
        "next.edge AS next_edge",
        "pmod(to_ra, 360D) AS ra_deg",
        "to_dec AS dec_deg",
        f"pi() - pmod({forward_bearing} - {back_bearing}, 2D * pi()) AS left_turn",
    )


def _pieces(
    edges: DataFrame, order: int, tolerance_cells: float, tile_cells: int
) -> DataFrame:
    """Return the simplified segments of all rings. Tiles are padded to include corners that could obstruct a chord."""
    width_rad = math.sqrt(4 * math.pi / healpix.cell_count(order))
    level = zones.level_for_height(math.degrees(tile_cells * width_rad))
    margin_deg = math.degrees(2 * (tolerance_cells + 1) * width_rad)
    replicated = with_box(
        with_box(edges, level).withColumnRenamed("box", "own_box"), level, margin_deg
    )

    def simplify_tile(tile: pa.Table) -> pa.Table:
        return simplify_segments(tile.sort_by("edge"), width_rad, tolerance_cells)

    tiles = (
        add_columns(replicated, is_own="box = own_box")
        .repartition(task_count(edges), "box")
        .groupBy("box")
    )
    return tiles.applyInArrow(simplify_tile, SEGMENTS_SCHEMA)


def _assemble_rings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each ring's segments in traversal order and close the ring."""
    for batch in batches:
        vertices = {"ra_deg": [], "dec_deg": []}
        for segment_list in batch["pieces"]:
            segments = {
                segment["first_edge"]: segment for segment in segment_list.as_py()
            }
            [path] = iter_chains_and_cycles(
                {edge: segment["next_edge"] for edge, segment in segments.items()}
            )
            for name, rings in vertices.items():
                rings.append(
                    [
                        *(value for edge in path for value in segments[edge][name]),
                        segments[path[0]][name][0],
                    ]
                )
        traced = batch.drop_columns("pieces")
        for name, rings in vertices.items():
            traced = traced.append_column(name, pa.array(rings, pa.list_(pa.float64())))
        yield traced
