"""The HEALPix grid in the NESTED scheme (Gorski et al. 2005, ApJ 622, 759).

The sphere has 12 base cells, or faces: 0-3 in the north, 4-7 on the equator and 8-11 in the south.
At order k a face is a grid of 2^k by 2^k cells, with x increasing to the north-east and y to the
north-west. A cell's index is its face followed by the interleaved bits of x and y, so its parent is
``cell >> 2`` and its descendants form a contiguous index range.

Formulas that reuse intermediate values are returned as *stages* for :func:`skytables.plans.stages.derive_columns`.
"""

from __future__ import annotations

import math

INDEX_ORDER = 15
MAX_ORDER = 29
BASE_CELLS = 12
LEVELS_PER_TILE = 10

Stages = list[dict[str, str]]

# The radius of an order-k cell, in radians, is at most this value divided by 2^k.
_CELL_RADIUS_BOUND = 1.07


def check_orders(*orders: int) -> None:
    """Validate that orders are non-decreasing and within [0, 29]; the JVM would silently wrap a negative shift."""
    bounded_orders = [0, *orders, MAX_ORDER]
    if bounded_orders != sorted(bounded_orders):
        raise ValueError(
            f"orders must run from coarse to fine within [0, {MAX_ORDER}], got {list(orders)}"
        )


def cell_count(order: int) -> int:
    """Return the total number of cells at the given order."""
    return BASE_CELLS * 4**order


def cell_radius_deg(order: int) -> float:
    """Return an upper bound on the distance from a cell's centre to any of its points."""
    return math.degrees(_CELL_RADIUS_BOUND / 2**order)


def order_for_max_width(width_deg: float) -> int:
    """Return the coarsest order whose cell diameter is guaranteed to be less than ``width_deg``."""
    for order in range(MAX_ORDER + 1):
        if 2 * cell_radius_deg(order) < width_deg:
            return order
    raise ValueError(f"{width_deg} degrees is below the size of the finest cells")


def declination_range(cell: int, order: int) -> tuple[float, float]:
    """Return the declinations of a cell's south and north corners."""
    quadrants = [cell >> 2 * level & 3 for level in range(order)]
    steps_north = sum(
        quadrant.bit_count() << level for level, quadrant in enumerate(quadrants)
    )

    def declination(steps: int) -> float:
        north = steps / 2**order - (cell >> 2 * order + 2)
        if abs(north) <= 1:
            return math.degrees(math.asin(north * 2 / 3))
        return math.copysign(
            90 - math.degrees(2 * math.asin((2 - abs(north)) / math.sqrt(6))), north
        )

    return declination(steps_north), declination(steps_north + 2)


def tile_order(leaf_order: int, min_order: int = 0) -> int:
    """Return the coarsest order whose cells contain at most 4^10 leaves, so each fits in one task."""
    check_orders(min_order, leaf_order)
    return max(min_order, leaf_order - LEVELS_PER_TILE)


def cell_area_deg2(order: int | str) -> str:
    """Return the area of one cell in square degrees."""
    return f"(10800D / (pi() * pow(4D, {order})))"


def ancestor(cell: str, from_order: int | str, to_order: int | str) -> str:
    """Return the cell at ``to_order`` that contains ``cell``. Either order may be a column."""
    if isinstance(from_order, int) and isinstance(to_order, int):
        check_orders(to_order, from_order)
    return f"shiftright({cell}, 2 * ({from_order} - ({to_order})))"


def first_descendant(cell: str, from_order: int | str, to_order: int | str) -> str:
    """Return the lowest cell index at ``to_order`` inside ``cell``. Either order may be a column."""
    return f"shiftleft(bigint({cell}), 2 * ({to_order} - ({from_order})))"


def descendants(cell: str, from_order: int | str, to_order: int | str) -> str:
    """Return an array of all cells at ``to_order`` inside ``cell``."""
    stop = first_descendant(f"{cell} + 1", from_order, to_order)
    return f"sequence({first_descendant(cell, from_order, to_order)}, {stop} - 1)"


def overlapping_cells(cell: str, from_order: str, to_order: int) -> str:
    """Return an array of the cells overlapping ``cell`` at ``to_order``, which may be coarser or finer."""
    ancestor_array = f"array({ancestor(cell, from_order, to_order)})"
    return f"if({from_order} >= {to_order}, {ancestor_array}, {descendants(cell, from_order, to_order)})"


def is_valid_cell(
    order: str = "cell_order", cell: str = "cell", finest_order: int = INDEX_ORDER
) -> str:
    """Test whether (order, cell) identifies a valid cell no finer than ``finest_order``."""
    n_cells = first_descendant(str(BASE_CELLS), 0, order)
    return f"if({order} >= 0 AND {order} <= {finest_order}, {cell} >= 0 AND {cell} < {n_cells}, false)"


def _mask_widths(order: int) -> list[int]:
    return [width for width in (1, 2, 4, 8, 16) if width < order]


def _alternating_bit_mask(width: int) -> str:
    """Return a long literal with alternating runs of ``width`` ones and ``width`` zeros."""
    return f"{sum(1 << bit for bit in range(63) if bit // width % 2 == 0)}L"


def _spread_bits(value: str, order: int) -> str:
    for width in reversed(_mask_widths(order)):
        value = f"(({value} | shiftleft({value}, {width})) & {_alternating_bit_mask(width)})"
    return value


def _compact_bits(value: str, order: int) -> str:
    for width in _mask_widths(order):
        value = f"(({value} | shiftright({value}, {width})) & {_alternating_bit_mask(2 * width)})"
    return value


def cell_number(face: str, x: str, y: str, order: int) -> str:
    """Return the index of the cell at grid position (x, y) of a face."""
    interleaved = f"{_spread_bits(x, order)} | shiftleft({_spread_bits(y, order)}, 1)"
    return f"({first_descendant(face, 0, order)} | {interleaved})"


def cell_stages(phi: str, theta: str, order: int) -> Stages:
    """Build stages that compute the index ``_cell`` of a position given in radians."""
    check_orders(order)
    nside, max_coord = 2**order, f"{2**order - 1}L"
    is_equatorial = "abs(_z) <= 2D / 3D"
    phi_term = f"{nside}D * (0.5D + _t)"
    z_term = f"0.75D * {nside}D * _z"
    pole_distance = f"({nside}D * sin({theta}) * sqrt(3D / (1D + abs(_z))))"
    rising_face = f"shiftright(_rising, {order})"
    falling_face = f"shiftright(_falling, {order})"
    return [
        {
            "_z": f"cos({theta})",
            "_t": f"if({phi} >= 2D * pi(), 0D, {phi} / (pi() / 2D))",
        },
        {
            "_rising": f"if({is_equatorial}, floor({phi_term} - {z_term}), least({max_coord}, floor((_t - floor(_t)) * {pole_distance})))",
            "_falling": f"""if({is_equatorial}, floor({phi_term} + {z_term}),
                               least({max_coord}, floor((1D - (_t - floor(_t))) * {pole_distance})))""",
        },
        {
            "_face": f"""CASE WHEN NOT {is_equatorial} THEN floor(_t) + if(_z > 0D, 0, 8)
                              WHEN {rising_face} = {falling_face} THEN ({rising_face} & 3) + 4
                              WHEN _rising < _falling THEN {rising_face} & 3
                              ELSE ({falling_face} & 3) + 8 END""",
            "_x": f"CASE WHEN {is_equatorial} THEN _falling & {max_coord} WHEN _z > 0D THEN {max_coord} - _falling ELSE _rising END",
            "_y": f"if(_z >= -2D / 3D, {max_coord} - (_rising & {max_coord}), _falling)",
        },
        {"_cell": cell_number("_face", "_x", "_y", order)},
    ]


def grid_stages(cell: str, order: int) -> Stages:
    """Build stages that decode a cell index into ``_face``, ``_x`` and ``_y``."""
    even_bit_mask = f"{(4**order - 1) // 3}L"
    return [
        {
            "_x_bits": f"{cell} & {even_bit_mask}",
            "_y_bits": f"shiftright({cell}, 1) & {even_bit_mask}",
        },
        {
            "_face": ancestor(cell, order, 0),
            "_x": _compact_bits("_x_bits", order),
            "_y": _compact_bits("_y_bits", order),
        },
    ]


def position_stages(face: str, x: str, y: str, order: int | str) -> Stages:
    """Build stages that compute the sky coordinates ``_ra`` and ``_dec`` of a grid point.

    Integer x and y give a cell's south corner, and (x + 0.5, y + 0.5) gives its centre.
    """
    nside = f"double(shiftleft(1L, {order}))"
    meridian = f"90D * ({face} & 3) + if(shiftright({face}, 2) = 1, 360D, 45D)"
    ring_width = "least(1D, 2D - abs(_north))"
    polar_dec = f"sign(_north) * (90D - degrees(2D * asin({ring_width} / sqrt(6D))))"
    return [
        {
            "_north": f"(({x}) + ({y})) / {nside} - shiftright({face}, 2)",
            "_east": f"(({x}) - ({y})) / {nside}",
        },
        {
            "_ra": f"({meridian} + if({ring_width} > 0D, 45D * _east / {ring_width}, 0D)) % 360D",
            "_dec": f"if(abs(_north) <= 1D, degrees(asin(_north * 2D / 3D)), {polar_dec})",
        },
    ]


def corner_key(face: str, x: str, y: str, order: int) -> str:
    """Return a canonical struct key for a grid corner, identical across all faces that share it."""
    nside = 2**order
    ring = f"({x} + {y} - {nside} * shiftright({face}, 2))"
    ring_width = f"least({nside}, {2 * nside} - abs({ring}))"
    meridian = f"(2 * ({face} & 3) + int(shiftright({face}, 2) != 1))"
    position_in_ring = (
        f"pmod({meridian} * {ring_width} + {x} - {y}, greatest(8 * {ring_width}, 1))"
    )
    return f"struct({ring} AS ring, {position_in_ring} AS place)"


def neighbour_stages(face: str, x: str, y: str, order: int) -> Stages:
    """Build stages that compute ``_neighbour``, the cell at (x, y), which may lie one step outside the face.

    The result is null beyond the eight corners where only three faces meet. The four faces around a
    pole are each rotated by 90 degrees, so a step between them swaps and mirrors the grid axes.
    """
    max_coord = f"{2**order - 1}L"
    over_pole = "(_row != 1 AND _dx + _dy = 2 - 2 * _row)"
    around_pole = "(_row != 1 AND _dx + _dy = 1 - _row)"
    column_step = f"""CASE WHEN {over_pole} THEN 2 WHEN {around_pole} THEN _dx - _dy
                           ELSE shiftright(_dx - _dy + if(_row = 1, 0, 1), 1) END"""
    is_three_face_corner = "_dx * _dy = if(_row = 1, 1, -1)"
    return [
        {
            "_row": f"shiftright({face}, 2)",
            "_dx": f"shiftright({x}, {order})",
            "_dy": f"shiftright({y}, {order})",
            "_wrapped_x": f"({x}) & {max_coord}",
            "_wrapped_y": f"({y}) & {max_coord}",
            "_clamped_x": f"least(greatest({x}, 0L), {max_coord})",
            "_clamped_y": f"least(greatest({y}, 0L), {max_coord})",
        },
        {
            "_to_face": f"4 * least(greatest(_row - _dx - _dy, 0), 2) + (({face} + {column_step}) & 3)",
            "_to_x": f"if({over_pole} OR {around_pole}, _clamped_y, _wrapped_x)",
            "_to_y": f"if({over_pole} OR {around_pole}, _clamped_x, _wrapped_y)",
        },
        {
            "_neighbour": f"if({is_three_face_corner}, NULL, {cell_number('_to_face', '_to_x', '_to_y', order)})"
        },
    ]


def min_edge_distance_deg(cell: str, order: int, ancestor_order: int) -> str:
    """Return a lower bound on the distance from any point of a cell to the edge of its ancestor at ``ancestor_order``.

    Along a path of one radian, neither grid coordinate changes by more than 1.46 times the side of a base cell.
    """
    depth = order - ancestor_order
    x, y = (
        " + ".join(
            [
                "0L",
                *(
                    f"getbit({cell}, {2 * bit + axis}) * {2**bit}L"
                    for bit in range(depth)
                ),
            ]
        )
        for axis in (0, 1)
    )
    max_coord = 2**depth - 1
    return f"(least({x}, {y}, {max_coord} - ({x}), {max_coord} - ({y})) * degrees(1D / 1.5D) / {2**order}D)"
