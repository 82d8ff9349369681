"""DuckDB SQL fragments for the reference queries. They share no code with the Spark implementation."""

from __future__ import annotations

MATCH_RADIUS = "0.000034722::DOUBLE"
VALID_POSITION = "(ra_deg BETWEEN 0 AND 360 AND dec_deg BETWEEN -90 AND 90)"
FLAT_SEPARATION = "sqrt(pow((a.ra_deg - b.ra_deg) * cos(radians((a.dec_deg + b.dec_deg) / 2)), 2) + pow(a.dec_deg - b.dec_deg, 2))"


def great_circle(a: str = "a", b: str = "b") -> str:
    """Build an expression for the haversine distance in degrees between the rows aliased ``a`` and ``b``."""
    delta_ra = f"({a}.ra_deg % 360 - {b}.ra_deg % 360)"
    return f"""degrees(2 * asin(sqrt(least(1, pow(sin(radians({a}.dec_deg - {b}.dec_deg) / 2), 2)
        + cos(radians({a}.dec_deg)) * cos(radians({b}.dec_deg))
        * (abs({a}.dec_deg) < 90 AND abs({b}.dec_deg) < 90)::INT
        * pow(sin(radians({delta_ra} - 360 * round({delta_ra} / 360)) / 2), 2)))))"""


def closer_than(radius: str, a: str = "a", b: str = "b") -> str:
    """Build a join condition for pairs closer than ``radius``, prefiltered by declination band."""
    dec_filter = f"{b}.dec_deg BETWEEN {a}.dec_deg - 1.01 * {radius} AND {a}.dec_deg + 1.01 * {radius}"
    return f"{dec_filter} AND {great_circle(a, b)} < {radius}"


def with_cell(
    relation: str,
    order: int = 15,
    name: str = "pix",
    phi: str = "ra_deg * pi() / 180",
    theta: str = "(90 - dec_deg) * pi() / 180",
) -> str:
    """Build a subquery that adds a HEALPix cell column. All input rows must have valid positions."""
    nside = 2**order
    interleaved_bits = " + ".join(
        f"((_x >> {bit} & 1) + 2 * (_y >> {bit} & 1)) * {4**bit}"
        for bit in range(order)
    )
    return f"""(
    SELECT * EXCLUDE (_z, _t, _s, _belt, _a, _b, _face, _x, _y), (_face * {nside * nside} + {interleaved_bits})::BIGINT AS {name}
    FROM (SELECT *,
            CASE WHEN NOT _belt THEN floor(_t)::BIGINT + if(_z > 0, 0, 8)
                 WHEN _a // {nside} = _b // {nside} THEN _a // {nside} % 4 + 4
                 WHEN _a < _b THEN _a // {nside} ELSE _b // {nside} + 8 END AS _face,
            CASE WHEN _belt THEN _b % {nside} WHEN _z > 0 THEN {nside - 1} - _b ELSE _a END AS _x,
            CASE WHEN _belt THEN {nside - 1} - _a % {nside} WHEN _z > 0 THEN {nside - 1} - _a ELSE _b END AS _y
    FROM (SELECT *,
            if(_belt, floor({nside} * (0.5 + _t) - 0.75 * {nside} * _z), least({nside - 1}, floor(_t % 1 * _s)))::BIGINT AS _a,
            if(_belt, floor({nside} * (0.5 + _t) + 0.75 * {nside} * _z), least({nside - 1}, floor((1 - _t % 1) * _s)))::BIGINT AS _b
    FROM (SELECT *, cos({theta}) AS _z, ({phi}) / (pi() / 2) % 4 AS _t, abs(_z) <= 2 / 3 AS _belt,
            {nside} * sin({theta}) * sqrt(3 / (1 + abs(_z))) AS _s
    FROM {relation}))))"""


def trim_whitespace(expr: str) -> str:
    """Build an expression that trims leading and trailing whitespace."""
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(13))"


def number(expr: str) -> str:
    """Build an expression that parses a decimal string as a double, or yields null if it is invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({trim_whitespace(expr)}, '{pattern}') THEN try_cast({trim_whitespace(expr)} AS DOUBLE) END"


def csv_lines(survey: str) -> str:
    """Build a subquery that splits all of a survey's raw lines into fields and parses numbers where possible."""
    ra_index = {"infrared": 1, "optical": 2}[survey]
    numeric_cols = ("ra_deg", "dec_deg", "err_deg", "mag")
    select_list = ", ".join(
        f"{number(f'fields[{index}]')} AS {name}"
        for index, name in enumerate(numeric_cols, ra_index)
    )
    return f"""(
    SELECT '{survey}' AS survey, *, {select_list}
    FROM (SELECT *, string_split(raw_line, ',') AS fields FROM {survey}_lines))"""


def indexed_lines(survey: str) -> str:
    """Build a subquery for the valid lines of a survey's indexed text, adding their positions in degrees."""
    pix_expr = trim_whitespace("fields[1]")
    return f"""(
    SELECT *, phi * 180 / pi() AS ra_deg, 90 - theta * 180 / pi() AS dec_deg
    FROM (SELECT '{survey}' AS survey, line_id, {number("fields[2]")} AS phi, {number("fields[3]")} AS theta,
            CASE WHEN regexp_full_match({pix_expr}, '[+-]?[0-9]+') THEN try_cast({pix_expr} AS BIGINT) END AS pix
          FROM (SELECT line_id, string_split(regexp_replace(raw_line, '[()]', '', 'g'), ',') AS fields
                FROM {survey}_indexed)
          WHERE len(fields) = 3)
    WHERE pix >= 0 AND pix < {12 * 4**15} AND phi BETWEEN 0 AND 2 * pi() AND theta BETWEEN 0 AND pi())"""


def merged(
    leaves_sql: str, leaf_order: int, min_order: int = 0, combine: str = "sum"
) -> str:
    """Build the footprint subquery for ``leaves_sql(cell, value)``: fully covered cells with no fully covered parent."""
    return f"""(
    WITH full_cells AS (
        SELECT k::INT AS cell_order, cell >> 2 * ({leaf_order} - k) AS cell, {combine}(value) AS value
        FROM {leaves_sql}, range({min_order}, {leaf_order + 1}) orders(k)
        GROUP BY 1, 2 HAVING count(*) = 1::BIGINT << 2 * ({leaf_order} - cell_order))
    SELECT c.* FROM full_cells c ANTI JOIN full_cells p ON p.cell_order = c.cell_order - 1 AND p.cell = c.cell >> 2)"""


SOURCES = with_cell(f"infrared_sources WHERE {VALID_POSITION}")
DETECTION_ROWS = with_cell(f"optical_detections WHERE {VALID_POSITION}")
DISTINCT_DETECTIONS = f"(SELECT DISTINCT * FROM {DETECTION_ROWS})"
CSV_LINES = f"({csv_lines('infrared')} UNION ALL {csv_lines('optical')})"
INFRARED_INDEXED = indexed_lines("infrared")
OPTICAL_INDEXED = indexed_lines("optical")
REGIONS = """(
    SELECT * FROM region_cells
    WHERE CASE WHEN cell_order BETWEEN 0 AND 15 THEN cell >= 0 AND cell < 12 * pow(4, cell_order) END)"""


def matches(radius: str = MATCH_RADIUS) -> str:
    """Build a subquery joining sources to distinct detections within ``radius``, with their rows as structs ``s`` and ``d``."""
    return f"""(
    SELECT a.source_id, b.detection_id, {great_circle()} AS sep_deg, a AS s, b AS d
    FROM {SOURCES} a JOIN {DISTINCT_DETECTIONS} b ON {closer_than(radius)})"""
