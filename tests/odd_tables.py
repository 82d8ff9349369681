"""Sample tables extended with synthetic edge cases: boundary positions, extreme values, duplicates and malformed lines."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone
from itertools import cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from skytables.functions.sphere import MATCH_RADIUS_DEG
from skytables.queries.indexing import SELECTED_CELL, SELECTED_CELL_ORDER
from skytables.sources.tables import SCHEMAS
from tests import brute_force as brute

MAGNITUDES = [17.0, None, math.nan, 18.5, math.inf, -3.0, 19.25]
ERRORS = [1e-5, None, math.nan, 0.0, 2e-5, -1.0, math.inf, 3e-5, 0.01, 1e-5, 1e-5]
BANDS = ["r", " R ", "", None, "g", "\tg"]

CSV_LINES = [
    "360,90",
    "0,90",
    "-0.0,-90,1e999,.5",
    " 10. ,\t+2e1\r, ,",
    "1,2\r\r",
    "1e400,0",
    "1,2 ",
    ",",
    "\t",
    "1f,2",
]
INDEXED_LINES = [
    f"(1073741823,{2 * math.pi},0)",
    f"((8589934592),0,{math.pi})",
    "(-0,0.0,1)",
    "(0,-0.0,1e0)",
    "( 5\t,1(.)5,1\r)",
    "(12884901887,1,1)",
    "(12884901888,1,1)",
    "(1e3,1,1)",
    "()",
]


def _edge_case_positions(seed: int, n_per_cluster: int) -> list[tuple]:
    cluster_centres = [
        *brute.EDGE_CASE_POSITIONS,
        *brute.cell_centres(SELECTED_CELL_ORDER, [SELECTED_CELL]).tolist(),
    ]
    clustered_positions = brute.sample_gaussian_clusters(
        np.random.default_rng(seed),
        cluster_centres,
        n_per_cluster,
        MATCH_RADIUS_DEG / 2,
    ).tolist()
    consecutive_cell_centres = [
        *brute.cell_centres(14, range(64, 84)).tolist(),
        *brute.cell_centres(10, range(4**10 - 16, 4**10 + 5)).tolist(),
    ]
    fixed_positions = [
        (360.0, 10.0),
        (0.0, 90.0),
        (0.0, -90.0),
        (-0.0, 75.0),
        *[(77.0, -33.0)] * 12,
        (math.inf, 0.0),
    ]
    return [
        *clustered_positions,
        *consecutive_cell_centres,
        *fixed_positions,
        *brute.INVALID_POSITIONS,
    ]


def _edge_case_detections() -> list[tuple]:
    year_start = datetime(2022, 1, 1, tzinfo=timezone.utc)
    minute_offsets = [-30, 30, 0, 30 + 1e-6, 600_000, -600_000, None]
    timestamps = [
        None if offset is None else year_start + timedelta(minutes=offset)
        for offset in minute_offsets
    ]
    values = zip(
        _edge_case_positions(2, 14),
        cycle(ERRORS),
        cycle(BANDS),
        cycle(MAGNITUDES[::-1] + [20.0]),
        cycle(timestamps),
    )
    rows = [
        (
            index - 50,
            -(index % 3),
            *position,
            error,
            band,
            mag,
            observed_at,
            (observed_at or year_start) + timedelta(hours=47 + index % 3),
        )
        for index, (position, error, band, mag, observed_at) in enumerate(values)
    ]
    return rows + rows[::4] + rows[:1] * 40


def _edge_case_rows() -> dict[str, list[tuple]]:
    issued_at = datetime(2022, 6, 1, tzinfo=timezone.utc)
    sources = zip(_edge_case_positions(1, 3), cycle(ERRORS[::-1]), cycle(MAGNITUDES))

    def make_line_rows(lines: list[str]) -> list[tuple]:
        return [(-index, "odd file.txt", line) for index, line in enumerate(lines * 2)]

    return {
        "optical_detections": _edge_case_detections(),
        "infrared_sources": [
            (index - 20, *position, *rest, "")
            for index, (position, *rest) in enumerate(sources)
        ],
        "infrared_lines": make_line_rows(CSV_LINES),
        "optical_lines": make_line_rows([f" ,{line}" for line in CSV_LINES]),
        "infrared_indexed": make_line_rows(INDEXED_LINES),
        "optical_indexed": make_line_rows(INDEXED_LINES),
        "source_updates": [
            (-1, -20, issued_at, True, 5.0, 5.0, None, None),
            (-2, -20, issued_at, False, 77.0, -33.0, None, None),
            *[(-3, -19, issued_at, False, 77.0, -33.0, math.nan, None)] * 3,
            (-4, -18, issued_at, False, math.nan, 90.0, 1e-5, 1.0),
            (-5, 999, issued_at, False, 360.0, 10.0, 1e-5, 1.0),
        ],
        "region_cells": [
            *[(-1, False, 0, cell) for cell in range(12)],
            *[(-2, cell == 3, 1, cell) for cell in range(4)],
            (-3, True, 15, 12 * 4**15 - 1),
            (-4, True, 15, 12 * 4**15),
            (-4, True, 16, 0),
            (-4, True, 2**31 - 1, 2**63 - 1),
        ],
        "search_cones": [
            (-1, 0.0, 90.0, 1e-4),
            (-2, 360.0, 10.0, 180.0),
            (-3, 1.0, 1.0, math.nan),
            (-4, 1.0, 1.0, 181.0),
        ],
    }


def write_edge_case_tables(sample_dir: str, output_dir: Path) -> str:
    """Write every standard table to ``output_dir`` with its edge-case rows appended."""
    rows_by_table = _edge_case_rows()
    for name in SCHEMAS:
        sample = pq.read_table(f"{sample_dir}/{name}.parquet")
        records = [
            dict(zip(sample.column_names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        combined = pa.concat_tables(
            [sample, pa.Table.from_pylist(records, sample.schema)]
        )
        pq.write_table(combined, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_empty_tables(sample_dir: str, output_dir: Path) -> str:
    """Write an empty copy of every standard table to ``output_dir``, preserving its schema."""
    for name in SCHEMAS:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
