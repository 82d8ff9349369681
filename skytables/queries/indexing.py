"""Queries that assign HEALPix cells and IDs to rows, or select rows by them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytables.operators import cells, index, layout
from skytables.operators.index import with_pixel
from skytables.queries import inputs
from skytables.queries import plain_sql as sql

# The cell that select_cell filters on, and its order.
SELECTED_CELL = 1231657334
SELECTED_CELL_ORDER = 14


def with_angles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detection row's longitude and colatitude in radians, or null if its position is invalid."""
    return index.with_angles(inputs.detections(spark, data_dir)).select(
        "detection_id", "phi", "theta"
    )


WITH_ANGLES_SQL = f"""
SELECT detection_id, CASE WHEN {sql.VALID_POSITION} THEN ra_deg * pi() / 180 END AS phi,
    CASE WHEN {sql.VALID_POSITION} THEN (90 - dec_deg) * pi() / 180 END AS theta
FROM optical_detections"""


def index_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each source's angles and order-15 cell, which are null if its position is invalid."""
    return index.index_catalog(inputs.sources(spark, data_dir))


INDEX_CATALOG_SQL = f"""
SELECT s.*, u.ra_deg * pi() / 180 AS phi, (90 - u.dec_deg) * pi() / 180 AS theta, u.pix
FROM infrared_sources s LEFT JOIN {sql.SOURCES} u ON u.source_id = s.source_id"""


def degrade_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degrade the stored cell of each valid optical indexed line to order 2."""
    return index.degrade_catalog(
        inputs.load_legacy_release(spark, data_dir, "optical"), 2
    ).select("line_id", "pix", "cell")


DEGRADE_CATALOG_SQL = (
    f"SELECT line_id, pix, pix >> 26 AS cell FROM {sql.OPTICAL_INDEXED}"
)


def degrade_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each valid region cell to its order-8 cell, or to itself if it is already coarser."""
    return index.degrade_cells(inputs.load_regions(spark, data_dir), 8).drop("is_mask")


DEGRADE_CELLS_SQL = f"""
SELECT region_id, cell_order, cell, least(cell_order, 8) AS coarse_order,
    cell >> 2 * (cell_order - coarse_order) AS coarse_cell
FROM {sql.REGIONS}"""


def with_parent_quadrant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order-13 parent cell and quadrant of each source with a valid position."""
    quadrants_df = index.with_parent_quadrant(
        with_pixel(inputs.sources(spark, data_dir)), 13
    )
    return quadrants_df.select("source_id", "parent", "quadrant")


WITH_PARENT_QUADRANT_SQL = f"SELECT source_id, pix // 16 AS parent, (pix // 4 % 4)::INT AS quadrant FROM {sql.SOURCES}"


def with_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid source's cells at orders 0, 5, 10 and 15, as an array and as a path."""
    ancestors_df = index.with_ancestors(
        with_pixel(inputs.sources(spark, data_dir)), (0, 5, 10, 15)
    )
    return ancestors_df.select("source_id", "ancestors", "cell_path")


WITH_ANCESTORS_SQL = f"""
SELECT source_id, [pix >> 30, pix >> 20, pix >> 10, pix] AS ancestors, array_to_string(ancestors, '/') AS cell_path
FROM {sql.SOURCES}"""


def with_source_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a unique ID to each valid infrared indexed line without a shuffle."""
    return index.with_source_id(inputs.load_legacy_release(spark, data_dir, "infrared"))


def number_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the valid optical indexed lines from 0, sorted by pixel index and independent of storage layout."""
    numbered_df = index.number_sources(
        inputs.load_legacy_release(spark, data_dir, "optical"),
        ["phi", "theta", "line_id"],
    )
    return numbered_df.drop("phi", "theta")


NUMBER_SOURCES_SQL = f"""
SELECT line_id, pix, row_number() OVER (ORDER BY pix, phi, theta, line_id) - 1 AS source_no
FROM {sql.OPTICAL_INDEXED}"""


def select_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all detection rows inside one cell of the deep field."""
    filtered_df = index.select_cell(
        inputs.detections(spark, data_dir), SELECTED_CELL, SELECTED_CELL_ORDER
    )
    return filtered_df.select("detection_id", "ra_deg", "dec_deg", "observed_at", "pix")


SELECT_CELL_SQL = f"""
SELECT detection_id, ra_deg, dec_deg, observed_at, pix FROM {sql.DETECTION_ROWS} WHERE pix // 4 = {SELECTED_CELL}"""


def head_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five sources, sorted by pixel index."""
    preview_df = layout.head_sources(with_pixel(inputs.sources(spark, data_dir)), 5)
    return preview_df.select("row_no", "source_id", "ra_deg", "dec_deg", "pix")


HEAD_SOURCES_SQL = f"""
SELECT row_number() OVER (ORDER BY pix, source_id)::INT AS row_no, source_id, ra_deg, dec_deg, pix
FROM {sql.SOURCES} QUALIFY row_no <= 5"""


def sample_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of ten valid sources for spot checks."""
    indexed_df = with_pixel(inputs.sources(spark, data_dir)).select(
        "source_id", "ra_deg", "dec_deg", "pix"
    )
    return layout.sample_sources(indexed_df, 10, seed=0)


def distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the optical indexed lines by their parsed numeric values."""
    return cells.deduplicate_sources(
        inputs.load_legacy_release(spark, data_dir, "optical"), ("phi", "theta")
    )


DISTINCT_SOURCES_SQL = f"SELECT DISTINCT pix, phi, theta FROM {sql.OPTICAL_INDEXED}"
