"""Queries for catalog density and occupancy per HEALPix cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytables.jobs.ingest import union_surveys
from skytables.operators import cells, pyramid
from skytables.operators.index import with_pixel
from skytables.plans.scratch import new_scratch_path
from skytables.queries import inputs
from skytables.queries import plain_sql as sql
from skytables.sources.tables import write_table


def _load_indexed_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_pixel(inputs.detections(spark, data_dir))


def one_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detection with the lowest ID in each order-14 cell, along with the cell's highest ID."""
    detections_df = _load_indexed_detections(spark, data_dir).select(
        "pix", "detection_id", "ra_deg", "dec_deg", "mag"
    )
    return cells.deduplicate_by_cell(detections_df, 14, "detection_id").drop(
        "pix", "first_id"
    )


ONE_PER_CELL_SQL = f"""
SELECT pix // 4 AS cell, detection_id, ra_deg, dec_deg, mag, max(detection_id) OVER (PARTITION BY cell) AS last_id
FROM {sql.DETECTION_ROWS} QUALIFY row_number() OVER (PARTITION BY cell ORDER BY detection_id) = 1"""


def count_occupied_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occupied cells per survey at every order from 0 to 15."""
    catalogs = zip(inputs.SURVEYS, inputs.load_catalogs(spark, data_dir))
    return union_surveys(
        {
            survey: pyramid.count_occupied_cells(with_pixel(df))
            for survey, df in catalogs
        }
    )


COUNT_OCCUPIED_CELLS_SQL = " UNION ALL ".join(
    f"""SELECT '{survey}' AS survey, k::INT AS cell_order, count(DISTINCT pix >> 2 * (15 - k)) AS n_cells,
            count(pix) AS n_sources
        FROM range(16) orders(k) LEFT JOIN {relation} ON true GROUP BY k"""
    for survey, relation in (("infrared", sql.SOURCES), ("optical", sql.DETECTION_ROWS))
)


def occupied_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the quadrants of each order-13 cell that contain a source, and flag cells with all four occupied."""
    return cells.occupied_quadrants(with_pixel(inputs.sources(spark, data_dir)), 13)


OCCUPIED_QUADRANTS_SQL = f"""
SELECT pix // 16 AS parent, list_sort(list(DISTINCT (pix // 4 % 4)::INT)) AS quadrants, len(quadrants) = 4 AS complete
FROM {sql.SOURCES} GROUP BY 1"""


def _quadrant_counts_sql(child_expr: str) -> str:
    return ", ".join(
        f"count(*) FILTER (({child_expr}) % 4 = {quadrant}) AS n{quadrant}"
        for quadrant in range(4)
    )


def quadrant_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the detection rows per quadrant of every occupied cell at orders 0 and 1."""
    return cells.quadrant_histogram(_load_indexed_detections(spark, data_dir), (0, 1))


QUADRANT_HISTOGRAM_SQL = f"""
SELECT k::INT AS parent_order, pix >> 2 * (15 - k) AS parent, {_quadrant_counts_sql("pix >> 2 * (14 - k)")}
FROM {sql.DETECTION_ROWS}, range(2) orders(k) GROUP BY 1, 2"""


def split_complete_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the detection rows per quadrant of each order-9 cell, and flag cells with all four occupied."""
    histogram_df = cells.quadrant_histogram(
        _load_indexed_detections(spark, data_dir), [9]
    )
    return cells.flag_complete_cells(histogram_df).drop("parent_order")


SPLIT_COMPLETE_CELLS_SQL = f"""
SELECT pix >> 12 AS parent, {_quadrant_counts_sql("pix >> 10")}, count(DISTINCT pix >> 10) = 4 AS complete
FROM {sql.DETECTION_ROWS} GROUP BY 1"""


def cell_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table from each order-14 cell to the IDs of its detection rows."""
    members_df = cells.cell_members(
        _load_indexed_detections(spark, data_dir), 14, "detection_id"
    )
    return members_df.withColumnRenamed("ids", "detection_ids")


CELL_MEMBERS_SQL = f"""
SELECT pix // 4 AS cell, list_sort(list(detection_id)) AS detection_ids FROM {sql.DETECTION_ROWS} GROUP BY 1"""


def cell_member_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the detection IDs per order-5 cell in pages of 1,000, since a single array could be too large."""
    pages_df = cells.cell_member_pages(
        _load_indexed_detections(spark, data_dir), 5, 1000, "detection_id"
    )
    return pages_df.withColumnRenamed("ids", "detection_ids")


CELL_MEMBER_PAGES_SQL = f"""
SELECT cell, page_no, list_sort(list(detection_id)) AS detection_ids
FROM (SELECT pix >> 20 AS cell, detection_id,
        (row_number() OVER (PARTITION BY cell ORDER BY detection_id) - 1) // 1000 AS page_no
      FROM {sql.DETECTION_ROWS})
GROUP BY 1, 2"""


def dense_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the order-14 cells that contain more than two detection rows."""
    return write_table(
        cells.dense_cells(_load_indexed_detections(spark, data_dir), 14, 2),
        new_scratch_path(spark, "dense-cells"),
    )


DENSE_CELLS_SQL = f"""
SELECT pix // 4 AS cell, count(*) AS n_sources FROM {sql.DETECTION_ROWS} GROUP BY 1 HAVING n_sources > 2"""


def crowded_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detection rows in order-15 cells that contain more than three rows."""
    crowded_df = cells.crowded_sources(_load_indexed_detections(spark, data_dir), 15, 3)
    return crowded_df.select("detection_id", "ra_deg", "dec_deg", "pix", "n_in_cell")


CROWDED_SOURCES_SQL = f"""
SELECT detection_id, ra_deg, dec_deg, pix, count(*) OVER (PARTITION BY pix) AS n_in_cell
FROM {sql.DETECTION_ROWS} QUALIFY n_in_cell > 3"""


def _filter_by_infrared_coverage(
    spark: SparkSession, data_dir: str, keep: bool
) -> DataFrame:
    coverage_df = cells.occupied_cells(with_pixel(inputs.sources(spark, data_dir)), 10)
    filtered_df = cells.filter_by_cells(
        _load_indexed_detections(spark, data_dir), coverage_df, 10, keep
    )
    return filtered_df.select("detection_id", "ra_deg", "dec_deg", "cell")


def sources_in_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detection rows inside the order-10 cells covered by the infrared survey."""
    return _filter_by_infrared_coverage(spark, data_dir, keep=True)


SOURCES_IN_CELLS_SQL = f"""
SELECT detection_id, ra_deg, dec_deg, pix >> 10 AS cell
FROM {sql.DETECTION_ROWS} WHERE pix >> 10 IN (SELECT pix >> 10 FROM {sql.SOURCES})"""


def sources_outside_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detection rows outside the order-10 cells covered by the infrared survey."""
    return _filter_by_infrared_coverage(spark, data_dir, keep=False)


SOURCES_OUTSIDE_CELLS_SQL = f"""
SELECT detection_id, ra_deg, dec_deg, pix >> 10 AS cell
FROM {sql.DETECTION_ROWS} WHERE pix >> 10 NOT IN (SELECT pix >> 10 FROM {sql.SOURCES})"""


def density_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build density maps of distinct detections at every order from 0 to 10."""
    density_df = pyramid.density_pyramid(
        _load_indexed_detections(spark, data_dir), 10, once_per="detection_id"
    )
    return density_df.withColumnRenamed("n_rows", "n_detections")


DENSITY_PYRAMID_SQL = f"""
SELECT k::INT AS cell_order, pix >> 2 * (15 - k) AS cell, count(*) AS n_detections,
    n_detections / (10800 / (pi() * pow(4, cell_order))) AS per_deg2
FROM {sql.DISTINCT_DETECTIONS}, range(11) orders(k) GROUP BY 1, 2"""


def approx_occupied_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of cells with detections at orders 5, 10 and 15, per base cell and in total."""
    return cells.approx_occupied_cells(
        _load_indexed_detections(spark, data_dir), (5, 10, 15)
    )


def approx_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the order-8 cells that contain at least 0.5% of the detection rows."""
    return cells.find_hot_cells(_load_indexed_detections(spark, data_dir), 8, 0.005)


APPROX_HOT_CELLS_SQL = f"""
SELECT pix >> 14 AS cell, count(*) AS n_rows FROM {sql.DETECTION_ROWS}
GROUP BY 1 QUALIFY 200 * n_rows >= sum(n_rows) OVER ()"""
