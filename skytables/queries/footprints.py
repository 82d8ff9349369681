"""Queries for the sky coverage of surveys and user-defined regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytables.jobs import footprints as jobs
from skytables.operators import (
    coverage,
    islands,
    outlines,
    randoms,
    regions,
    space_time,
)
from skytables.operators import footprint as merging
from skytables.operators.cells import cell_counts, occupied_cells
from skytables.operators.index import filter_valid_positions, with_pixel
from skytables.plans.scratch import new_scratch_path
from skytables.queries import inputs
from skytables.queries import plain_sql as sql
from skytables.sources import levels

# A survey's coverage is the set of cells at this order that contain at least one of its rows.
COVERAGE_ORDER = 10


def _get_coverage_cells(catalog: DataFrame) -> DataFrame:
    return occupied_cells(with_pixel(catalog), COVERAGE_ORDER)


def _count_detections_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return cell_counts(
        with_pixel(inputs.detections(spark, data_dir)),
        COVERAGE_ORDER,
        "n_detections",
        "detection_id",
    )


def _footprint_sql(relation: str, leaf_order: int, min_order: int = 0) -> str:
    leaves_sql = f"(SELECT pix >> {2 * (15 - leaf_order)} AS cell, count(*) AS value FROM {relation} GROUP BY 1)"
    return f"SELECT cell_order, cell, value::BIGINT AS n_sources FROM {sql.merged(leaves_sql, leaf_order, min_order)}"


def _in_footprint_sql(relation: str, leaf_order: int, min_order: int) -> str:
    return f"""(
    FROM (SELECT *, k::INT AS cell_order, pix >> 2 * (15 - k) AS cell FROM {relation}, range(16) orders(k))
    SEMI JOIN ({_footprint_sql(relation, leaf_order, min_order)}) USING (cell_order, cell))"""


def footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the optical footprint by level, merge the levels into one file and return its rows."""
    return jobs.save_footprint(
        inputs.detections(spark, data_dir),
        new_scratch_path(spark, "footprint"),
        COVERAGE_ORDER,
    ).rows


FOOTPRINT_SQL = _footprint_sql(sql.DETECTION_ROWS, COVERAGE_ORDER)


def merge_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order-14 infrared footprint by level, then compact the levels into one sorted file per core."""
    footprint_df = merging.footprint(with_pixel(inputs.sources(spark, data_dir)), 14)
    written_levels = levels.write_footprint_levels(
        footprint_df, new_scratch_path(spark, "levels")
    )
    return levels.merge_outputs(
        written_levels,
        new_scratch_path(spark, "merged"),
        spark.sparkContext.defaultParallelism,
    )


MERGE_OUTPUTS_SQL = _footprint_sql(sql.SOURCES, 14)


def footprint_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells and sources at each level of the order-14 infrared footprint."""
    return merging.footprint_level_counts(
        merging.footprint(with_pixel(inputs.sources(spark, data_dir)), 14)
    )


FOOTPRINT_LEVEL_COUNTS_SQL = f"""
SELECT cell_order, count(*) AS n_cells, sum(n_sources)::BIGINT AS n_sources
FROM ({_footprint_sql(sql.SOURCES, 14)}) GROUP BY 1"""


def coarse_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the footprint of the infrared indexed text at orders 2 to 0. Also write each cell's members."""
    (indexed_text,) = inputs.export_indexed_texts(spark, data_dir, ["infrared"])
    return jobs.coarse_footprint(
        indexed_text, new_scratch_path(spark, "footprint"), leaf_order=2
    ).rows


COARSE_FOOTPRINT_SQL = _footprint_sql(sql.INFRARED_INDEXED, 2)


def write_footprint_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the infrared indexed lines by the order (14 to 12) of their footprint cell, and read them back."""
    (indexed_text,) = inputs.export_indexed_texts(spark, data_dir, ["infrared"])
    written_df = jobs.write_footprint_levels(
        indexed_text, new_scratch_path(spark, "levels"), leaf_order=14, min_order=12
    ).rows
    return written_df.select(
        "cell_order", "cell", "parent", "quadrant", "pix", "phi", "theta"
    )


WRITE_FOOTPRINT_LEVELS_SQL = f"""
SELECT cell_order, cell, pix // 16 AS parent, (pix // 4 % 4)::INT AS quadrant, pix, phi, theta
FROM {_in_footprint_sql(sql.INFRARED_INDEXED, 14, 12)}"""


def assign_footprint_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each source with a valid position to its cell in the order-14 infrared footprint."""
    assigned_df = merging.assign_footprint_cells(
        with_pixel(inputs.sources(spark, data_dir)), 14
    )
    return assigned_df.select("source_id", "cell_order", "cell")


ASSIGN_FOOTPRINT_CELLS_SQL = (
    f"SELECT source_id, cell_order, cell FROM {_in_footprint_sql(sql.SOURCES, 14, 0)}"
)


def promote_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one merge step, returning the sources in order-13 cells with all four children occupied."""
    promoted_df = merging.promote_sources(
        with_pixel(inputs.sources(spark, data_dir)), 13
    )
    return promoted_df.select("source_id", "ra_deg", "dec_deg", "cell_order", "cell")


PROMOTE_SOURCES_SQL = f"""
SELECT source_id, ra_deg, dec_deg, 13 AS cell_order, pix // 16 AS cell
FROM {sql.SOURCES} QUALIFY count(DISTINCT pix // 4) OVER (PARTITION BY cell) = 4"""


def _footprint_set_operation_sql(operator: str) -> str:
    leaves_sql = f" {operator} ".join(
        f"SELECT pix >> 10 AS cell, 0 AS value FROM {relation}"
        for relation in (sql.SOURCES, sql.DETECTION_ROWS)
    )
    return (
        f"SELECT cell_order, cell FROM {sql.merged(f'({leaves_sql})', COVERAGE_ORDER)}"
    )


def footprint_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intersection of the two survey footprints."""
    return coverage.intersection(
        *map(_get_coverage_cells, inputs.load_catalogs(spark, data_dir)),
        finest_order=COVERAGE_ORDER,
    )


FOOTPRINT_OVERLAP_SQL = _footprint_set_operation_sql("INTERSECT")


def footprint_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the two survey footprints."""
    return coverage.union(
        *map(_get_coverage_cells, inputs.load_catalogs(spark, data_dir)),
        finest_order=COVERAGE_ORDER,
    )


FOOTPRINT_UNION_SQL = _footprint_set_operation_sql("UNION")


def footprint_minus_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract the masked regions from the optical footprint."""
    return coverage.difference(
        _get_coverage_cells(inputs.detections(spark, data_dir)),
        inputs.load_regions(spark, data_dir).filter("is_mask"),
    )


def random_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate uniform random points over the unmasked optical coverage, one per distinct valid detection."""
    n_detections = (
        filter_valid_positions(inputs.detections(spark, data_dir))
        .select("detection_id")
        .distinct()
        .count()
    )
    return randoms.random_catalog(
        footprint_minus_masks(spark, data_dir), n_detections, seed=0
    )


def footprint_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the optical coverage as ranges of order-15 cells, with a distinct detection count per range."""
    return merging.footprint_ranges(
        _count_detections_per_cell(spark, data_dir), COVERAGE_ORDER, "n_detections"
    )


FOOTPRINT_RANGES_SQL = f"""
SELECT 1024 * min(cell) AS first_pix, 1024 * max(cell) + 1023 AS last_pix, count(*) AS n_detections
FROM (SELECT pix >> 10 AS cell, cell - dense_rank() OVER (ORDER BY cell) AS run FROM {sql.DISTINCT_DETECTIONS}) GROUP BY run"""


def footprint_within_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cover all detections with at most 1,000 cells, and count the distinct detections in each."""
    return merging.footprint_within_budget(
        _count_detections_per_cell(spark, data_dir),
        COVERAGE_ORDER,
        "n_detections",
        1000,
    )


def footprint_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the optical coverage, with their cell and distinct detection counts."""
    return islands.footprint_islands(
        _count_detections_per_cell(spark, data_dir), COVERAGE_ORDER, "n_detections"
    )


def footprint_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the optical coverage as simplified polygons with holes, one row per ring."""
    return outlines.footprint_outlines(
        _get_coverage_cells(inputs.detections(spark, data_dir)), COVERAGE_ORDER
    )


def normalize_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each region to the minimal set of cells that covers it exactly."""
    return coverage.normalize(inputs.load_regions(spark, data_dir), ["region_id"])


# Cells not contained in another cell of the same region, with their ranges of order-15 cells.
_OUTERMOST_CELLS_SQL = f"""(
    WITH cells AS (
        SELECT DISTINCT region_id, cell_order, cell,
            cell << 2 * (15 - cell_order) AS lo, (cell + 1) << 2 * (15 - cell_order) AS hi
        FROM {sql.REGIONS})
    SELECT c.* FROM cells c ANTI JOIN cells p
        ON p.region_id = c.region_id AND p.cell_order < c.cell_order AND p.lo <= c.lo AND c.hi <= p.hi)"""

NORMALIZE_REGIONS_SQL = f"""
WITH full_cells AS (
    SELECT region_id, k::INT AS cell_order, lo >> 2 * (15 - k) AS cell
    FROM {_OUTERMOST_CELLS_SQL} c JOIN range(16) orders(k) ON k <= c.cell_order
    GROUP BY region_id, k, lo >> 2 * (15 - k) HAVING sum(hi - lo) = 1::BIGINT << 2 * (15 - k))
SELECT c.* FROM full_cells c ANTI JOIN full_cells p
    ON p.region_id = c.region_id AND p.cell_order = c.cell_order - 1 AND p.cell = c.cell >> 2"""


def region_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of overlapping regions and the size of each overlap."""
    return regions.region_overlaps(inputs.load_regions(spark, data_dir))


REGION_OVERLAPS_SQL = f"""
WITH cells AS MATERIALIZED (SELECT *, sum(hi - lo) OVER (PARTITION BY region_id) AS size FROM {_OUTERMOST_CELLS_SQL})
SELECT a.region_id AS a_id, b.region_id AS b_id, sum(least(a.hi, b.hi) - greatest(a.lo, b.lo))::BIGINT AS n_shared,
    n_shared / any_value(a.size) AS share_of_a, n_shared / any_value(b.size) AS share_of_b
FROM cells a JOIN cells b ON a.lo < b.hi AND b.lo < a.hi WHERE b.region_id - a.region_id > 0 GROUP BY 1, 2"""


def region_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area and source count of each region."""
    return regions.region_source_counts(
        inputs.load_regions(spark, data_dir),
        with_pixel(inputs.sources(spark, data_dir)),
    )


REGION_SOURCE_COUNTS_SQL = f"""
SELECT region_id, sum(10800 / (pi() * pow(4, cell_order))) AS area_deg2, sum(n)::BIGINT AS n_sources
FROM (SELECT region_id, cell_order, cell, count(pix) AS n
      FROM {_OUTERMOST_CELLS_SQL} LEFT JOIN {sql.SOURCES} ON pix >= lo AND pix < hi GROUP BY 1, 2, 3)
GROUP BY 1"""


def sources_outside_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detection rows outside all masked regions."""
    detections_df = with_pixel(
        inputs.detections(spark, data_dir).select("detection_id", "ra_deg", "dec_deg")
    )
    return regions.outside_masks(
        detections_df, inputs.load_regions(spark, data_dir).filter("is_mask")
    )


SOURCES_OUTSIDE_MASKS_SQL = f"""
WITH detections AS {sql.DETECTION_ROWS}
SELECT detection_id, ra_deg, dec_deg, pix FROM detections WHERE pix NOT IN (
    SELECT pix FROM (SELECT pix, k AS cell_order, pix >> 2 * (15 - k) AS cell FROM detections, range(16) orders(k))
    JOIN {sql.REGIONS} USING (cell_order, cell) WHERE is_mask)"""


def _load_visits_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    detections_df = inputs.detections(spark, data_dir).selectExpr(
        "* EXCEPT (band)", "lower(trim(band)) AS band"
    )
    return space_time.visits(
        detections_df.filter("band != ''"), COVERAGE_ORDER, ["band"]
    )


_VISITS_SQL = f"""(
    SELECT DISTINCT lower(trim(band, ' ')) AS band, pix >> 10 AS cell,
        make_timestamp(epoch_us(observed_at))::DATE AS day
    FROM {sql.DETECTION_ROWS} WHERE trim(band, ' ') <> '' AND observed_at IS NOT NULL)"""


def _ranges_sql(visits_sql: str, group_cols: str) -> str:
    return f"""
SELECT {group_cols}, first_day, last_day, 1024 * min(cell) AS first_pix, 1024 * max(cell) + 1023 AS last_pix
FROM (SELECT *, cell - row_number() OVER (PARTITION BY {group_cols}, first_day, last_day ORDER BY cell) AS stretch
      FROM (SELECT {group_cols}, cell, min(day) AS first_day, max(day) AS last_day
            FROM (SELECT *, day - row_number() OVER (PARTITION BY {group_cols}, cell ORDER BY day)::INT AS run
                  FROM {visits_sql})
            GROUP BY {group_cols}, cell, run))
GROUP BY {group_cols}, first_day, last_day, stretch"""


def space_time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each band's space-time coverage as ranges of cells and dates."""
    return space_time.visits_to_ranges(
        _load_visits_by_band(spark, data_dir), COVERAGE_ORDER, ["band"]
    )


SPACE_TIME_COVERAGE_SQL = _ranges_sql(_VISITS_SQL, "band")


def space_time_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intersect the space-time coverage of each pair of bands, returning ranges of cells and dates."""
    return space_time.intersect_layers(
        _load_visits_by_band(spark, data_dir), COVERAGE_ORDER, "band"
    )


SPACE_TIME_OVERLAP_SQL = _ranges_sql(
    f"""(SELECT a.band AS band_a, b.band AS band_b, cell, day
         FROM {_VISITS_SQL} a JOIN {_VISITS_SQL} b USING (cell, day) WHERE a.band < b.band)""",
    "band_a, band_b",
)
