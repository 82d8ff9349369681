"""Spatial proximity queries: cone searches, neighbour searches and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytables.functions.sphere import ARCSEC
from skytables.jobs import matching
from skytables.operators import clustering, cones, correlation, coverage, neighbours
from skytables.operators.cells import occupied_cells
from skytables.operators.index import with_pixel
from skytables.operators.objects import BANDS
from skytables.plans.scratch import new_scratch_path
from skytables.queries import inputs
from skytables.queries import plain_sql as sql
from skytables.sources.tables import load


def cone_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sources inside each user-defined search cone."""
    return cones.cone_search(
        load(spark, data_dir, "search_cones"), inputs.sources(spark, data_dir)
    )


CONE_SEARCH_SQL = f"""
SELECT cone_id, source_id, {sql.great_circle()} AS sep_deg
FROM (FROM search_cones WHERE {sql.VALID_POSITION} AND radius_deg > 0 AND radius_deg <= 180) a
JOIN {sql.SOURCES} b ON {sql.closer_than("a.radius_deg")}"""


def cone_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cells of order 12 or coarser that are guaranteed to cover each search cone."""
    return cones.cone_cells(load(spark, data_dir, "search_cones"), finest_order=12)


def close_source_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source pairs less than an arcsecond apart, which indicate duplicates or blends."""
    return neighbours.close_pairs(inputs.sources(spark, data_dir), ARCSEC)


def _self_pairs_sql(relation: str, id_col: str, radius: str) -> str:
    return f"""(
    SELECT a.{id_col} AS a_id, b.{id_col} AS b_id, {sql.great_circle()} * 3600 AS sep_arcsec
    FROM {relation} a JOIN {relation} b ON {sql.closer_than(radius)})"""


CLOSE_SOURCE_PAIRS_SQL = f"""
WITH pairs AS MATERIALIZED {_self_pairs_sql(sql.SOURCES, "source_id", "(1 / 3600)")}
FROM pairs WHERE b_id - a_id > 0"""


def angular_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source pairs in separation bins whose upper edges double from 1 to 64 arcseconds."""
    return neighbours.angular_pair_counts(
        inputs.sources(spark, data_dir), (1, 2, 4, 8, 16, 32, 64)
    )


ANGULAR_PAIR_COUNTS_SQL = f"""
SELECT from_arcsec, to_arcsec, count(*) FILTER (a_id < b_id) AS n_pairs
FROM (VALUES (0, 1), (1, 2), (2, 4), (4, 8), (8, 16), (16, 32), (32, 64)) bins(from_arcsec, to_arcsec)
LEFT JOIN {_self_pairs_sql(sql.SOURCES, "source_id", "(64 / 3600)")}
    ON sep_arcsec >= from_arcsec AND sep_arcsec < to_arcsec
GROUP BY 1, 2"""


def angular_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the angular correlation of unmasked sources from 1 to 256 arcseconds, with jackknife errors."""
    sources_df = inputs.sources(spark, data_dir)
    masks_df = inputs.load_regions(spark, data_dir).filter("is_mask")
    unmasked_coverage_df = coverage.difference(
        occupied_cells(with_pixel(sources_df), 10), masks_df
    )
    return correlation.angular_correlation(
        sources_df, unmasked_coverage_df, [2**power for power in range(9)]
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest neighbours of each source, with no distance limit."""
    return neighbours.nearest_neighbours(inputs.sources(spark, data_dir), k=3)


NEAREST_NEIGHBOURS_SQL = f"""
WITH sources AS (SELECT source_id, ra_deg % 360 AS ra_deg, dec_deg FROM {sql.SOURCES})
SELECT source_id, generate_subscripts(nearest, 1)::INT AS neighbour_no, unnest(nearest).id AS neighbour_id,
    unnest(nearest).sep * 3600 AS sep_arcsec
FROM (SELECT a.source_id, min(struct_pack(sep := {sql.great_circle()}, id := b.source_id), 3) AS nearest
      FROM sources a JOIN sources b ON a.source_id <> b.source_id GROUP BY 1)"""


def friends_of_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster detections into objects using friends-of-friends, with the match radius as the linking length."""
    return clustering.friends_of_friends(inputs.detections(spark, data_dir))


# Propagate each ID that has no smaller neighbour along ``links``, which must include a self-loop for every row.
_CONNECTED_COMPONENTS_CTE = """
reached(id, origin) AS (
    SELECT a_id, a_id FROM links GROUP BY a_id HAVING a_id = min(b_id)
    UNION SELECT b_id, origin FROM reached JOIN links ON a_id = id),
labels AS (SELECT id, min(origin) AS label FROM reached GROUP BY id)"""

FRIENDS_OF_FRIENDS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED {_self_pairs_sql(sql.DISTINCT_DETECTIONS, "detection_id", sql.MATCH_RADIUS)},
{_CONNECTED_COMPONENTS_CTE}
SELECT id AS detection_id, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size FROM labels"""


def object_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read back the friends-of-friends objects with mean position, median magnitudes and nearest source."""
    objects_df = matching.publish_object_catalog(
        *inputs.load_catalogs(spark, data_dir), new_scratch_path(spark, "objects")
    ).rows
    mag_cols = (f"mag_{band}" for band in BANDS)
    return objects_df.select(
        "object_id", "n_detections", "ra_deg", "dec_deg", "source_id", *mag_cols
    )


_MEDIANS_SQL = ", ".join(
    f"median(mag) FILTER (isfinite(mag) AND lower(trim(band, ' ')) = '{band}') AS mag_{band}"
    for band in BANDS
)

OBJECT_CATALOG_SQL = f"""
WITH weighted AS (
    SELECT *, radians(ra_deg % 360) AS lon, radians(dec_deg) AS lat,
        pow(if(isfinite(err_deg) AND err_deg > 0, err_deg, {sql.MATCH_RADIUS}), -2) AS weight
    FROM {sql.DISTINCT_DETECTIONS} JOIN ({FRIENDS_OF_FRIENDS_SQL}) USING (detection_id)),
objects AS MATERIALIZED (
    SELECT *, (degrees(atan2(y, x)) + 360) % 360 AS ra_deg, degrees(atan2(z, sqrt(x * x + y * y))) AS dec_deg
    FROM (SELECT group_id AS object_id, count(*) AS n_detections, sum(weight * cos(lat) * cos(lon)) AS x,
              sum(weight * cos(lat) * sin(lon)) AS y, sum(weight * sin(lat)) AS z, {_MEDIANS_SQL}
          FROM weighted GROUP BY 1)),
nearest AS (
    SELECT object_id, min(struct_pack(sep := {sql.great_circle()}, source_id)).source_id AS source_id
    FROM objects a JOIN {sql.SOURCES} b ON {sql.closer_than(sql.MATCH_RADIUS)} GROUP BY 1)
SELECT object_id, n_detections, ra_deg, dec_deg, source_id, COLUMNS('^mag_')
FROM objects LEFT JOIN nearest USING (object_id)"""


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sources with DBSCAN, where core points have at least four neighbours within ten arcseconds."""
    return clustering.density_clusters(
        inputs.sources(spark, data_dir), 10 * ARCSEC, min_neighbours=4
    )


DENSITY_CLUSTERS_SQL = f"""
WITH RECURSIVE near AS MATERIALIZED {_self_pairs_sql(sql.SOURCES, "source_id", "(10 / 3600)")},
cores AS MATERIALIZED (SELECT a_id FROM near GROUP BY a_id HAVING count(*) >= 5),
links AS MATERIALIZED (FROM near WHERE a_id IN (FROM cores) AND b_id IN (FROM cores)), {_CONNECTED_COMPONENTS_CTE}
SELECT a_id AS source_id,
    CASE WHEN count(*) >= 5 THEN 'core' WHEN count(label) > 0 THEN 'border' ELSE 'noise' END AS kind,
    min(label) AS cluster_id
FROM near LEFT JOIN labels ON id = b_id GROUP BY a_id"""
