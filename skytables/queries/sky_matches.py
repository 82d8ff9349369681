"""Queries that cross-match sources and detections by great-circle distance, regardless of cell boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytables.jobs import matching
from skytables.operators import assignment, counterparts, measurements, one_to_one
from skytables.operators.index import with_degrees
from skytables.plans.scratch import new_scratch_path
from skytables.queries import plain_sql as sql
from skytables.queries.inputs import load_catalogs, load_legacy_release

_IS_BEST_FOR_SOURCE = (
    "row_number() OVER (PARTITION BY source_id ORDER BY sep_deg, detection_id) = 1"
)
_IS_BEST_FOR_DETECTION = (
    "row_number() OVER (PARTITION BY detection_id ORDER BY sep_deg, source_id) = 1"
)


def match_across_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all source-detection pairs within the match radius, including across cell edges, RA 0 and the poles."""
    return counterparts.match_across_cells(*load_catalogs(spark, data_dir))


MATCH_ACROSS_CELLS_SQL = f"SELECT source_id, detection_id, sep_deg FROM {sql.matches()}"


def match_by_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all source-detection pairs within three times their combined position error."""
    return counterparts.match_by_error(*load_catalogs(spark, data_dir), n_sigma=3)


MATCH_BY_ERROR_SQL = f"""
SELECT source_id, detection_id, {sql.great_circle()} AS sep_deg,
    sep_deg / sqrt(pow(a.err_deg, 2) + pow(b.err_deg, 2)) AS n_sigma
FROM (FROM {sql.SOURCES} WHERE isfinite(err_deg) AND err_deg > 0) a
JOIN (FROM {sql.DISTINCT_DETECTIONS} WHERE isfinite(err_deg) AND err_deg > 0) b
    ON a.dec_deg - 3 * a.err_deg < b.dec_deg + 3 * b.err_deg AND a.dec_deg + 3 * a.err_deg > b.dec_deg - 3 * b.err_deg
WHERE n_sigma < 3"""


def nearest_counterpart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid source with its nearest matching detection, if any."""
    return counterparts.nearest_counterpart(*load_catalogs(spark, data_dir))


NEAREST_COUNTERPART_SQL = f"""
SELECT source_id, detection_id, sep_deg, count(detection_id) OVER (PARTITION BY source_id) AS n_matches
FROM {sql.SOURCES} LEFT JOIN {sql.matches()} USING (source_id) QUALIFY {_IS_BEST_FOR_SOURCE}"""


def mutual_best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-confidence matches, where the source and detection are mutual nearest neighbours."""
    return counterparts.mutual_best_matches(*load_catalogs(spark, data_dir))


MUTUAL_BEST_MATCHES_SQL = f"""
SELECT source_id, detection_id, sep_deg FROM {sql.matches()} QUALIFY {_IS_BEST_FOR_SOURCE} AND {_IS_BEST_FOR_DETECTION}"""


def one_to_one_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match greedily, closest pairs first, using each source and each detection at most once."""
    return one_to_one.one_to_one_matches(*load_catalogs(spark, data_dir))


def min_cost_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign at most one unique detection to each source, minimizing the total error-weighted cost."""
    return assignment.min_cost_assignment(*load_catalogs(spark, data_dir), n_sigma=3)


def merged_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a merged catalog of matched, optical-only and infrared-only entries, and read it back."""
    published_df = matching.publish_merged_catalog(
        *load_catalogs(spark, data_dir), new_scratch_path(spark, "merged")
    ).rows
    return published_df.select(
        "source_id",
        "detection_id",
        "origin",
        "ra_deg",
        "dec_deg",
        "base_cell",
        "infrared_mag",
        "optical_mag",
    )


MERGED_CATALOG_SQL = f"""
SELECT s.source_id, d.detection_id,
    CASE WHEN d.detection_id IS NULL THEN 'infrared' WHEN s.source_id IS NULL THEN 'optical' ELSE 'both' END AS origin,
    coalesce(d.ra_deg, s.ra_deg) AS ra_deg, coalesce(d.dec_deg, s.dec_deg) AS dec_deg,
    coalesce(d.pix, s.pix) >> 30 AS base_cell, s.mag AS infrared_mag, d.mag AS optical_mag
FROM {sql.DISTINCT_DETECTIONS} d
LEFT JOIN (SELECT source_id, detection_id FROM {sql.matches()} QUALIFY {_IS_BEST_FOR_DETECTION}) chosen
    ON chosen.detection_id = d.detection_id
FULL JOIN {sql.SOURCES} s ON s.source_id = chosen.source_id"""


def unmatched_in_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched sources whose order-10 cell contains detections."""
    return counterparts.unmatched_in_coverage(
        *load_catalogs(spark, data_dir), coverage_order=10
    )


UNMATCHED_IN_COVERAGE_SQL = f"""
SELECT source_id, ra_deg, dec_deg, cell, n_detections
FROM {sql.SOURCES}
JOIN (SELECT pix >> 10 AS cell, count(*) AS n_detections FROM {sql.DISTINCT_DETECTIONS} GROUP BY 1) ON cell = pix >> 10
WHERE source_id NOT IN (SELECT source_id FROM {sql.matches()})"""


def match_three_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (legacy infrared line, source, detection) triples that match pairwise."""
    legacy_df = with_degrees(load_legacy_release(spark, data_dir, "infrared"))
    return counterparts.match_three_catalogs(
        legacy_df, *load_catalogs(spark, data_dir), earlier_id="line_id"
    )


MATCH_THREE_CATALOGS_SQL = f"""
SELECT line_id, source_id, detection_id,
    greatest(sep_deg, {sql.great_circle("line", "s")}, {sql.great_circle("line", "d")}) AS max_sep_deg
FROM {sql.matches()} JOIN {sql.INFRARED_INDEXED} line ON {sql.closer_than(sql.MATCH_RADIUS, "s", "line")}
WHERE max_sep_deg < {sql.MATCH_RADIUS}"""


def proper_motions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the proper motion of each source with five or more detections spanning at least a year."""
    return measurements.proper_motions(*load_catalogs(spark, data_dir))


_OFFSETS_SQL = f"""(
    SELECT source_id, d.field_id, epoch_us(d.observed_at) AS micros, (d.dec_deg - s.dec_deg) * 3600 AS north,
        (d.ra_deg - s.ra_deg - 360 * floor((d.ra_deg - s.ra_deg + 180) / 360)) * cos(radians(s.dec_deg)) * 3600 AS east
    FROM {sql.matches("(1 / 3600)")} QUALIFY {_IS_BEST_FOR_DETECTION})"""

PROPER_MOTIONS_SQL = f"""
SELECT source_id, count(*) AS n_detections, regr_slope(east, micros / 86400e6 / 365.25) AS east_per_year,
    regr_slope(north, micros / 86400e6 / 365.25) AS north_per_year
FROM {_OFFSETS_SQL} WHERE micros IS NOT NULL
GROUP BY 1 HAVING n_detections >= 5 AND max(micros) - min(micros) >= 365 * 86400e6"""


def counterpart_photometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute optical magnitude statistics and the optical minus infrared colour per source and band."""
    return measurements.counterpart_photometry(*load_catalogs(spark, data_dir))


COUNTERPART_PHOTOMETRY_SQL = f"""
SELECT source_id, lower(trim(d.band, ' ')) AS band, count(*) AS n_detections, avg(d.mag) AS mean_mag,
    min(d.mag) AS min_mag, max(d.mag) AS max_mag, mean_mag - max(s.mag) FILTER (isfinite(s.mag)) AS colour
FROM {sql.matches()} WHERE trim(d.band, ' ') <> '' AND isfinite(d.mag) GROUP BY 1, 2"""


def light_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the light curve and magnitude scatter for each source and band, and read them back."""
    saved_df = matching.save_light_curves(
        *load_catalogs(spark, data_dir), new_scratch_path(spark, "curves")
    ).rows
    return saved_df.select(
        "source_id",
        "band",
        "point_no",
        "detection_id",
        "observed_at",
        "mag",
        "scatter_mag",
    )


LIGHT_CURVES_SQL = f"""
SELECT source_id, band, row_number() OVER (PARTITION BY source_id, band ORDER BY observed_at, detection_id) AS point_no,
    detection_id, observed_at, mag, stddev_samp(mag) OVER (PARTITION BY source_id, band) AS scatter_mag
FROM (SELECT source_id, detection_id, lower(trim(d.band, ' ')) AS band, d.observed_at, d.mag
      FROM {sql.matches("(1 / 3600)")} QUALIFY {_IS_BEST_FOR_DETECTION})
WHERE band <> '' AND observed_at IS NOT NULL AND isfinite(mag)"""


def clipped_field_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each optical field's pointing offset from the infrared catalog after five rounds of 3-sigma clipping."""
    return measurements.clipped_field_offsets(
        *load_catalogs(spark, data_dir), n_sigma=3, n_clips=5
    )


def _sigma_clip_sql(n_clips: int) -> str:
    window = "OVER (PARTITION BY field_id)"
    subquery = f"(SELECT field_id, east, north, count(*) {window} AS n_pairs FROM {_OFFSETS_SQL})"
    for _ in range(n_clips):
        subquery = f"""(
        SELECT * EXCLUDE (miss)
        FROM (SELECT *, sqrt(pow(east - avg(east) {window}, 2) + pow(north - avg(north) {window}, 2)) AS miss FROM {subquery})
        QUALIFY miss <= 3 * sqrt(avg(miss * miss) {window}))"""
    return subquery


CLIPPED_FIELD_OFFSETS_SQL = f"""
SELECT field_id, n_pairs, count(*) AS n_kept, avg(east) AS east_arcsec, avg(north) AS north_arcsec,
    sqrt(var_pop(east) + var_pop(north)) AS rms_arcsec
FROM {_sigma_clip_sql(5)} GROUP BY 1, 2"""
