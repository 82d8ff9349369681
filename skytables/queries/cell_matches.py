"""Queries that match two catalogs by shared order-15 cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytables.functions.sphere import ARCSEC
from skytables.jobs import matching
from skytables.operators import same_cell
from skytables.operators.index import with_degrees, with_pixel
from skytables.plans.scratch import new_scratch_path
from skytables.queries import inputs
from skytables.queries import plain_sql as sql
from skytables.sources import matches

_CURRENT_PAIRS_SQL = f"{sql.SOURCES} a JOIN {sql.DETECTION_ROWS} b USING (pix)"
_LEGACY_PAIRS_SQL = f"{sql.INFRARED_INDEXED} a JOIN {sql.OPTICAL_INDEXED} b USING (pix)"


def _load_current_catalogs(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> tuple[DataFrame, DataFrame]:
    sources, detections = inputs.load_catalogs(spark, data_dir)
    return (
        with_pixel(sources.select("source_id", "ra_deg", "dec_deg", *extra_cols)),
        with_pixel(detections.select("detection_id", "ra_deg", "dec_deg", *extra_cols)),
    )


def _load_legacy_catalogs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        with_degrees(inputs.load_legacy_release(spark, data_dir, survey))
        for survey in inputs.SURVEYS
    ]


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all same-cell pairs of a source and a detection row, with their flat-sky and great-circle distances."""
    pairs = same_cell.candidate_pairs(*_load_current_catalogs(spark, data_dir))
    separations = same_cell.with_separation(
        same_cell.with_separation(pairs, "flat", name="flat_deg"), "haversine"
    )
    return separations.select("pix", "source_id", "detection_id", "flat_deg", "sep_deg")


CANDIDATE_PAIRS_SQL = f"""
SELECT pix, source_id, detection_id, {sql.FLAT_SEPARATION} AS flat_deg, {sql.great_circle()} AS sep_deg FROM {_CURRENT_PAIRS_SQL}"""


def match_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the detection rows that share a cell with a source and lie within the match radius of it."""
    matches_df = same_cell.match_catalogs(
        *_load_current_catalogs(spark, data_dir, "mag")
    )
    columns = [
        "pix",
        "source_id",
        "detection_id",
        "sep_deg",
        "a_ra",
        "a_dec",
        "a_mag",
        "b_ra",
        "b_dec",
        "b_mag",
    ]
    return matches.write_matches(
        matches_df.select(*columns), new_scratch_path(spark, "matches")
    )


MATCH_CATALOGS_SQL = f"""
SELECT pix, source_id, detection_id, {sql.FLAT_SEPARATION} AS sep_deg,
    a.ra_deg AS a_ra, a.dec_deg AS a_dec, a.mag AS a_mag, b.ra_deg AS b_ra, b.dec_deg AS b_dec, b.mag AS b_mag
FROM {_CURRENT_PAIRS_SQL} WHERE sep_deg < {sql.MATCH_RADIUS}"""


def match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for both inputs, their same-cell join and the resulting matches."""
    return same_cell.match_stats(*_load_current_catalogs(spark, data_dir))


MATCH_STATS_SQL = f"""
SELECT (SELECT count(*) FROM {sql.SOURCES}) AS n_a, (SELECT count(*) FROM {sql.DETECTION_ROWS}) AS n_b,
    count(*) AS n_candidates, count(*) FILTER ({sql.FLAT_SEPARATION} < {sql.MATCH_RADIUS}) AS n_matches
FROM {_CURRENT_PAIRS_SQL}"""


def within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same-cell pairs whose great-circle distance is less than one arcsecond."""
    pairs = same_cell.with_separation(
        same_cell.candidate_pairs(*_load_current_catalogs(spark, data_dir)), "haversine"
    )
    return same_cell.filter_within_radius(pairs, ARCSEC).select(
        "pix", "source_id", "detection_id", "sep_deg"
    )


WITHIN_RADIUS_SQL = f"""
SELECT pix, source_id, detection_id, {sql.great_circle()} AS sep_deg FROM {_CURRENT_PAIRS_SQL} WHERE sep_deg < 1 / 3600"""


def sort_by_pixel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all same-cell pairs, globally sorted by pixel and numbered from 1."""
    pairs = same_cell.candidate_pairs(*_load_current_catalogs(spark, data_dir)).select(
        "pix", "source_id", "detection_id"
    )
    return same_cell.sort_by_pixel(pairs, ["source_id", "detection_id"]).select(
        "row_no", *pairs.columns
    )


SORT_BY_PIXEL_SQL = f"""
SELECT row_number() OVER (ORDER BY pix, source_id, detection_id) AS row_no, pix, source_id, detection_id
FROM {_CURRENT_PAIRS_SQL} ORDER BY row_no"""


def with_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy releases' same-cell pairs with all three separation metrics, for comparison."""
    pairs = same_cell.candidate_pairs(*_load_legacy_catalogs(spark, data_dir))
    for metric in same_cell.METRICS:
        pairs = same_cell.with_separation(pairs, metric, "rad", f"{metric}_rad")
    return pairs.select(
        "a_line_id", "b_line_id", *(f"{metric}_rad" for metric in same_cell.METRICS)
    )


_FLAT_ANGLE_SEPARATION_SQL = "sqrt(pow((a.phi - b.phi) * cos(radians((a.theta + b.theta) / 2)), 2) + pow(a.theta - b.theta, 2))"

WITH_SEPARATION_SQL = f"""
SELECT a.line_id AS a_line_id, b.line_id AS b_line_id, radians({sql.FLAT_SEPARATION}) AS flat_rad,
    radians({sql.great_circle()}) AS haversine_rad, {_FLAT_ANGLE_SEPARATION_SQL} AS flat_angles_rad
FROM {_LEGACY_PAIRS_SQL}"""


def match_stored_angles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the matches of the legacy software, which passed stored radians to a formula expecting degrees."""
    matches_df = same_cell.match_catalogs(
        *_load_legacy_catalogs(spark, data_dir), metric="flat_angles"
    )
    return matches_df.select("a_line_id", "b_line_id", "pix", "sep_rad")


MATCH_STORED_ANGLES_SQL = f"""
SELECT a.line_id AS a_line_id, b.line_id AS b_line_id, pix, {_FLAT_ANGLE_SEPARATION_SQL} AS sep_rad
FROM {_LEGACY_PAIRS_SQL} WHERE sep_rad < {sql.MATCH_RADIUS}"""


def write_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the legacy releases' matches as nested-tuple text, then read them back and return them."""
    matches_df = same_cell.match_catalogs(*_load_legacy_catalogs(spark, data_dir))
    return matches.write_matches(matches_df, new_scratch_path(spark, "matches"), "text")


WRITE_MATCHES_SQL = f"""
SELECT pix, {sql.FLAT_SEPARATION} AS sep_deg, a.ra_deg AS a_ra, a.dec_deg AS a_dec, b.ra_deg AS b_ra, b.dec_deg AS b_dec
FROM {_LEGACY_PAIRS_SQL} WHERE sep_deg < {sql.MATCH_RADIUS}"""


def match_indexed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the two surveys' indexed text files, and return the saved matches with their stored angles."""
    matches_df = matching.match_indexed_files(
        *inputs.export_indexed_texts(spark, data_dir),
        new_scratch_path(spark, "matches"),
    ).rows
    return matches_df.select("pix", "a_phi", "a_theta", "b_phi", "b_theta", "sep_deg")


MATCH_INDEXED_FILES_SQL = f"""
SELECT pix, a.phi AS a_phi, a.theta AS a_theta, b.phi AS b_phi, b.theta AS b_theta, {sql.FLAT_SEPARATION} AS sep_deg
FROM {_LEGACY_PAIRS_SQL} WHERE sep_deg < {sql.MATCH_RADIUS}"""


def match_raw_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match both surveys' raw CSV files and save the results in one restartable run."""
    infrared, optical = inputs.export_raw_releases(spark, data_dir)
    matches_df = matching.match_raw_catalogs(
        spark, infrared, optical, new_scratch_path(spark, "matches")
    ).rows
    return matches_df.select("pix", "a_ra", "a_dec", "b_ra", "b_dec", "sep_deg")


MATCH_RAW_CATALOGS_SQL = f"""
WITH good AS {sql.with_cell(f"{sql.CSV_LINES} WHERE {sql.VALID_POSITION}")}
SELECT pix, a.ra_deg AS a_ra, a.dec_deg AS a_dec, b.ra_deg AS b_ra, b.dec_deg AS b_dec, {sql.FLAT_SEPARATION} AS sep_deg
FROM good a JOIN good b USING (pix) WHERE a.survey = 'infrared' AND b.survey = 'optical' AND sep_deg < {sql.MATCH_RADIUS}"""


def match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a text report of each infrared record's distances to the optical records in its cell, and return its rows."""
    return matching.match_report(
        *inputs.export_indexed_texts(spark, data_dir), new_scratch_path(spark, "report")
    ).rows


MATCH_REPORT_SQL = f"""
SELECT a.pix, a.phi, a.theta, count(b.pix) AS n_candidates,
    coalesce(list_sort(list(radians({sql.FLAT_SEPARATION})) FILTER (b.pix IS NOT NULL)), []) AS seps_rad
FROM {sql.INFRARED_INDEXED} a LEFT JOIN {sql.OPTICAL_INDEXED} b ON a.pix = b.pix
GROUP BY a.line_id, a.pix, a.phi, a.theta"""
