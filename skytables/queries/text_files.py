"""Queries that read, validate and write catalogs as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytables.jobs import ingest
from skytables.jobs.ingest import union_surveys
from skytables.operators import index
from skytables.plans.scratch import new_scratch_path
from skytables.queries import inputs
from skytables.queries import plain_sql as sql
from skytables.queries.inputs import SURVEYS
from skytables.sources import indexed_text
from skytables.sources.lines import get_valid_lines
from skytables.sources.raw_csv import LAYOUTS, parse_csv_lines
from skytables.sources.tables import load, write_table

_ALL_INDEXED_LINES_SQL = f"({sql.INFRARED_INDEXED} UNION ALL {sql.OPTICAL_INDEXED})"


def _parse_survey_csvs(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_surveys(
        {
            survey: parse_csv_lines(
                load(spark, data_dir, f"{survey}_lines"), LAYOUTS[survey]
            )
            for survey in SURVEYS
        }
    )


def _load_legacy_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_surveys(
        {
            survey: inputs.load_legacy_release(spark, data_dir, survey)
            for survey in SURVEYS
        }
    )


def index_raw_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index both surveys' CSV files into ``(pix,phi,theta)`` text and read it back."""
    return ingest.index_raw_catalogs(
        spark,
        inputs.export_raw_releases(spark, data_dir),
        new_scratch_path(spark, "indexed"),
    ).rows


INDEX_RAW_CATALOGS_SQL = f"""
SELECT survey, pix, ra_deg * pi() / 180 AS phi, (90 - dec_deg) * pi() / 180 AS theta
FROM {sql.with_cell(f"{sql.CSV_LINES} WHERE {sql.VALID_POSITION}")}"""


def read_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both CSV layouts and save the valid lines as a single typed table."""
    valid_df = get_valid_lines(_parse_survey_csvs(spark, data_dir))
    catalog = valid_df.select(
        "survey", "line_id", "tag", "ra_deg", "dec_deg", "err_deg", "mag", "band"
    )
    return write_table(catalog, new_scratch_path(spark, "catalog"))


READ_CATALOG_CSV_SQL = f"""
SELECT survey, line_id, CASE WHEN survey = 'optical' THEN nullif({sql.trim_whitespace("fields[1]")}, '') END AS tag,
    ra_deg, dec_deg, err_deg, mag, CASE WHEN survey = 'optical' THEN nullif({sql.trim_whitespace("fields[6]")}, '') END AS band
FROM {sql.CSV_LINES} WHERE {sql.VALID_POSITION}"""


def validate_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the CSV lines that cannot be indexed, and return each with its rejection reason."""
    return ingest.validate_lines(
        _parse_survey_csvs(spark, data_dir), new_scratch_path(spark, "validation")
    ).rows.drop("raw_line")


VALIDATE_RAW_LINES_SQL = f"""
SELECT survey, line_id, file_name,
    CASE WHEN {sql.trim_whitespace("raw_line")} = '' THEN 'blank'
         WHEN len(fields) < if(survey = 'optical', 3, 2) THEN 'too_few_fields'
         WHEN ra_deg IS NULL OR dec_deg IS NULL THEN 'not_a_number' ELSE 'out_of_range' END AS reason
FROM {sql.CSV_LINES} WHERE {sql.VALID_POSITION} IS NOT TRUE"""


def read_indexed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both surveys' indexed text and save it as a single typed table with positions in degrees."""
    catalog = index.with_degrees(_load_legacy_releases(spark, data_dir)).drop(
        "phi", "theta"
    )
    return write_table(catalog, new_scratch_path(spark, "catalog"))


READ_INDEXED_TEXT_SQL = (
    f"SELECT survey, line_id, pix, ra_deg, dec_deg FROM {_ALL_INDEXED_LINES_SQL}"
)


def _round_trip_text(indexed_df: DataFrame, unit: str) -> DataFrame:
    output_dir = new_scratch_path(indexed_df.sparkSession, "export")
    indexed_text.write_indexed_text(indexed_df, output_dir, unit)
    return indexed_text.read_indexed_text(
        indexed_df.sparkSession, output_dir, unit, strict=False
    )


def export_indexed_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sources as ``(pix,ra,dec)`` text and read it back."""
    return _round_trip_text(
        index.with_pixel(inputs.sources(spark, data_dir)), "degrees"
    )


EXPORT_INDEXED_DEGREES_SQL = f"SELECT pix, ra_deg, dec_deg FROM {sql.SOURCES}"


def write_indexed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the detections as ``(pix,phi,theta)`` text, the input format of the file-based jobs, and read it back."""
    return _round_trip_text(
        index.index_catalog(
            index.filter_valid_positions(inputs.detections(spark, data_dir))
        ),
        "radians",
    )


WRITE_INDEXED_TEXT_SQL = f"""
SELECT pix, ra_deg * pi() / 180 AS phi, (90 - dec_deg) * pi() / 180 AS theta FROM {sql.DETECTION_ROWS}"""


def audit_stored_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indexed lines whose stored pixel disagrees with their coordinates, which would cause missed matches."""
    misindexed_df = index.find_misindexed_rows(_load_legacy_releases(spark, data_dir))
    return misindexed_df.selectExpr(
        "survey", "line_id", "pix AS stored_pix", "true_pix"
    )


AUDIT_STORED_INDEX_SQL = f"""
SELECT survey, line_id, pix AS stored_pix, true_pix
FROM {sql.with_cell(_ALL_INDEXED_LINES_SQL, name="true_pix", phi="phi", theta="theta")} WHERE pix <> true_pix"""
