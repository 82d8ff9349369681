"""Helpers that load and export the standard tables as query inputs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skytables.jobs.ingest import RawRelease
from skytables.operators.coverage import valid_cells
from skytables.plans.scratch import new_scratch_path
from skytables.plans.tasks import run_concurrently
from skytables.sources.indexed_text import IndexedText, parse_indexed_lines
from skytables.sources.lines import get_valid_lines, unpack_lines
from skytables.sources.raw_csv import LAYOUTS
from skytables.sources.tables import load

SURVEYS = ("infrared", "optical")


def sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current infrared catalog."""
    return load(spark, data_dir, "infrared_sources")


def detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the optical detections as delivered."""
    return load(spark, data_dir, "optical_detections")


def load_catalogs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the infrared sources and the optical detections."""
    return sources(spark, data_dir), detections(spark, data_dir)


def load_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid cells of the user-defined sky regions."""
    return valid_cells(load(spark, data_dir, "region_cells"))


def load_legacy_release(spark: SparkSession, data_dir: str, survey: str) -> DataFrame:
    """Parse a survey's indexed text and return the valid lines with their ``line_id``."""
    return get_valid_lines(
        parse_indexed_lines(load(spark, data_dir, f"{survey}_indexed"))
    ).drop("file_name")


def export_text_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[str]:
    """Export tables of raw lines to text files, for jobs that require file input."""
    export_tasks = (
        partial(
            unpack_lines, load(spark, data_dir, name), new_scratch_path(spark, name)
        )
        for name in tables
    )
    return run_concurrently(spark, *export_tasks)


def export_indexed_texts(
    spark: SparkSession, data_dir: str, surveys: Sequence[str] = SURVEYS
) -> list[IndexedText]:
    """Export each survey's legacy release as indexed text files."""
    output_dirs = export_text_tables(
        spark, data_dir, *(f"{survey}_indexed" for survey in surveys)
    )
    return [IndexedText.at(spark, output_dir) for output_dir in output_dirs]


def export_raw_releases(
    spark: SparkSession, data_dir: str, surveys: Sequence[str] = SURVEYS
) -> list[RawRelease]:
    """Export each survey's raw lines as CSV files."""
    output_dirs = export_text_tables(
        spark, data_dir, *(f"{survey}_lines" for survey in surveys)
    )
    return [
        RawRelease(survey, output_dir, LAYOUTS[survey])
        for survey, output_dir in zip(surveys, output_dirs)
    ]
