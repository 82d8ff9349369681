"""Shared batch job utilities: the result type, input ingestion and quarantining of invalid rows."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skytables.operators.index import (
    filter_invalid_positions,
    with_angles,
    with_degrees,
)
from skytables.plans.tasks import run_concurrently
from skytables.sources import files
from skytables.sources.indexed_text import IndexedText
from skytables.sources.lines import (
    get_valid_lines,
    materialize_parsed_lines,
    read_lines,
    quarantine_invalid_lines,
)
from skytables.sources.raw_csv import CsvLayout, parse_csv_lines

OVERWRITE_MODE = "overwrite"

# Partition value for rows without a valid position.
INVALID_CELL = -1

Report = dict[str, Any]


@dataclass(frozen=True)
class JobResult:
    """A job's main output and the metrics written to ``report.json``."""

    rows: DataFrame
    report: Report


def finalize_job(output: str, df: DataFrame, **report: Any) -> JobResult:
    """Write ``report.json`` for a completed job and return its result."""
    files.write_json(df.sparkSession, files.join(output, "report.json"), report)
    return JobResult(df, report)


def ingest_csv(
    spark: SparkSession,
    path: str,
    layout: CsvLayout,
    output: str,
    name: str,
    strict: bool,
) -> tuple[DataFrame, Report]:
    """Return positions and line counts from raw CSV files. Quarantine invalid lines in ``rejected/<name>``."""
    position_layout = CsvLayout(layout.ra_field, layout.dec_field)
    return _quarantine_bad_lines(
        parse_csv_lines(read_lines(spark, path), position_layout), output, name, strict
    )


def take_in_indexed(
    text: IndexedText, output: str, name: str, strict: bool
) -> tuple[DataFrame, Report]:
    """Return valid rows in their input unit, plus line counts. Quarantine invalid lines in ``rejected/<name>``."""
    return _quarantine_bad_lines(text.parsed(), output, name, strict)


def ingest_match_inputs(
    output: str, strict: bool, **inputs: IndexedText
) -> tuple[list[DataFrame], Report]:
    """Return each input's valid rows in radians and degrees, plus line counts. Index orders must match."""
    if len({text.order for text in inputs.values()}) > 1:
        raise ValueError(
            f"cells of different orders cannot match, got {[text.order for text in inputs.values()]}"
        )
    spark = next(iter(inputs.values())).spark
    results = run_concurrently(
        spark,
        *(
            partial(take_in_indexed, text, output, name, strict)
            for name, text in inputs.items()
        ),
    )
    return [with_radians_and_degrees(df) for df, _ in results], {
        name: counts for name, (_, counts) in zip(inputs, results)
    }


def with_radians_and_degrees(df: DataFrame) -> DataFrame:
    """Return ``pix`` and the coordinates in both radians and degrees, preserving the input coordinate values."""
    converted_df = with_degrees(df) if "phi" in df.columns else with_angles(df)
    return converted_df.select("pix", "phi", "theta", "ra_deg", "dec_deg")


def quarantine_invalid_positions(catalog: DataFrame, output: str, name: str) -> None:
    """Write rows without a valid position to ``rejected/<name>``."""
    filter_invalid_positions(catalog).write.parquet(
        files.join(output, "rejected", name), mode=OVERWRITE_MODE
    )


def _quarantine_bad_lines(
    parsed_df: DataFrame, output: str, name: str, strict: bool
) -> tuple[DataFrame, Report]:
    parsed_df = materialize_parsed_lines(parsed_df)
    counts = quarantine_invalid_lines(
        parsed_df, files.join(output, "rejected", name), strict, OVERWRITE_MODE
    )
    return get_valid_lines(parsed_df).drop("file_name"), asdict(counts)
