"""Read lines from text files and split parser output into valid and invalid lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from skytables.plans.scratch import materialize_if_large
from skytables.plans.stages import aliased_columns

CRLF = "\r\n"


class BadLineError(ValueError):
    """Raised when a line cannot be parsed in strict mode."""


@dataclass(frozen=True)
class LineCounts:
    """Counts of the valid and quarantined lines in an input."""

    n_good: int
    n_bad: int


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read LF or CRLF text files into ``file_name`` and ``raw_line`` columns."""
    return read_lines_with_reader(spark.read, path)


def read_lines_with_reader(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read lines delimited by line feeds only. Carriage returns stay in the text and count as whitespace."""
    lines = reader.schema("raw_line string").text(path, lineSep="\n")
    file_name_expr = (
        "string(file_name)" if "file_name" in lines.columns else "_metadata.file_name"
    )
    return lines.selectExpr(f"{file_name_expr} AS file_name", "raw_line")


def unpack_lines(lines: DataFrame, path: str) -> str:
    """Write a table of archived lines back to text files and return the output directory.

    Each archived file becomes a ``file_name=<name>`` partition, so its lines keep their original file name on read.
    """
    lines.select("file_name", "raw_line").write.partitionBy("file_name").text(path)
    return path


def materialize_parsed_lines(parsed_df: DataFrame) -> DataFrame:
    """Materialize large parser output for reuse, since parsing is far more expensive than Parquet I/O.

    Only invalid lines retain their raw text.
    """
    return materialize_if_large(
        parsed_df.withColumn("raw_line", F.expr("nvl2(reason, raw_line, NULL)"))
    )


def get_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed rows that have no rejection ``reason``, without their raw text."""
    return parsed_df.filter("reason IS NULL").drop("reason", "raw_line")


def get_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the provenance columns, raw text and rejection ``reason`` of each invalid line."""
    return parsed_df.filter("reason IS NOT NULL").select(
        *get_provenance_columns(parsed_df), "raw_line", "reason"
    )


def get_provenance_columns(lines: DataFrame) -> list[str]:
    """Return the names of the columns in ``lines`` that identify a line's origin."""
    return [
        name for name in ("survey", "line_id", "file_name") if name in lines.columns
    ]


def require_valid_lines(parsed_df: DataFrame) -> None:
    """Raise :class:`BadLineError` if any line is invalid."""
    for line in get_invalid_lines(parsed_df).take(1):
        raise BadLineError(
            f"{line.reason}: {line.raw_line!r} in {line.asDict().get('file_name', 'the input')}"
        )


def quarantine_invalid_lines(
    parsed_df: DataFrame, path: str, strict: bool = False, mode: str = "error"
) -> LineCounts:
    """Write invalid lines to a quarantine table and return the valid and invalid counts.

    In strict mode, an invalid line fails the job before the table is written.
    """
    if strict:
        require_valid_lines(parsed_df)
    observation = Observation()
    observed_df = parsed_df.observe(
        observation,
        *aliased_columns(n_good="count_if(reason IS NULL)", n_bad="count(reason)"),
    )
    get_invalid_lines(observed_df).write.parquet(path, mode=mode)
    return LineCounts(**observation.get)
