"""Write same-cell matches and the per-source distance report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytables.functions import text
from skytables.sources.lines import CRLF
from skytables.sources.tables import write_table

MATCH_FORMATS = ("parquet", "text")

_TEXT_SCHEMA = (
    "pix long, sep_deg double, a_ra double, a_dec double, b_ra double, b_dec double"
)


def write_matches(
    matches: DataFrame, path: str, file_format: str = "parquet", mode: str = "error"
) -> DataFrame:
    """Write matches, then read them back.

    Parquet output keeps every column. Text output has one ``(pix,(sep_deg,((a_ra,a_dec),(b_ra,b_dec))))`` per line.
    """
    if file_format == "parquet":
        return write_table(matches, path, mode)
    if file_format == "text":
        positions_expr = text.format_tuple(
            text.format_tuple("a_ra", "a_dec"), text.format_tuple("b_ra", "b_dec")
        )
        matches.selectExpr(
            text.format_tuple("pix", text.format_tuple("sep_deg", positions_expr))
        ).write.mode(mode).text(path)
        return read_match_text(matches.sparkSession, path)
    raise ValueError(f"file_format must be one of {MATCH_FORMATS}, got {file_format!r}")


def read_match_text(spark: SparkSession, path: str) -> DataFrame:
    """Read matches from text files, failing on malformed lines."""
    fields = f"from_csv(translate(value, '()', ''), '{_TEXT_SCHEMA}', map('mode', 'FAILFAST'))"
    return spark.read.text(path).selectExpr(f"inline(array({fields}))")


def write_match_report(entries: DataFrame, path: str, mode: str = "error") -> None:
    """Write report entries as CRLF blocks: a ``== (pix,phi,theta)`` header, then the ascending distances in radians.

    Blocks are kept contiguous by sorting their lines rather than collecting them, so a block need not fit in memory.
    """
    header_expr = (
        f"concat('== ', {text.format_tuple('row.pix', 'row.phi', 'row.theta')})"
    )
    sorted_df = entries.repartition("block").sortWithinPartitions("block", "sep_rad")
    sorted_df.selectExpr(f"coalesce(string(sep_rad), {header_expr})").write.mode(
        mode
    ).text(path, lineSep=CRLF)
