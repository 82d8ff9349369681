"""Parse raw catalog releases: headerless CSV with no quoting, in which every comma is a delimiter."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from skytables.functions import sphere, text
from skytables.plans.stages import add_columns, derive_columns
from skytables.sources.lines import get_valid_lines, read_lines, require_valid_lines


@dataclass(frozen=True)
class CsvLayout:
    """The 1-based field positions of a catalog release.

    ``numbers`` and ``texts`` map additional column names to field positions. These fields never invalidate
    a line; missing or malformed values become null.
    """

    ra_field: int
    dec_field: int
    numbers: Mapping[str, int] = field(default_factory=dict)
    texts: Mapping[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if min(self.fields) < 1:
            raise ValueError("fields count from 1")

    @property
    def fields(self) -> list[int]:
        """The positions of all fields that are read."""
        return [
            self.ra_field,
            self.dec_field,
            *self.numbers.values(),
            *self.texts.values(),
        ]


LAYOUTS = {
    "infrared": CsvLayout(1, 2, numbers={"err_deg": 3, "mag": 4}),
    "optical": CsvLayout(
        2, 3, numbers={"err_deg": 4, "mag": 5}, texts={"tag": 1, "band": 6}
    ),
}


def _field_sql(position: int) -> str:
    return f"get(_fields, {position - 1})"


def parse_csv_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse lines into ``ra_deg``, ``dec_deg``, the layout's additional columns and ``reason`` (null for valid lines).

    The reason is the first of ``blank``, ``too_few_fields``, ``not_a_number`` and ``out_of_range`` that applies.
    """
    split_df = add_columns(
        lines, _fields=f"split(raw_line, ',', {max(layout.fields) + 1})"
    )
    coordinates_df = derive_columns(
        split_df,
        [],
        ra_deg=text.parse_decimal(_field_sql(layout.ra_field)),
        dec_deg=text.parse_decimal(_field_sql(layout.dec_field)),
    )
    return add_columns(
        coordinates_df,
        **{
            name: text.parse_decimal(_field_sql(position))
            for name, position in layout.numbers.items()
        },
        **{
            name: text.trim_to_null(_field_sql(position))
            for name, position in layout.texts.items()
        },
        reason=f"""CASE WHEN {sphere.is_valid_position()} THEN NULL
                        WHEN {text.trim_to_null("raw_line")} IS NULL THEN 'blank'
                        WHEN size(_fields) < {max(layout.ra_field, layout.dec_field)} THEN 'too_few_fields'
                        WHEN ra_deg IS NULL OR dec_deg IS NULL THEN 'not_a_number'
                        ELSE 'out_of_range' END""",
    ).drop("_fields")


def read_catalog_csv(
    spark: SparkSession, path: str, layout: CsvLayout, strict: bool = True
) -> DataFrame:
    """Read a typed catalog from raw CSV files. Invalid lines raise an error if ``strict`` and are dropped otherwise."""
    parsed_df = parse_csv_lines(read_lines(spark, path), layout)
    if strict:
        require_valid_lines(parsed_df)
    return get_valid_lines(parsed_df)
