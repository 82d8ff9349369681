"""Read and write indexed text: one ``(pix,phi,theta)`` or ``(pix,ra,dec)`` line per source.

Parentheses are ignored, so the nested form ``(pix,(phi,theta))`` parses identically. The lines do not
include their unit or index order, so both are stored in a manifest next to the data directory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skytables.functions import healpix, sphere, text
from skytables.functions.healpix import INDEX_ORDER
from skytables.plans.stages import add_columns, derive_columns
from skytables.sources import files
from skytables.sources.lines import (
    CRLF,
    get_valid_lines,
    read_lines,
    require_valid_lines,
)

# Maps each unit to its two coordinate columns and the SQL predicate that checks their ranges.
_COORDINATES = {
    "radians": (
        "phi",
        "theta",
        "(phi >= 0D AND phi <= 2D * pi() AND theta >= 0D AND theta <= pi())",
    ),
    "degrees": ("ra_deg", "dec_deg", sphere.is_valid_position()),
}
UNITS = tuple(_COORDINATES)


@dataclass(frozen=True)
class IndexedText:
    """An indexed text dataset, with its coordinate unit and the HEALPix order of its ``pix`` values."""

    spark: SparkSession
    path: str
    unit: str
    order: int

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        path: str,
        unit: str | None = None,
        order: int | None = None,
    ) -> IndexedText:
        """Open a dataset, taking unspecified settings from its manifest and rejecting any that conflict with it.

        Without a manifest, the defaults are radians and order 15.
        """
        explicit_settings = {
            name: value
            for name, value in (("unit", unit), ("order", order))
            if value is not None
        }
        manifest = files.read_manifest(spark, path) or {}
        if manifest and not explicit_settings.items() <= manifest.items():
            raise ValueError(
                f"{path} was written with {manifest} and cannot be read with {explicit_settings}"
            )
        settings = (
            {"unit": "radians", "order": INDEX_ORDER} | manifest | explicit_settings
        )
        _get_coordinate_spec(settings["unit"])
        healpix.check_orders(settings["order"])
        return cls(spark, path, settings["unit"], settings["order"])

    def parsed(self) -> DataFrame:
        """Read all lines and parse them with :func:`parse_indexed_lines`."""
        return parse_indexed_lines(
            read_lines(self.spark, self.path), self.unit, self.order
        )

    def check_layout(self, order: int) -> None:
        """Raise ``ValueError`` if the layout ``order`` is finer than the dataset's index order."""
        if order > self.order:
            raise ValueError(
                f"a layout of order {order} is finer than the order-{self.order} index of {self.path}"
            )


def format_indexed_line(unit: str) -> str:
    """Return a SQL expression that formats ``pix`` and the coordinates in ``unit`` as a line of text."""
    return text.format_tuple("pix", *_get_coordinate_spec(unit)[:2])


def _get_coordinate_spec(unit: str) -> tuple[str, str, str]:
    if unit not in _COORDINATES:
        raise ValueError(f"unit must be one of {UNITS}, got {unit!r}")
    return _COORDINATES[unit]


def parse_indexed_lines(
    lines: DataFrame, unit: str = "radians", order: int = INDEX_ORDER
) -> DataFrame:
    """Parse lines into ``pix``, two coordinate columns and a rejection ``reason``, which is null for valid lines.

    The reason is the first of ``blank``, ``wrong_field_count``, ``not_a_number`` and ``out_of_range``
    that applies. The stored ``pix`` is not validated against the coordinates.
    """
    first_col, second_col, is_valid_position = _get_coordinate_spec(unit)
    parsed_df = derive_columns(
        lines,
        [{"_fields": "split(replace(replace(raw_line, '('), ')'), ',', 4)"}],
        _n_fields="size(_fields)",
        pix=text.parse_integer("get(_fields, 0)"),
        **{
            first_col: text.parse_decimal("get(_fields, 1)"),
            second_col: text.parse_decimal("get(_fields, 2)"),
        },
    )
    reason = f"""CASE WHEN _n_fields = 3 AND pix >= 0 AND pix < {healpix.cell_count(order)} AND {is_valid_position} THEN NULL
                      WHEN {text.trim_to_null("raw_line")} IS NULL THEN 'blank'
                      WHEN _n_fields != 3 THEN 'wrong_field_count'
                      WHEN pix IS NULL OR {first_col} IS NULL OR {second_col} IS NULL THEN 'not_a_number'
                      ELSE 'out_of_range' END"""
    return add_columns(parsed_df, reason=reason).drop("_n_fields")


def read_indexed_text(
    spark: SparkSession,
    path: str,
    unit: str | None = None,
    order: int | None = None,
    strict: bool = True,
) -> DataFrame:
    """Read a catalog from indexed text files. Invalid lines raise an error if ``strict`` and are dropped otherwise."""
    parsed_df = IndexedText.at(spark, path, unit, order).parsed()
    if strict:
        require_valid_lines(parsed_df)
    return get_valid_lines(parsed_df).drop("file_name")


def write_indexed_text(
    indexed_df: DataFrame,
    path: str,
    unit: str = "radians",
    mode: str = "error",
    order: int = INDEX_ORDER,
) -> IndexedText:
    """Write ``pix`` (at ``order``) and the coordinates in ``unit`` as CRLF lines that round-trip without precision loss."""
    lines = indexed_df.selectExpr(format_indexed_line(unit))
    with files.recording(indexed_df.sparkSession, path, mode, unit=unit, order=order):
        lines.write.mode(mode).text(path, lineSep=CRLF)
    return IndexedText(indexed_df.sparkSession, path, unit, order)
