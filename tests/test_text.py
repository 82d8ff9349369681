"""Tests for parsing and writing catalog text. All lines are synthetic, and many are deliberately malformed."""

import math
import re
from itertools import product

import numpy as np
import pytest

from skytables.functions import text
from skytables.operators.index import index_catalog, filter_valid_positions
from skytables.sources.indexed_text import (
    parse_indexed_lines,
    read_indexed_text,
    write_indexed_text,
)
from skytables.sources.lines import BadLineError
from skytables.sources.raw_csv import (
    LAYOUTS,
    CsvLayout,
    parse_csv_lines,
    read_catalog_csv,
)
from tests import brute_force as brute
from tests.compare import collect_rows

CSV_REASONS = {
    "t,10,20": None,
    '"t, +1.e1 ,\t-.5\r': None,
    "t,360,-90,x,y,z,a,b": None,
    "": "blank",
    " \t\r": "blank",
    "t,10": "too_few_fields",
    "# a comment": "too_few_fields",
    "tag,ra,dec": "not_a_number",
    "t,10,": "not_a_number",
    "t,NaN,1": "not_a_number",
    "t,Infinity,1": "not_a_number",
    "t,1d,1": "not_a_number",
    "t,0x1p3,1": "not_a_number",
    "t,１２,1": "not_a_number",
    "t,1,−1": "not_a_number",
    "t,1\x0b,1": "not_a_number",
    't,"1",1': "not_a_number",
    "t,360.0001,1": "out_of_range",
    "t,1,1e999": "out_of_range",
}

INDEXED_REASONS = {
    "(5,1.5,2.5)": None,
    "(+005,( 15e-1 ,2.5))\r": None,
    "5,1.5,2.5": None,
    "\r": "blank",
    "(5,1.5": "wrong_field_count",
    "(5,1.5,2.5,)": "wrong_field_count",
    "(5.0,1.5,2.5)": "not_a_number",
    "(99999999999999999999,1.5,2.5)": "not_a_number",
    "(-1,1.5,2.5)": "out_of_range",
    f"({12 * 4**15},1.5,2.5)": "out_of_range",
    "(5,6.3,2.5)": "out_of_range",
    "(5,1.5,3.15)": "out_of_range",
}


def test_number_parsing_matches_grammar_for_all_short_strings(spark):
    strings = [
        "".join(chars)
        for length in range(6)
        for chars in product("-+1.e \rd", repeat=length)
    ]
    decimal_re = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    integer_re = r"[+-]?[0-9]+"
    parsed_df = brute.table(spark, "t string", zip(strings)).selectExpr(
        text.parse_decimal("t"), text.parse_integer("t")
    )
    assert collect_rows(parsed_df) == [
        (
            float(s) if re.fullmatch(decimal_re, s.strip()) else None,
            int(s) if re.fullmatch(integer_re, s.strip()) else None,
        )
        for s in strings
    ]


def test_csv_rejection_reasons(spark):
    parsed_df = parse_csv_lines(
        brute.table(spark, "raw_line string", zip(CSV_REASONS)), LAYOUTS["optical"]
    )
    assert dict(collect_rows(parsed_df, "raw_line", "reason")) == CSV_REASONS


def test_missing_or_invalid_optional_csv_fields_become_null_without_rejection(spark):
    lines = [
        " J1\t,1,2,1e-5, 17.5 ,R \r",
        ",1,2,\\N,NaN, ,a remark, with commas",
        "J3,1,2\r",
    ]
    parsed_df = parse_csv_lines(
        brute.table(spark, "raw_line string", zip(lines)), LAYOUTS["optical"]
    )
    assert collect_rows(parsed_df, "tag", "err_deg", "mag", "band", "reason") == [
        ("J1", 1e-5, 17.5, "R", None),
        (None, None, None, None, None),
        ("J3", None, None, None, None),
    ]


def test_indexed_text_rejection_reasons(spark):
    parsed_df = parse_indexed_lines(
        brute.table(spark, "raw_line string", zip(INDEXED_REASONS))
    )
    assert dict(collect_rows(parsed_df, "raw_line", "reason")) == INDEXED_REASONS
    assert set(
        collect_rows(parsed_df.filter("reason IS NULL"), "pix", "phi", "theta")
    ) == {(5, 1.5, 2.5)}


def test_csv_reader_splits_only_on_line_feed_and_raises_in_strict_mode(spark, tmp_path):
    (tmp_path / "release.csv").write_bytes(b"ra,dec\r\n1,2\r\n3\r,4\n5,6")
    with pytest.raises(BadLineError, match="not_a_number.*release.csv"):
        read_catalog_csv(spark, str(tmp_path), CsvLayout(1, 2))
    lenient_df = read_catalog_csv(
        spark, str(tmp_path), CsvLayout(ra_field=2, dec_field=1), strict=False
    )
    assert collect_rows(lenient_df, "ra_deg", "dec_deg") == [(2, 1), (4, 3), (6, 5)]


@pytest.mark.parametrize(
    ("unit", "columns"),
    [("radians", ("phi", "theta")), ("degrees", ("ra_deg", "dec_deg"))],
)
def test_indexed_text_round_trip_is_lossless(spark, tmp_path, unit, columns):
    edge_cases = [
        (360, -90),
        (0, 90),
        (5e-324, 1e-300),
        (math.nextafter(360, 0), 0.1 + 0.2),
    ]
    points = np.vstack(
        [brute.sample_uniform_sky(np.random.default_rng(1), 500), edge_cases]
    )
    indexed_df = index_catalog(
        filter_valid_positions(brute.catalog(spark, "id", points))
    )
    write_indexed_text(indexed_df, str(tmp_path / "out"), unit)
    reloaded_df = read_indexed_text(spark, str(tmp_path / "out"), unit)
    assert sorted(collect_rows(reloaded_df)) == sorted(
        collect_rows(indexed_df, "pix", *columns)
    )
    written_bytes = b"".join(
        path.read_bytes() for path in (tmp_path / "out").glob("part-*")
    )
    assert written_bytes.count(b")\r\n") == written_bytes.count(b"\n") == len(points)
