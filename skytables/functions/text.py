"""Strict parsing and lossless formatting of numbers in catalog text."""

from __future__ import annotations

# Allowed characters for whitespace, integers and decimals. The cast validates the syntax, but on its
# own it would also accept NaN, Infinity, hexadecimal digits, suffixes such as "1d" and control characters.
WHITE_SPACE = r" \t\r\n"
INTEGER_CHARACTERS = "-+0123456789"
DECIMAL_CHARACTERS = "-+0123456789.eE"


def _parse(text: str, allowed_chars: str, sql_type: str) -> str:
    return rf"if({text} RLIKE r'\A[{allowed_chars}{WHITE_SPACE}]*\z', try_cast({text} AS {sql_type}), NULL)"


def parse_decimal(text: str) -> str:
    """Parse an ASCII decimal with optional sign, exponent and padding as a double. Return null if invalid."""
    return _parse(text, DECIMAL_CHARACTERS, "DOUBLE")


def parse_integer(text: str) -> str:
    """Parse an ASCII integer as a long. Return null if it is invalid or overflows."""
    return _parse(text, INTEGER_CHARACTERS, "BIGINT")


def trim_to_null(text: str) -> str:
    """Trim surrounding whitespace, returning null if the result is empty."""
    return f"nullif(btrim({text}, '{WHITE_SPACE}'), '')"


def format_tuple(*values: str) -> str:
    """Format values as ``(a,b,c)``. Doubles keep enough digits to round-trip exactly."""
    return f"concat('(', concat_ws(',', {', '.join(f'string({value})' for value in values)}), ')')"
