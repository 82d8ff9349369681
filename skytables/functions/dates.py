"""Time arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MICROS_PER_YEAR = int(365.25 * MICROS_PER_DAY)


def period_number(timestamp: str, period_micros: int) -> str:
    """Return the number of whole periods between the Unix epoch and a timestamp."""
    micros = f"unix_micros({timestamp})"
    return f"(({micros} - pmod({micros}, {period_micros}L)) DIV {period_micros}L)"


def utc_date(timestamp: str) -> str:
    """Return the UTC calendar date of a timestamp."""
    return f"date_from_unix_date(int({period_number(timestamp, MICROS_PER_DAY)}))"


def month_number(date: str) -> str:
    """Return a date's month as a yyyyMM integer, such as 202301, for readable partition directory names."""
    return f"(year({date}) * 100 + month({date}))"


def julian_years(timestamp: str) -> str:
    """Return the time since the Unix epoch in Julian years (365.25 days)."""
    return f"(unix_micros({timestamp}) / {MICROS_PER_YEAR}D)"
