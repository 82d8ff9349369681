"""Declination zone grid for rewriting a distance join as an equi-join.

Based on Gray, Nieto-Santisteban and Szalay, "The Zones Algorithm" (2007). Level L divides the sky into 2^L
zones of equal height, and each zone into roughly square right-ascension bins. Unlike HEALPix, the grid
needs only simple arithmetic to find the boxes that overlap a circle, including at RA 0 and the poles.
A level may be an integer or a column. Keys from different levels never collide.
"""

from __future__ import annotations

import math

MAX_LEVEL = 30


def level_for_height(height_deg: float) -> int:
    """Return the finest level with a zone height of at least ``height_deg``."""
    return min(MAX_LEVEL, max(0, math.floor(math.log2(180 / height_deg))))


def level_for_height_expr(height_deg: str, stride: int) -> str:
    """Return the SQL equivalent of :func:`level_for_height`, rounded down to a multiple of ``stride``."""
    finest_level = (
        f"greatest(0D, log2(180D / greatest({height_deg}, 180D / {2**MAX_LEVEL}D)))"
    )
    return f"int(floor({finest_level} / {stride}D) * {stride})"


def zone(dec: str, level: int | str) -> str:
    """Return SQL for the zone index of a declination. Values beyond a pole are clamped to the polar zone."""
    n_zones = f"shiftleft(1L, {level})"
    return (
        f"least(greatest(floor(({dec} + 90D) / 180D * {n_zones}), 0L), {n_zones} - 1)"
    )


def bin_count(zone_idx: str, level: int | str) -> str:
    """Return SQL for the number of bins in a zone. Integer arithmetic keeps the result platform-independent."""
    return f"(4 * least({zone_idx}, shiftleft(1L, {level}) - 1 - {zone_idx}) + 1)"


def ra_bin(ra: str, n_bins: str) -> str:
    """Return SQL for the bin index of a right ascension, without wrapping at 360 degrees."""
    return f"floor(({ra}) / 360D * {n_bins})"


def box_key(zone_idx: str, bin_idx: str, level: int | str) -> str:
    """Return SQL for a box's join key: a long packing a level marker bit, the zone and the wrapped bin."""
    return f"(shiftleft(shiftleft(1L, {level}) + {zone_idx}, {level} + 1) + pmod({bin_idx}, {bin_count(zone_idx, level)}))"


def pad_radius(radius_deg: str) -> str:
    """Return SQL that pads a radius to absorb floating-point error in the box arithmetic."""
    return f"({radius_deg} * 1.000001D + 1E-11D)"


def ra_half_width(dec: str, radius_deg: str) -> str:
    """Return SQL for half the right-ascension extent of a circle, or 180 if it covers a pole."""
    half_width = (
        f"degrees(asin(least(1D, sin(radians({radius_deg})) / cos(radians({dec})))))"
    )
    return f"if(abs({dec}) + {radius_deg} >= 90D, 180D, {half_width})"


def overlapping_zones(dec: str, radius_deg: str, level: int | str) -> str:
    """Return a SQL generator that emits one row per zone overlapping a circle."""
    return f"explode(sequence({zone(f'{dec} - {radius_deg}', level)}, {zone(f'{dec} + {radius_deg}', level)}))"


def overlapping_bins(ra: str, half_width: str, zone_idx: str, level: int | str) -> str:
    """Return a SQL generator for the bins of a zone that overlap a circle, with no duplicates after wrapping."""
    n_bins = bin_count(zone_idx, level)
    first_bin = ra_bin(f"{ra} - {half_width}", n_bins)
    return f"explode(sequence({first_bin}, least({ra_bin(f'{ra} + {half_width}', n_bins)}, {first_bin} + {n_bins} - 1)))"
