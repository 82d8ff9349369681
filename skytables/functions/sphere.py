"""Positions and distances on the celestial sphere. Angles are in degrees unless a name indicates otherwise."""

from __future__ import annotations

import math

ARCSEC_PER_DEG = 3600
ARCSEC = 1 / ARCSEC_PER_DEG

# Default match radius: 1/8 arcsecond.
MATCH_RADIUS_DEG = 0.000034722


def double(value: float) -> str:
    """Format a value as a double literal; a bare ``0.5`` would be a decimal in Spark SQL."""
    if not math.isfinite(value):
        raise ValueError(f"expected a finite number, got {value}")
    return f"{float(value)!r}D"


def is_valid_position(ra: str = "ra_deg", dec: str = "dec_deg") -> str:
    """Test whether RA and Dec are in range. Spark sorts NaN above every number, so NaN is rejected too."""
    return f"({ra} >= 0D AND {ra} <= 360D AND {dec} >= -90D AND {dec} <= 90D)"


def is_finite(value: str) -> str:
    """Test whether a number is neither NaN nor infinite."""
    return f"(abs({value}) < double('Infinity'))"


def phi(ra: str) -> str:
    """Convert right ascension to longitude in radians."""
    return f"({ra} * pi() / 180D)"


def theta(dec: str) -> str:
    """Convert declination to colatitude in radians (0 at the north pole)."""
    return f"((90D - {dec}) * pi() / 180D)"


def right_ascension(phi_rad: str) -> str:
    """Convert longitude to right ascension; the inverse of :func:`phi`."""
    return f"({phi_rad} * 180D / pi())"


def declination(theta_rad: str) -> str:
    """Convert colatitude to declination; the inverse of :func:`theta`."""
    return f"(90D - {theta_rad} * 180D / pi())"


def canonical_ra(ra: str = "ra_deg", dec: str = "dec_deg") -> str:
    """Normalize right ascension to 0 at RA 360 and at the poles, so each position has one representation."""
    return f"if({ra} = 360D OR abs({dec}) = 90D, 0D, {ra})"


def small_angle_distance(
    a_ra: str = "a_ra", a_dec: str = "a_dec", b_ra: str = "b_ra", b_dec: str = "b_dec"
) -> str:
    """Return the small-angle distance. It does not wrap at RA 360 and is inaccurate near the poles."""
    east = f"({a_ra} - {b_ra}) * cos(radians(({a_dec} + {b_dec}) / 2D))"
    return f"sqrt(pow({east}, 2D) + pow({a_dec} - {b_dec}, 2D))"


def haversine_distance(
    a_ra: str = "a_ra", a_dec: str = "a_dec", b_ra: str = "b_ra", b_dec: str = "b_dec"
) -> str:
    """Return the haversine distance, which is bit-for-bit symmetric and accurate at very small separations.

    Equivalent coordinates (RA 0 or 360, or any RA at a pole) give identical results, so ties are preserved.
    """
    delta_ra = f"abs(if({a_ra} = 360D, 0D, {a_ra}) - if({b_ra} = 360D, 0D, {b_ra}))"
    cos_dec_product = f"if(abs({a_dec}) = 90D OR abs({b_dec}) = 90D, 0D, cos(radians({a_dec})) * cos(radians({b_dec})))"
    dec_term = f"pow(sin(radians({a_dec} - {b_dec}) / 2D), 2D)"
    ra_term = f"{cos_dec_product} * pow(sin(radians(least({delta_ra}, 360D - {delta_ra})) / 2D), 2D)"
    return f"nanvl(degrees(2D * asin(sqrt({dec_term} + {ra_term}))), 180D)"


def east_offset(a_ra: str = "a_ra", a_dec: str = "a_dec", b_ra: str = "b_ra") -> str:
    """Return the eastward offset from a to b, handling wraparound at RA 0."""
    delta_ra = f"({b_ra} - {a_ra})"
    wrapped = f"CASE WHEN {delta_ra} >= 180D THEN {delta_ra} - 360D WHEN {delta_ra} < -180D THEN {delta_ra} + 360D ELSE {delta_ra} END"
    return f"({wrapped} * cos(radians({a_dec})))"


def bearing(a_ra: str, a_dec: str, b_ra: str, b_dec: str) -> str:
    """Return the bearing from a to b in radians, measured east of north."""
    delta_ra = f"radians({b_ra} - {a_ra})"
    a_lat = f"radians({a_dec})"
    b_lat = f"radians({b_dec})"
    return f"atan2(sin({delta_ra}) * cos({b_lat}), cos({a_lat}) * sin({b_lat}) - sin({a_lat}) * cos({b_lat}) * cos({delta_ra}))"


def vector_to_radec(x: str, y: str, z: str) -> dict[str, str]:
    """Convert a vector of any magnitude to ``ra_deg`` and ``dec_deg``."""
    return {
        "ra_deg": f"pmod(degrees(atan2({y}, {x})), 360D)",
        "dec_deg": f"degrees(atan2({z}, hypot({x}, {y})))",
    }


def unit_vector(ra: str = "ra_deg", dec: str = "dec_deg") -> dict[str, str]:
    """Return the ``x``, ``y`` and ``z`` components of a position's unit vector."""
    return {
        "x": f"cos(radians({dec})) * cos(radians({ra}))",
        "y": f"cos(radians({dec})) * sin(radians({ra}))",
        "z": f"sin(radians({dec}))",
    }


def offset_unit_vector(
    ra: str, dec: str, bearing_deg: str, distance_deg: str
) -> dict[str, str]:
    """Return the :func:`unit_vector` at a distance and bearing from a position. At a pole, north follows the RA meridian."""
    ra, dec, bearing, distance = (
        f"radians({angle})" for angle in (ra, dec, bearing_deg, distance_deg)
    )
    north = f"sin({distance}) * cos({bearing})"
    east = f"sin({distance}) * sin({bearing})"
    radial = f"(cos({distance}) * cos({dec}) - {north} * sin({dec}))"
    return {
        "x": f"({radial} * cos({ra}) - {east} * sin({ra}))",
        "y": f"({radial} * sin({ra}) + {east} * cos({ra}))",
        "z": f"(cos({distance}) * sin({dec}) + {north} * cos({dec}))",
    }


def chord_length(angle_deg: float) -> float:
    """Return the Euclidean distance between two unit vectors separated by ``angle_deg``."""
    return 2 * math.sin(math.radians(min(angle_deg, 180)) / 2)


def bin_index(value: str, edges: list[float]) -> str:
    """Return a value's bin index: the number of ascending ``edges`` less than or equal to it."""
    return "(" + " + ".join(f"int({value} >= {double(edge)})" for edge in edges) + ")"
