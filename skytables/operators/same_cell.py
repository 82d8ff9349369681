"""Fast approximate cross-match: an equi-join of two indexed catalogs on ``pix``, followed by a distance filter.

Close pairs that straddle a cell boundary are missed. Use :mod:`skytables.operators.counterparts`
for a complete cross-match. Pair columns are named as in :mod:`skytables.operators.proximity`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skytables.functions import sphere
from skytables.functions.sphere import MATCH_RADIUS_DEG
from skytables.operators.index import with_source_id
from skytables.operators.proximity import rename_pair_sides
from skytables.plans.numbering import with_row_number
from skytables.plans.scratch import materialize, materialize_if_large
from skytables.plans.skew import balanced_join, lookup_join
from skytables.plans.stages import add_columns, aliased_columns, quoted

# Maps each metric to its formula and output unit. ``flat_angles`` reproduces legacy results, in which
# stored radians were passed to the flat-sky formula as if they were degrees.
_METRICS = {
    "flat": (sphere.small_angle_distance(), "deg"),
    "haversine": (sphere.haversine_distance(), "deg"),
    "flat_angles": (
        sphere.small_angle_distance("a_phi", "a_theta", "b_phi", "b_theta"),
        "rad",
    ),
}
METRICS = tuple(_METRICS)

_CONVERSIONS = {"deg": "degrees", "rad": "radians"}
_SOURCE_KEY = ["pix", "ra_deg", "dec_deg"]


def _get_metric(metric: str) -> tuple[str, str]:
    if metric not in _METRICS:
        raise ValueError(f"metric must be one of {METRICS}, got {metric!r}")
    return _METRICS[metric]


def candidate_pairs(a: DataFrame, b: DataFrame) -> DataFrame:
    """Join ``a`` and ``b`` on ``pix`` to produce all same-cell candidate pairs."""
    a, b = rename_pair_sides(a, b, ["pix"])
    return balanced_join(a, b, ["pix"])


def with_separation(
    pairs: DataFrame,
    metric: str = "flat",
    unit: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Add each pair's separation in ``deg`` or ``rad``, by default as ``sep_<unit>`` in the metric's native unit."""
    formula, native_unit = _get_metric(metric)
    unit = unit or native_unit
    if unit not in _CONVERSIONS:
        raise ValueError(f"unit must be one of {tuple(_CONVERSIONS)}, got {unit!r}")
    separation_expr = (
        formula if unit == native_unit else f"{_CONVERSIONS[unit]}({formula})"
    )
    return add_columns(pairs, **{name or f"sep_{unit}": separation_expr})


def filter_within_radius(
    pairs: DataFrame, radius: float, separation_col: str = "sep_deg"
) -> DataFrame:
    """Keep pairs whose separation is strictly less than ``radius``."""
    return pairs.filter(f"{separation_col} < {sphere.double(radius)}")


def match_catalogs(
    a: DataFrame, b: DataFrame, radius: float = MATCH_RADIUS_DEG, metric: str = "flat"
) -> DataFrame:
    """Return all same-cell pairs strictly closer than ``radius``, given in the metric's native unit."""
    _, unit = _get_metric(metric)
    return filter_within_radius(
        with_separation(candidate_pairs(a, b), metric), radius, f"sep_{unit}"
    )


def match_stats(
    a: DataFrame, b: DataFrame, radius_deg: float = MATCH_RADIUS_DEG
) -> DataFrame:
    """Return one row with the input counts ``n_a`` and ``n_b``, ``n_candidates`` and the flat-sky ``n_matches``."""
    a_sites = _deduplicate_to_sites(a)
    pairs = with_separation(candidate_pairs(a_sites, b.select(*_SOURCE_KEY)))
    counts = (
        pairs.selectExpr(
            "copies AS n_candidates",
            f"if(sep_deg < {sphere.double(radius_deg)}, copies, 0) AS n_matches",
        )
        .unionByName(a_sites.selectExpr("copies AS n_a"), allowMissingColumns=True)
        .unionByName(b.selectExpr("1L AS n_b"), allowMissingColumns=True)
    )
    return counts.agg(
        *aliased_columns(
            **{
                name: f"coalesce(sum({name}), 0L)"
                for name in ("n_a", "n_b", "n_candidates", "n_matches")
            }
        )
    )


def compare_catalogs(
    new: DataFrame, old: DataFrame, radius_deg: float = MATCH_RADIUS_DEG
) -> DataFrame:
    """Diff two catalogs. ``status`` is ``kept`` for flat-sky matches, and ``new`` or ``lost`` for unmatched rows.

    Position columns are ``new_ra``, ``new_dec``, ``old_ra`` and ``old_dec``. The cross-match runs only once.
    """
    new = new.select(*_SOURCE_KEY)
    old = old.select(*_SOURCE_KEY)
    columns = aliased_columns(
        status="'kept'",
        pix="pix",
        new_ra="a_ra",
        new_dec="a_dec",
        old_ra="b_ra",
        old_dec="b_dec",
    )
    matched = materialize(
        match_catalogs(new, old, radius_deg).select(*columns, "sep_deg")
    )
    diff = matched
    for catalog, side, status in ((new, "new", "new"), (old, "old", "lost")):
        join_keys = ["pix", f"{side}_ra", f"{side}_dec"]
        unmatched = lookup_join(
            catalog.toDF(*join_keys),
            matched.select(*join_keys).distinct(),
            join_keys,
            "left_anti",
        )
        diff = diff.unionByName(
            add_columns(unmatched, status=f"'{status}'"), allowMissingColumns=True
        )
    return diff


def match_report(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return each row of ``a`` with ``n_candidates`` and ``seps_rad``, their flat-sky separations in ascending order.

    Each row's separations are collected into one array, which must fit in memory. The text report from
    :func:`skytables.sources.matches.write_match_report` has no such limit.
    """
    return aggregate_report(report_entries(a, b))


def report_entries(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return flat report entries: per ``block``, a header with the ``row`` from ``a`` and one entry per ``sep_rad``."""
    blocks = materialize(with_source_id(a, "block"))
    pairs = with_separation(
        candidate_pairs(blocks.select("block", *_SOURCE_KEY), b.select(*_SOURCE_KEY)),
        unit="rad",
    )
    headers = blocks.selectExpr(
        "block", f"struct({', '.join(map(quoted, a.columns))}) AS row"
    )
    return headers.unionByName(
        pairs.select("block", "sep_rad"), allowMissingColumns=True
    )


def aggregate_report(entries: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`report_entries` into :func:`match_report` rows."""
    blocks = entries.groupBy("block").agg(
        *aliased_columns(
            row="first(row, true)", seps_rad="sort_array(collect_list(sep_rad))"
        )
    )
    return blocks.selectExpr(
        "row.*", "bigint(size(seps_rad)) AS n_candidates", "seps_rad"
    )


def sort_by_pixel(pairs: DataFrame, then_by: Sequence[str]) -> DataFrame:
    """Sort rows globally by ``pix`` and ``then_by``, adding a 1-based ``row_no``."""
    return with_row_number(pairs, ["pix", *then_by], "row_no", start=1)


def _deduplicate_to_sites(indexed: DataFrame) -> DataFrame:
    return materialize_if_large(
        indexed.groupBy(*_SOURCE_KEY).agg(*aliased_columns(copies="count(*)"))
    )
