"""Distance joins that find all pairs, including those across cell boundaries, RA 0 and the poles.

One side is keyed by its containing box in the zone grid, and the other is replicated to every box its search circle
overlaps. This makes the join an equi-join in which each pair appears in exactly one box.

Output positions are named ``a_ra``, ``a_dec``, ``b_ra`` and ``b_dec``. Other columns keep their names, except that
columns present on both sides are prefixed with ``a_`` or ``b_``. Fixed-radius joins also return the ``box`` of the
b row. Grouping by it and all of b's columns requires no additional shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytables.functions import sphere, zones
from skytables.operators.index import filter_valid_positions
from skytables.plans.scratch import materialize_if_large
from skytables.plans.sizing import broadcast_limit_bytes
from skytables.plans.skew import (
    balanced_join,
    colocated_join,
    repartition_by_join_cost,
    lookup_join,
)
from skytables.plans.stages import (
    add_columns,
    derive_columns,
    explode_values_sql,
    aliased_columns,
    quoted,
)
from skytables.plans.tasks import run_concurrently

# Boxes of this height contain few objects even in dense fields, and small circles rarely cross their boundaries.
_PREFERRED_BOX_HEIGHT_DEG = 4 * sphere.ARCSEC

# Variable-radius joins use every third grid level, since points are replicated once per level in use.
# Box height is then between 0.5 and 4 times the radius.
_LEVEL_STRIDE = 3

# Grid level of the coarse index (about 65,000 boxes) that records which levels each sky area needs.
_AREA_LEVEL = 8

# Estimated broadcast size of a circle: one narrow numeric row for each of several boxes.
_BROADCAST_BYTES_PER_CIRCLE = 320

# Minimum height of a stored box in margin widths, which limits replication overhead to about 25%.
_MARGINS_PER_BOX = 16

_POSITION_NAMES = {"ra_deg": "ra", "dec_deg": "dec"}


def rename_pair_sides(
    a: DataFrame, b: DataFrame, keys: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Rename position and shared columns to their ``a_`` and ``b_`` pair names, excluding the join ``keys``."""
    base_names = {
        name: name for name in set(a.columns) & set(b.columns) - set(keys)
    } | _POSITION_NAMES
    return (
        a.withColumnsRenamed(
            {name: f"a_{base_name}" for name, base_name in base_names.items()}
        ),
        b.withColumnsRenamed(
            {name: f"b_{base_name}" for name, base_name in base_names.items()}
        ),
    )


def select_positions(catalog: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and the coordinates from rows with a valid position."""
    return filter_valid_positions(catalog).select(*columns, "ra_deg", "dec_deg")


def normalise_positions(catalog: DataFrame, id_col: str) -> DataFrame:
    """Return the ``id`` and position of valid rows, with canonical coordinates at RA 0 and the poles."""
    return filter_valid_positions(catalog).selectExpr(
        f"{quoted(id_col)} AS id", f"{sphere.canonical_ra()} AS ra_deg", "dec_deg"
    )


def deduplicate_to_sites(
    catalog: DataFrame, id_col: str = "source_id", carry: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by valid position, keeping the smallest id, that row's ``carry`` columns and a ``copies`` count.

    Rows at the same position (a site) have the same matches, so matching sites avoids redundant work.
    """
    carry_exprs = {name: f"min_by({quoted(name)}, {quoted(id_col)})" for name in carry}
    aggregates = aliased_columns(
        **{id_col: f"min({quoted(id_col)})"}, **carry_exprs, copies="count(*)"
    )
    return materialize_if_large(
        filter_valid_positions(catalog).groupBy("ra_deg", "dec_deg").agg(*aggregates)
    )


def join_to_sites(
    catalog: DataFrame, site_results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``site_results``, keyed by ``a_ra`` and ``a_dec``, back to the catalog rows at each position."""
    lookup = site_results.withColumnsRenamed({"a_ra": "ra_deg", "a_dec": "dec_deg"})
    return lookup_join(catalog, lookup, ["ra_deg", "dec_deg"], how)


def swap_sides(pairs: DataFrame) -> DataFrame:
    """Swap the ``a_`` and ``b_`` column prefixes."""
    prefix_map = {"a_": "b_", "b_": "a_"}
    return pairs.toDF(
        *(prefix_map.get(name[:2], name[:2]) + name[2:] for name in pairs.columns)
    )


def with_box(
    catalog: DataFrame, level: int, margin_deg: float | None = None
) -> DataFrame:
    """Add the zone grid ``box`` to each valid row. With a margin, replicate the row to every box within it."""
    valid_rows = filter_valid_positions(catalog)
    if margin_deg is None:
        keyed_rows = _with_containing_box(
            add_columns(valid_rows, b_ra="ra_deg", b_dec="dec_deg"), level
        )
    else:
        keyed_rows = _replicate_to_overlapping_boxes(
            add_columns(valid_rows, a_ra="ra_deg", a_dec="dec_deg"),
            sphere.double(margin_deg),
            level,
        )
    return keyed_rows.select(*map(quoted, catalog.columns), "box")


def pairs_within(
    a: DataFrame,
    b: DataFrame,
    radius_deg: float,
    same: Sequence[str] = (),
    distinct_b: bool = False,
    keep_unmatched_b: bool = False,
) -> DataFrame:
    """Return all pairs of valid rows whose great-circle ``sep_deg`` is strictly less than the radius.

    ``same`` lists additional equi-join keys. Rows of ``a`` are replicated to neighbouring boxes, so
    pass the smaller catalog first. ``distinct_b`` deduplicates the rows of ``b``.
    ``keep_unmatched_b`` retains unmatched rows of ``b``, with nulls in the other columns.
    """
    return join_boxes(
        *assign_boxes(a, b, radius_deg, same),
        radius_deg,
        same,
        distinct_b,
        keep_unmatched_b,
    )


def assign_boxes(
    a: DataFrame, b: DataFrame, radius_deg: float, same: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Add the ``box`` join key for :func:`pairs_within`: all overlapping boxes for a, the containing box for b."""
    if not radius_deg > 0:
        raise ValueError(f"the radius must be above 0, got {radius_deg}")
    level = zones.level_for_height(
        min(max(_PREFERRED_BOX_HEIGHT_DEG, 2 * radius_deg), 16 * radius_deg)
    )
    a, b = rename_pair_sides(filter_valid_positions(a), filter_valid_positions(b), same)
    return _replicate_to_overlapping_boxes(
        a, sphere.double(radius_deg), level
    ), _with_containing_box(b, level)


def join_boxes(
    a: DataFrame,
    b: DataFrame,
    radius_deg: float,
    same: Sequence[str] = (),
    distinct_b: bool = False,
    keep_unmatched_b: bool = False,
    uncrowded: bool = False,
) -> DataFrame:
    """Run the :func:`pairs_within` join on :func:`assign_boxes` output. Set ``uncrowded`` if known to be unskewed."""
    radius = sphere.double(radius_deg)
    join = partial(
        balanced_join,
        b,
        a,
        ["box", *same],
        distinct_left=distinct_b,
        uncrowded=uncrowded,
    )
    if not keep_unmatched_b:
        return _filter_by_separation(join(), radius)
    is_match = (
        f"{_in_bounding_box(radius)} AND {sphere.haversine_distance()} < {radius}"
    )
    return join("left", is_match).selectExpr(
        "* EXCEPT (_half_width)", f"{sphere.haversine_distance()} AS sep_deg"
    )


def margin_copies(catalog: DataFrame, margin_deg: float) -> DataFrame:
    """Assign each valid row its ``box`` and replicate it, flagged ``is_margin``, to other boxes within the margin."""
    if not margin_deg > 0:
        raise ValueError(f"the margin must be above 0, got {margin_deg}")
    level = zones.level_for_height(_MARGINS_PER_BOX * margin_deg)
    replicated = with_box(
        with_box(catalog, level).withColumnRenamed("box", "_own_box"), level, margin_deg
    )
    return add_columns(replicated, is_margin="box != _own_box").drop("_own_box")


def pairs_in_margins(a: DataFrame, b: DataFrame, radius_deg: float) -> DataFrame:
    """Like :func:`pairs_within`, for box-bucketed :func:`margin_copies` with the same margin, at least the radius."""
    a, b = rename_pair_sides(
        a.drop("is_margin"), b.filter("NOT is_margin").drop("is_margin"), ["box"]
    )
    radius = sphere.double(radius_deg)
    a = add_columns(
        a, _half_width=zones.ra_half_width("a_dec", zones.pad_radius(radius))
    )
    return _filter_by_separation(colocated_join(a, b, ["box"]), radius).drop("box")


def pairs_in_circles(
    circles: DataFrame, points: DataFrame, level_stride: int = _LEVEL_STRIDE
) -> DataFrame:
    """Like :func:`pairs_within`, but each circle (side a) has its own ``radius_deg``."""
    return _filter_by_separation(
        circle_candidates(circles, points, level_stride), "_radius"
    ).drop("_radius", "box")


def circle_candidates(
    circles: DataFrame, points: DataFrame, level_stride: int = _LEVEL_STRIDE
) -> DataFrame:
    """Generate candidate pairs by joining each circle to the points in the boxes it overlaps.

    Each circle's grid level is chosen from its radius, so a few very large circles do not slow down the rest.
    Levels that fit the broadcast limit, based on their circle counts, are joined without shuffling the points.
    For other levels, a point is shuffled only if a circle at that level overlaps its sky area. A smaller
    ``level_stride`` yields fewer candidates but replicates the points more. ``circles`` is scanned more than once
    and should have narrow rows.
    """
    circles = filter_valid_positions(circles).filter(
        "radius_deg > 0D AND NOT isnan(radius_deg)"
    )
    circles = add_columns(
        circles,
        _radius="radius_deg",
        _level=zones.level_for_height_expr("radius_deg / 2D", level_stride),
    )
    circles, points = rename_pair_sides(circles, filter_valid_positions(points))
    broadcast_levels, shuffle_levels = _split_broadcast_levels(circles)

    def add_box_keys(
        points_with_level: DataFrame, circles_with_level: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        keyed_circles = _replicate_to_overlapping_boxes(
            circles_with_level, "_radius", "_level"
        )
        return _with_containing_box(points_with_level, "_level").drop(
            "_level"
        ), keyed_circles.drop("_level")

    candidates = []
    if shuffle_levels:
        shuffle_circles = circles.filter(F.col("_level").isin(shuffle_levels))
        candidates.append(
            balanced_join(
                *add_box_keys(
                    _replicate_to_levels(points, shuffle_circles, shuffle_levels),
                    shuffle_circles,
                ),
                ["box"],
            )
        )
    if broadcast_levels or not shuffle_levels:
        broadcast_circles = circles.filter(F.col("_level").isin(broadcast_levels))
        keyed_points, keyed_circles = add_box_keys(
            add_columns(points, _level=explode_values_sql(broadcast_levels or [0])),
            broadcast_circles,
        )
        candidates.append(
            repartition_by_join_cost(keyed_points, keyed_circles, ["box"]).join(
                F.broadcast(keyed_circles), "box"
            )
        )
    return reduce(DataFrame.unionByName, candidates)


def pairs_in_reach(
    a: DataFrame, b: DataFrame, usual_reach_deg: float, distinct_b: bool = False
) -> DataFrame:
    """Return all pairs whose separation is strictly less than the quadrature sum of their ``reach_deg`` values.

    Rows with a reach up to ``usual_reach_deg`` use one fixed-radius join. Each outlier runs a cone search for
    rows whose reach is no greater than its own, so no reach is capped and outliers do not widen other searches.
    """
    is_typical = f"reach_deg <= {sphere.double(usual_reach_deg)}"

    def match_outliers(left: DataFrame, right: DataFrame) -> DataFrame:
        outliers = materialize_if_large(left.filter(f"NOT {is_typical}"))
        return pairs_in_circles(
            add_columns(outliers, radius_deg=zones.pad_radius("sqrt(2D) * reach_deg")),
            right,
        )

    typical_pairs, a_outlier_pairs, b_outlier_pairs = run_concurrently(
        a.sparkSession,
        lambda: pairs_within(
            a.filter(is_typical),
            b.filter(is_typical),
            1.5 * usual_reach_deg,
            distinct_b=distinct_b,
        ),
        lambda: match_outliers(a, b).filter("b_reach_deg <= a_reach_deg"),
        lambda: swap_sides(match_outliers(b, a).filter("b_reach_deg < a_reach_deg")),
    )
    outlier_pairs = a_outlier_pairs.unionByName(b_outlier_pairs).drop("radius_deg")
    pairs = typical_pairs.drop("box").unionByName(
        outlier_pairs.distinct() if distinct_b else outlier_pairs
    )
    return pairs.filter("sep_deg < hypot(a_reach_deg, b_reach_deg)")


def _replicate_to_levels(
    points: DataFrame, circles: DataFrame, levels: list[int]
) -> DataFrame:
    """Replicate each point per ``_level`` used in its area. Levels coarser than ``_AREA_LEVEL`` apply everywhere."""
    areas = _replicate_to_overlapping_boxes(
        circles.filter(f"_level >= {_AREA_LEVEL}"), "_radius", _AREA_LEVEL
    )
    level_bitmasks = areas.groupBy("box").agg(
        *aliased_columns(_in_use="bit_or(shiftleft(1, _level))")
    )
    joined = _with_containing_box(points, _AREA_LEVEL).join(
        F.broadcast(level_bitmasks), "box", "left"
    )
    replicated = add_columns(joined, _level=explode_values_sql(levels)).filter(
        f"_level < {_AREA_LEVEL} OR getbit(_in_use, _level) = 1"
    )
    return replicated.drop("box", "_in_use")


def _split_broadcast_levels(circles: DataFrame) -> tuple[list[int], list[int]]:
    """Split the levels in use into those that together fit the broadcast limit and those that need a shuffle."""
    remaining_capacity = (
        broadcast_limit_bytes(circles.sparkSession) // _BROADCAST_BYTES_PER_CIRCLE
    )
    broadcast_levels, shuffle_levels = [], []
    for level, n_circles in sorted(
        circles.groupBy("_level").count().collect(), key=lambda row: row["count"]
    ):
        remaining_capacity -= n_circles
        (broadcast_levels if remaining_capacity >= 0 else shuffle_levels).append(level)
    return broadcast_levels, shuffle_levels


def _with_containing_box(b: DataFrame, level: int | str) -> DataFrame:
    zoned = add_columns(b, _zone=zones.zone("b_dec", level))
    bin_expr = zones.ra_bin("b_ra", zones.bin_count("_zone", level))
    # A non-nullable join key prevents Spark from evaluating it a second time in a null filter.
    return zoned.selectExpr(
        "* EXCEPT (_zone)",
        f"coalesce({zones.box_key('_zone', bin_expr, level)}, 0L) AS box",
    )


def _replicate_to_overlapping_boxes(
    a: DataFrame, radius: str, level: int | str
) -> DataFrame:
    padded_radius = zones.pad_radius(radius)
    zoned = add_columns(
        a,
        _half_width=zones.ra_half_width("a_dec", padded_radius),
        _zone=zones.overlapping_zones("a_dec", padded_radius, level),
    )
    binned = add_columns(
        zoned, _bin=zones.overlapping_bins("a_ra", "_half_width", "_zone", level)
    )
    return binned.selectExpr(
        "* EXCEPT (_zone, _bin)",
        f"coalesce({zones.box_key('_zone', '_bin', level)}, 0L) AS box",
    )


def _in_bounding_box(radius: str) -> str:
    """Build a cheap bounding-box predicate that rejects most false candidates before any trigonometry."""
    near_in_ra = "least(abs(a_ra - b_ra), 360D - abs(a_ra - b_ra)) <= _half_width"
    return f"abs(a_dec - b_dec) < {zones.pad_radius(radius)} AND {near_in_ra}"


def _filter_by_separation(candidates: DataFrame, radius: str) -> DataFrame:
    pairs = derive_columns(
        candidates.filter(_in_bounding_box(radius)),
        [],
        sep_deg=sphere.haversine_distance(),
    )
    return pairs.filter(f"sep_deg < {radius}").drop("_half_width")
