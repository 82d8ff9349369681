"""Spatial self-joins of a catalog: close pairs, pair counts and nearest neighbours. Ids must be unique."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skytables.functions import sphere, zones
from skytables.functions.healpix import MAX_ORDER
from skytables.functions.sphere import ARCSEC, ARCSEC_PER_DEG
from skytables.operators import crowds
from skytables.operators.index import with_pixel
from skytables.operators.proximity import (
    join_to_sites,
    pairs_in_circles,
    pairs_within,
    normalise_positions,
    select_positions,
    deduplicate_to_sites,
)
from skytables.plans.scratch import materialize
from skytables.plans.stages import add_columns, create_values_df, aliased_columns

# The HEALPix curve is split into segments of this many rows, each forming one window partition.
ROWS_PER_CURVE_SEGMENT = 2**16


def close_pairs(
    catalog: DataFrame, radius_deg: float = ARCSEC, id_col: str = "source_id"
) -> DataFrame:
    """Return each pair of distinct rows strictly within the radius once, as ``a_id`` < ``b_id`` with ``sep_arcsec``."""
    points = select_positions(catalog, id_col).withColumnRenamed(id_col, "id")
    pairs = pairs_within(points, points, radius_deg).filter("a_id < b_id")
    return pairs.selectExpr(
        "a_id", "b_id", f"sep_deg * {ARCSEC_PER_DEG}D AS sep_arcsec"
    )


def angular_pair_counts(
    catalog: DataFrame, edges_arcsec: Sequence[int], id_col: str = "source_id"
) -> DataFrame:
    """Count pairs of distinct rows as ``n_pairs`` per bin, from ``from_arcsec`` (inclusive) to ``to_arcsec`` (exclusive).

    ``edges_arcsec`` are the upper bin edges in ascending order; the first bin starts at 0. The counts are exact,
    although pairs in dense regions are never enumerated.
    """
    edges_deg = [edge * ARCSEC for edge in edges_arcsec]
    points = with_pixel(
        deduplicate_to_sites(normalise_positions(catalog, id_col), "id"),
        crowds.cell_order_for(edges_deg[-1]),
        "cell",
    )
    partial_counts = crowds.partial_pair_counts(materialize(points), edges_deg)
    all_bins = create_values_df(catalog.sparkSession, "bin", range(len(edges_deg)))
    padded_counts = partial_counts.unionByName(all_bins, allowMissingColumns=True)
    edges_expr = f"array(0, {', '.join(map(str, edges_arcsec))})"
    counts = padded_counts.groupBy("bin").agg(
        *aliased_columns(n_pairs="coalesce(sum(n_pairs), 0L)")
    )
    return counts.selectExpr(
        f"{edges_expr}[bin] AS from_arcsec",
        f"{edges_expr}[bin + 1] AS to_arcsec",
        "n_pairs",
    )


def nearest_neighbours(
    catalog: DataFrame, k: int = 3, id_col: str = "source_id"
) -> DataFrame:
    """Return each row's ``k`` nearest neighbours at any distance: ``neighbour_no``, ``neighbour_id`` and ``sep_arcsec``.

    The rows adjacent to a point on the HEALPix curve give a radius guaranteed to contain k neighbours, so
    a single radius search is exact. The radius adapts to the local density, so neither dense nor sparse
    regions need a retry. Among rows sharing a position, only the k + 1 smallest ids can be
    neighbours, and the search runs once per position.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    points = normalise_positions(catalog, id_col)
    ranked = add_columns(
        points, rank="row_number() OVER (PARTITION BY ra_deg, dec_deg ORDER BY id)"
    )
    eligible = materialize(_with_search_radius(ranked.filter(f"rank <= {k + 1}"), k))
    circles = eligible.filter("rank = 1").select("ra_deg", "dec_deg", "radius_deg")
    pairs = pairs_in_circles(
        circles, eligible.selectExpr("id AS neighbour_id", "ra_deg", "dec_deg")
    )
    pairs = add_columns(
        pairs,
        rank="row_number() OVER (PARTITION BY a_ra, a_dec ORDER BY sep_deg, neighbour_id)",
    )
    per_site = pairs.filter(f"rank <= {k + 1}").groupBy("a_ra", "a_dec")
    nearest = join_to_sites(
        points,
        per_site.agg(
            *aliased_columns(
                nearest="sort_array(collect_list(struct(sep_deg, neighbour_id)))"
            )
        ),
    )
    neighbours_expr = (
        f"slice(filter(nearest, other -> other.neighbour_id != id), 1, {k})"
    )
    return nearest.selectExpr(
        "id", f"posexplode({neighbours_expr}) AS (place, other)"
    ).select(
        *aliased_columns(
            **{id_col: "id"},
            neighbour_no="place + 1",
            neighbour_id="other.neighbour_id",
            sep_arcsec=f"other.sep_deg * {ARCSEC_PER_DEG}D",
        )
    )


def _with_search_radius(points: DataFrame, k: int) -> DataFrame:
    """Add ``radius_deg``, just over the k-th smallest distance to the k preceding and k following rows on the curve."""
    sorted_points = with_pixel(points, MAX_ORDER, "finest").orderBy("finest", "id")
    numbered = add_columns(sorted_points, row_no="monotonically_increasing_id()")
    window = f"OVER (PARTITION BY row_no DIV {ROWS_PER_CURVE_SEGMENT} ORDER BY row_no)"
    adjacent_cols = {
        f"{window_func}_{offset}": f"{window_func}(struct(ra_deg, dec_deg), {offset}) {window}"
        for window_func in ("lag", "lead")
        for offset in range(1, k + 1)
    }
    distances = ", ".join(
        f"coalesce({sphere.haversine_distance('ra_deg', 'dec_deg', f'{name}.ra_deg', f'{name}.dec_deg')}, 180D)"
        for name in adjacent_cols
    )
    radius_expr = zones.pad_radius(f"sort_array(array({distances}))[{k - 1}]")
    return add_columns(numbered, **adjacent_cols).selectExpr(
        *points.columns, f"{radius_expr} AS radius_deg"
    )
