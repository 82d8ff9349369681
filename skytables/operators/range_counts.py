"""Count the points within each of many circles in dense regions, without enumerating all pairs.

Points are pre-aggregated by HEALPix cell. A cell whose bounding box is inside a circle contributes its full count,
and only cells that intersect the circle's boundary are subdivided. A circle covering ``n`` points therefore costs
roughly O(sqrt(n)), and one that contains an entire dense cluster costs only a few rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame

from skytables.functions import sphere
from skytables.functions.healpix import MAX_ORDER, ancestor, cell_radius_deg
from skytables.operators.crowds import (
    CHORD_TOLERANCE,
    ORDERS_PER_SPLIT,
    build_bounding_nodes,
    cell_order_for,
    get_dense_threshold,
)
from skytables.operators.index import with_pixel
from skytables.operators.proximity import pairs_within, select_positions
from skytables.plans.scratch import materialize, materialize_with_total
from skytables.plans.sizing import spread
from skytables.plans.skew import balanced_join
from skytables.plans.stages import add_columns, derive_columns, aliased_columns


def partial_counts(
    centres: DataFrame, points: DataFrame, radius_deg: float
) -> DataFrame:
    """Return partial counts of points strictly within the radius. Sum ``n_matches`` by ``a_ra`` and ``a_dec``.

    ``centres`` must have one row per position. Centres with no matches are omitted.
    """
    sites = (
        select_positions(points)
        .groupBy("ra_deg", "dec_deg")
        .agg(*aliased_columns(copies="count(*)"))
    )
    match_dfs = _walk(
        select_positions(centres),
        materialize(with_pixel(sites, MAX_ORDER, "finest")),
        radius_deg,
    )
    return reduce(
        DataFrame.union,
        (df.selectExpr("a_ra", "a_dec", "copies AS n_matches") for df in match_dfs),
    )


def _walk(
    centres: DataFrame, sites: DataFrame, radius_deg: float
) -> Iterator[DataFrame]:
    """Traverse the cell tree breadth-first, yielding each centre's fully contained nodes and individual sites."""
    width_deg = max(radius_deg, 4 * cell_radius_deg(MAX_ORDER))
    order = cell_order_for(width_deg)
    visits = pairs_within(
        spread(centres),
        materialize(build_bounding_nodes(sites, order)),
        radius_deg + width_deg,
    )
    while True:
        classified, n_to_split = materialize_with_total(
            _triaged(visits, radius_deg, order), "count_if(action = 'split')"
        )
        yield classified.filter("action = 'count'")
        node_sites = add_columns(sites, parent=ancestor("finest", MAX_ORDER, order))
        candidates = _opened(classified.filter("action = 'compare'"), node_sites)
        yield candidates.filter(
            f"{sphere.haversine_distance()} < {sphere.double(radius_deg)}"
        )
        if n_to_split == 0:
            return
        parent_order = order
        order = min(order + ORDERS_PER_SPLIT, MAX_ORDER)
        children = materialize(
            add_columns(
                build_bounding_nodes(sites, order),
                parent=ancestor("node", order, parent_order),
            )
        )
        visits = _opened(classified.filter("action = 'split'"), children)


def _triaged(visits: DataFrame, radius_deg: float, order: int) -> DataFrame:
    """Prune centre-node pairs that cannot overlap and assign the rest an ``action``: count, compare or split."""
    centre = sphere.unit_vector("a_ra", "a_dec")
    chord = sphere.chord_length(radius_deg)
    min_dist_sq = " + ".join(
        f"pow(greatest(0D, min_{axis} - {axis}, {axis} - max_{axis}), 2D)"
        for axis in centre
    )
    max_dist_sq = " + ".join(
        f"pow(greatest(max_{axis} - {axis}, {axis} - min_{axis}), 2D)"
        for axis in centre
    )
    action = f"""CASE WHEN sqrt({min_dist_sq}) > {sphere.double(chord + CHORD_TOLERANCE)} THEN NULL
                      WHEN sqrt({max_dist_sq}) < {sphere.double(chord - CHORD_TOLERANCE)} THEN 'count'
                      WHEN n_sites <= {get_dense_threshold(visits.sparkSession)} OR {order} = {MAX_ORDER} THEN 'compare'
                      ELSE 'split' END"""
    candidates = derive_columns(visits, [centre], action=action).filter(
        "action IS NOT NULL"
    )
    return candidates.select("a_ra", "a_dec", "node", "copies", "action")


def _opened(visits: DataFrame, contents: DataFrame) -> DataFrame:
    """Expand each visited node into its child nodes or sites by joining to ``contents`` on ``parent``."""
    contents = contents.withColumnsRenamed({"ra_deg": "b_ra", "dec_deg": "b_dec"})
    return balanced_join(
        spread(visits.selectExpr("a_ra", "a_dec", "node AS parent")),
        spread(contents),
        ["parent"],
    )
