"""Spatial clustering with friends-of-friends and DBSCAN.

Both algorithms use cells small enough that all points in a cell are within the linking radius of each other.
The graph's nodes are therefore cells, and its size does not grow with the number of rows in a dense region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skytables.functions.sphere import MATCH_RADIUS_DEG
from skytables.operators import crowds
from skytables.operators.index import with_pixel
from skytables.operators.proximity import (
    join_to_sites,
    pairs_within,
    normalise_positions,
    deduplicate_to_sites,
)
from skytables.plans.components import connected_components, with_component
from skytables.plans.scratch import materialize, materialize_if_large
from skytables.plans.skew import lookup_join
from skytables.plans.stages import aliased_columns, quoted


def friends_of_friends(
    catalog: DataFrame,
    radius_deg: float = MATCH_RADIUS_DEG,
    id_col: str = "detection_id",
) -> DataFrame:
    """Return ``group_id`` and ``group_size`` for each distinct valid row.

    A group is a connected component of the pairs within the radius, identified by its smallest id.
    """
    points = with_pixel(
        normalise_positions(catalog, id_col).distinct(),
        crowds.cell_order_for(radius_deg),
        "cell",
    )
    grouped_points = _with_groups(materialize(points), radius_deg)
    return grouped_points.selectExpr(
        f"id AS {quoted(id_col)}", "group_id", "group_size"
    )


def density_clusters(
    catalog: DataFrame,
    radius_deg: float,
    min_neighbours: int,
    id_col: str = "source_id",
) -> DataFrame:
    """Run DBSCAN (Ester et al. 1996) and return each valid row's ``kind`` and ``cluster_id``.

    A ``core`` row has at least ``min_neighbours`` other rows strictly within the radius. Connected cores form
    a cluster, identified by its smallest core id. A ``border`` row has a core neighbour and is assigned to the
    neighbouring cluster with the smallest id. All other rows are ``noise``.
    """
    points = normalise_positions(catalog, id_col)
    sites = materialize(
        with_pixel(
            deduplicate_to_sites(points, "id"),
            crowds.cell_order_for(radius_deg),
            "cell",
        )
    )
    flagged_sites = materialize(_with_core_flag(sites, radius_deg, min_neighbours))
    core_sites = _with_groups(
        flagged_sites.filter("is_core"), radius_deg, "ra_deg", "dec_deg"
    )
    core_sites = materialize(
        core_sites.selectExpr("ra_deg", "dec_deg", "group_id AS cluster_id")
    )
    by_border_site = pairs_within(
        flagged_sites.filter("NOT is_core"), core_sites, radius_deg
    ).groupBy("a_ra", "a_dec")
    members = by_border_site.agg(
        *aliased_columns(cluster_id="min(cluster_id)", kind="'border'")
    ).unionByName(
        core_sites.selectExpr(
            "ra_deg AS a_ra", "dec_deg AS a_dec", "cluster_id", "'core' AS kind"
        )
    )
    labelled_points = join_to_sites(points, members, "left")
    return labelled_points.selectExpr(
        f"id AS {quoted(id_col)}", "coalesce(kind, 'noise') AS kind", "cluster_id"
    )


def _with_core_flag(
    sites: DataFrame, radius_deg: float, min_neighbours: int
) -> DataFrame:
    """Add ``is_core``. Every site in a dense cell is a core, so neighbours are only counted for sparse cells."""
    core_condition = f"sum(copies) > {min_neighbours}"
    cells = materialize_if_large(
        sites.groupBy("cell").agg(*aliased_columns(is_core=core_condition))
    )
    dense_sites = lookup_join(
        sites, cells.filter("is_core"), ["cell"], "left_semi"
    ).drop("copies")
    sparse_sites = materialize_if_large(
        lookup_join(sites, cells.filter("is_core"), ["cell"], "left_anti").drop(
            "copies"
        )
    )
    neighbours = pairs_within(
        sparse_sites, sites.select("ra_deg", "dec_deg", "copies"), radius_deg
    )
    flagged_sites = neighbours.groupBy(
        "id", "cell", *aliased_columns(ra_deg="a_ra", dec_deg="a_dec")
    ).agg(*aliased_columns(is_core=core_condition))
    return flagged_sites.unionByName(dense_sites.selectExpr("*", "true AS is_core"))


def _with_groups(points: DataFrame, radius_deg: float, *columns: str) -> DataFrame:
    """Return ``id``, ``columns``, ``group_id`` and ``group_size`` for materialized points with a ``cell`` column."""
    components = connected_components(crowds.find_cell_links(points, radius_deg))
    labelled_points = materialize(
        with_component(points, "cell", components).select("id", *columns, "component")
    )
    groups = labelled_points.groupBy("component").agg(
        *aliased_columns(group_id="min(id)", group_size="count(*)")
    )
    return lookup_join(labelled_points, groups, ["component"], "left")
