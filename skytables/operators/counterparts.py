"""Cross-match detections to sources by great-circle distance, regardless of cell boundaries.

``sources`` has a unique ``source_id``. ``detections`` has a ``detection_id``; rows that share one are
duplicates and are counted once. Ties in distance are broken by the smaller id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skytables.functions import sphere
from skytables.functions.sphere import MATCH_RADIUS_DEG
from skytables.operators.cells import cell_counts
from skytables.operators.index import with_pixel
from skytables.operators.nearest import nearest_pairs_with_counts, nearest_pairs
from skytables.operators.proximity import (
    join_to_sites,
    pairs_in_reach,
    pairs_within,
    select_positions,
    deduplicate_to_sites,
)
from skytables.plans.scratch import materialize, materialize_if_large
from skytables.plans.skew import lookup_join
from skytables.plans.stages import add_columns, aliased_columns, quoted

# Rows with an error above this quantile of their catalog use a per-row search radius.
_WIDE_ERROR_QUANTILE = 0.98

# Grouping pairs by these columns, rather than by the id alone, reuses the partitioning of the join.
PAIR_DETECTION_COLUMNS = ("box", "detection_id", "b_ra", "b_dec")


def detection_pairs(
    catalog: DataFrame, detections: DataFrame, radius_deg: float, *columns: str
) -> DataFrame:
    """Join ``catalog`` to distinct detections within the radius, reading only their id, position and ``columns``."""
    return pairs_within(
        catalog,
        select_positions(detections, "detection_id", *columns),
        radius_deg,
        distinct_b=True,
    )


def nearest_source_pairs(
    source_sites: DataFrame,
    detections: DataFrame,
    radius_deg: float,
    *columns: str,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Return candidate pairs for each detection's nearest source.

    The result is a subset of :func:`detection_pairs` sufficient for :func:`select_closest_pairs`.
    """
    detection_positions = select_positions(detections, "detection_id", *columns)
    return nearest_pairs(
        source_sites, detection_positions, radius_deg, "detection", keep_unmatched
    )


def match_across_cells(
    sources: DataFrame, detections: DataFrame, radius_deg: float = MATCH_RADIUS_DEG
) -> DataFrame:
    """``source_id``, ``detection_id`` and ``sep_deg`` of every pair strictly within the radius, once."""
    pairs = detection_pairs(
        select_positions(sources, "source_id"), detections, radius_deg
    )
    return pairs.select("source_id", "detection_id", "sep_deg")


def match_by_error(
    sources: DataFrame, detections: DataFrame, n_sigma: float = 3
) -> DataFrame:
    """Return pairs closer than ``n_sigma`` times their combined ``err_deg``, each with its ``sep_deg`` and ``n_sigma``.

    Rows without a finite, positive error are skipped. Errors are not capped, and a few large outliers do not
    increase the search radius for other rows.
    """
    return pairs_by_error(sources, detections, n_sigma).select(
        "source_id", "detection_id", "sep_deg", "n_sigma"
    )


def filter_valid_errors(catalog: DataFrame, id_col: str) -> DataFrame:
    """Return the id, position and ``err_deg`` of valid rows with a finite, positive error."""
    return select_positions(
        catalog.filter(f"err_deg > 0D AND {sphere.is_finite('err_deg')}"),
        id_col,
        "err_deg",
    )


def pairs_by_error(
    sources: DataFrame, detections: DataFrame, n_sigma: float
) -> DataFrame:
    """Return the :func:`match_by_error` pairs, including both positions."""
    n_sigma_expr = sphere.double(n_sigma)
    sources, detections = (
        add_columns(
            filter_valid_errors(catalog, id_col),
            reach_deg=f"{n_sigma_expr} * err_deg * 1.000001D",
        )
        for catalog, id_col in ((sources, "source_id"), (detections, "detection_id"))
    )
    search_radii = sources.selectExpr("reach_deg AS a", "NULL AS b").union(
        detections.selectExpr("NULL", "reach_deg")
    )
    quantiles = search_radii.selectExpr(
        *(f"percentile_approx({side}, {_WIDE_ERROR_QUANTILE}, 500)" for side in "ab")
    )
    typical_radius_deg = max(filter(None, quantiles.first()), default=MATCH_RADIUS_DEG)
    pairs = pairs_in_reach(
        sources, detections, min(typical_radius_deg, 180), distinct_b=True
    )
    combined_error = "hypot(a_err_deg, b_err_deg)"
    return add_columns(
        pairs.filter(f"sep_deg < {n_sigma_expr} * {combined_error}"),
        n_sigma=f"sep_deg / {combined_error}",
    )


def select_closest_pairs(
    pairs: DataFrame,
    group_cols: Sequence[str],
    match_col: str,
    carry: Sequence[str] = (),
    **aggregates: str,
) -> DataFrame:
    """Return the ``sep_deg``, ``match_col`` and ``carry`` columns of the closest pair per ``group_cols`` key.

    Rows with a null distance are never selected, but their group stays in the result. This uses an aggregate
    rather than a window so that a source with many matches is reduced before the shuffle.
    """
    fields = ", ".join(map(quoted, ["sep_deg", match_col, *carry]))
    closest_pairs = pairs.groupBy(*group_cols).agg(
        *aliased_columns(
            _best=f"min(nvl2(sep_deg, struct({fields}), NULL))", **aggregates
        )
    )
    return closest_pairs.select(*group_cols, "_best.*", *aggregates)


def nearest_counterpart(
    sources: DataFrame, detections: DataFrame, radius_deg: float = MATCH_RADIUS_DEG
) -> DataFrame:
    """Every usable source with its closest ``detection_id``, their ``sep_deg`` and its ``n_matches``."""
    pairs = nearest_pairs_with_counts(
        deduplicate_to_sites(sources),
        select_positions(detections, "detection_id"),
        radius_deg,
    )
    closest_pairs = select_closest_pairs(
        pairs, ["a_ra", "a_dec"], "detection_id", n_matches="sum(n_matches)"
    )
    source_matches = join_to_sites(
        select_positions(sources, "source_id"), closest_pairs, "left"
    )
    return source_matches.selectExpr(
        "source_id", "detection_id", "sep_deg", "coalesce(n_matches, 0L) AS n_matches"
    )


def label_detections(
    source_sites: DataFrame,
    detections: DataFrame,
    radius_deg: float,
    *columns: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Label each distinct valid detection with its nearest ``source_id`` and ``sep_deg``, or nulls if unmatched.

    ``source_sites`` comes from :func:`~skytables.operators.proximity.deduplicate_to_sites`. The result also
    includes the detection's position and ``columns``, and the site's ``carry`` columns.
    """
    pairs = nearest_source_pairs(
        source_sites, detections, radius_deg, *columns, keep_unmatched=True
    )
    labelled_detections = select_closest_pairs(
        pairs, [*PAIR_DETECTION_COLUMNS, *columns], "source_id", carry
    )
    return labelled_detections.drop("box").withColumnsRenamed(
        {"b_ra": "ra_deg", "b_dec": "dec_deg"}
    )


def select_mutual_nearest_pairs(pairs: DataFrame) -> DataFrame:
    """Return the pairs that are the closest for both their source and their detection."""
    pairs_by_side = pairs.selectExpr(
        "struct(sep_deg, source_id, detection_id) AS pair",
        "posexplode(array(source_id, detection_id)) AS (side, voter)",
    )
    closest_pairs = (
        pairs_by_side.groupBy("side", "voter")
        .agg(*aliased_columns(pair="min(pair)"))
        .select("pair.*")
    )
    return (
        closest_pairs.groupBy("source_id", "detection_id", "sep_deg")
        .count()
        .filter("count = 2")
        .drop("count")
    )


def mutual_best_matches(
    sources: DataFrame, detections: DataFrame, radius_deg: float = MATCH_RADIUS_DEG
) -> DataFrame:
    """Return the matches in which the source and detection are mutual nearest neighbours."""
    return select_mutual_nearest_pairs(
        nearest_pairs(
            deduplicate_to_sites(sources),
            select_positions(detections, "detection_id"),
            radius_deg,
            "both",
        )
    )


def merged_catalog(
    sources: DataFrame, detections: DataFrame, radius_deg: float = MATCH_RADIUS_DEG
) -> DataFrame:
    """Return all detections, each with its nearest source, plus the sources not assigned to any detection.

    ``origin`` is ``both``, ``optical`` or ``infrared``. The detection's position is used when there is one.
    """
    sources = select_positions(
        sources.withColumnRenamed("mag", "infrared_mag"), "source_id", "infrared_mag"
    )
    detections = detections.withColumnRenamed("mag", "optical_mag")
    carry = ["infrared_mag"]
    labelled_detections = label_detections(
        deduplicate_to_sites(sources, carry=carry),
        detections,
        radius_deg,
        "optical_mag",
        carry=carry,
    )
    labelled_detections = materialize(labelled_detections.drop("sep_deg"))
    unmatched_sources = sources.join(
        labelled_detections.select("source_id").distinct(), "source_id", "left_anti"
    )
    return labelled_detections.unionByName(
        unmatched_sources, allowMissingColumns=True
    ).selectExpr(
        "source_id",
        "detection_id",
        """CASE WHEN detection_id IS NULL THEN 'infrared'
                WHEN source_id IS NULL THEN 'optical'
                ELSE 'both' END AS origin""",
        "ra_deg",
        "dec_deg",
        "infrared_mag",
        "optical_mag",
    )


def unmatched_in_coverage(
    sources: DataFrame,
    detections: DataFrame,
    coverage_order: int = 10,
    radius_deg: float = MATCH_RADIUS_DEG,
) -> DataFrame:
    """Return the unmatched sources whose ``cell`` contains detections, with that cell's ``n_detections``."""
    detections = select_positions(detections, "detection_id")
    matched_sites = (
        nearest_pairs(deduplicate_to_sites(sources), detections, radius_deg, "source")
        .select("a_ra", "a_dec")
        .distinct()
    )
    indexed_detections = with_pixel(detections, coverage_order)
    coverage = cell_counts(
        indexed_detections,
        coverage_order,
        "n_detections",
        "detection_id",
        from_order=coverage_order,
    )
    sources = with_pixel(select_positions(sources, "source_id"), coverage_order, "cell")
    covered_sources = materialize_if_large(
        lookup_join(sources, materialize_if_large(coverage), ["cell"])
    )
    return join_to_sites(covered_sources, matched_sites, "left_anti").select(
        "source_id", "ra_deg", "dec_deg", "cell", "n_detections"
    )


def match_three_catalogs(
    earlier_catalog: DataFrame,
    sources: DataFrame,
    detections: DataFrame,
    earlier_id: str,
    radius_deg: float = MATCH_RADIUS_DEG,
) -> DataFrame:
    """Return the ids and ``max_sep_deg`` of each triple whose pairwise distances are all below the radius.

    The two small catalogs are matched first, so only their pairs are joined to the detections.
    """
    source_pairs = pairs_within(
        select_positions(earlier_catalog, earlier_id),
        select_positions(sources, "source_id"),
        radius_deg,
    ).selectExpr(
        quoted(earlier_id),
        "source_id",
        "sep_deg AS first_sep_deg",
        "a_ra AS earlier_ra",
        "a_dec AS earlier_dec",
        "b_ra AS ra_deg",
        "b_dec AS dec_deg",
    )
    triples = detection_pairs(materialize(source_pairs), detections, radius_deg)
    max_sep_expr = f"greatest(first_sep_deg, sep_deg, {sphere.haversine_distance('earlier_ra', 'earlier_dec')})"
    candidates = triples.selectExpr(
        quoted(earlier_id),
        "source_id",
        "detection_id",
        f"{max_sep_expr} AS max_sep_deg",
    )
    return candidates.filter(f"max_sep_deg < {sphere.double(radius_deg)}")
