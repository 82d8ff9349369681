"""Aggregation of each object's repeated detections into one catalog entry."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skytables.functions import sphere
from skytables.functions.sphere import MATCH_RADIUS_DEG
from skytables.operators.counterparts import label_detections
from skytables.operators.proximity import select_positions, deduplicate_to_sites
from skytables.plans.numbering import with_row_number
from skytables.plans.scratch import materialize, materialize_with_total
from skytables.plans.stages import aliased_columns

BANDS = ("u", "g", "r", "i", "z")

# Above this many detections, an object's medians are computed with a distributed sort instead of in a single task.
MAX_ROWS_PER_MEDIAN = 100_000


def combine_detections(detections: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per ``object_id``, with ``n_detections``, a position and the median ``mag_<band>`` of each band.

    ``members`` has one row per ``detection_id``, with its ``object_id`` and that object's ``n_detections``. The
    position is the mean direction, weighted by the inverse square of ``err_deg``; an error that is not finite
    and positive defaults to the standard match radius. The median is null for a band with no finite magnitude.
    """
    error_expr = f"if(err_deg > 0D AND {sphere.is_finite('err_deg')}, err_deg, {sphere.double(MATCH_RADIUS_DEG)})"
    measurements = select_positions(
        detections, "detection_id", "err_deg", "band", "mag"
    ).selectExpr(
        "detection_id",
        f"{sphere.canonical_ra()} AS ra_deg",
        "dec_deg",
        # The error is clamped only to keep the weights and their sums within the range of a double.
        f"pow(least(greatest({error_expr}, 1E-140D), 1E140D), -2D) AS weight",
        "lower(trim(band)) AS band",
        f"if({sphere.is_finite('mag')}, mag, NULL) AS mag",
    )
    joined = measurements.dropDuplicates(["detection_id"]).join(members, "detection_id")
    is_large = f"n_detections > {MAX_ROWS_PER_MEDIAN}"
    weighted_sums = {
        axis: f"sum(weight * {component})"
        for axis, component in sphere.unit_vector().items()
    }
    medians = {
        f"mag_{band}": f"median(if(band = '{band}' AND NOT {is_large}, mag, NULL))"
        for band in BANDS
    }
    aggregated = joined.groupBy("object_id", "n_detections").agg(
        *aliased_columns(**weighted_sums, **medians)
    )
    with_radec = aggregated.select(
        "object_id",
        "n_detections",
        *aliased_columns(**sphere.vector_to_radec("x", "y", "z")),
        *medians,
    )
    objects, n_large = materialize_with_total(with_radec, f"count_if({is_large})")
    if not n_large:
        return objects
    large_objects = (
        objects.filter(is_large)
        .drop(*medians)
        .join(_medians_by_rank(joined.filter(is_large)), "object_id", "left")
    )
    return objects.filter(f"NOT {is_large}").unionByName(materialize(large_objects))


def with_counterparts(
    objects: DataFrame, sources: DataFrame, radius_deg: float = MATCH_RADIUS_DEG
) -> DataFrame:
    """Add each object's nearest ``source_id`` within the radius, or null if there is none. Ties go to the smallest id."""
    labelled = label_detections(
        deduplicate_to_sites(sources),
        objects.withColumnRenamed("object_id", "detection_id"),
        radius_deg,
    )
    return objects.join(
        labelled.selectExpr("detection_id AS object_id", "source_id"), "object_id"
    )


def _medians_by_rank(measurements: DataFrame) -> DataFrame:
    group_cols = ["object_id", "band"]
    ranked = with_row_number(
        materialize(measurements.select(*group_cols, "mag").dropna()),
        [*group_cols, "mag"],
        "rank",
    )
    rank_bound_sums = ranked.groupBy(*group_cols).agg(
        *aliased_columns(ends="min(rank) + max(rank)")
    )
    median_ranks = materialize(
        rank_bound_sums.selectExpr(
            "explode(array(ends DIV 2, (ends + 1) DIV 2)) AS rank"
        )
    )
    medians = {f"mag_{band}": f"avg(if(band = '{band}', mag, NULL))" for band in BANDS}
    return (
        ranked.join(median_ranks, "rank", "left_semi")
        .groupBy("object_id")
        .agg(*aliased_columns(**medians))
    )
