"""Derive proper motions, photometry and field pointing errors from matched detections."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skytables.functions import dates, sphere
from skytables.functions.sphere import ARCSEC, ARCSEC_PER_DEG, MATCH_RADIUS_DEG
from skytables.operators.counterparts import (
    PAIR_DETECTION_COLUMNS,
    select_closest_pairs,
    detection_pairs,
    nearest_source_pairs,
)
from skytables.operators.proximity import (
    join_to_sites,
    select_positions,
    deduplicate_to_sites,
)
from skytables.plans.numbering import with_row_number
from skytables.plans.scratch import (
    materialize,
    materialize_if_large,
    materialize_with_total,
)
from skytables.plans.skew import lookup_join
from skytables.plans.stages import add_columns, aliased_columns

# Keeps floating-point noise from clipping a field whose offsets are all equal.
_CLIP_TOLERANCE_ARCSEC = 1e-12


def detection_offsets(
    sources: DataFrame, detections: DataFrame, radius_deg: float, *columns: str
) -> DataFrame:
    """Return each detection's nearest ``source_id`` within the radius and its offset from that source.

    ``east`` and ``north`` are in arcseconds. The given detection ``columns`` are passed through.
    Unmatched detections are dropped.
    """
    pairs = add_columns(
        nearest_source_pairs(
            deduplicate_to_sites(sources), detections, radius_deg, *columns
        ),
        east=f"{sphere.east_offset()} * {ARCSEC_PER_DEG}D",
        north=f"(b_dec - a_dec) * {ARCSEC_PER_DEG}D",
    )
    return select_closest_pairs(
        pairs, [*PAIR_DETECTION_COLUMNS, *columns], "source_id", ["east", "north"]
    )


def proper_motions(
    sources: DataFrame,
    detections: DataFrame,
    radius_deg: float = ARCSEC,
    min_detections: int = 5,
    min_days: int = 365,
) -> DataFrame:
    """Fit each source's ``east_per_year`` and ``north_per_year``, in arcseconds, by least squares.

    Only sources with at least ``min_detections`` detections spanning at least ``min_days`` are returned.
    """
    offsets = detection_offsets(
        sources, detections.filter("observed_at IS NOT NULL"), radius_deg, "observed_at"
    )
    years = dates.julian_years("observed_at")
    fits = offsets.groupBy("source_id").agg(
        *aliased_columns(
            n_detections="count(*)",
            east_per_year=f"regr_slope(east, {years})",
            north_per_year=f"regr_slope(north, {years})",
            span_micros="unix_micros(max(observed_at)) - unix_micros(min(observed_at))",
        )
    )
    meets_thresholds = f"n_detections >= {min_detections} AND span_micros >= {min_days * dates.MICROS_PER_DAY}"
    return fits.filter(meets_thresholds).drop("span_micros")


def counterpart_photometry(
    sources: DataFrame, detections: DataFrame, radius_deg: float = MATCH_RADIUS_DEG
) -> DataFrame:
    """Aggregate matched magnitudes per source and ``band``. ``colour`` is their mean minus the source's magnitude."""
    pairs = detection_pairs(
        deduplicate_to_sites(sources),
        _clean_photometry(detections),
        radius_deg,
        "band",
        "mag",
    )
    aggregates = {
        "n_detections": "count(*)",
        "mean_mag": "avg(mag)",
        "min_mag": "min(mag)",
        "max_mag": "max(mag)",
    }
    site_stats = pairs.groupBy("a_ra", "a_dec", "band").agg(
        *aliased_columns(**aggregates)
    )
    return join_to_sites(
        select_positions(sources, "source_id", "mag"), site_stats
    ).selectExpr(
        "source_id",
        "band",
        *aggregates,
        f"if({sphere.is_finite('mag')}, mean_mag - mag, NULL) AS colour",
    )


def light_curves(
    sources: DataFrame, detections: DataFrame, radius_deg: float = ARCSEC
) -> DataFrame:
    """Build per-band light curves by matching each detection with a timestamp, band and magnitude to its nearest source.

    ``point_no`` is 1-based, ordered by time and id. ``scatter_mag`` is the curve's sample standard deviation,
    or null for a single point. Positions come from the source. Large curves are distributed across tasks.
    """
    measurement_cols = ["band", "observed_at", "mag"]
    curve_keys = ["source_id", "band"]
    valid_detections = _clean_photometry(detections).filter("observed_at IS NOT NULL")
    pairs = nearest_source_pairs(
        deduplicate_to_sites(sources), valid_detections, radius_deg, *measurement_cols
    )
    points = select_closest_pairs(
        pairs,
        [*PAIR_DETECTION_COLUMNS, *measurement_cols],
        "source_id",
        ["a_ra", "a_dec"],
    )
    points = points.selectExpr(
        "source_id",
        "detection_id",
        *measurement_cols,
        "a_ra AS ra_deg",
        "a_dec AS dec_deg",
    )
    numbered = with_row_number(
        materialize(points), [*curve_keys, "observed_at", "detection_id"], "row_no"
    )
    curve_stats = numbered.groupBy(*curve_keys).agg(
        *aliased_columns(first_row_no="min(row_no)", scatter_mag="stddev_samp(mag)")
    )
    joined = lookup_join(numbered, materialize_if_large(curve_stats), curve_keys)
    return joined.selectExpr(
        "* EXCEPT (row_no, first_row_no)", "row_no - first_row_no + 1 AS point_no"
    )


def clipped_field_offsets(
    sources: DataFrame,
    detections: DataFrame,
    radius_deg: float = ARCSEC,
    n_sigma: float = 3,
    n_clips: int = 5,
) -> DataFrame:
    """Compute each field's mean offset from the sources and its RMS scatter after sigma clipping.

    Each iteration permanently drops pairs farther from their field's mean than ``n_sigma`` times the
    RMS distance. The offsets are materialized once. Each field stores the clipping bounds of all previous
    iterations, so an iteration needs only one scan and a partial aggregation, regardless of field size.
    """
    offsets = materialize(
        detection_offsets(sources, detections, radius_deg, "field_id").select(
            "field_id", "east", "north"
        )
    )
    field_stats, n_inliers = _summarise_fields(offsets, n_pairs="count(*)")
    clip_conditions = []
    for i in range(n_clips):
        clip_bounds = field_stats.withColumnsRenamed(
            {f"{name}_arcsec": f"{name}_{i}" for name in ("east", "north", "rms")}
        )
        clip_bounds = clip_bounds.drop("n_kept")
        threshold = f"{sphere.double(n_sigma)} * rms_{i} + {sphere.double(_CLIP_TOLERANCE_ARCSEC)}"
        clip_conditions.append(
            f"sqrt(pow(east - east_{i}, 2D) + pow(north - north_{i}, 2D)) <= {threshold}"
        )
        inliers = lookup_join(offsets, clip_bounds, ["field_id"]).filter(
            " AND ".join(clip_conditions)
        )
        prev_n_inliers = n_inliers
        field_stats, n_inliers = _summarise_fields(
            inliers,
            **{
                name: f"max({name})"
                for name in clip_bounds.columns
                if name != "field_id"
            },
        )
        if n_inliers == prev_n_inliers:
            break
    return field_stats.select(
        "field_id", "n_pairs", "n_kept", "east_arcsec", "north_arcsec", "rms_arcsec"
    )


def _clean_photometry(detections: DataFrame) -> DataFrame:
    """Trim and lowercase ``band``, and keep detections with a non-empty band and a finite magnitude."""
    normalized = detections.selectExpr("* EXCEPT (band)", "lower(trim(band)) AS band")
    return normalized.filter(f"band != '' AND {sphere.is_finite('mag')}")


def _summarise_fields(
    offsets: DataFrame, **extra_aggregates: str
) -> tuple[DataFrame, int]:
    agg_cols = aliased_columns(
        n_kept="count(*)",
        east_arcsec="avg(east)",
        north_arcsec="avg(north)",
        rms_arcsec="sqrt(var_pop(east) + var_pop(north))",
        **extra_aggregates,
    )
    return materialize_with_total(
        offsets.groupBy("field_id").agg(*agg_cols), "sum(n_kept)"
    )
