"""Diagnostic reports for tuning the cross-match radius and index order, and for assessing match quality.

Sources are deduplicated by position before matching and weighted by their duplicate count (``copies``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from skytables.functions import sphere
from skytables.functions.healpix import INDEX_ORDER, ancestor
from skytables.functions.sphere import ARCSEC_PER_DEG, MATCH_RADIUS_DEG
from skytables.operators.counterparts import detection_pairs
from skytables.operators.index import filter_valid_positions, with_pixel
from skytables.operators.nearest import nearest_pairs
from skytables.operators.proximity import select_positions, deduplicate_to_sites
from skytables.operators.pyramid import roll_up
from skytables.plans.stages import (
    add_columns,
    explode_values_sql,
    create_values_df,
    aliased_columns,
)

# The relative rank error of a sketch is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 2000
_QUANTILES_PER_SKETCH = 500


def edge_loss_by_cell(
    sources: DataFrame,
    detections: DataFrame,
    area_order: int = 2,
    radius_deg: float = MATCH_RADIUS_DEG,
    index_order: int = INDEX_ORDER,
) -> DataFrame:
    """Count the true matches that a same-cell, flat-sky match finds and misses, per source ``cell``.

    Of the ``n_matches`` true matches, ``n_split`` span different index cells, ``n_flat_missed`` share a cell
    but fail the flat-sky test, and ``n_found`` are the rest.
    """
    indexed_sites = with_pixel(deduplicate_to_sites(sources), index_order)
    pairs = detection_pairs(
        indexed_sites, with_pixel(detections, index_order), radius_deg, "pix"
    )
    outcome_expr = f"""CASE WHEN a_pix != b_pix THEN 'split'
                    WHEN {sphere.small_angle_distance()} >= {sphere.double(radius_deg)} THEN 'flat_missed'
                    ELSE 'found' END"""
    classified = add_columns(
        pairs, cell=ancestor("a_pix", index_order, area_order), fate=outcome_expr
    )
    count_exprs = {
        f"n_{name}": f"sum(if(fate = '{name}', copies, 0))"
        for name in ("split", "flat_missed", "found")
    }
    return classified.groupBy("cell").agg(
        *aliased_columns(n_matches="sum(copies)", **count_exprs)
    )


def radius_sweep(
    sources: DataFrame,
    detections: DataFrame,
    factors: Sequence[int],
    radius_deg: float = MATCH_RADIUS_DEG,
) -> DataFrame:
    """Compute ``n_pairs``, matched ``n_sources`` and ``n_detections``, and ``n_ambiguous`` per radius ``factor``.

    A detection is ambiguous if it matches two or more sources. All factors share one join at the largest radius.
    """
    pairs = detection_pairs(
        deduplicate_to_sites(sources), detections, max(factors) * radius_deg
    )
    by_member = add_columns(pairs, is_source="explode(array(true, false))").groupBy(
        "is_source", *aliased_columns(member="if(is_source, source_id, detection_id)")
    )
    count_exprs = {
        f"within_{factor}": f"sum(if(sep_deg < {sphere.double(factor * radius_deg)}, copies, 0))"
        for factor in factors
    }

    def build_summary_expr(factor: int) -> str:
        return f"""struct({factor} AS factor,
                          coalesce(sum(if(is_source, 0, within_{factor})), 0L) AS n_pairs,
                          coalesce(sum(if(is_source AND within_{factor} > 0, copies, 0)), 0L) AS n_sources,
                          count_if(NOT is_source AND within_{factor} > 0) AS n_detections,
                          count_if(NOT is_source AND within_{factor} > 1) AS n_ambiguous)"""

    report = by_member.agg(*aliased_columns(copies="max(copies)", **count_exprs)).agg(
        *aliased_columns(lines=f"array({', '.join(map(build_summary_expr, factors))})")
    )
    return report.selectExpr("inline(lines)")


def pair_cost_by_order(a: DataFrame, b: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Compute the output size and largest cell of a same-cell join per ``cell_order``, using only row counts."""
    max_order = max(orders)
    positions = add_columns(select_positions(a), in_a="true").unionByName(
        add_columns(select_positions(b), in_a="false")
    )
    leaves = (
        with_pixel(positions, max_order, "cell")
        .groupBy("cell")
        .agg(*aliased_columns(n_a="count_if(in_a)", n_b="count_if(NOT in_a)"))
    )
    shared_cells = roll_up(
        leaves, max_order, orders, pairs="sum(n_a) * sum(n_b)"
    ).filter("pairs > 0")
    all_orders = shared_cells.unionByName(
        create_values_df(a.sparkSession, "cell_order", orders), allowMissingColumns=True
    )
    return all_orders.groupBy("cell_order").agg(
        *aliased_columns(
            n_shared_cells="count(cell)",
            n_pairs="coalesce(sum(pairs), 0L)",
            worst_cell="max_by(cell, struct(pairs, -cell))",
            worst_pairs="coalesce(max(pairs), 0L)",
        )
    )


def chance_match_rate(
    sources: DataFrame,
    detections: DataFrame,
    shifts_arcsec: Sequence[int],
    radii_deg: Mapping[str, float],
) -> DataFrame:
    """Count sources with a valid position (``n_sources``) and with a match, per declination ``shift_arcsec``.

    ``radii_deg`` maps each match count's column name to its radius. Shifted sources only match by chance,
    so they estimate the number of false positives among the unshifted matches. All shifts share one join.
    """
    shifted = add_columns(
        deduplicate_to_sites(sources), shift_arcsec=explode_values_sql(shifts_arcsec)
    )
    shifted = filter_valid_positions(
        shifted.selectExpr(
            "* EXCEPT (dec_deg)",
            f"dec_deg + shift_arcsec / {ARCSEC_PER_DEG}D AS dec_deg",
        )
    )
    pairs = nearest_pairs(
        shifted,
        select_positions(detections, "detection_id"),
        max(radii_deg.values()),
        "source",
    )
    nearest = pairs.groupBy("shift_arcsec", "source_id", "copies").agg(
        *aliased_columns(sep_deg="min(sep_deg)")
    )
    combined = nearest.unionByName(
        shifted.selectExpr("shift_arcsec", "copies AS n_sources"),
        allowMissingColumns=True,
    ).unionByName(
        create_values_df(sources.sparkSession, "shift_arcsec", shifts_arcsec),
        allowMissingColumns=True,
    )
    count_exprs = {
        name: f"sum(if(sep_deg < {sphere.double(radius)}, copies, 0))"
        for name, radius in radii_deg.items()
    }
    return combined.groupBy("shift_arcsec").agg(
        *aliased_columns(n_sources="coalesce(sum(n_sources), 0L)", **count_exprs)
    )


def approx_separation_quantiles(
    sources: DataFrame,
    detections: DataFrame,
    radius_deg: float,
    percentiles: Sequence[int],
) -> DataFrame:
    """Compute the approximate ``sep_arcsec`` percentile and ``n_pairs`` per source ``base_cell`` and ``pct``.

    Spark's quantile sketch does not support weights, so this builds one sketch per bit of ``copies`` and
    merges evenly spaced quantiles from all sketches by weight. The rank error stays below 0.2%.
    """
    pairs = detection_pairs(
        with_pixel(deduplicate_to_sites(sources), 0, "base_cell"),
        detections,
        radius_deg,
    )
    by_bit = add_columns(
        pairs, bit="explode(sequence(0, length(bin(copies)) - 1))"
    ).filter("getbit(copies, bit) = 1")
    probabilities = ", ".join(
        sphere.double((i + 0.5) / _QUANTILES_PER_SKETCH)
        for i in range(_QUANTILES_PER_SKETCH)
    )
    sketch_expr = f"percentile_approx(sep_deg * {ARCSEC_PER_DEG}D, array({probabilities}), {_SKETCH_ACCURACY})"
    sketches = by_bit.groupBy("base_cell", "bit").agg(
        *aliased_columns(weight="shiftleft(count(*), bit)", marks=sketch_expr)
    )
    quantiles = add_columns(
        sketches.selectExpr("base_cell", "weight", "explode(marks) AS mark"),
        reached="sum(weight) OVER (PARTITION BY base_cell ORDER BY mark) / sum(weight) OVER (PARTITION BY base_cell)",
    )
    agg_cols = aliased_columns(
        n_pairs=f"sum(weight) DIV {_QUANTILES_PER_SKETCH}",
        sep_arcsec="min(if(100 * reached >= pct, mark, NULL))",
    )
    return (
        add_columns(quantiles, pct=explode_values_sql(percentiles))
        .groupBy("base_cell", "pct")
        .agg(*agg_cols)
    )
