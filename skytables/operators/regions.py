"""Spatial joins, overlaps, source counts and masking for sky regions supplied as cell lists.

``regions`` is a table of valid cells with a ``region_id``. Cells may be duplicated, nested or of mixed orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytables.functions import healpix
from skytables.functions.healpix import INDEX_ORDER, ancestor
from skytables.operators import coverage
from skytables.operators.index import degrade_catalog
from skytables.plans.scratch import (
    materialize,
    materialize_if_large,
    materialize_with_total,
)
from skytables.plans.skew import balanced_join, lookup_join
from skytables.plans.stages import add_columns, explode_values_sql, aliased_columns

# The full sky has 196,608 cells at this order, which bounds the broadcast size of the coarse masks.
_COARSE_MASK_ORDER = 7

# Finer masks are joined on their cell at this order, giving at most 1,365 distinct masks per join key.
_FINE_MASK_ORDER = 10

# Order of the coarse index (49,152 cells) that records which orders a cell set uses in each sky area.
_AREA_ORDER = 6


def join_cells(
    indexed: DataFrame, cells: DataFrame, from_order: int = INDEX_ORDER
) -> DataFrame:
    """Join each row to every cell that contains it.

    ``cells`` should be materialized, and may have mixed orders, overlapping cells and extra columns.
    Each row is looked up once per order in use in its sky area, and never for other orders.
    """
    areas = cells.selectExpr(
        "cell_order",
        f"explode({healpix.overlapping_cells('cell', 'cell_order', _AREA_ORDER)})",
    )
    area_bitmasks = areas.groupBy(*aliased_columns(_area="col")).agg(
        *aliased_columns(_in_use="bit_or(shiftleft(1, cell_order))")
    )
    area_bitmasks, global_bitmask = materialize_with_total(
        area_bitmasks, "bit_or(_in_use)"
    )
    orders = [
        order
        for order in range(global_bitmask.bit_length())
        if global_bitmask >> order & 1
    ] or [0]
    healpix.check_orders(orders[-1], from_order)
    rows = degrade_catalog(indexed, _AREA_ORDER, from_order, "_area").join(
        F.broadcast(area_bitmasks), "_area"
    )
    rows = add_columns(rows, cell_order=explode_values_sql(orders)).filter(
        "getbit(_in_use, cell_order) = 1"
    )
    rows = add_columns(
        rows.drop("_area", "_in_use"), cell=ancestor("pix", from_order, "cell_order")
    )
    return balanced_join(rows, cells, ["cell_order", "cell"])


def region_overlaps(regions: DataFrame) -> DataFrame:
    """Return overlapping pairs ``a_id`` < ``b_id`` with ``n_shared`` order-15 cells and each side's overlap fraction.

    Two cells overlap only if one contains the other, so cells are self-joined on their ancestors. Every
    joined row is a true overlap, and nearby but disjoint regions are never paired.
    """
    cells = coverage.normalize(regions, ["region_id"])
    cells = materialize(
        add_columns(
            cells, size=healpix.first_descendant("1", "cell_order", INDEX_ORDER)
        )
    )
    descendants = add_columns(cells, level="explode(sequence(0, cell_order))")
    descendants = add_columns(
        descendants, holder=ancestor("cell", "cell_order", "level")
    )
    ancestors = cells.selectExpr(
        "region_id AS other_id", "cell_order AS level", "cell AS holder"
    )
    nested = balanced_join(descendants, ancestors, ["level", "holder"]).filter(
        "level < cell_order OR other_id < region_id"
    )
    pairs = nested.groupBy(
        *aliased_columns(
            a_id="least(region_id, other_id)", b_id="greatest(region_id, other_id)"
        )
    )
    overlaps = materialize(pairs.agg(*aliased_columns(n_shared="sum(size)")))
    sizes = materialize_if_large(
        cells.groupBy("region_id").agg(*aliased_columns(size="sum(size)"))
    )
    for side in ("a", "b"):
        overlaps = lookup_join(
            overlaps, sizes.toDF(f"{side}_id", f"{side}_size"), [f"{side}_id"], "left"
        )
    return overlaps.selectExpr(
        "a_id",
        "b_id",
        "n_shared",
        "n_shared / a_size AS share_of_a",
        "n_shared / b_size AS share_of_b",
    )


def region_source_counts(regions: DataFrame, indexed: DataFrame) -> DataFrame:
    """Return each region's ``area_deg2`` and ``n_sources``, the number of order-15 catalog rows inside it.

    The row count of a range is the difference between the cumulative counts at its endpoints. Sources are
    therefore never joined to regions, regardless of how many regions cover them.
    """
    ranges = coverage.covered_ranges(regions, ["region_id"])
    endpoints = materialize_if_large(
        ranges.selectExpr(
            "region_id", "tile", "stack(2, start, -1, stop, 1) AS (mark, sign)"
        )
    )
    tile_expr = ancestor("pix", INDEX_ORDER, healpix.tile_order(INDEX_ORDER))
    events = indexed.selectExpr(
        f"{tile_expr} AS tile", "pix + 1 AS mark", "false AS is_end"
    ).unionByName(endpoints.selectExpr("tile", "mark", "true AS is_end"))
    events = events.groupBy("tile", "mark").agg(
        *aliased_columns(n_rows="count_if(NOT is_end)", is_end="any(is_end)")
    )
    cumulative_counts = add_columns(
        events, n_before="sum(n_rows) OVER (PARTITION BY tile ORDER BY mark)"
    ).filter("is_end")
    by_region = lookup_join(
        endpoints, cumulative_counts, ["tile", "mark"], "left"
    ).groupBy("region_id")
    n_cells_expr = f"sum(sign * (mark - {healpix.first_descendant('tile', healpix.tile_order(INDEX_ORDER), INDEX_ORDER)}))"
    return by_region.agg(
        *aliased_columns(
            area_deg2=f"{n_cells_expr} * {healpix.cell_area_deg2(INDEX_ORDER)}",
            n_sources="sum(sign * n_before)",
        )
    )


def outside_masks(indexed: DataFrame, masks: DataFrame) -> DataFrame:
    """Return the rows of an order-15 catalog that fall outside all of the valid cells in ``masks``.

    The catalog is shuffled at most once, and not at all if the fine masks can be broadcast.
    """
    masks = masks.selectExpr("cell_order AS _mask_order", "cell AS _mask").distinct()

    def add_join_key(cells: DataFrame, order: int) -> DataFrame:
        return add_columns(
            cells,
            _key=f"explode({healpix.overlapping_cells('_mask', '_mask_order', order)})",
        )

    coarse_masks = (
        add_join_key(
            masks.filter(f"_mask_order <= {_COARSE_MASK_ORDER}"), _COARSE_MASK_ORDER
        )
        .select("_key")
        .distinct()
    )
    fine_masks = materialize_if_large(
        add_join_key(
            masks.filter(f"_mask_order > {_COARSE_MASK_ORDER}"), _FINE_MASK_ORDER
        )
    )
    rows = degrade_catalog(indexed, _COARSE_MASK_ORDER, name="_key").join(
        F.broadcast(coarse_masks), "_key", "left_anti"
    )
    rows = degrade_catalog(rows.drop("_key"), _FINE_MASK_ORDER, name="_key")
    is_masked = f"{ancestor('pix', INDEX_ORDER, '_mask_order')} = _mask"
    return balanced_join(rows, fine_masks, ["_key"], "left_anti", is_masked).drop(
        "_key"
    )
