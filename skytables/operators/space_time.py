"""Spatiotemporal coverage, represented as date ranges by cell ranges.

A *visit* is a ``cell`` on a UTC ``day``. A *range set* stores visits as rows from ``first_day`` to ``last_day``
and from ``first_pix`` to ``last_pix``, all inclusive (compare Fernique et al., "MOC 2.0", 2022). In a normalized
range set, each cell's consecutive days are merged into maximal intervals, and consecutive cells with the same
interval are merged into maximal ranges. Equal coverage therefore yields identical rows, and each visit belongs
to exactly one row.

Rows are reduced to distinct visits before any shuffle. After that, a cell has at most one row per day and
layer, regardless of its number of observations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skytables.functions import dates
from skytables.functions.healpix import INDEX_ORDER, ancestor
from skytables.operators.footprint import footprint_ranges
from skytables.operators.index import with_pixel
from skytables.plans.scratch import materialize
from skytables.plans.skew import balanced_join
from skytables.plans.stages import add_columns, aliased_columns, quoted


def visits(
    catalog: DataFrame,
    order: int,
    by: Sequence[str] = (),
    time_col: str = "observed_at",
) -> DataFrame:
    """Return the distinct visits per ``by`` group, from rows with a valid position and a non-null timestamp."""
    indexed_df = with_pixel(
        catalog.filter(f"{quoted(time_col)} IS NOT NULL"), order, "_visited"
    )
    return indexed_df.select(
        *by, *aliased_columns(cell="_visited", day=dates.utc_date(quoted(time_col)))
    ).distinct()


def visits_to_ranges(
    distinct_visits: DataFrame, order: int, by: Sequence[str] = ()
) -> DataFrame:
    """Convert distinct visits to a normalized range set."""
    run_id_sql = f"unix_date(day) - row_number() OVER (PARTITION BY {', '.join([*by, 'cell'])} ORDER BY day)"
    runs = add_columns(distinct_visits, run=run_id_sql).groupBy(*by, "cell", "run")
    return _merge_cell_ranges(
        runs.agg(*aliased_columns(first_day="min(day)", last_day="max(day)")), order, by
    )


def intersect_layers(
    distinct_visits: DataFrame, order: int, layer_col: str
) -> DataFrame:
    """Return the range set of shared visits for each pair of layers ``<layer_col>_a`` < ``<layer_col>_b``."""
    visits_df = materialize(distinct_visits)
    pair_cols = [f"{layer_col}_a", f"{layer_col}_b"]
    a, b = (visits_df.withColumnRenamed(layer_col, name) for name in pair_cols)
    return visits_to_ranges(
        balanced_join(a, b, ["cell", "day"], condition=" < ".join(pair_cols)),
        order,
        pair_cols,
    )


def union(a: DataFrame, b: DataFrame, order: int) -> DataFrame:
    """Return the union of two range sets. Input ranges must cover whole cells at ``order`` and may overlap."""
    return _sweep_intervals(a, b, "{0} OR {1}", order)


def intersection(a: DataFrame, b: DataFrame, order: int) -> DataFrame:
    """Return the intersection of two range sets."""
    return _sweep_intervals(a, b, "{0} AND {1}", order)


def difference(a: DataFrame, b: DataFrame, order: int) -> DataFrame:
    """Return the range set of visits in ``a`` but not in ``b``."""
    return _sweep_intervals(a, b, "{0} AND NOT {1}", order)


def filter_by_ranges(
    catalog: DataFrame,
    ranges: DataFrame,
    order: int,
    keep: bool = True,
    time_col: str = "observed_at",
) -> DataFrame:
    """Return the valid rows whose position and date are inside a range set, or outside it if ``keep`` is false."""
    indexed_df = add_columns(
        with_pixel(catalog, order, "_visited"), _day=dates.utc_date(quoted(time_col))
    )
    intervals = materialize(
        _explode_to_cells(ranges, order).toDF("_visited", "_first_day", "_last_day")
    )
    how = "left_semi" if keep else "left_anti"
    filtered_df = balanced_join(
        indexed_df,
        intervals,
        ["_visited"],
        how,
        "_day BETWEEN _first_day AND _last_day",
    )
    return filtered_df.drop("_visited", "_day")


def _explode_to_cells(ranges: DataFrame, order: int) -> DataFrame:
    first_cell, last_cell = (
        ancestor(bound, INDEX_ORDER, order) for bound in ("first_pix", "last_pix")
    )
    return ranges.selectExpr(
        f"explode(sequence({first_cell}, {last_cell})) AS cell", "first_day", "last_day"
    )


def _sweep_intervals(a: DataFrame, b: DataFrame, keep: str, order: int) -> DataFrame:
    """Combine two range sets by sweeping each cell's interval endpoints, without exploding intervals into days."""
    endpoints_sql = "stack(2, first_day, 1, date_add(last_day, 1), -1) AS (day, step)"
    a, b = (
        _explode_to_cells(df, order).selectExpr(
            "cell", f"{in_a} AS in_a", endpoints_sql
        )
        for df, in_a in ((a, True), (b, False))
    )
    deltas = (
        a.union(b)
        .groupBy("cell", "day")
        .agg(*aliased_columns(a="sum(if(in_a, step, 0))", b="sum(if(in_a, 0, step))"))
    )
    window_sql = "OVER (PARTITION BY cell ORDER BY day)"
    depths = add_columns(
        deltas, a_depth=f"sum(a) {window_sql}", b_depth=f"sum(b) {window_sql}"
    )
    covered_after = keep.format("a_depth > 0", "b_depth > 0")
    covered_before = keep.format("a_depth > a", "b_depth > b")
    boundaries = depths.filter(f"({covered_after}) != ({covered_before})")
    intervals = add_columns(
        boundaries, first_day="day", last_day=f"date_sub(lead(day) {window_sql}, 1)"
    ).filter(covered_after)
    return _merge_cell_ranges(intervals, order, ())


def _merge_cell_ranges(
    intervals: DataFrame, order: int, by: Sequence[str]
) -> DataFrame:
    keys = [*by, "first_day", "last_day"]
    return footprint_ranges(intervals.select(*keys, "cell"), order, by=keys)
