"""Consecutive row numbers over a whole table, without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytables.plans.scratch import checkpoint_in_order, materialize_if_large
from skytables.plans.skew import lookup_join
from skytables.plans.stages import add_columns, aliased_columns

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Sort the rows and number them consecutively from ``start``. The result preserves the sort order.

    Each range partition numbers its own rows, and the per-partition counts give the offsets. The input
    partition ID breaks ties, so that even a very large run of equal sort keys is split across tasks.
    """
    sorted_df = add_columns(df, _origin="spark_partition_id()").orderBy(
        *order_by, "_origin"
    )
    indexed_df = checkpoint_in_order(
        sorted_df.selectExpr(
            "* EXCEPT (_origin)", "monotonically_increasing_id() AS _place"
        )
    )
    partition_sql = f"int(shiftright(_place, {_ROW_OFFSET_BITS}))"
    row_counts = dict(indexed_df.groupBy(F.expr(partition_sql)).count().collect())
    offsets = accumulate(
        (
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0))
        ),
        initial=start,
    )
    offset_sql = (
        f"array({', '.join(f'{value}L' for value in offsets)})[{partition_sql}]"
    )
    return add_columns(
        indexed_df,
        **{output_col: f"{offset_sql} + (_place & {2**_ROW_OFFSET_BITS - 1}L)"},
    ).drop("_place")


def with_row_number_in_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows from 0. Unlike a window, this splits a very large group across tasks."""
    numbered_df = with_row_number(df, [*group_by, *order_by], "_row_no")
    group_offsets = materialize_if_large(
        numbered_df.groupBy(*group_by).agg(
            *aliased_columns(_first_row_no="min(_row_no)")
        )
    )
    result_df = add_columns(
        lookup_join(numbered_df, group_offsets, group_by),
        **{output_col: "_row_no - _first_row_no"},
    )
    return result_df.drop("_row_no", "_first_row_no")
