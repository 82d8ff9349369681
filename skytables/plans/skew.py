"""Skew-aware equi-joins for data where a few keys account for most input rows or output pairs."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from skytables.plans.scratch import materialize, materialize_with_total
from skytables.plans.sizing import estimated_bytes, fits_broadcast, shuffle_partitions
from skytables.plans.stages import (
    add_columns,
    aliased_columns,
    quoted,
    unique_column_name,
)

ROWS_PER_PART_SETTING = "spark.skytables.join.rowsPerPart"
DEFAULT_ROWS_PER_PART = 20_000

# A salt bucket's pair limit is at most this multiple of its row limit.
_PAIRS_PER_ROW = 200

# Above this count, the hot keys are materialized and joined instead of broadcast.
MAX_BROADCAST_HOT_KEYS = 50_000

# Rows with at most this many matches in a broadcast table are joined without repartitioning.
_MAX_PARTNERS_IN_PLACE = 100
_SAMPLED_PARTNERS = 20

# Beyond this many tasks, scheduling overhead outweighs the benefit of smaller tasks.
_MAX_DEALT_TASKS = 200_000

_SAMPLED_ROWS_PER_PART = 50
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_PARTS = ["_left_part", "_right_part"]
_PART_COUNTS = ["_left_parts", "_right_parts"]


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: str | None = None,
    distinct_left: bool = False,
    uncrowded: bool = False,
) -> DataFrame:
    """Join on ``keys`` and an optional extra ``condition``, distributing hot keys across many tasks.

    A side within the broadcast threshold is broadcast, and the other goes through :func:`repartition_by_join_cost`.
    Otherwise, sampling identifies the keys with too many rows or output pairs. Each hot key is salted into L buckets
    on the left and R buckets on the right, and the L * R combinations are joined independently. Adaptive query
    execution (AQE) alone is not enough: it splits by input bytes, so it misses skew in the join output.

    Sampling scans each side again, so a side that is expensive to compute should be materialized first.
    ``distinct_left`` deduplicates the left rows, reusing the join's shuffle if no key is hot.
    Set ``uncrowded`` if hot keys have already been excluded, to skip sampling for a broadcast join.
    Each join key column appears once in the result.
    """
    _validate_join_type(how)
    keys, is_inner = list(keys), how == "inner"

    def prepare_stream_side(df: DataFrame, broadcast_df: DataFrame) -> DataFrame:
        return df if uncrowded else repartition_by_join_cost(df, broadcast_df, keys)

    if (
        is_inner
        and fits_broadcast(left)
        and estimated_bytes(left) < estimated_bytes(right)
    ):
        broadcast_df = left.distinct() if distinct_left else left
        return _join(
            F.broadcast(broadcast_df),
            prepare_stream_side(right, left),
            keys,
            how,
            condition,
        )
    if fits_broadcast(right):
        if distinct_left:
            should_prefilter = is_inner and not fits_broadcast(left)
            left = (
                left.join(right.select(*keys), keys, "left_semi")
                if should_prefilter
                else left
            ).distinct()
        return _join(
            prepare_stream_side(left, right), F.broadcast(right), keys, how, condition
        )
    if fits_broadcast(left):
        # Spark cannot broadcast the preserved side of an outer join, so prefilter the right side to avoid shuffling all of it.
        right = right.join(left.select(*keys), keys, "left_semi")
    hot_keys = _find_hot_keys(left, right, keys)
    if hot_keys is None:
        return _join(
            left.repartition(*keys).distinct() if distinct_left else left,
            right,
            keys,
            how,
            condition,
        )
    left, right = (
        _with_salt_counts(side, hot_keys, keys)
        for side in (left.distinct() if distinct_left else left, right)
    )
    return (_salted_join if is_inner else _salted_outer_join)(
        left, right, keys, how, condition
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like :func:`balanced_join` against a lookup table with few rows per key, which is neither sampled nor split."""
    _validate_join_type(how)
    keys = list(keys)
    hot_keys = (
        None
        if fits_broadcast(df) or fits_broadcast(lookup_df)
        else _find_hot_keys(df, None, keys)
    )
    if hot_keys is None:
        return df.join(lookup_df, keys, how)
    df, lookup_df = _add_salt(
        *(_with_salt_counts(side, hot_keys, keys) for side in (df, lookup_df))
    )
    return df.join(lookup_df, [*keys, *_PARTS], how).drop(*_PARTS)


def repartition_by_join_cost(
    df: DataFrame, broadcast_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Repartition ``df`` to limit the output pairs per task when it is joined with ``broadcast_df``.

    A sample of the small broadcast table estimates the matches per key. Rows with high fan-out are repartitioned
    across as many tasks as their output requires. Other rows are not shuffled, and if no key has high fan-out,
    ``df`` is returned without being scanned.
    """
    fraction = _SAMPLED_PARTNERS / _MAX_PARTNERS_IN_PLACE
    spark = df.sparkSession
    hash_col, fanout_col = (
        unique_column_name(df, name) for name in ("_key_hash", "_n_partners")
    )
    key_hash = F.xxhash64(
        *(
            F.col(quoted(key)).try_cast(broadcast_df.schema[key].dataType)
            for key in keys
        )
    ).alias(hash_col)
    hashes, counts = np.unique(
        broadcast_df.select(key_hash).sample(fraction, seed=0).toArrow()[hash_col],
        return_counts=True,
    )
    is_hot = counts > _SAMPLED_PARTNERS
    if not is_hot.any():
        return df
    fanouts = pa.table(
        {hash_col: hashes[is_hot], fanout_col: counts[is_hot] / fraction}
    )
    hashed_df = df.select("*", key_hash)
    fanouts = F.broadcast(spark.createDataFrame(fanouts))
    hot_df, n_pairs = materialize_with_total(
        hashed_df.join(fanouts, hash_col), f"sum({fanout_col})"
    )
    # Target half the limit to allow for sampling error.
    n_tasks = min(
        math.ceil(2 * n_pairs / _get_split_limits(spark)[1]), _MAX_DEALT_TASKS
    )
    if n_tasks <= 1:
        return df
    repartitioned_df = hot_df.drop(hash_col, fanout_col).repartition(n_tasks)
    return (
        hashed_df.join(fanouts, hash_col, "left_anti")
        .drop(hash_col)
        .unionByName(repartitioned_df)
    )


def colocated_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two tables that are identically bucketed by ``keys``. Only rows with hot keys are shuffled."""
    keys = list(keys)
    hot_keys = _find_hot_keys(left, right, keys)
    if hot_keys is None:
        return left.hint("merge").join(right, keys)
    cold_left, cold_right = (
        side.join(hot_keys, keys, "left_anti") for side in (left, right)
    )
    hot_pairs = _salted_join(
        left.join(hot_keys, keys), right.join(hot_keys, keys), keys, "inner", None
    )
    return cold_left.hint("merge").join(cold_right, keys).unionByName(hot_pairs)


def _get_split_limits(spark: SparkSession) -> tuple[int, int]:
    """Return the maximum number of rows and output pairs per salt bucket."""
    max_rows = int(spark.conf.get(ROWS_PER_PART_SETTING, str(DEFAULT_ROWS_PER_PART)))
    return max_rows, max_rows * min(max_rows, _PAIRS_PER_ROW)


def _validate_join_type(how: str) -> None:
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, got {how!r}")


def _join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, condition: str | None
) -> DataFrame:
    if condition is None:
        return left.join(right, keys, how)
    right_keys = {key: f"_right_{key}" for key in keys}
    key_predicates = [
        f"{quoted(key)} = {quoted(right_key)}" for key, right_key in right_keys.items()
    ]
    on = F.expr(" AND ".join([*key_predicates, f"({condition})"]))
    return left.join(right.withColumnsRenamed(right_keys), on, how).drop(
        *right_keys.values()
    )


def _salted_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, condition: str | None
) -> DataFrame:
    # Salt buckets are small in bytes, so set an explicit partition count to stop AQE from coalescing them.
    n_tasks = shuffle_partitions(left.sparkSession)
    left, right = (
        side.repartition(n_tasks, *keys, *_PARTS) for side in _add_salt(left, right)
    )
    return _join(left, right, [*keys, *_PARTS], how, condition).drop(*_PARTS)


def _salted_outer_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, condition: str | None
) -> DataFrame:
    """Run a salted left, semi or anti join. Replicated left rows get an ID to track a match in any right bucket."""
    unsplit_result = _salted_join(
        left.filter("_right_parts = 1"),
        right.filter("_right_parts = 1"),
        keys,
        how,
        condition,
    )
    left_with_ids = add_columns(
        left.filter("_right_parts > 1"), _row_id="monotonically_increasing_id()"
    )
    split_left, n_split_rows = materialize_with_total(left_with_ids)
    if n_split_rows == 0:
        return unsplit_result
    split_right = right.filter("_right_parts > 1")
    matched_ids = _salted_join(
        split_left, split_right, keys, "left_semi", condition
    ).select("_row_id")
    split_result = split_left.join(
        matched_ids, "_row_id", "left_semi" if how == "left_semi" else "left_anti"
    ).drop(*_PART_COUNTS)
    if how == "left":
        pairs = _salted_join(split_left, split_right, keys, "inner", condition)
        split_result = pairs.unionByName(split_result, allowMissingColumns=True)
    return unsplit_result.unionByName(split_result.drop("_row_id"))


def _find_hot_keys(
    left: DataFrame, right: DataFrame | None, keys: list[str]
) -> DataFrame | None:
    """Return the keys that need salting with each side's salt bucket count, or None if there are none."""
    spark = left.sparkSession
    max_rows, max_pairs = _get_split_limits(spark)
    fraction = min(1.0, _SAMPLED_ROWS_PER_PART / max_rows)

    def sample_keys(side: DataFrame, is_left: bool) -> DataFrame:
        return side.select(*keys, F.lit(is_left).alias("_is_left")).sample(
            fraction, seed=int(is_left)
        )

    def build_salt_count_sql(side_predicate: str) -> str:
        # Keeping left and right buckets as close to equal in size as possible minimizes row replication.
        side_count = f"count_if({side_predicate}) / {fraction}D"
        other_count = f"count_if(NOT {side_predicate}) / {fraction}D"
        buckets_for_pairs = (
            f"{side_count} * least({other_count}, sqrt({max_pairs})) / {max_pairs}"
        )
        return (
            f"int(ceil(greatest(1D, {side_count} / {max_rows}, {buckets_for_pairs})))"
        )

    sampled_keys = (
        sample_keys(left, True)
        if right is None
        else sample_keys(left, True).union(sample_keys(right, False))
    )
    salt_counts = aliased_columns(
        _left_parts=build_salt_count_sql("_is_left"),
        _right_parts=build_salt_count_sql("NOT _is_left"),
    )
    hot_keys = (
        sampled_keys.groupBy(*keys)
        .agg(*salt_counts)
        .filter("_left_parts > 1 OR _right_parts > 1")
    )
    collected_keys = hot_keys.orderBy(*keys).limit(MAX_BROADCAST_HOT_KEYS + 1).toArrow()
    if collected_keys.num_rows > MAX_BROADCAST_HOT_KEYS:
        return materialize(hot_keys)
    return (
        F.broadcast(spark.createDataFrame(collected_keys))
        if collected_keys.num_rows
        else None
    )


def _with_salt_counts(
    side: DataFrame, hot_keys: DataFrame, keys: list[str]
) -> DataFrame:
    salt_counts = (f"coalesce({name}, 1) AS {name}" for name in _PART_COUNTS)
    return side.join(hot_keys, keys, "left").selectExpr(
        f"* EXCEPT ({', '.join(_PART_COUNTS)})", *salt_counts
    )


def _add_salt(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign each row to one salt bucket on its own side and replicate it across the other side's buckets.

    The salt hashes the row's numeric columns and its input partition ID. This also distributes exact
    duplicates and, unlike a random salt, is deterministic across task retries.
    """

    def add_salt_columns(
        side: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        numeric_cols = [
            quoted(field.name)
            for field in side.schema
            if isinstance(field.dataType, NumericType)
        ]
        hash_sql = f"xxhash64({', '.join([*numeric_cols, 'spark_partition_id()'])})"
        side = add_columns(side, **{salt_col: f"int(pmod({hash_sql}, {salt_col}s))"})
        return add_columns(
            side, **{other_salt_col: f"explode(sequence(0, {other_salt_col}s - 1))"}
        ).drop(*_PART_COUNTS)

    return add_salt_columns(left, *_PARTS), add_salt_columns(right, *reversed(_PARTS))
