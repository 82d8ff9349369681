"""Resample sources to target sizes by entropy balancing, using only DataFrame operations.

Of all sampling rates that meet every source's target, entropy balancing picks those closest to one
copy of each document (Hainmueller, "Entropy balancing for causal effects", 2012). They have the form
``min(max_copies, exp(tilt * size))``, where each source's *tilt* is the dual variable of its constraint.
Newton's method solves the dual, and the rates are then rounded to integer copy counts.

Sources are never collected to the driver, so their number is unbounded, and no task holds an entire source.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytables.llm.words import WORD_PATTERN
from skytables.plans.numbering import with_row_number_in_group, with_row_number
from skytables.plans.scratch import materialize, materialize_with_total
from skytables.plans.skew import lookup_join
from skytables.plans.stages import add_columns, aliased_columns, quoted

# Relative tolerance on each source's target. It can be loose because rounding absorbs the residual error.
_TOLERANCE = 1e-4
_MAX_NEWTON_STEPS = 60

_ADDED_COLUMNS = ("size", "source_size", "target", "rate", "copies")

# Rows that match on these columns are duplicates, which is unlikely unless ids are null or repeated.
_DUPLICATE_KEY_COLUMNS = ["key", "size", "draw"]

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixPlan:
    """A materialized table of each source's ``source_size``, ``target``, ``tilt`` and rounding ``cutoff``."""

    sources: DataFrame
    max_copies: int
    inputs: list[Column]
    twins: DataFrame | None

    def with_copies(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` on the planned documents."""
        passthrough_cols = [
            F.col(quoted(name))
            for name in docs.columns
            if name.lower() not in _ADDED_COLUMNS
        ]
        rows = _redraw_duplicates(
            docs.select(F.struct(*passthrough_cols).alias("row"), *self.inputs),
            self.twins,
        )
        with_priority = _with_priority(
            lookup_join(rows, self.sources, ["key"]), self.max_copies
        )
        with_copy_counts = add_columns(
            with_priority, copies="int(floor(rate)) + int(priority < cutoff)"
        )
        return with_copy_counts.select("row.*", *_ADDED_COLUMNS)

    def mixed(self, docs: DataFrame) -> DataFrame:
        """Return the resampled dataset, with one row per document copy and a zero-based ``copy_no``."""
        copy_no = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
        return (
            self.with_copies(docs).filter("copies > 0").withColumn("copy_no", copy_no)
        )


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited words, returning 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def cycling_weights(pattern: Sequence[float]) -> WeightFn:
    """Build a weight function that cycles ``pattern`` over the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight = F.array(*(F.lit(float(weight)) for weight in pattern))[
            (F.col("rank") % len(pattern)).cast("int")
        ]
        return with_row_number(sources, ["key"], "rank").withColumn("weight", weight)

    return add_weights


def weights_from_table(weights: DataFrame) -> WeightFn:
    """Build a weight function from a table of ``source`` and ``weight``. Unlisted sources get no weight."""
    source_weights = weights.groupBy(_source_key("source")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    return lambda sources: sources.join(source_weights, "key", "left")


def plan_mix(
    docs: DataFrame,
    size: Column,
    weight_fn: WeightFn,
    *,
    total_share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> MixPlan:
    """Plan a mix of ``total_share`` times the total ``size``, allocated to the sources by weight.

    Each target is capped at ``max_copies`` times its source size, and the excess is redistributed to the
    other sources. Each source ends up within half a document of its target. A null source is treated as a
    separate source, and documents with a null or zero size get no copies. Rounding is seeded by id and
    ``seed``, so reruns are deterministic. Rows with null or duplicate ids are sampled like any other, each
    with its own random draw. Other columns are ignored, and empty input produces an empty mix.
    """
    if total_share < 0 or max_copies < 1:
        raise ValueError(
            f"need total_share >= 0 and max_copies >= 1, got {total_share} and {max_copies}"
        )
    draw = _hash_to_uniform(F.col(quoted(id_col)), F.lit(seed))
    input_cols = [
        _source_key(source_col),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        draw.alias("draw"),
    ]
    rows = materialize(docs.select(*input_cols))
    duplicate_keys, n_duplicate_keys = materialize_with_total(
        rows.groupBy(*_DUPLICATE_KEY_COLUMNS).count().filter("count > 1").drop("count")
    )
    if n_duplicate_keys:
        rows = materialize(_redraw_duplicates(rows, duplicate_keys))
    histogram = materialize(
        rows.groupBy("key", "size").agg(*aliased_columns(n_docs="count(*)"))
    )
    totals = aliased_columns(
        source_size="sum(size * n_docs)", source_docs="sum(n_docs)"
    )
    sources = add_columns(
        histogram.groupBy("key").agg(*totals),
        source="if(key = '1', NULL, substr(key, 2))",
    )
    weighted_sources = weight_fn(materialize(sources)).select(
        "key", "source_size", "source_docs", "weight"
    )
    source_tilts = _solve_tilts(
        histogram,
        _with_targets(materialize(weighted_sources), total_share, max_copies),
        max_copies,
    )
    source_plan = materialize(_with_cutoffs(rows, source_tilts, max_copies))
    return MixPlan(
        source_plan,
        max_copies,
        input_cols,
        duplicate_keys if n_duplicate_keys else None,
    )


def _hash_to_uniform(*values: Column) -> Column:
    """Hash ``values`` to a deterministic uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + 0.5) / 2**52


def _redraw_duplicates(rows: DataFrame, duplicate_keys: DataFrame | None) -> DataFrame:
    """Rehash each duplicate's draw with its row number in its group, ordered by content. Only duplicates are sorted."""
    if duplicate_keys is None:
        return rows
    duplicates = add_columns(
        lookup_join(rows, duplicate_keys, _DUPLICATE_KEY_COLUMNS, "left_semi"),
        content="xxhash64(string(struct(*)))",
    )
    numbered = with_row_number_in_group(
        duplicates, _DUPLICATE_KEY_COLUMNS, ["content"], "twin_no"
    )
    redrawn = numbered.withColumn(
        "draw", _hash_to_uniform(F.col("draw"), F.col("twin_no"))
    ).drop("content", "twin_no")
    return lookup_join(
        rows, duplicate_keys, _DUPLICATE_KEY_COLUMNS, "left_anti"
    ).unionByName(redrawn)


def _source_key(source_col: str) -> Column:
    """Build a non-null join key that preserves the sort order of the sources, nulls last."""
    return F.coalesce(
        F.concat(F.lit("0"), F.col(quoted(source_col)).cast("string")), F.lit("1")
    ).alias("key")


def _with_targets(sources: DataFrame, total_share: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the size per unit weight until the capped targets sum to the total."""
    weight = F.greatest("weight", F.lit(0.0))
    cap = max_copies * F.col("source_size")
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        agg_exprs = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        )
        total_size, capped_size, uncapped_weight = sources.agg(*agg_exprs).first()
        next_level = (
            (total_share * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", F.least(weight * level, cap.cast("double"))
            ).drop("weight")
        level = next_level


def _sampling_rate_sql(max_copies: int) -> str:
    return f"""CASE WHEN size = 0 OR target = 0 THEN 0d WHEN target >= {max_copies} * source_size THEN {max_copies}d
                    ELSE least(exp(tilt * size), {max_copies}d) END"""


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve the dual with Newton's method. The gradient is each source's excess and the Hessian is diagonal.

    Falls back to bisection when a step would leave the interval that brackets the solution.
    """
    # Initial bracket: no rate exceeds the target mean rate at ``low``, and every rate is capped at ``high``.
    bracket = {
        "low": "least(ln(try_divide(target, source_size)), 0d) - 1",
        "high": f"{math.log(max_copies) + 1}d",
    }
    state = materialize(add_columns(targets, tilt="0d", **bracket))
    moments = aliased_columns(
        excess="sum(n_docs * size * rate) - target",
        curvature=f"sum(if(tilt * size <= {math.log(max_copies)}d, rate * n_docs * size * size, 0))",
    )
    for _ in range(_MAX_NEWTON_STEPS):
        with_rates = add_columns(
            histogram.join(state, "key"), rate=_sampling_rate_sql(max_copies)
        )
        source_moments = with_rates.groupBy(*state.columns).agg(*moments)
        bracketed = source_moments.select(
            *targets.columns,
            "tilt",
            *aliased_columns(
                low="if(excess < 0, tilt, low)", high="if(excess > 0, tilt, high)"
            ),
            *aliased_columns(
                newton="tilt - try_divide(excess, curvature)",
                is_open=f"abs(excess) > {_TOLERANCE} * target",
            ),
        )
        next_tilt_sql = "if(is_open, if(newton > low AND newton < high, newton, (low + high) / 2), tilt)"
        next_state, n_unconverged = materialize_with_total(
            bracketed.withColumn("tilt", F.expr(next_tilt_sql)), "count_if(is_open)"
        )
        state = next_state.select(*state.columns)
        if not n_unconverged:
            break
    return state.drop("low", "high")


def _with_priority(rows: DataFrame, max_copies: int) -> DataFrame:
    """Add the sampling ``rate`` and the ``priority`` for rounding it up.

    The priority is below 0.5 with probability equal to the rate's fractional part, and is 1 for integer rates.
    This is Pareto sampling (Rosén, "On sampling with probability proportional to size", 1997).
    """
    with_rates = add_columns(
        add_columns(rows, rate=_sampling_rate_sql(max_copies)),
        fraction="rate - floor(rate)",
    )
    return add_columns(
        with_rates,
        priority="draw * (1 - fraction) / (draw * (1 - fraction) + (1 - draw) * fraction)",
    )


def _with_cutoffs(rows: DataFrame, sources: DataFrame, max_copies: int) -> DataFrame:
    """Add ``cutoff``, the priority below which rates are rounded up to bring each source closest to its target.

    Running sums are computed first over about ``sqrt(n)`` priority buckets, then over the documents in the
    bucket where the target is reached, so no window partition contains an entire source.
    """
    with_priority = _with_priority(lookup_join(rows, sources, ["key"]), max_copies)
    bucketed = add_columns(with_priority, n_ranges="ceil(sqrt(source_docs))")
    bucketed = add_columns(bucketed, range="floor(priority * n_ranges)")
    agg_exprs = aliased_columns(
        whole="sum(floor(rate) * size)", extra="sum(if(priority < 1, size, 0))"
    )
    bucket_totals = bucketed.groupBy("key", "target", "n_ranges", "range").agg(
        *agg_exprs
    )
    shortfall = (
        F.col("target")
        - F.sum("whole").over(Window.partitionBy("key"))
        - _exclusive_running_sum("extra", "range")
    )
    buckets_over_target = bucket_totals.withColumn("missing", shortfall).filter(
        "missing < extra AND extra > 0"
    )
    boundary_buckets = buckets_over_target.groupBy("key").agg(
        *aliased_columns(range="min(range)", missing="max(missing)")
    )

    boundary_rows = lookup_join(
        bucketed, materialize(boundary_buckets), ["key", "range"]
    )
    boundary_rows = boundary_rows.groupBy(
        "key", "missing", "n_ranges", "range", "priority"
    ).agg(*aliased_columns(extra="sum(size)"))
    overshoots = _exclusive_running_sum("extra", "priority") + F.col(
        "extra"
    ) / 2 > F.col("missing")
    cutoff = F.when(overshoots, F.col("priority")).otherwise(
        (F.col("range") + 1) / F.col("n_ranges")
    )
    cutoffs = (
        boundary_rows.withColumn("cutoff", cutoff)
        .groupBy("key")
        .agg(F.min("cutoff").alias("cutoff"))
    )
    return sources.join(cutoffs, "key", "left").fillna({"cutoff": 1.0})


def _exclusive_running_sum(value_col: str, order_by: str) -> Column:
    running_window = (
        Window.partitionBy("key")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(running_window) - F.col(value_col)
