"""Candidate pair generation for greedy closest-first matching when many rows share a position.

Rows at such a *hot position* tie on every distance, so they are matched in id order, given by the rank column ``turn``.
Two nearby hot positions therefore match rank by rank, each starting at the first row not matched to a closer partner.
Bounds on those two offsets leave a narrow band of ranks, and no pair outside it can be accepted.

Similarly, a hot position matches *ungrouped* rows (those not at a hot position) in order of distance and id. An
ungrouped row's rank in that order is the ``turn`` it matches, minus any earlier rows matched to competitors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from skytables.operators.nearest import pruned_pairs
from skytables.operators.proximity import pairs_within
from skytables.plans.numbering import with_row_number_in_group
from skytables.plans.scratch import materialize, materialize_with_total
from skytables.plans.sizing import task_count
from skytables.plans.skew import balanced_join, lookup_join
from skytables.plans.stages import add_columns, aliased_columns

POSITION = ["ra_deg", "dec_deg"]

_MATCH = ["source_id", "detection_id", "sep_deg"]
_IDS = {"a": "source_id", "b": "detection_id"}
_PAIRS_PER_BLOCK = 100_000

# Each pass resolves one more link in a chain of hot positions. The bounds are valid after any number of passes.
_MAX_NARROWING_PASSES = 16


def find_hot_positions(df: DataFrame, pile_size: int) -> DataFrame:
    """Return the positions shared by more than ``pile_size`` rows, with the row count as ``size``."""
    return (
        df.groupBy(*POSITION)
        .agg(*aliased_columns(size="count(*)"))
        .filter(f"size > {pile_size}")
    )


def rank_within_hot_positions(
    df: DataFrame, hot_positions: DataFrame, id_col: str
) -> DataFrame:
    """Return the distinct rows at ``hot_positions``, with their zero-based rank by id per position as ``turn``."""
    hot_rows = lookup_join(df, hot_positions, POSITION, "left_semi").distinct()
    return materialize(with_row_number_in_group(hot_rows, POSITION, [id_col], "turn"))


def contending_pairs(
    sources: DataFrame, detections: DataFrame, radius_deg: float, pile_size: int
) -> DataFrame:
    """``source_id``, ``detection_id`` and ``sep_deg`` of pairs within the radius, among them all that can win.

    Two piles give one pair per row, and one more for each loose row within reach of either. A pile and loose rows
    give one pair per loose row, and one more for each row that competes for either. So a pile may still be paired
    in full where many other rows are closer to the crowd that it faces.
    """
    sides = {"a": sources.distinct(), "b": detections.distinct()}
    hot_by_side = {
        side: materialize(find_hot_positions(df, pile_size))
        for side, df in sides.items()
    }
    all_hot_pairs = materialize(pairs_within(*hot_by_side.values(), radius_deg))
    collapsed = {}
    ranked_rows = {}
    for (side, df), other in zip(sides.items(), "ba"):
        untied = hot_by_side[side].join(
            _find_tied_hot_positions(all_hot_pairs, side, other), POSITION, "left_anti"
        )
        hot_positions, n_hot = materialize_with_total(untied)
        collapsed[side] = collapse_hot_positions(df, hot_positions)
        if n_hot:
            ranked_rows[side] = rank_within_hot_positions(df, hot_positions, _IDS[side])
    if not ranked_rows:
        return pruned_pairs(sources, detections, radius_deg).select(*_MATCH)

    links = materialize(
        pruned_pairs(
            materialize(collapsed["a"]), materialize(collapsed["b"]), radius_deg
        ).drop("box")
    )
    candidates = [links.filter("NOT a_piled AND NOT b_piled")]
    link_types = set(
        map(tuple, links.select("a_piled", "b_piled").distinct().collect())
    )
    if (True, False) in link_types:
        candidates.append(
            _join_row_by_rank(
                _expand_links_by_rank(links, "a", "b"), ranked_rows["a"], "a"
            )
        )
    if (False, True) in link_types:
        candidates.append(
            _join_row_by_rank(
                _expand_links_by_rank(links, "b", "a"), ranked_rows["b"], "b"
            )
        )
    if (True, True) in link_types:
        hot_pairs = links.filter("a_piled AND b_piled").drop(*_IDS.values())
        hot_pairs = _with_ungrouped_partner_counts(
            _with_ungrouped_partner_counts(hot_pairs, links, "a", _IDS["b"]),
            links,
            "b",
            _IDS["a"],
        )
        rank_pairs = _join_row_by_rank(
            _enumerate_rank_pairs(_with_match_bounds(hot_pairs)), ranked_rows["a"], "a"
        )
        candidates.append(_join_row_by_rank(rank_pairs, ranked_rows["b"], "b"))
    return reduce(DataFrame.union, (pairs.select(*_MATCH) for pairs in candidates))


def collapse_hot_positions(df: DataFrame, hot_positions: DataFrame) -> DataFrame:
    """Collapse each hot position to one row with ``piled`` set and a null id. Ungrouped rows are kept with ``size`` 1."""
    ungrouped = add_columns(
        lookup_join(df, hot_positions, POSITION, "left_anti"), size="1L", piled="false"
    )
    return ungrouped.unionByName(
        add_columns(hot_positions, piled="true"), allowMissingColumns=True
    )


def _find_tied_hot_positions(hot_pairs: DataFrame, side: str, other: str) -> DataFrame:
    """Return hot positions exactly equidistant from a third, which matches their rows interleaved by id, as if ungrouped."""
    tie_counts = add_columns(
        hot_pairs,
        n_tied=f"count(*) OVER (PARTITION BY {other}_ra, {other}_dec, sep_deg)",
    )
    return tie_counts.filter("n_tied > 1").select(
        *aliased_columns(ra_deg=f"{side}_ra", dec_deg=f"{side}_dec")
    )


def _join_row_by_rank(pairs: DataFrame, ranked_rows: DataFrame, side: str) -> DataFrame:
    key_mapping = {
        "ra_deg": f"{side}_ra",
        "dec_deg": f"{side}_dec",
        "turn": f"{side}_turn",
    }
    return lookup_join(
        pairs, ranked_rows.withColumnsRenamed(key_mapping), list(key_mapping.values())
    )


def _expand_links_by_rank(links: DataFrame, side: str, other: str) -> DataFrame:
    """Expand each link from a hot position on ``side`` to an ungrouped row into one row per feasible ``turn``.

    The lower bound is the ungrouped row's rank minus ``rivals``, the number of competing rows at least as close to any
    of the hot position's ungrouped partners. The upper bound is the rank itself, plus the total size of all linked
    hot positions if the row is at least as far away as the nearest of them.
    """
    position_cols = [f"{side}_ra", f"{side}_dec"]
    own_id_col = _IDS[side]
    partner_id_col = _IDS[other]
    hot_to_ungrouped = links.filter(f"{side}_piled AND NOT {other}_piled").select(
        *position_cols, f"{side}_size", partner_id_col, "sep_deg"
    )
    competitor_expr = f"struct({side}_ra AS ra, {side}_dec AS dec, {own_id_col} AS id, {side}_size AS size)"
    competitors = links.filter(f"NOT {other}_piled").select(
        partner_id_col, *aliased_columns(rival=competitor_expr, rival_sep_deg="sep_deg")
    )
    conflicts = balanced_join(
        hot_to_ungrouped,
        competitors,
        [partner_id_col],
        condition="rival_sep_deg <= sep_deg",
    )
    competitor_aggs = aliased_columns(
        rivals=f"sum(if(rival.ra = {side}_ra AND rival.dec = {side}_dec, 0, rival.size))"
    )
    competitor_counts = (
        conflicts.select(*position_cols, "rival")
        .distinct()
        .groupBy(*position_cols)
        .agg(*competitor_aggs)
    )
    hot_partners = links.filter("a_piled AND b_piled").groupBy(*position_cols)
    hot_partners = hot_partners.agg(
        *aliased_columns(faced_rows=f"sum({other}_size)", faced_from="min(sep_deg)")
    )

    ranked = with_row_number_in_group(
        hot_to_ungrouped, position_cols, ["sep_deg", partner_id_col], "rank"
    )
    bounds = add_columns(
        lookup_join(
            ranked,
            materialize(competitor_counts.join(hot_partners, position_cols, "left")),
            position_cols,
        ),
        low="greatest(rank - rivals, 0)",
        high=f"least(rank + if(sep_deg >= faced_from, faced_rows, 0), {side}_size - 1)",
    )
    expanded = _replicate_rows(
        materialize(bounds.filter("low <= high")), "high - low + 1"
    )
    return add_columns(expanded, **{f"{side}_turn": "low + place"})


def _with_ungrouped_partner_counts(
    hot_pairs: DataFrame, pairs: DataFrame, side: str, partner_id_col: str
) -> DataFrame:
    position_cols = [f"{side}_ra", f"{side}_dec"]
    hot_position_links = lookup_join(
        pairs, hot_pairs.select(*position_cols).distinct(), position_cols, "left_semi"
    )
    counts = hot_position_links.groupBy(*position_cols).agg(
        *aliased_columns(**{f"{side}_loose": f"count(DISTINCT {partner_id_col})"})
    )
    return hot_pairs.join(counts, position_cols, "left").fillna(0, [f"{side}_loose"])


def _with_match_bounds(hot_pairs: DataFrame) -> DataFrame:
    """Add bounds on the match count of two hot positions (``fewest``, ``most``) and on each side's starting offset.

    The offset is the number of rows matched elsewhere first. It is at least ``low``, counting closer hot positions,
    and at most ``high``, also counting tied hot positions and ungrouped rows.
    """
    bounds = add_columns(hot_pairs, fewest="0L", most="least(a_size, b_size)")
    previous_gap = None
    offset_bounds = {}
    for side in "ab":
        partition_by = f"PARTITION BY {side}_ra, {side}_dec"
        cumulative_window = f"OVER ({partition_by} ORDER BY sep_deg)"
        tie_window = f"OVER ({partition_by}, sep_deg)"
        offset_bounds[f"{side}_low"] = (
            f"sum(fewest) {cumulative_window} - sum(fewest) {tie_window}"
        )
        offset_bounds[f"{side}_high"] = (
            f"least({side}_size, {side}_loose + sum(most) {cumulative_window} - most)"
        )
    count_bounds = aliased_columns(
        fewest="least(a_size - a_high, b_size - b_high)",
        most="least(a_size - a_low, b_size - b_low)",
    )
    for _ in range(_MAX_NARROWING_PASSES):
        narrowed = bounds.select(
            *hot_pairs.columns, *aliased_columns(**offset_bounds)
        ).select("*", *count_bounds)
        bounds, gap = materialize_with_total(
            narrowed, "sum(most - fewest + a_high - a_low + b_high - b_low)"
        )
        if gap in (0, previous_gap):
            break
        previous_gap = gap
    return bounds.filter("most > 0")


def _enumerate_rank_pairs(bounds: DataFrame) -> DataFrame:
    """Return every combination of ``a_turn`` and ``b_turn`` that the bounds allow."""
    with_dimensions = add_columns(
        bounds,
        height="least(a_size, a_high + most) - a_low",
        width="least(b_size - b_low, a_high - a_low + b_high - b_low + 1)",
    )
    expanded = add_columns(
        _replicate_rows(with_dimensions, "height * width"),
        a_turn="a_low + place DIV width",
    )
    return add_columns(
        expanded, b_turn="b_low + greatest(a_turn - a_high, 0) + place % width"
    )


def _replicate_rows(df: DataFrame, count_expr: str) -> DataFrame:
    """Replicate each row ``count_expr`` times, indexed by ``place``. A row's copies are spread across tasks in blocks."""
    blocks = add_columns(
        df, start=f"explode(sequence(0L, {count_expr} - 1, {_PAIRS_PER_BLOCK}L))"
    )
    index_expr = (
        f"explode(sequence(start, least(start + {_PAIRS_PER_BLOCK}, {count_expr}) - 1))"
    )
    return add_columns(blocks.repartition(task_count(df)), place=index_expr)
