"""One-to-one assignment of detections to sources that minimises the total cost over the whole catalog.

Most sources are assigned directly because their lowest-cost detection is uncontested. The rest form connected
components. A component that fits in a block is solved exactly within one task. A larger one is partitioned into
blocks of neighbouring rows and solved by an auction with epsilon scaling (Bertsekas and Castanon, "A forward/reverse
auction algorithm for asymmetric assignment problems", 1992). The final prices bound the optimality gap.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame

from skytables.functions.healpix import MAX_ORDER
from skytables.operators.bidding import LOTS_SCHEMA, run_bidding
from skytables.operators.counterparts import pairs_by_error, filter_valid_errors
from skytables.operators.index import with_pixel
from skytables.plans.components import connected_components, with_component
from skytables.plans.numbering import with_row_number
from skytables.plans.scratch import materialize, materialize_with_total
from skytables.plans.sizing import task_count
from skytables.plans.skew import lookup_join
from skytables.plans.stages import add_columns, aliased_columns
from skytables.sources.tables import create_empty_df

PAIRS_PER_BLOCK = 2_000_000

# The minimum bid increment shrinks by this factor from one auction to the next.
_STEP_FACTOR = 16

# Block boundaries shift by this fraction of a block each round so that they never repeat.
_GOLDEN_SHARE = (math.sqrt(5) - 1) / 2

_PAIR = ["source_id", "detection_id"]


def min_cost_assignment(
    sources: DataFrame,
    detections: DataFrame,
    n_sigma: float = 3,
    tolerance: float = 1e-4,
    pairs_per_block: int = PAIRS_PER_BLOCK,
) -> DataFrame:
    """Every usable source with a finite error above 0, its assigned ``detection_id`` and their ``cost``.

    A pair costs its squared distance in units of its combined error, and is a candidate if it is closer than
    ``n_sigma``. A source without a detection costs ``n_sigma`` squared. In every tangle the total exceeds the least
    possible by at most ``tolerance`` per source, and by nothing if the tangle fits a block.
    """
    unmatched_cost = f"{float(n_sigma) ** 2}D"
    candidates = add_columns(
        pairs_by_error(sources, detections, n_sigma),
        gain=f"{unmatched_cost} - n_sigma * n_sigma",
    )
    assigned = find_max_weight_matching(candidates, tolerance, pairs_per_block)
    all_sources = (
        filter_valid_errors(sources, "source_id")
        .select("source_id")
        .join(assigned, "source_id", "left")
    )
    return all_sources.selectExpr(
        *_PAIR, f"greatest({unmatched_cost} - coalesce(gain, 0D), 0D) AS cost"
    )


def find_max_weight_matching(
    candidates: DataFrame,
    tolerance: float = 1e-4,
    pairs_per_block: int = PAIRS_PER_BLOCK,
) -> DataFrame:
    """The pairs with the greatest total ``gain`` in which no ``source_id`` and no ``detection_id`` comes twice.

    ``candidates`` has each pair once, with both positions. A task holds about ``pairs_per_block`` of them, and
    beyond that only the further pairs of a single row.
    """
    if not tolerance > 1e-9 or pairs_per_block < 1:
        raise ValueError(
            f"need a tolerance above 1e-9 and room for a pair, got {tolerance} and {pairs_per_block}"
        )
    pairs = materialize(
        candidates.filter("gain > 0").select(
            *_PAIR, "gain", "a_ra", "a_dec", "b_ra", "b_dec"
        )
    )
    viable_pairs, n_contested = materialize_with_total(
        _prune_dominated_pairs(pairs), "count_if(NOT is_sure)"
    )
    matches = [viable_pairs.filter("is_sure").select(*_PAIR, "gain")]
    if n_contested:
        edges = add_columns(
            viable_pairs.filter("NOT is_sure"),
            a="xxhash64(source_id, 0)",
            b="xxhash64(detection_id, 1)",
        )
        contested_pairs = materialize(
            with_component(edges, "a", connected_components(edges)).drop("a", "b")
        )
        component_stats = contested_pairs.groupBy("component").agg(
            *aliased_columns(n_pairs="count(*)", top_gain="max(gain)")
        )
        large_components, max_gain = materialize_with_total(
            component_stats.filter(f"n_pairs > {pairs_per_block}"), "max(top_gain)"
        )
        n_blocks = max(task_count(contested_pairs), 4 * n_contested // pairs_per_block)
        matches.append(
            _solve_components(
                lookup_join(
                    contested_pairs, large_components, ["component"], "left_anti"
                ),
                n_blocks,
            )
        )
        if max_gain:
            auction_pairs = lookup_join(
                contested_pairs, large_components, ["component"], "left_semi"
            )
            matches.append(
                _solve_by_auction(auction_pairs, max_gain, tolerance, pairs_per_block)
            )
    return materialize(reduce(DataFrame.union, matches))


def _prune_dominated_pairs(pairs: DataFrame) -> DataFrame:
    """Drop pairs that rank below their source's best uncontested detection.

    If that detection is also the source's best overall, the pair is flagged ``is_sure``.
    """
    detection_stats = pairs.groupBy("detection_id").agg(
        *aliased_columns(n="count(*)", source_id="min(source_id)", gain="min(gain)")
    )
    candidates = pairs.selectExpr(*_PAIR, "gain", "0L AS n").unionByName(
        detection_stats.filter("n = 1")
    )
    rank_key = "struct(gain, detection_id)"
    aggregates = aliased_columns(
        best=f"max({rank_key})", fallback=f"max(if(n = 1, {rank_key}, NULL))"
    )
    pairs_with_best = lookup_join(
        pairs,
        materialize(candidates.groupBy("source_id").agg(*aggregates)),
        ["source_id"],
    )
    viable_pairs = pairs_with_best.filter(f"fallback IS NULL OR {rank_key} >= fallback")
    return add_columns(viable_pairs, is_sure="best <=> fallback").drop(
        "best", "fallback"
    )


def _solve_components(contested_pairs: DataFrame, n_blocks: int) -> DataFrame:
    offers = contested_pairs.select(
        *aliased_columns(
            bidder="source_id",
            lot="detection_id",
            gain="gain",
            price="0D",
            holder="bigint(NULL)",
        ),
        *aliased_columns(block=f"pmod(component, {n_blocks})"),
    )
    return _lots_to_pairs(_bids(offers, 0.0, task_count(contested_pairs)))


def _solve_by_auction(
    pairs: DataFrame, gap: float, tolerance: float, pairs_per_block: int
) -> DataFrame:
    """Alternate forward auctions, where sources bid, with reverse ones, where priced but unmatched detections bid."""
    offers_by_side = [
        _build_offers(pairs, "a", *_PAIR),
        _build_offers(pairs, "b", *reversed(_PAIR)),
    ]
    lots = create_empty_df(pairs.sparkSession, LOTS_SCHEMA)
    round_counter = count()
    while gap > tolerance:
        step = max(gap / _STEP_FACTOR, tolerance / 2)
        for offers in offers_by_side:
            n_changed = None
            while n_changed != 0:
                offset = int(next(round_counter) * _GOLDEN_SHARE % 1 * pairs_per_block)
                blocks = add_columns(
                    offers, block=f"(place + {offset}) DIV {pairs_per_block}"
                )
                lots, n_changed = _turn(blocks, lots, step)
            lots = _swap_bidders_and_lots(lots)
        gap = _max_slackness_gap(offers_by_side[0], lots)
    return _lots_to_pairs(lots)


def _build_offers(pairs: DataFrame, side: str, bidder: str, lot: str) -> DataFrame:
    """Convert pairs to one side's offers. ``place`` is the row offset of a bidder's first offer in HEALPix order."""
    offers = pairs.select(
        *aliased_columns(
            bidder=bidder,
            lot=lot,
            gain="gain",
            ra_deg=f"{side}_ra",
            dec_deg=f"{side}_dec",
        )
    )
    indexed = materialize(with_pixel(offers, MAX_ORDER).drop("ra_deg", "dec_deg"))
    numbered = with_row_number(indexed, ["pix", "bidder", "lot"], "place")
    bidder_offsets = numbered.groupBy("bidder").agg(
        *aliased_columns(place="min(place)")
    )
    return materialize(
        lookup_join(indexed.drop("pix"), materialize(bidder_offsets), ["bidder"])
    )


def _turn(blocks: DataFrame, lots: DataFrame, step: float) -> tuple[DataFrame, int]:
    """Run one bidding round across all blocks in parallel and award each lot to its highest bid.

    Returns all lots and the number that changed.
    """
    bids = _bids(
        lookup_join(blocks, lots.drop("profit"), ["lot"], "left"),
        step,
        task_count(blocks),
    )
    all_bids = add_columns(bids, is_new="true").union(add_columns(lots, is_new="false"))
    winning_bids = all_bids.groupBy("lot").agg(
        *aliased_columns(claim="max(struct(price, is_new, holder, profit))")
    )
    lots, n_changed = materialize_with_total(
        winning_bids.select("lot", "claim.*"), "count_if(is_new)"
    )
    return lots.drop("is_new"), n_changed


def _bids(offers: DataFrame, step: float, n_tasks: int) -> DataFrame:
    def bid_in_block(block: pa.Table) -> pa.Table:
        return run_bidding(block, step)

    return (
        offers.repartition(n_tasks, "block")
        .groupBy("block")
        .applyInArrow(bid_in_block, LOTS_SCHEMA)
    )


def _swap_bidders_and_lots(lots: DataFrame) -> DataFrame:
    """Return the same assignment with holders and lots swapped, and profits and prices swapped."""
    assigned = lots.filter("holder IS NOT NULL")
    return assigned.select(
        *aliased_columns(lot="holder", price="profit", holder="lot", profit="price")
    )


def _max_slackness_gap(offers: DataFrame, lots: DataFrame) -> float:
    """Return the maximum of ``gain - price - profit`` over all pairs, which bounds the optimality gap per source."""
    priced = lookup_join(offers, lots.select("lot", "price"), ["lot"], "left")
    best_values = priced.groupBy("bidder").agg(
        *aliased_columns(best="max(gain - coalesce(price, 0D))")
    )
    with_profit = best_values.join(
        lots.selectExpr("holder AS bidder", "profit"), "bidder", "left"
    )
    return with_profit.selectExpr("max(best - coalesce(profit, 0D))").first()[0]


def _lots_to_pairs(lots: DataFrame) -> DataFrame:
    return lots.select(
        *aliased_columns(source_id="holder", detection_id="lot", gain="price + profit")
    )
