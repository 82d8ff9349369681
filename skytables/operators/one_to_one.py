"""Greedy one-to-one matching, in which each source and each detection is matched at most once."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame

from skytables.functions import zones
from skytables.functions.sphere import MATCH_RADIUS_DEG
from skytables.operators.counterparts import (
    detection_pairs,
    select_mutual_nearest_pairs,
)
from skytables.operators.crowds import get_dense_threshold, find_dense_keys
from skytables.operators.nearest import pruned_pairs
from skytables.operators.piles import (
    POSITION,
    contending_pairs,
    find_hot_positions,
    collapse_hot_positions,
    rank_within_hot_positions,
)
from skytables.operators.proximity import (
    assign_boxes,
    join_boxes,
    join_to_sites,
    normalise_positions,
    deduplicate_to_sites,
)
from skytables.plans.components import connected_components, with_component
from skytables.plans.numbering import with_row_number_in_group
from skytables.plans.scratch import (
    materialize,
    materialize_if_large,
    materialize_with_total,
)
from skytables.plans.sizing import task_count
from skytables.plans.skew import lookup_join
from skytables.plans.stages import add_columns, aliased_columns
from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Maximum number of pairs per connected component that a task processes in one greedy pass.
PAIRS_PER_WALK = 1_000_000

# In dense regions, the search radius grows by this factor between matching rounds.
_RADIUS_GROWTH = 8
_SMALLEST_RADIUS_DEG = 180 / 2**zones.MAX_LEVEL

# Approximate number of candidate pairs per row in each step when matching two dense clusters.
_PAIRS_PER_CROWD_ROW = 16
_SAMPLED_PAIRS_PER_STEP = 400

_TURN = ["sep_deg", "source_id", "detection_id"]


def one_to_one_matches(
    sources: DataFrame,
    detections: DataFrame,
    radius_deg: float = MATCH_RADIUS_DEG,
    pile_size: int = 100,
) -> DataFrame:
    """``source_id``, ``detection_id`` and ``sep_deg`` of the matches that remain if closer pairs choose first.

    Since closer pairs come first, the rows that they use need not be paired any further. So piles of more
    than ``pile_size`` sources on one position are settled directly, and crowds at a small radius first.
    Two crowds that lie apart are used up from their facing sides, in steps of a bounded number of pairs.
    A pile of either catalog takes the rows of another pile, or of a crowd, turn by turn.
    """
    sources, detections = (
        normalise_positions(df, id_col).withColumnRenamed("id", id_col)
        for df, id_col in ((sources, "source_id"), (detections, "detection_id"))
    )
    hot_positions, n_hot = materialize_with_total(
        find_hot_positions(sources, pile_size).drop("size")
    )
    accepted = []
    if n_hot:
        exact_matches, sources = _match_hot_positions(
            hot_positions, sources, detections, radius_deg
        )
        accepted.append(exact_matches)
    radii = _growing_radii(sources, radius_deg)
    # Hot detection positions yield few pairs per row unless sources are dense, so only then scan the larger catalog.
    has_hot_positions = n_hot > 0 or (
        len(radii) > 1 and not find_hot_positions(detections, pile_size).isEmpty()
    )
    find_candidates = (
        partial(contending_pairs, pile_size=pile_size)
        if has_hot_positions
        else pruned_pairs
    )
    for radius in radii:
        search_radius = 0.0
        while search_radius < radius:
            for latest_matches in accepted[-1:]:
                sources = materialize(
                    _exclude_matched(sources, latest_matches, "source_id")
                )
                detections = materialize(
                    _exclude_matched(detections, latest_matches, "detection_id")
                )
            join_inputs = (
                _collapse_hot_positions(df, pile_size) if has_hot_positions else df
                for df in (sources, detections)
            )
            search_radius = _choose_search_radius(*join_inputs, radius)
            accepted.append(
                resolve_matches(find_candidates(sources, detections, search_radius))
            )
    return reduce(DataFrame.unionByName, accepted)


def resolve_matches(
    matches: DataFrame, pairs_per_walk: int = PAIRS_PER_WALK
) -> DataFrame:
    """Accept matches by ascending ``sep_deg``, ``source_id`` and ``detection_id`` while both members are free.

    Two steps take turns, and each drops the rivals of what it accepts. One accepts every pair that comes
    first for both of its members, which settles most of them and thins out the largest tangles. The other
    walks all tangles in order, side by side, which settles a chain however many links it has.
    """
    unresolved = materialize(matches.select("source_id", "detection_id", "sep_deg"))
    accepted = []
    while True:
        is_greedy_pass = len(accepted) % 2
        new_matches = materialize(
            _walk_tangles(unresolved, pairs_per_walk)
            if is_greedy_pass
            else select_mutual_nearest_pairs(unresolved)
        )
        accepted.append(new_matches)
        remaining = materialize_if_large(
            _exclude_matched(unresolved, new_matches, "source_id")
        )
        unresolved, n_unresolved = materialize_with_total(
            _exclude_matched(remaining, new_matches, "detection_id")
        )
        if n_unresolved == 0:
            return reduce(DataFrame.unionByName, accepted)


def _exclude_matched(df: DataFrame, accepted: DataFrame, id_col: str) -> DataFrame:
    return lookup_join(df, accepted.select(id_col), [id_col], "left_anti")


def _collapse_hot_positions(df: DataFrame, pile_size: int) -> DataFrame:
    return collapse_hot_positions(
        df, materialize(find_hot_positions(df, pile_size))
    ).select(*POSITION)


def _match_hot_positions(
    hot_positions: DataFrame,
    sources: DataFrame,
    detections: DataFrame,
    radius_deg: float,
) -> tuple[DataFrame, DataFrame]:
    """Return the exact matches at each hot position, paired in id order, and the pruned candidate sources.

    With n detections within the radius of a hot position, only its n smallest source ids can be matched.
    """
    ranked_sources = rank_within_hot_positions(sources, hot_positions, "source_id")
    exact_matches = ranked_sources.join(
        rank_within_hot_positions(detections, hot_positions, "detection_id"),
        [*POSITION, "turn"],
    )
    nearby_counts = (
        detection_pairs(hot_positions, detections, radius_deg)
        .groupBy("a_ra", "a_dec")
        .agg(*aliased_columns(n_near="count(*)"))
    )
    eligible = (
        join_to_sites(ranked_sources, materialize(nearby_counts))
        .filter("turn < n_near")
        .select(*sources.columns)
    )
    candidates = lookup_join(sources, hot_positions, POSITION, "left_anti").unionByName(
        eligible
    )
    return materialize(
        exact_matches.selectExpr("source_id", "detection_id", "0D AS sep_deg")
    ), materialize(candidates)


def _growing_radii(sources: DataFrame, radius_deg: float) -> list[float]:
    """Return increasing radii up to ``radius_deg``, starting from one at which the distance join has no dense box."""
    radii = [radius_deg]
    source_sites = deduplicate_to_sites(sources)
    while radii[0] > _SMALLEST_RADIUS_DEG:
        _, boxed = assign_boxes(source_sites, source_sites, radii[0])
        if find_dense_keys(boxed, "box").isEmpty():
            break
        radii.insert(0, radii[0] / _RADIUS_GROWTH)
    return radii


def _choose_search_radius(
    sources: DataFrame, detections: DataFrame, radius_deg: float
) -> float:
    """Return ``radius_deg``, or a smaller radius estimated by sampling to give dense boxes a bounded, nonzero pair count."""
    a, b = assign_boxes(sources, detections, radius_deg)
    dense_boxes, n_dense = materialize_with_total(find_dense_keys(a, "box"))
    if not n_dense:
        return radius_deg
    (a, n_a), (b, n_b) = (
        materialize_with_total(lookup_join(side, dense_boxes, ["box"], "left_semi"))
        for side in (a, b)
    )
    if n_b <= get_dense_threshold(sources.sparkSession):
        return radius_deg
    fraction = min(
        1.0, math.sqrt(_SAMPLED_PAIRS_PER_STEP / (_PAIRS_PER_CROWD_ROW * (n_a + n_b)))
    )
    sampled = join_boxes(
        a.sample(fraction, seed=0), b.sample(fraction, seed=1), radius_deg
    ).select("sep_deg")
    closest = sampled.orderBy("sep_deg").take(_SAMPLED_PAIRS_PER_STEP)
    if len(closest) < _SAMPLED_PAIRS_PER_STEP:
        return radius_deg
    return min(
        radius_deg,
        max(math.nextafter(closest[-1].sep_deg, math.inf), _SMALLEST_RADIUS_DEG),
    )


def _walk_tangles(pairs: DataFrame, pairs_per_walk: int) -> DataFrame:
    """Greedily match the first ``pairs_per_walk`` pairs of each connected component. Later pairs cannot affect them."""
    edges = add_columns(
        pairs, a="xxhash64(source_id, 0)", b="xxhash64(detection_id, 1)"
    )
    labelled = with_component(edges, "a", connected_components(edges)).drop("a", "b")
    top_pairs = with_row_number_in_group(
        labelled, ["component"], _TURN, "place"
    ).filter(f"place < {pairs_per_walk}")
    sorted_pairs = top_pairs.repartition(
        task_count(pairs), "component"
    ).sortWithinPartitions("component", "place")
    return sorted_pairs.mapInArrow(_match_greedily, sorted_pairs.schema).drop(
        "component", "place"
    )


def _match_greedily(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    matched_sources: set[int] = set()
    matched_detections: set[int] = set()

    def try_match(rank: int, source_id: int, detection_id: int) -> bool:
        if rank == 0:
            matched_sources.clear()
            matched_detections.clear()
        if source_id in matched_sources or detection_id in matched_detections:
            return False
        matched_sources.add(source_id)
        matched_detections.add(detection_id)
        return True

    for batch in batches:
        mask = map(
            try_match,
            *(
                batch[name].to_pylist()
                for name in ("place", "source_id", "detection_id")
            ),
        )
        yield batch.filter(pa.array(mask, pa.bool_()))
