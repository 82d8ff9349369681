"""Test minimum-cost assignment against an exhaustive search."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from skytables.operators import assignment
from skytables.operators.assignment import find_max_weight_matching, min_cost_assignment
from skytables.operators.bidding import run_bidding
from skytables.queries import sky_matches
from tests import brute_force as brute
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows

CANDIDATES_SCHEMA = """source_id long, detection_id long, gain double,
                       a_ra double, a_dec double, b_ra double, b_dec double"""


def greatest_gain(gains):
    """Return the maximum total gain of a one-to-one matching, using dynamic programming over sets of used sources."""
    candidates_by_detection = defaultdict(list)
    last_detection = {}
    totals = {frozenset(): 0.0}
    for (source, detection), gain in sorted(gains.items(), key=lambda item: item[0][1]):
        candidates_by_detection[detection].append((source, gain))
        last_detection[source] = detection
    for detection, candidates in candidates_by_detection.items():
        next_totals = defaultdict(float)
        for used, total in totals.items():
            for next_used, gain in [
                (used, 0),
                *(
                    (used | {source}, gain)
                    for source, gain in candidates
                    if source not in used
                ),
            ]:
                state = frozenset(
                    source for source in next_used if last_detection[source] > detection
                )
                next_totals[state] = max(next_totals[state], total + gain)
        totals = next_totals
    return max(totals.values())


def total_gain(pairs, gains):
    assert (
        len({pair[0] for pair in pairs})
        == len({pair[1] for pair in pairs})
        == len(pairs)
    )
    return sum(gains[pair] for pair in pairs)


@pytest.mark.parametrize("n_levels", [2, 5, 10**6])
def test_single_block_auction_maximizes_gain_including_ties(n_levels):
    rng = np.random.default_rng(n_levels)
    for _ in range(150):
        pairs = brute.mask_to_pairs(
            rng.random(rng.integers(1, 9, 2)) < rng.uniform(0.2, 1)
        ) or [(0, 0)]
        gains = {pair: 9 * rng.integers(1, n_levels + 1) / n_levels for pair in pairs}
        initial_state = {
            "price": pa.nulls(len(pairs), pa.float64()),
            "holder": pa.nulls(len(pairs), pa.int64()),
        }
        offers = pa.table(
            dict(zip(("bidder", "lot"), zip(*pairs)))
            | {"gain": list(gains.values())}
            | initial_state
        )
        matches = [
            (lot["holder"], lot["lot"]) for lot in run_bidding(offers, 0.0).to_pylist()
        ]
        assert total_gain(matches, gains) == pytest.approx(greatest_gain(gains))


def test_component_larger_than_block_is_solved_within_tolerance(spark, monkeypatch):
    original_bids = assignment._bids
    max_block_sizes = []

    def spy_bids(offers, *args):
        if len(max_block_sizes) < 4:
            max_block_sizes.append(
                offers.groupBy("block").count().selectExpr("max(count)").first()[0] or 0
            )
        return original_bids(offers, *args)

    monkeypatch.setattr(assignment, "_bids", spy_bids)
    rng = np.random.default_rng(1)
    gains = {
        (n, n * 9 // 10 + step): rng.uniform(0.1, 9)
        for n in range(300)
        for step in range(4)
    }
    rows = [
        (*pair, gain, 10 + pair[0] / 1e4, 5.0, 10 + pair[1] / 9e3, 5.0)
        for pair, gain in gains.items()
    ]
    matches_df = find_max_weight_matching(
        brute.table(spark, CANDIDATES_SCHEMA, rows), tolerance=1e-4, pairs_per_block=200
    )
    assert total_gain(
        collect_rows(matches_df, "source_id", "detection_id"), gains
    ) == pytest.approx(greatest_gain(gains), abs=0.03)
    assert 0 < max(max_block_sizes) < 210


def test_assignment_prefers_lower_total_cost_over_nearest_detection(spark, either_plan):
    def create_catalog(id_col, *rows):
        schema = f"{id_col} long, ra_deg double, dec_deg double, err_deg double"
        return brute.table(
            spark,
            schema,
            [
                (row_id, 0.0, dec_offset * 5e-5, error)
                for row_id, dec_offset, error in rows
            ],
        )

    sources_df = create_catalog(
        "source_id",
        (1, 0, 3e-5),
        (2, 2.5, 3e-5),
        (3, 90, 3e-5),
        (4, 0, None),
        (5, 0, 0.0),
    )
    detections_df = create_catalog(
        "detection_id", (7, 1, 4e-5), (7, 1, 4e-5), (8, -2, 4e-5), (9, 0, -1.0)
    )
    actual = [
        (*pair, round(cost, 9))
        for *pair, cost in collect_rows(min_cost_assignment(sources_df, detections_df))
    ]
    assert_same_rows(actual, [(1, 8, 4.0), (2, 7, 2.25), (3, None, 9.0)])


def test_query_minimizes_cost_in_every_connected_component(spark, data_dir):
    gains = {
        (row[0], row[1]): 9 - row[3] ** 2
        for row in fetch_sql_rows(data_dir, sky_matches.MATCH_BY_ERROR_SQL)
    }
    edges = [(2 * source, 2 * detection + 1) for source, detection in gains]
    labels = brute.label_components({node for edge in edges for node in edge}, edges)
    components = defaultdict(dict)
    for pair, gain in gains.items():
        components[labels[2 * pair[0]]][pair] = gain
    actual = collect_rows(sky_matches.min_cost_assignment(spark, data_dir))
    total = total_gain([row[:2] for row in actual if row[1] is not None], gains)
    assert total == pytest.approx(
        sum(map(greatest_gain, components.values())), abs=1e-6
    )
    assert all(
        row[2] == pytest.approx(9 - gains.get(row[:2], 0), abs=1e-7) for row in actual
    )
