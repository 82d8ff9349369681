"""Test space-time range sets against Python sets of (cell, day) pairs."""

import operator
from datetime import date, datetime, timedelta, timezone
from itertools import combinations, groupby

import numpy as np
import pytest

from skytables.operators import space_time
from tests import brute_force as brute
from tests.compare import collect_rows

ORDER, CELL_SIZE = 1, 4**14
RANGES_SCHEMA = "first_day date, last_day date, first_pix long, last_pix long"


def day(number):
    return date(1969, 12, 28) + timedelta(int(number))


def random_visits(seed):
    visit_mask = np.random.default_rng(seed).random((48, 8)) < 0.6
    visit_mask[2:15] = [0, 1, 1, 1, 0, 1, 1, 0]
    return set(brute.mask_to_pairs(visit_mask))


def find_consecutive_runs(numbers):
    for _, run in groupby(
        enumerate(sorted(numbers)), lambda entry: entry[1] - entry[0]
    ):
        run = [number for _, number in run]
        yield run[0], run[-1]


def to_canonical_ranges(visits):
    cells_by_day_range = {}
    for cell in range(48):
        for day_range in find_consecutive_runs(
            day_offset for visit_cell, day_offset in visits if visit_cell == cell
        ):
            cells_by_day_range.setdefault(day_range, []).append(cell)
    return sorted(
        (*map(day, day_range), first_cell * CELL_SIZE, (last_cell + 1) * CELL_SIZE - 1)
        for day_range, cells in cells_by_day_range.items()
        for first_cell, last_cell in find_consecutive_runs(cells)
    )


def create_observations_df(spark, visits_by_band):
    centres = brute.cell_centres(ORDER, range(48)).tolist()
    midnight = datetime(1969, 12, 28, tzinfo=timezone.utc)
    rows = [
        (
            band,
            cell,
            day_offset,
            *centres[cell],
            midnight + timedelta(day_offset, seconds),
        )
        for band, visits in visits_by_band.items()
        for cell, day_offset in visits
        for seconds in (0, 86_399)
    ]
    schema = "band string, cell long, day long, ra_deg double, dec_deg double, observed_at timestamp"
    return brute.table(
        spark,
        schema,
        [*rows, ("g", 0, None, 45.0, 45.0, None), ("g", 0, 0, None, 0.0, midnight)],
    )


def test_pairwise_band_overlap_matches_set_intersection(spark):
    by_band = {band: random_visits(seed) for seed, band in enumerate("gir")} | {
        "z": set()
    }
    visits_df = space_time.visits(
        create_observations_df(spark, by_band), ORDER, ["band"]
    )
    expected = [
        (a, b, *row)
        for a, b in combinations(by_band, 2)
        for row in to_canonical_ranges(by_band[a] & by_band[b])
    ]
    assert (
        sorted(collect_rows(space_time.intersect_layers(visits_df, ORDER, "band")))
        == expected
    )


@pytest.mark.parametrize(
    ("combine", "plainly"),
    [
        (space_time.union, operator.or_),
        (space_time.intersection, operator.and_),
        (space_time.difference, operator.sub),
    ],
)
def test_set_algebra_on_overlapping_ranges(spark, combine, plainly):
    visits_a, visits_b, visits_c = map(random_visits, range(3))
    left_df = brute.table(
        spark,
        RANGES_SCHEMA,
        to_canonical_ranges(visits_a) + to_canonical_ranges(visits_b),
    )
    actual_df = combine(
        left_df, brute.table(spark, RANGES_SCHEMA, to_canonical_ranges(visits_c)), ORDER
    )
    assert sorted(collect_rows(actual_df)) == to_canonical_ranges(
        plainly(visits_a | visits_b, visits_c)
    )


def test_filter_by_ranges_includes_or_excludes_rows_by_position_and_day(spark):
    observed = random_visits(4)
    covered = random_visits(5)
    df = create_observations_df(spark, {"g": observed})
    ranges_df = brute.table(spark, RANGES_SCHEMA, to_canonical_ranges(covered))
    inside_df = space_time.filter_by_ranges(df, ranges_df, ORDER)
    assert sorted(collect_rows(inside_df, "cell", "day")) == sorted(
        [*observed & covered] * 2
    )
    outside_df = space_time.filter_by_ranges(df, ranges_df, ORDER, keep=False)
    assert set(collect_rows(outside_df, "cell", "day")) == observed - covered | {
        (0, None)
    }
