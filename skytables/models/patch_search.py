"""Task-local implementation of the :mod:`skytables.models.association` search for sky patches of bounded size.

Angles are in arcseconds. Each group is one row of an array of sums, with columns ``SUM_NAMES``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from skytables.functions.sphere import ARCSEC, ARCSEC_PER_DEG
from skytables.operators.box_tree import BoxTree
from skytables.operators.crowds import CHORD_TOLERANCE
from skytables.plans.components import union_edges
from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

ARCSEC_PER_RADIAN = math.degrees(ARCSEC_PER_DEG)

# A measurement is never assigned to an object more than this many standard errors away.
REACH_IN_SIGMAS = 6
HOPELESS_GAIN = -(REACH_IN_SIGMAS**2) / 2

# Radii are scaled by this factor when grouping overlapping circles, so a third search pass is rarely needed.
MARGIN = 1.25

# If a single step finds more pairs than this, the patch is left unsolved and falls back to the distributed search.
MAX_PAIRS = 2_000_000
_ROWS_AT_ONCE = 2**15

# A unit vector oblique to the equator and the meridians, because survey rows tend to be aligned with those.
_SWEEP_AXIS = np.array([2, 3, 6]) / 7
_MAX_MEAN_STRIP = 256

SUM_NAMES = (
    "n",
    "log_crowding",
    "w",
    "wt",
    "wtt",
    "wx",
    "wy",
    "wz",
    "wtx",
    "wty",
    "wtz",
)
_N, _LOG_CROWDING, _W, _WT, _WTT, _WX, _WTX = *range(5), slice(5, 8), slice(8, 11)

_ID_RESULTS = ("object_id", "island")
_REAL_RESULTS = ("rivals", "radius_deg", *(f"total_{name}" for name in SUM_NAMES))
RESULT_TYPES = dict.fromkeys(_ID_RESULTS, "long") | dict.fromkeys(
    _REAL_RESULTS, "double"
)

# Circles as parallel arrays: (seed indices, centres, radii).
_Circles = tuple[np.ndarray, np.ndarray, np.ndarray]


class _TooManyPairsError(Exception):
    """Raised when the number of candidate pairs exceeds the per-task limit ``MAX_PAIRS``."""


def search_patches(
    batches: Iterator[pa.RecordBatch], prior: SimpleNamespace, max_years: float
) -> Iterator[pa.RecordBatch]:
    """Add the ``RESULT_TYPES`` columns to measurements sorted by ``patch``, with nulls where a patch is too dense.

    One measurement per merged group carries ``radius_deg``, the radius of a circle bounding every region searched
    for that group. Groups with overlapping circles share an ``island``, as do rows with the same ``bond``.
    """
    for chunk in _rebatch_by_patch(batches):
        pending = [chunk]
        while pending:
            batch = pending.pop()
            try:
                results = _search_patch(batch, prior, max_years)
            except _TooManyPairsError:
                patch_starts = np.flatnonzero(np.diff(batch["patch"].to_numpy())) + 1
                if len(patch_starts):
                    split_idx = patch_starts[len(patch_starts) // 2]
                    pending += [batch.slice(0, split_idx), batch.slice(split_idx)]
                    continue
                results = [
                    pa.nulls(len(batch), "int64" if name in _ID_RESULTS else "double")
                    for name in RESULT_TYPES
                ]
            passthrough = batch.drop_columns(["bond", *SUM_NAMES])
            yield pa.record_batch(
                [*passthrough.columns, *results],
                names=[*passthrough.schema.names, *RESULT_TYPES],
            )


def _rebatch_by_patch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        if sum(map(len, buffered)) >= _ROWS_AT_ONCE:
            end = np.searchsorted(
                batch["patch"].to_numpy(),
                buffered[-1]["patch"][-1].as_py(),
                side="right",
            )
            if end < len(batch):
                yield pa.concat_batches([*buffered, batch.slice(0, end)])
                buffered, batch = [], batch.slice(end)
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def _search_patch(
    batch: pa.RecordBatch, prior: SimpleNamespace, max_years: float
) -> list[np.ndarray]:
    terms, vectors = (
        np.column_stack([batch[name] for name in names]) for names in (SUM_NAMES, "xyz")
    )
    weight, t, copies, bond = (
        batch[name].to_numpy() for name in ("weight", "t", "copies", "bond")
    )
    seeds, row_to_seed = np.unique(batch["seed"].to_numpy(), return_inverse=True)
    sums = _sum_by_group(terms * copies[:, None], row_to_seed)
    seed_to_group, circles = _merge_groups(sums, prior)

    groups = np.unique(seed_to_group)
    n, w = sums[groups, _N], sums[groups, _W]
    position, velocity = _estimate_tracks(sums[groups], prior)
    max_displacement = np.linalg.norm(velocity, axis=1) * max_years
    tracks = (
        groups,
        _normalise(position),
        (REACH_IN_SIGMAS / np.sqrt(w) + max_displacement) * math.sqrt(2),
    )
    points = (
        row_to_seed,
        _normalise(vectors),
        REACH_IN_SIGMAS / np.sqrt(weight) * math.sqrt(2),
    )
    track, row = _pairs_in_reach(tracks, points)
    squared_residual = np.square(
        vectors[row] - position[track] - velocity[track] * t[row, None]
    ).sum(axis=1)
    variance = 1 / weight[row] + 1 / w[track]
    density = (
        n[track] * np.exp(-squared_residual / (2 * variance)) / (2 * math.pi * variance)
    )

    best = _argmax_by_group(row, density, track)
    competing_density = np.bincount(row, density, len(batch)) * copies.astype(float)
    competing_density[row[best]] -= density[best]
    best = best[density[best] > weight[row[best]] * math.exp(HOPELESS_GAIN)]
    object_id = -1 - seeds[row_to_seed]
    object_id[row[best]] = seeds[groups[track[best]]]
    row_to_object = np.unique(object_id, return_inverse=True)[1]

    anchors = _argmax_by_group(seed_to_group[row_to_seed], weight, row_to_seed)
    centres = _normalise(vectors[anchors])
    radii = np.zeros(len(groups))
    for circle_seeds, circle_centres, circle_radii in [*circles, tracks, points]:
        group_idx = np.searchsorted(groups, seed_to_group[circle_seeds])
        np.maximum.at(
            radii,
            group_idx,
            _separation_arcsec(centres[group_idx], circle_centres) + circle_radii,
        )
    radius_deg = np.full(len(batch), np.nan)
    radius_deg[anchors] = radii * ARCSEC
    component_id = seeds[
        _label_components((groups, centres, radii), seed_to_group, row_to_seed, bond)
    ]
    return [
        object_id,
        component_id,
        competing_density,
        pa.array(radius_deg, from_pandas=True),
        *_sum_by_group(terms, row_to_object)[row_to_object].T,
    ]


def _merge_groups(
    sums: np.ndarray, prior: SimpleNamespace
) -> tuple[np.ndarray, list[_Circles]]:
    """Merge groups, updating ``sums`` in place. Return each seed's final group and each pass's search circles."""
    seed_to_group = np.arange(len(sums))
    active = np.arange(len(sums))
    circles = []
    while True:
        groups = sums[active]
        w = groups[:, _W]
        positions = _normalise(groups[:, _WX])
        sigma = np.sqrt(1 / w + (prior.motion_per_year * groups[:, _WT] / w) ** 2)
        radius = REACH_IN_SIGMAS * math.sqrt(2) * sigma
        circles.append((active, positions, radius))
        a, b = _pairs_in_circles(positions, radius, positions)
        a, b = (side[_is_less(sigma, b, a)] for side in (a, b))
        evidence = _log_evidence(groups, prior)
        merged_evidence = _log_evidence(groups[a] + groups[b], prior)
        added_scatter = (
            w[a]
            * w[b]
            / (w[a] + w[b])
            * _separation_arcsec(positions[a], positions[b]) ** 2
            / 2
        )
        gain = merged_evidence - evidence[a] - evidence[b] - added_scatter
        pairs = np.where(_is_less(w, a, b), [a, b], [b, a])
        viable_pairs, (lighter, heavier), gain = (
            pairs[:, gain > HOPELESS_GAIN],
            pairs[:, gain > 0],
            gain[gain > 0],
        )
        if not len(gain):
            return seed_to_group, circles
        eligible = np.flatnonzero(~np.isin(heavier, lighter))
        selected = eligible[
            _argmax_by_group(lighter[eligible], gain[eligible], heavier[eligible])
        ]
        merge_sources = active[lighter[selected]]
        merge_targets = active[heavier[selected]]
        np.add.at(sums, merge_targets, sums[merge_sources])
        seed_to_group[merge_sources] = merge_targets
        seed_to_group = seed_to_group[seed_to_group]
        active = np.setdiff1d(active[viable_pairs], merge_sources)


def _estimate_motion(
    groups: np.ndarray, prior: SimpleNamespace
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's velocity assuming it is moving, and the log odds that it is."""
    w = groups[:, _W]
    wt = groups[:, _WT]
    variance = prior.motion_per_year**2
    precision = np.maximum(0, groups[:, _WTT] - wt**2 / w) + 1 / variance
    cross_moment = groups[:, _WTX] - wt[:, None] * groups[:, _WX] / w[:, None]
    log_likelihood_ratio = np.square(cross_moment).sum(axis=1) / (
        2 * precision
    ) - np.log(variance * precision)
    return (
        cross_moment / precision[:, None],
        math.log(prior.moving_share / (1 - prior.moving_share)) + log_likelihood_ratio,
    )


def _log_evidence(groups: np.ndarray, prior: SimpleNamespace) -> np.ndarray:
    n = groups[:, _N]
    constant = 2 * math.pi * (1 - prior.moving_share)
    log_gamma_n = (n - 0.5) * np.log(n) - n + math.log(2 * math.pi) / 2 + 1 / (12 * n)
    motion_term = np.logaddexp(0, _estimate_motion(groups, prior)[1])
    return (
        np.log(constant / groups[:, _W])
        + groups[:, _LOG_CROWDING] / n
        + log_gamma_n
        + motion_term
    )


def _estimate_tracks(
    groups: np.ndarray, prior: SimpleNamespace
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's expected position at time 0 and its expected velocity."""
    conditional_velocity, log_odds = _estimate_motion(groups, prior)
    velocity = conditional_velocity / (1 + np.exp(-log_odds))[:, None]
    return (groups[:, _WX] - velocity * groups[:, [_WT]]) / groups[:, [_W]], velocity


def _label_components(
    circles: _Circles,
    seed_to_group: np.ndarray,
    row_to_seed: np.ndarray,
    bond: np.ndarray,
) -> np.ndarray:
    """Label each row with the first seed connected to it by merges, shared ``bond`` values or overlapping circles."""
    groups, centres, radii = circles
    a, b = _pairs_in_circles(centres, 2 * MARGIN * radii, centres)
    overlap = _separation_arcsec(centres[a], centres[b]) < MARGIN * (
        radii[a] + radii[b]
    )
    _, first_row, row_to_bond = np.unique(bond, return_index=True, return_inverse=True)
    left = np.concatenate(
        [groups[a[overlap]], np.arange(len(seed_to_group)), row_to_seed]
    )
    right = np.concatenate(
        [groups[b[overlap]], seed_to_group, row_to_seed[first_row[row_to_bond]]]
    )
    return union_edges(np.arange(len(seed_to_group)), left, right)[row_to_seed]


def _pairs_in_circles(
    centres: np.ndarray, radii: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return a 2 x N array of (circle, point) indices for every point strictly inside a circle."""
    chords = 2 * np.sin(np.minimum(radii / ARCSEC_PER_RADIAN, math.pi) / 2)
    matches, n_pairs = [], 0
    for a, b in _query_chord_radius(centres, chords, points):
        n_pairs += len(a)
        if n_pairs > MAX_PAIRS:
            raise _TooManyPairsError
        matches.append(
            np.stack([a, b])[:, _separation_arcsec(centres[a], points[b]) < radii[a]]
        )
    return np.hstack(matches)


def _query_chord_radius(
    centres: np.ndarray, chords: np.ndarray, points: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of candidate (circle, point) indices by axis sweep, or by k-d tree if the strips are too dense."""
    point_proj, centre_proj = (
        (vectors * _SWEEP_AXIS).sum(axis=1) for vectors in (points, centres)
    )
    order = np.argsort(point_proj)
    search_radii = chords + CHORD_TOLERANCE
    start, end = (
        np.searchsorted(point_proj[order], centre_proj + sign * search_radii)
        for sign in (-1, 1)
    )
    counts = end - start
    if counts.sum() > _MAX_MEAN_STRIP * (len(centres) + len(points)):
        yield from BoxTree(points, points, points).contenders(
            centres, chords, CHORD_TOLERANCE, nearest_only=False
        )
        return
    batch_starts = np.flatnonzero(np.diff(np.cumsum(counts) // _ROWS_AT_ONCE)) + 1
    for circles in np.split(np.arange(len(centres)), batch_starts):
        sizes = counts[circles]
        a = np.repeat(circles, sizes)
        b = order[np.arange(len(a)) + np.repeat(end[circles] - np.cumsum(sizes), sizes)]
        for centre_coords, point_coords in zip(centres.T, points.T):
            in_range = np.abs(centre_coords[a] - point_coords[b]) <= search_radii[a]
            a, b = a[in_range], b[in_range]
        yield a, b


def _pairs_in_reach(a_circles: _Circles, b_circles: _Circles) -> np.ndarray:
    """Return pairs closer than the quadrature sum of their radii, searching from the larger circle of each pair."""
    (_, a_centres, a_radii), (_, b_centres, b_radii) = a_circles, b_circles
    a, b = from_a = _pairs_in_circles(a_centres, 1.5 * a_radii, b_centres)
    from_a = from_a[:, b_radii[b] <= a_radii[a]]
    a, b = from_b = _pairs_in_circles(b_centres, 1.5 * b_radii, a_centres)[::-1]
    a, b = pairs = np.hstack([from_a, from_b[:, a_radii[a] < b_radii[b]]])
    return pairs[
        :,
        _separation_arcsec(a_centres[a], b_centres[b])
        < np.hypot(a_radii[a], b_radii[b]),
    ]


def _argmax_by_group(
    group_ids: np.ndarray, score: np.ndarray, tie_break: np.ndarray
) -> np.ndarray:
    """Return the index of the highest score in each group, in ascending order of group id."""
    order = np.lexsort((tie_break, score, group_ids))
    return order[np.diff(group_ids[order], append=-1) != 0]


def _is_less(value: np.ndarray, own: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (value[own] < value[other]) | (value[own] == value[other]) & (own < other)


def _sum_by_group(terms: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    return np.column_stack([np.bincount(group_ids, term) for term in terms.T])


def _normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _separation_arcsec(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (
        2
        * np.arcsin(np.minimum(1, np.linalg.norm(a - b, axis=1) / 2))
        * ARCSEC_PER_RADIAN
    )
