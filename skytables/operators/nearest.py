"""Find each row's nearest neighbour without enumerating all pairs in dense regions.

Boxes of the distance join that contain few sources are joined directly. Rows in dense boxes use the
branch-and-bound search in :mod:`skytables.operators.nearest_search`. The cost for two dense clusters then
scales with their row count rather than their pair count, whether or not they overlap.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from skytables.operators.crowds import find_dense_keys
from skytables.operators.nearest_search import search_positions
from skytables.operators.proximity import assign_boxes, join_boxes, join_to_sites
from skytables.operators.range_counts import partial_counts
from skytables.plans.scratch import materialize, materialize_if_large
from skytables.plans.skew import balanced_join, lookup_join
from skytables.plans.stages import add_columns, aliased_columns, quoted
from skytables.plans.tasks import run_concurrently

QUERY_SIDES = ("source", "detection", "both")

_Sides = tuple[DataFrame, DataFrame]


def nearest_pairs(
    source_sites: DataFrame,
    detections: DataFrame,
    radius_deg: float,
    seeker: str,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Return a subset of :func:`~skytables.operators.proximity.pairs_within` including each query row's closest pair.

    ``seeker`` selects the query side. On a tie, the pair with the smaller ``source_id`` or ``detection_id``
    is always included. The result may contain duplicates. With ``keep_unmatched``, every detection appears
    at least once, padded with nulls if necessary.
    """
    if seeker not in QUERY_SIDES:
        raise ValueError(f"seeker must be one of {QUERY_SIDES}, got {seeker!r}")
    sparse, dense = _split_dense_boxes(source_sites, detections, radius_deg)
    sparse_pairs = join_boxes(
        *sparse, radius_deg, keep_unmatched_b=keep_unmatched, uncrowded=True
    )
    if dense is None:
        return sparse_pairs

    dense_a, dense_b = dense
    searches = {
        "source": partial(
            _find_nearest_partners, dense_a, dense_b, "detection_id", radius_deg
        ),
        "detection": partial(
            _find_nearest_partners, dense_b, dense_a, "source_id", radius_deg
        ),
    }
    selected_searches = searches.values() if seeker == "both" else [searches[seeker]]
    results = [
        sparse_pairs,
        *run_concurrently(sparse_pairs.sparkSession, *selected_searches),
    ]
    if keep_unmatched:
        results.append(dense_b.select("row.*"))
    return _union_by_name(*results)


def nearest_pairs_with_counts(
    source_sites: DataFrame, detections: DataFrame, radius_deg: float
) -> DataFrame:
    """Return candidate pairs that include each source's closest pair, along with partial match counts.

    Summing ``n_matches`` per source gives its number of distinct matching detections. In dense boxes,
    a row contains either a pair or a count, with nulls for the other.
    """
    sparse, dense = _split_dense_boxes(source_sites, detections, radius_deg)
    sparse_pairs = add_columns(
        join_boxes(*sparse, radius_deg, distinct_b=True, uncrowded=True), n_matches="1L"
    )
    if dense is None:
        return sparse_pairs
    return _union_by_name(
        sparse_pairs,
        _find_nearest_partners(*dense, "detection_id", radius_deg),
        partial_counts(*dense, radius_deg),
    )


def pruned_pairs(
    sources: DataFrame, detections: DataFrame, radius_deg: float
) -> DataFrame:
    """Pair each source with every distinct detection within the radius, exactly once.

    In dense boxes, the cost scales with the number of matching pairs. This is most useful when only a small
    fraction of the candidate pairs in a box are within the radius.
    """
    sparse, dense = _split_dense_boxes(sources, detections, radius_deg)
    sparse_pairs = join_boxes(*sparse, radius_deg, distinct_b=True, uncrowded=True)
    if dense is None:
        return sparse_pairs
    dense_pairs = search_positions(
        *map(_distinct_positions, dense), radius_deg, nearest_only=False
    )
    for side, rows in zip("ab", dense):
        join_keys = [f"{side}_ra", f"{side}_dec"]
        dense_pairs = materialize(
            balanced_join(dense_pairs, rows.toDF(*join_keys, f"{side}_row"), join_keys)
        )
    return _union_by_name(
        sparse_pairs, dense_pairs.select("a_row.*", "b_row.*", "sep_deg")
    )


def _split_dense_boxes(
    sources: DataFrame, detections: DataFrame, radius_deg: float
) -> tuple[_Sides, _Sides | None]:
    """Split both sides into sparse-box rows and deduplicated dense-box rows (``None`` if no box is dense)."""
    a, b = assign_boxes(sources, detections, radius_deg)
    dense_boxes = find_dense_keys(a, "box")
    if dense_boxes.isEmpty():
        return (a, b), None
    dense_boxes = materialize(dense_boxes)
    sparse_a, sparse_b = (
        materialize_if_large(lookup_join(side, dense_boxes, ["box"], "left_anti"))
        for side in (a, b)
    )
    dense_a, dense_b = (
        lookup_join(side, dense_boxes, ["box"], "left_semi") for side in (a, b)
    )
    return (sparse_a, sparse_b), (
        _pack_distinct_rows(dense_a.drop("box", "_half_width"), "a"),
        _pack_distinct_rows(dense_b, "b"),
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _pack_distinct_rows(rows: DataFrame, side: str) -> DataFrame:
    """Deduplicate one join side and pack each row into a ``row`` struct alongside its position."""
    struct_expr = f"struct({', '.join(map(quoted, rows.columns))})"
    return materialize(
        rows.distinct().select(
            *aliased_columns(
                ra_deg=f"{side}_ra", dec_deg=f"{side}_dec", row=struct_expr
            )
        )
    )


def _distinct_positions(rows: DataFrame) -> DataFrame:
    return materialize(rows.select("ra_deg", "dec_deg").distinct())


def _find_nearest_partners(
    seekers: DataFrame, partners: DataFrame, partner_id: str, radius_deg: float
) -> DataFrame:
    """Join each row of ``seekers`` to its nearest neighbours in ``partners``.

    Each distinct position is searched once. ``partners`` is deduplicated by position, keeping the smallest id.
    """
    partners = materialize(
        partners.groupBy("ra_deg", "dec_deg").agg(
            *aliased_columns(row=f"min_by(row, row.{partner_id})")
        )
    )
    nearest = search_positions(_distinct_positions(seekers), partners, radius_deg)
    matches = materialize(
        lookup_join(
            nearest, partners.toDF("b_ra", "b_dec", "partner"), ["b_ra", "b_dec"]
        )
    )
    return join_to_sites(seekers, matches).select("row.*", "partner.*", "sep_deg")
