"""Branch-and-bound nearest-neighbour search between query positions and target positions.

Targets are sorted along the HEALPix curve and packed into index *pages*. The bounding boxes of those pages
are packed into parent pages, up to a single root. Queries descend the index level by level. On each page, a
:class:`~skytables.operators.box_tree.BoxTree` prunes entries whose minimum distance exceeds the distance to
a target already seen, so a dense cluster far from the queries is only expanded on its near side.
Each task holds at most one page and a page-sized batch of queries. Two levels can index a billion targets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skytables.functions import sphere
from skytables.functions.healpix import MAX_ORDER
from skytables.functions.vectors import unit_vectors
from skytables.operators.box_tree import BoxTree
from skytables.operators.crowds import CHORD_TOLERANCE
from skytables.operators.index import with_pixel
from skytables.plans.numbering import with_row_number
from skytables.plans.scratch import materialize
from skytables.plans.sizing import task_count
from skytables.plans.skew import lookup_join
from skytables.plans.stages import add_columns, aliased_columns
from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

ENTRIES_PER_PAGE = 2**15

_CORNERS = [(bound, axis) for bound in ("min", "max") for axis in "xyz"]
_VISITS_SCHEMA = (
    "a_ra double, a_dec double, reach double, page long, b_ra double, b_dec double"
)


def search_positions(
    queries: DataFrame, targets: DataFrame, radius_deg: float, nearest_only: bool = True
) -> DataFrame:
    """Pair each query (side a) with its nearest targets strictly within the radius, adding ``sep_deg``.

    Both inputs must be materialized and have one row per valid position. The result includes all targets tied for
    nearest, and possibly a few farther ones. If ``nearest_only`` is false, it includes every target within the radius.
    """
    max_chord = sphere.double(sphere.chord_length(radius_deg))
    probes = queries.select(
        *aliased_columns(a_ra="ra_deg", a_dec="dec_deg", reach=max_chord, page="0L")
    )
    for index_level in reversed(
        _build_index_levels(targets.select("ra_deg", "dec_deg"))
    ):
        probes = materialize(
            _descend_level(probes.drop("b_ra", "b_dec"), index_level, nearest_only)
        )
    pairs = add_columns(
        probes.drop("reach", "page"), sep_deg=sphere.haversine_distance()
    )
    return pairs.filter(f"sep_deg < {sphere.double(radius_deg)}")


def _build_index_levels(targets: DataFrame) -> list[DataFrame]:
    """Build the index levels, from the leaves to the root.

    Each entry has its ``page``, a bounding box, a representative point and the ``child`` page it refers to.
    """
    n_entries = targets.count()
    page_expr = f"child DIV {ENTRIES_PER_PAGE}"
    if n_entries <= ENTRIES_PER_PAGE:
        numbered = add_columns(targets, child="0L")
    else:
        indexed = with_pixel(targets, MAX_ORDER, "finest")
        numbered = materialize(
            with_row_number(indexed, ["finest", "ra_deg", "dec_deg"], "child").drop(
                "finest"
            )
        )
    corners = {
        f"{bound}_{axis}": sphere.unit_vector()[axis] for bound, axis in _CORNERS
    }
    levels = [add_columns(numbered, page=page_expr, **corners)]
    while n_entries > ENTRIES_PER_PAGE:
        n_entries = -(-n_entries // ENTRIES_PER_PAGE)
        bbox_aggs = {
            f"{bound}_{axis}": f"{bound}({bound}_{axis})" for bound, axis in _CORNERS
        }
        pages = (
            levels[-1]
            .groupBy("page")
            .agg(*aliased_columns(point="min(struct(ra_deg, dec_deg))", **bbox_aggs))
        )
        levels.append(
            materialize(
                add_columns(
                    pages.selectExpr("page AS child", "point.*", *bbox_aggs),
                    page=page_expr,
                )
            )
        )
    return levels


def _descend_level(
    probes: DataFrame, index_level: DataFrame, nearest_only: bool
) -> DataFrame:
    """Replace each page probe with probes of its candidate entries. Hot pages are salted and replicated across tasks."""
    salt_counts = materialize(
        probes.groupBy("page").agg(
            *aliased_columns(n_parts=f"ceil(count(*) / {ENTRIES_PER_PAGE})")
        )
    )
    salted = add_columns(
        lookup_join(probes, salt_counts, ["page"]),
        part="pmod(xxhash64(a_ra, a_dec), n_parts)",
    )
    replicated = add_columns(
        index_level.join(salt_counts, "page"), part="explode(sequence(0L, n_parts - 1))"
    )
    partitioned = salted.unionByName(replicated, allowMissingColumns=True).repartition(
        task_count(probes), "page", "part"
    )

    def search_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_page(pa.concat_batches(list(batches)), nearest_only)

    return partitioned.groupBy("page", "part").applyInArrow(
        search_group, _VISITS_SCHEMA
    )


def _search_page(batch: pa.RecordBatch, nearest_only: bool) -> Iterator[pa.RecordBatch]:
    probes = batch.filter(batch["child"].is_null())
    entries = batch.filter(batch["child"].is_valid())
    if not entries.num_rows:
        return
    a_ra, a_dec, max_chord = (
        np.array(probes[name]) for name in ("a_ra", "a_dec", "reach")
    )
    child, b_ra, b_dec = (
        np.array(entries[name]) for name in ("child", "ra_deg", "dec_deg")
    )
    corners = np.column_stack([entries[f"{bound}_{axis}"] for bound, axis in _CORNERS])
    tree = BoxTree(*np.hsplit(corners, 2), unit_vectors(b_ra, b_dec))
    for query_idx, entry_idx in tree.contenders(
        unit_vectors(a_ra, a_dec), max_chord, CHORD_TOLERANCE, nearest_only
    ):
        query_cols = {
            "a_ra": a_ra[query_idx],
            "a_dec": a_dec[query_idx],
            "reach": max_chord[query_idx],
        }
        yield pa.record_batch(
            query_cols
            | {
                "page": child[entry_idx],
                "b_ra": b_ra[entry_idx],
                "b_dec": b_dec[entry_idx],
            }
        )
