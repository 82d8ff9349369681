"""Count all close pairs in a catalog without enumerating the pairs in its dense regions.

Pairs between sparse cells come from a regular distance join. Its cost is linear, since only a
bounded number of their points can be near any one point. Pairs that involve a dense cell are counted
in bulk by a dual-tree traversal (Gray and Moore, "N-body problems in statistical learning", 2001): if the
bounding boxes of two cells put all their pairs into one distance bin, a single count row is emitted;
otherwise both cells are split until they are small enough to compare by brute force as two arrays.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skytables.functions import healpix, sphere
from skytables.functions.healpix import MAX_ORDER, ancestor
from skytables.operators.index import with_pixel
from skytables.operators.proximity import (
    rename_pair_sides,
    assign_boxes,
    join_boxes,
    pairs_within,
)
from skytables.plans.scratch import (
    materialize,
    materialize_if_large,
    materialize_with_total,
)
from skytables.plans.sizing import fits_broadcast, spread, task_count
from skytables.plans.skew import lookup_join
from skytables.plans.stages import add_columns, derive_columns, aliased_columns
from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

DENSE_THRESHOLD_SETTING = "spark.skytables.crowd.rowsPerCell"
DEFAULT_DENSE_THRESHOLD = 128

_AXES = "xyz"
ORDERS_PER_SPLIT = 2
_SAMPLED_ROWS_PER_DENSE_KEY = 32

# A node is compared as an array once its point count is at most this multiple of the dense threshold.
_ARRAY_SIZE_FACTOR = 4

# Upper bound on the floating-point error in the distance between two unit vectors.
CHORD_TOLERANCE = 1e-14

_PARTIAL_COUNT_SCHEMA = "a_cell long, b_cell long, bin long, n_pairs long"


def cell_order_for(radius_deg: float) -> int:
    """Return the ``cell`` order this module expects, at which any two points in a cell are within ``radius_deg``."""
    return healpix.order_for_max_width(radius_deg)


def get_dense_threshold(spark: SparkSession) -> int:
    """Return the row count above which a cell or box is considered dense."""
    return int(spark.conf.get(DENSE_THRESHOLD_SETTING, str(DEFAULT_DENSE_THRESHOLD)))


def find_dense_keys(
    df: DataFrame, key_col: str, threshold: int | None = None
) -> DataFrame:
    """Return the values of ``key_col`` whose estimated row count exceeds the dense threshold.

    Sampling is sufficient because the result is only used to choose between exact plans.
    """
    threshold = threshold or get_dense_threshold(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_DENSE_KEY / threshold)
    counts = df.select(key_col).sample(fraction, seed=0).groupBy(key_col).count()
    return counts.filter(f"count > {fraction * threshold}").select(key_col)


def build_bounding_nodes(sites: DataFrame, order: int, *group_cols: str) -> DataFrame:
    """Return each occupied ``node`` (a cell at ``order``) with its counts, bounding box and a representative point.

    ``sites`` has one row per position, with its ``finest`` cell, ``copies`` and the ``group_cols`` to keep.
    """
    vectors = add_columns(
        sites, node=ancestor("finest", MAX_ORDER, order), **sphere.unit_vector()
    )
    bbox_exprs = {
        f"{bound}_{axis}": f"{bound}({axis})"
        for axis in _AXES
        for bound in ("min", "max")
    }
    aggregates = aliased_columns(
        copies="sum(copies)",
        n_sites="count(*)",
        point="min(struct(ra_deg, dec_deg))",
        **bbox_exprs,
    )
    return (
        vectors.groupBy(*group_cols, "node")
        .agg(*aggregates)
        .selectExpr("* EXCEPT (point)", "point.*")
    )


def partial_pair_counts(
    sites: DataFrame, edges_deg: Sequence[float], *columns: str
) -> DataFrame:
    """Return partial ``n_pairs`` counts by ``bin``, counting each pair closer than the last edge exactly once.

    ``sites`` has one row per position, with ``cell`` and ``copies``. A pair's bin is the number of edges
    less than or equal to its separation. ``columns`` can also select ``a_cell`` and ``b_cell``.
    """
    partial_counts = _PairCounter(sites, edges_deg, links_only=False).bundles()
    return partial_counts.selectExpr(*columns, "int(bin) AS bin", "n_pairs")


def find_cell_links(points: DataFrame, radius_deg: float) -> DataFrame:
    """Return the pairs (``a``, ``b``) of different cells linked by two points strictly within ``radius_deg``."""
    counter = _PairCounter(
        points.selectExpr("ra_deg", "dec_deg", "cell", "1L AS copies"),
        [radius_deg],
        links_only=True,
    )
    return (
        counter.bundles()
        .filter("a_cell != b_cell")
        .selectExpr("a_cell AS a", "b_cell AS b")
        .distinct()
    )


class _PairCounter:
    """Count close pairs of points. With ``links_only``, finding one pair between two cells is sufficient."""

    def __init__(
        self, points: DataFrame, edges_deg: Sequence[float], links_only: bool
    ) -> None:
        self._points = points.select("ra_deg", "dec_deg", "cell", "copies")
        self._edges_deg = list(edges_deg)
        self._reach_deg = edges_deg[-1]
        self._links_only = links_only
        self._crowd_size = get_dense_threshold(points.sparkSession)

    def bundles(self) -> DataFrame:
        """Return partial pair counts with columns ``a_cell``, ``b_cell``, ``bin`` and ``n_pairs``."""
        dense_cells, n_dense_cells = materialize_with_total(
            find_dense_keys(self._points, "cell")
        )
        if n_dense_cells == 0:
            return self._listed(self._points)
        dense_points = lookup_join(self._points, dense_cells, ["cell"], "left_semi")
        sparse_points = lookup_join(self._points, dense_cells, ["cell"], "left_anti")
        if not fits_broadcast(dense_cells):
            sparse_points = materialize(sparse_points)
        dense_counts = self._walk(
            materialize(self._with_fringe(dense_points, sparse_points))
        )
        return reduce(DataFrame.unionByName, dense_counts, self._listed(sparse_points))

    def _listed(self, uncrowded: DataFrame) -> DataFrame:
        points = spread(uncrowded)
        dedup_condition = (
            "a_cell < b_cell"
            if self._links_only
            else _self_join_dedup_condition("cell")
        )
        pairs = join_boxes(
            *assign_boxes(points, points, self._reach_deg),
            self._reach_deg,
            uncrowded=True,
        )
        return self._bundled(pairs.filter(dedup_condition))

    def _with_fringe(self, dense_points: DataFrame, uncrowded: DataFrame) -> DataFrame:
        """Return the distinct points in dense cells, plus nearby sparse points with ``crowded`` set to false."""
        representatives = (
            dense_points.groupBy("cell")
            .agg(*aliased_columns(point="min(struct(ra_deg, dec_deg))"))
            .select("point.*")
        )
        neighbours = pairs_within(
            materialize_if_large(representatives), uncrowded, 2 * self._reach_deg
        )
        neighbours = neighbours.selectExpr(
            "b_ra AS ra_deg", "b_dec AS dec_deg", "cell", "copies", "false AS crowded"
        )
        return with_pixel(
            add_columns(dense_points, crowded="true")
            .unionByName(neighbours)
            .distinct(),
            MAX_ORDER,
            "finest",
        )

    def _walk(self, sites: DataFrame) -> Iterator[DataFrame]:
        """Yield partial counts for pairs involving a dense cell, level by level. A *node* is a cell or sub-cell."""
        order = cell_order_for(self._reach_deg)
        nodes = materialize(build_bounding_nodes(sites, order, "cell", "crowded"))
        node_pairs = pairs_within(nodes, nodes, 3 * self._reach_deg).filter(
            "a_crowded OR b_crowded"
        )
        while True:
            classified_pairs, n_to_split = materialize_with_total(
                self._triaged(node_pairs), "count_if(action = 'split')"
            )
            resolved_counts = classified_pairs.filter("action = 'settle'").drop(
                "a_node", "b_node", "action"
            )
            yield resolved_counts
            if self._links_only:
                classified_pairs = classified_pairs.join(
                    resolved_counts.select("a_cell", "b_cell").distinct(),
                    ["a_cell", "b_cell"],
                    "left_anti",
                )
            members = add_columns(sites, parent=ancestor("finest", MAX_ORDER, order))
            yield self._compared(classified_pairs.filter("action = 'compare'"), members)
            if n_to_split == 0:
                return
            pairs_to_split = classified_pairs.filter("action = 'split'")
            if order == MAX_ORDER:
                yield self._bundled(
                    _with_separation(
                        _expand_node_pairs(pairs_to_split, members)
                    ).filter(_self_join_dedup_condition("parent"))
                )
                return
            parent_order = order
            order = min(order + ORDERS_PER_SPLIT, MAX_ORDER)
            nodes = build_bounding_nodes(sites, order, "cell", "crowded")
            children = materialize(
                add_columns(nodes, parent=ancestor("node", order, parent_order))
            )
            node_pairs = _with_separation(_expand_node_pairs(pairs_to_split, children))

    def _triaged(self, node_pairs: DataFrame) -> DataFrame:
        """Assign each distinct node pair within the radius an ``action``: ``settle``, ``compare`` or ``split``."""
        min_distance_terms = (
            f"pow(greatest(0D, a_min_{axis} - b_max_{axis}, b_min_{axis} - a_max_{axis}), 2D)"
            for axis in _AXES
        )
        max_distance_terms = (
            f"pow(greatest(a_max_{axis} - b_min_{axis}, b_max_{axis} - a_min_{axis}), 2D)"
            for axis in _AXES
        )
        tolerance = sphere.double(CHORD_TOLERANCE)
        edge_chords = [sphere.chord_length(edge) for edge in self._edges_deg]
        pairs = derive_columns(
            node_pairs.filter(
                "a_cell < b_cell" if self._links_only else "a_node <= b_node"
            ),
            [
                {
                    "_nearest": f"sqrt({' + '.join(min_distance_terms)}) - {tolerance}",
                    "_farthest": f"sqrt({' + '.join(max_distance_terms)}) + {tolerance}",
                }
            ],
            bin=sphere.bin_index("_nearest", edge_chords),
            last_bin=sphere.bin_index("_farthest", edge_chords),
        )
        resolved_condition = (
            f"sep_deg < {sphere.double(self._reach_deg)}"
            if self._links_only
            else "bin = last_bin"
        )
        action_expr = f"""CASE WHEN {resolved_condition} THEN 'settle'
                          WHEN greatest(a_n_sites, b_n_sites) <= {_ARRAY_SIZE_FACTOR * self._crowd_size} THEN 'compare'
                          ELSE 'split' END"""
        return self._in_reach(pairs, "a_node", "b_node", f"{action_expr} AS action")

    def _compared(self, node_pairs: DataFrame, members: DataFrame) -> DataFrame:
        """Count point pairs between small nodes by brute force, shuffling each node's points as one array."""
        small_nodes = node_pairs.selectExpr(
            "explode(array(a_node, b_node)) AS parent"
        ).distinct()
        by_node = lookup_join(members, small_nodes, ["parent"], "left_semi").groupBy(
            "cell", "parent"
        )
        blocks = _expand_node_pairs(
            node_pairs,
            by_node.agg(
                *aliased_columns(points="collect_list(struct(ra_deg, dec_deg, copies))")
            ),
        )
        return blocks.mapInArrow(
            partial(_count_blocks, edges_deg=self._edges_deg), _PARTIAL_COUNT_SCHEMA
        )

    def _bundled(self, pairs: DataFrame) -> DataFrame:
        return self._in_reach(
            add_columns(pairs, bin=sphere.bin_index("sep_deg", self._edges_deg))
        )

    def _in_reach(self, pairs: DataFrame, *columns: str) -> DataFrame:
        n_pairs_expr = "if(a_ra = b_ra AND a_dec = b_dec, a_copies * (a_copies - 1) DIV 2, a_copies * b_copies)"
        pairs_in_range = pairs.filter(f"bin < {len(self._edges_deg)}")
        return pairs_in_range.selectExpr(
            "a_cell", "b_cell", "bin", f"{n_pairs_expr} AS n_pairs", *columns
        )


def _self_join_dedup_condition(group_col: str) -> str:
    """Build a SQL predicate that keeps one ordering of each self-join pair, including self-pairs."""
    return f"a_{group_col} < b_{group_col} OR a_{group_col} = b_{group_col} AND (a_ra < b_ra OR a_ra = b_ra AND a_dec <= b_dec)"


def _expand_node_pairs(node_pairs: DataFrame, children: DataFrame) -> DataFrame:
    """Replace both nodes of each pair with their ``children``, using ``parent`` as the join key."""
    a_children, b_children = rename_pair_sides(children, children)
    a_expanded = node_pairs.selectExpr("a_node AS a_parent", "b_node AS b_parent").join(
        a_children, "a_parent"
    )
    # Repartition explicitly: the join has high fan-out but small inputs, which AQE would coalesce into one task.
    n_partitions = task_count(children)
    return a_expanded.repartition(n_partitions, "b_parent").join(
        b_children.repartition(n_partitions, "b_parent"), "b_parent"
    )


def _with_separation(pairs: DataFrame) -> DataFrame:
    return derive_columns(pairs, [], sep_deg=sphere.haversine_distance())


def _count_blocks(
    batches: Iterator[pa.RecordBatch], edges_deg: list[float]
) -> Iterator[pa.RecordBatch]:
    """Yield the pair count of every non-empty bin for each pair of point arrays."""
    edge_haversines = np.sin(np.radians(edges_deg) / 2) ** 2
    for batch in batches:
        counts = np.zeros((batch.num_rows, len(edges_deg) + 1), dtype=np.int64)
        is_same_node = batch["a_parent"].to_numpy() == batch["b_parent"].to_numpy()
        for row, (a_points, b_points) in enumerate(
            zip(batch["a_points"], batch["b_points"])
        ):
            a_ra, a_dec, a_copies = (
                column.to_numpy() for column in a_points.values.flatten()
            )
            b_ra, b_dec, b_copies = (
                column.to_numpy() for column in b_points.values.flatten()
            )
            dec_haversines = np.sin(np.radians(a_dec[:, None] - b_dec) / 2) ** 2
            ra_haversines = np.sin(np.radians(a_ra[:, None] - b_ra) / 2) ** 2
            haversines = (
                dec_haversines
                + np.outer(np.cos(np.radians(a_dec)), np.cos(np.radians(b_dec)))
                * ra_haversines
            )
            pair_bins = np.searchsorted(
                edge_haversines, haversines.ravel(), side="right"
            )
            np.add.at(counts[row], pair_bins, np.outer(a_copies, b_copies).ravel())
            if is_same_node[row]:
                counts[row, 0] -= a_copies.sum()
                counts[row] //= 2
        rows, bins = counts[:, :-1].nonzero()
        cells = {name: batch[name].take(rows) for name in ("a_cell", "b_cell")}
        yield pa.record_batch({**cells, "bin": bins, "n_pairs": counts[rows, bins]})
