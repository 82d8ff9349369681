"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Documents with identical shingle sets are deduplicated to one representative. Any two similar sets share a
prefix shingle. The most central set with that shingle in its prefix is the shingle's *hub*. Each set is
replicated once to each of its hubs, so every similar pair is co-located in at least one. Hubs are packed into
cells of bounded size, and a task runs the adaptive prefix filter on each cell. Candidate pairs are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytables.llm.arrays import from_list_array
from skytables.llm.inputs import deduplicate_by_id, repartition_if_small
from skytables.llm.prefix_filter import PrefixIndex
from skytables.llm.shingles import find_shared_shingles, summarise_set
from skytables.plans.components import connected_components, with_component
from skytables.plans.scratch import materialize, materialize_with_total
from skytables.plans.sizing import shuffle_partitions
from skytables.plans.skew import lookup_join
from skytables.plans.stages import add_columns, aliased_columns
from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Fixed load added per set on top of its shingle count, so the load limit also bounds the number of sets in a cell.
_LOAD_PER_SET = 50

_EDGE_DTYPE = np.dtype([("a", np.int64), ("b", np.int64), ("jaccard", np.float64)])


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus prepared by :func:`jaccard_join`.

    ``members`` maps each ``id`` to its set's ``size`` and ``representative`` (the smallest id with the same
    set). ``sets`` holds the representatives that may have a match, and ``visits`` holds their hub assignments.
    """

    members: DataFrame
    sets: DataFrame
    visits: DataFrame
    threshold: Fraction
    cell_load: int
    id_col: str

    def pairs(self) -> DataFrame:
        """Return all similar pairs of distinct sets as representatives ``a < b`` with their ``jaccard`` similarity.

        Unlike :meth:`components`, this is quadratic in the size of a near-duplicate cluster.
        """
        tiles = self._tiles(self.visits.withColumn("is_open", F.lit(True)))
        return self._links(
            tiles.withColumn("component", F.col("id")), spanning=False
        ).distinct()

    def components(self) -> DataFrame:
        """Return each document's id, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

        A hub too large for one cell is first split into blocks, each joined together with the hub's own set.
        Only sets that remain outside the hub's largest component are then compared against all of its blocks.
        The result is exact, and the cost is linear in the size of a connected near-duplicate cluster.
        """
        blocks = self.visits.selectExpr(
            "hub", "id", "load", "pmod(xxhash64(id), n_blocks) AS part"
        )
        hub_replicas = self.visits.filter("id = hub").selectExpr(
            "hub", "id", "load", "explode(sequence(0, n_blocks - 1))"
        )
        edges = self._links(
            blocks.union(hub_replicas).withColumn("component", F.col("id")),
            spanning=True,
        )
        labels = materialize(connected_components(edges))

        skewed_assignments = materialize(
            with_component(self.visits.filter("n_blocks > 1"), "id", labels)
        )
        component_loads = skewed_assignments.groupBy("hub", "component").agg(
            *aliased_columns(load="sum(load)")
        )
        hub_aggs = aliased_columns(
            largest="max(struct(load, component)).component", n_components="count(*)"
        )
        disconnected_hubs, n_disconnected = materialize_with_total(
            component_loads.groupBy("hub").agg(*hub_aggs).filter("n_components > 1")
        )
        if n_disconnected:
            flagged = add_columns(
                lookup_join(skewed_assignments, disconnected_hubs, ["hub"]),
                is_open="component != largest",
            )
            merges = materialize(
                connected_components(self._links(self._tiles(flagged), spanning=True))
            )
            merged_labels = with_component(
                labels.withColumnRenamed("component", "part"), "part", merges
            ).drop("part")
            labels = materialize(
                merged_labels.union(merges.join(labels, "node", "left_anti"))
            )
        return self._named_by_smallest_id(labels)

    def _tiles(self, assignments: DataFrame) -> DataFrame:
        """Replicate assignments across tiles so each ``is_open`` set shares a ``part`` with every set in its hub."""
        block_count_aggs = aliased_columns(
            n_open=f"ceil(sum(if(is_open, load, 0)) / {self.cell_load})",
            n_closed=f"ceil(sum(if(is_open, 0, load)) / {self.cell_load})",
        )
        with_block_counts = lookup_join(
            assignments,
            materialize(assignments.groupBy("hub").agg(*block_count_aggs)),
            ["hub"],
        )
        block_expr = "if(is_open, pmod(xxhash64(id), n_open), n_open + pmod(xxhash64(id), n_closed))"
        replicated = add_columns(
            with_block_counts,
            block=block_expr,
            other="explode(sequence(0, n_open + if(is_open, n_closed, 0) - 1))",
        )
        return add_columns(
            replicated,
            part="shiftleft(least(block, other), 32) + greatest(block, other)",
        )

    def _links(self, parts: DataFrame, spanning: bool) -> DataFrame:
        """Hash hub parts into cells and self-join each cell. Edge endpoints are the sets' ``component`` values."""
        parts, total_load = materialize_with_total(
            parts.select("hub", "part", "id", "load", "component"), "sum(load)"
        )
        n_cells = max(
            -(-2 * total_load // self.cell_load),
            2 * shuffle_partitions(parts.sparkSession),
        )
        cell_assignments = parts.selectExpr(
            "id", "component", f"pmod(xxhash64(hub, part), {n_cells}) AS cell"
        ).distinct()
        cells = cell_assignments.join(self.sets.drop("centrality"), "id")
        threshold = self.threshold

        def join_cell(cell: pa.Table) -> pa.Table:
            cell = cell.sort_by([("size", "ascending"), ("id", "ascending")])
            index = PrefixIndex(
                cell["size"].to_numpy(), *from_list_array(cell["shingles"]), threshold
            )
            components = cell["component"].to_numpy()
            return _build_edge_table(
                index.spanning_links(components) if spanning else index.all_links(),
                components,
            )

        # Set the partition count explicitly: near-duplicates compress so well that AQE would coalesce the partitions.
        by_cell = cells.repartition(n_cells // 2, "cell").groupBy("cell")
        return by_cell.applyInArrow(join_cell, "a long, b long, jaccard double")

    def _named_by_smallest_id(self, labels: DataFrame) -> DataFrame:
        min_ids = materialize(
            labels.groupBy("component").agg(*aliased_columns(smallest="min(node)"))
        )
        canonical_labels = lookup_join(labels, min_ids, ["component"]).selectExpr(
            "node", "smallest AS component"
        )
        labelled = with_component(
            self.members, "representative", materialize(canonical_labels)
        )
        return labelled.select(
            F.col("id").alias(self.id_col),
            *aliased_columns(n_shingles="size", component_id="component"),
        )


def jaccard_join(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    cell_load: int = 250_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> JaccardJoin:
    """Prepare a self-join of documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` words forms a single shingle. Null
    texts and texts without words have empty sets and never match. Ids must be integers. Rows with a null id are
    dropped, and duplicate ids keep their lexicographically greatest text. To include those rows, pass the keys
    from :func:`~skytables.llm.keys.assign_document_keys`. ``cell_load`` is the target number of shingles a task
    holds at once and does not affect the result; a longer text is still loaded in full. Other columns are ignored,
    and empty input produces no rows.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            f"need shingle_words >= 1 and 0 < threshold <= 1, got {shingle_words} and {threshold}"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = repartition_if_small(
        deduplicate_by_id(docs, id_col, text_col).withColumn(
            "id", F.col("id").cast("long")
        )
    )
    summaries = texts.select(
        "id", summarise_set("text", shingle_words).alias("set")
    ).select("id", "set.*")
    summaries, n_postings = materialize_with_total(summaries, "sum(size)")

    duplicate_aggs = aliased_columns(first="min(id)", n_copies="count(*)")
    duplicates = materialize(
        summaries.filter("size > 0")
        .groupBy("fingerprint")
        .agg(*duplicate_aggs)
        .filter("n_copies > 1")
    )
    members = lookup_join(summaries, duplicates, ["fingerprint"], "left")
    members = materialize(
        members.selectExpr("id", "size", "coalesce(first, id) AS representative")
    )
    representatives = members.filter("id = representative AND size > 0")
    sets = materialize(
        find_shared_shingles(
            texts, representatives, n_postings, shingle_words, exact_threshold
        )
    )
    return JaccardJoin(
        members,
        sets,
        _assign_to_hubs(sets, exact_threshold, cell_load),
        exact_threshold,
        cell_load,
        id_col,
    )


def _assign_to_hubs(sets: DataFrame, threshold: Fraction, cell_load: int) -> DataFrame:
    """Return one row per (``hub``, ``id``) pair, with the set's ``load`` and the hub's required ``n_blocks``."""
    min_overlap_expr = f"(size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    prefix_expr = f"slice(shingles, 1, int(size(shingles) - {min_overlap_expr} + 1))"
    posting_cols = aliased_columns(
        load=f"size(shingles) + {_LOAD_PER_SET}", shingle=f"explode({prefix_expr})"
    )
    postings = sets.select("id", "centrality", *posting_cols)
    shingle_aggs = aliased_columns(
        hub="max(struct(centrality, id)).id", n_holders="count(*)"
    )
    hubs = materialize(
        postings.groupBy("shingle")
        .agg(*shingle_aggs)
        .filter("n_holders > 1")
        .drop("n_holders")
    )
    assignments = materialize(
        lookup_join(postings, hubs, ["shingle"]).select("hub", "id", "load").distinct()
    )
    block_counts = materialize(
        assignments.groupBy("hub").agg(
            *aliased_columns(n_blocks=f"ceil(sum(load) / {cell_load})")
        )
    )
    return materialize(lookup_join(assignments, block_counts, ["hub"]))


def _build_edge_table(
    edges: Iterable[tuple[int, int, float]], ids: np.ndarray
) -> pa.Table:
    edge_array = np.fromiter(edges, _EDGE_DTYPE)
    a, b = ids[edge_array["a"]], ids[edge_array["b"]]
    return pa.table(
        {
            "a": np.minimum(a, b),
            "b": np.maximum(a, b),
            "jaccard": edge_array["jaccard"].copy(),
        }
    )
