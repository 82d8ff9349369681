"""Find all fingerprints within a Hamming radius using permuted block tables.

Based on Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling" (2007). The bits are split into
``radius + k`` blocks, so two fingerprints within the radius match exactly on at least ``k`` blocks. There is one
table per combination of ``k`` key blocks, and only fingerprints that match on those blocks are compared.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytables.llm.simhash import LANE_BITS
from skytables.plans.components import connected_components, with_component
from skytables.plans.scratch import materialize, materialize_with_total
from skytables.plans.skew import balanced_join, lookup_join
from skytables.plans.stages import add_columns, aliased_columns, quoted

# Where possible, keys are long enough that a bucket is expected to hold at most this many unrelated fingerprints.
_ROWS_PER_BUCKET = 16
_MAX_KEY_BLOCKS = 3


@dataclass(frozen=True)
class BlockTables:
    """A materialized index of distinct fingerprints, each identified by its smallest id, the *representative*.

    ``members`` maps every ``id`` to its ``representative``. ``entries`` has one row per representative and
    ``table``, with its ``bucket`` in that table. ``masks`` has one row per table, selecting the table's key bits.
    """

    members: DataFrame
    entries: DataFrame
    masks: np.ndarray
    radius: int

    def near(
        self,
        queries: DataFrame,
        id_col: str = "doc_id",
        fingerprint_col: str = "fingerprint",
    ) -> DataFrame:
        """Return ``query_id``, ``representative`` and ``distance`` for each match within the radius of a query."""
        query_entries = _entries(
            _select_id_and_fingerprint(queries, id_col, fingerprint_col), self.masks
        )
        return self._once_each(materialize(query_entries)).toDF(
            "query_id", "representative", "distance"
        )

    def pairs(self) -> DataFrame:
        """Return all pairs of representatives ``a`` < ``b`` within the radius, with their ``distance``.

        Unlike :meth:`groups`, this is quadratic in the size of a near-duplicate cluster.
        """
        return self._once_each(self.entries).toDF("a", "b", "distance").filter("a < b")

    def groups(self, part_rows: int = 64) -> DataFrame:
        """Return each ``id`` with its ``group_id``, the smallest id in its connected component of near-duplicates.

        Buckets larger than ``part_rows`` are first salted into parts of that size and matched within each part.
        Only rows outside the bucket's largest component are then compared with progressively larger parts, up to
        the whole bucket. This preserves connectivity, and the cost of a connected cluster is linear in its size.
        """
        if part_rows < 2:
            raise ValueError(f"part_rows must be at least 2, got {part_rows}")
        bucket_sizes = self.entries.groupBy("bucket").agg(
            *aliased_columns(size="count(*)")
        )
        hot_buckets, max_bucket_size = materialize_with_total(
            bucket_sizes.filter(f"size > {part_rows}"), "max(size)"
        )
        entries = add_columns(
            lookup_join(self.entries, hot_buckets, ["bucket"], "left"), component="id"
        )
        labels = materialize(
            connected_components(self._links(entries, entries, part_rows))
        )
        part_size = part_rows
        while part_size < max_bucket_size:
            entries = materialize(
                lookup_join(
                    self.entries, hot_buckets.filter(f"size > {part_size}"), ["bucket"]
                )
            )
            entries = materialize(with_component(entries, "id", labels))
            unmerged_entries, n_unmerged = materialize_with_total(
                _exclude_largest_component(entries)
            )
            if not n_unmerged:
                break
            part_size *= part_rows
            merges = materialize(
                connected_components(self._links(unmerged_entries, entries, part_size))
            )
            merged = with_component(
                labels.withColumnRenamed("component", "part"), "part", merges
            ).drop("part")
            labels = materialize(merged.union(merges.join(labels, "node", "left_anti")))

        min_ids = materialize(
            labels.groupBy("component").agg(*aliased_columns(smallest="min(node)"))
        )
        relabeled = materialize(
            lookup_join(labels, min_ids, ["component"]).selectExpr(
                "node", "smallest AS component"
            )
        )
        return with_component(self.members, "representative", relabeled).selectExpr(
            "id", "component AS group_id"
        )

    def _links(
        self, query_entries: DataFrame, entries: DataFrame, part_rows: int
    ) -> DataFrame:
        """Return the distinct component pairs with near-duplicate fingerprints in the same part of a bucket."""
        salt_expr = f"pmod(xxhash64(id, bucket), ceil(coalesce(size, 1) / {part_rows}))"
        salted_dfs = (
            add_columns(df, part=salt_expr) for df in (query_entries, entries)
        )
        edges = self._within_radius(*salted_dfs, ["bucket", "part"]).filter(
            "a_component != b_component"
        )
        endpoints = aliased_columns(
            a="least(a_component, b_component)", b="greatest(a_component, b_component)"
        )
        return edges.select(*endpoints).distinct()

    def _once_each(self, query_entries: DataFrame) -> DataFrame:
        """Return deduplicated matches: a pair that shares a bucket in several tables is kept only in the first."""
        key_matches = (
            " AND ".join(
                f"(a_lane_{lane} ^ b_lane_{lane}) & {mask}L = 0"
                for lane, mask in enumerate(table)
            )
            for table in self.masks
        )
        first_table = f"array_position(array({', '.join(key_matches)}), true) - 1"
        pairs = self._within_radius(query_entries, self.entries, ["table", "bucket"])
        return pairs.filter(f"table = {first_table}").select("a_id", "b_id", "distance")

    def _within_radius(self, a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
        a, b = (
            df.toDF(
                *(name if name in keys else f"{side}_{name}" for name in df.columns)
            )
            for side, df in (("a", a), ("b", b))
        )
        distance = " + ".join(
            f"bit_count(a_lane_{lane} ^ b_lane_{lane})"
            for lane in range(self.masks.shape[1])
        )
        return add_columns(balanced_join(a, b, keys), distance=distance).filter(
            f"distance <= {self.radius}"
        )


def build_block_tables(
    df: DataFrame,
    *,
    radius: int = 7,
    id_col: str = "doc_id",
    fingerprint_col: str = "fingerprint",
) -> BlockTables:
    """Build and materialize the tables for finding fingerprints that differ in at most ``radius`` bits.

    ``df`` is read twice, so its fingerprints should be materialized. Ids must be unique integers, such as the keys
    from :func:`~skytables.llm.keys.assign_document_keys`. Rows with a null id or fingerprint are dropped, other
    columns are ignored, and empty input gives empty tables. Duplicate fingerprints are indexed once.
    """
    df = _select_id_and_fingerprint(df, id_col, fingerprint_col)
    distinct_df, n_distinct = materialize_with_total(
        df.groupBy("fingerprint").agg(F.min("id").alias("id"))
    )
    members = lookup_join(
        df, distinct_df.withColumnRenamed("id", "representative"), ["fingerprint"]
    )
    n_lanes = len(distinct_df.first().fingerprint) if n_distinct else 1
    masks = table_masks(n_lanes * LANE_BITS, radius, n_distinct)
    return BlockTables(
        materialize(members.drop("fingerprint")),
        materialize(_entries(distinct_df, masks)),
        masks,
        radius,
    )


def table_masks(bits: int, radius: int, n_fingerprints: int) -> np.ndarray:
    """Return each table's key bitmask as longs. More fingerprints need longer keys, and therefore more tables."""
    if not 0 <= radius <= bits - _MAX_KEY_BLOCKS:
        raise ValueError(
            f"the radius must be between 0 and {bits - _MAX_KEY_BLOCKS}, got {radius}"
        )
    for n_key_blocks in range(1, _MAX_KEY_BLOCKS + 1):
        n_blocks = radius + n_key_blocks
        if n_fingerprints <= _ROWS_PER_BUCKET << bits * n_key_blocks // n_blocks:
            break
    bit_to_block = np.arange(bits) * n_blocks // bits
    is_key_bit = [
        np.isin(bit_to_block, key_blocks)
        for key_blocks in combinations(range(n_blocks), n_key_blocks)
    ]
    return np.packbits(is_key_bit, axis=1, bitorder="little").view("<i8")


def _select_id_and_fingerprint(
    df: DataFrame, id_col: str, fingerprint_col: str
) -> DataFrame:
    return df.selectExpr(
        f"bigint({quoted(id_col)}) AS id", f"{quoted(fingerprint_col)} AS fingerprint"
    ).dropna()


def _entries(df: DataFrame, masks: np.ndarray) -> DataFrame:
    """Emit one row per fingerprint and table. Hashing the masked bits replaces permuting them to the front."""
    lanes = aliased_columns(
        **{f"lane_{lane}": f"fingerprint[{lane}]" for lane in range(masks.shape[1])}
    )
    keys = (
        ", ".join(f"lane_{lane} & {mask}L" for lane, mask in enumerate(table))
        for table in masks
    )
    buckets = ", ".join(f"xxhash64({table}, {key})" for table, key in enumerate(keys))
    return df.select("id", *lanes).selectExpr(
        "*", f"posexplode(array({buckets})) AS (`table`, bucket)"
    )


def _exclude_largest_component(entries: DataFrame) -> DataFrame:
    counts = entries.groupBy("bucket", "component").count()
    largest = materialize(
        counts.groupBy("bucket").agg(
            *aliased_columns(largest="max(struct(count, component)).component")
        )
    )
    return (
        lookup_join(entries, largest, ["bucket"])
        .filter("component != largest")
        .drop("largest")
    )
