"""Sky trees: indexed catalogs partitioned hierarchically, with one partition level per configured HEALPix order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytables.functions import healpix
from skytables.functions.healpix import INDEX_ORDER, ancestor
from skytables.operators.index import select_cell
from skytables.plans.sizing import estimated_bytes
from skytables.plans.stages import add_columns
from skytables.sources import files
from skytables.sources.folders import (
    repartition_for_write,
    partitioned_writer,
    read_partitioned_table,
)
from skytables.sources.indexed_text import format_indexed_line, parse_indexed_lines
from skytables.sources.lines import CRLF, get_valid_lines
from skytables.sources.tables import create_empty_df

LEAF_FORMATS = ("parquet", "text")

# This order has 786,432 cells. With more leaf partitions, file system overhead would dominate.
MAX_LEAF_ORDER = 8

# Target size and minimum order of the leaf partitions in a table that is updated in place.
_UPDATED_LEAF_BYTES = 16 * 1024**2
_MIN_UPDATED_LEAF_ORDER = 2


@dataclass(frozen=True)
class SkyTree:
    """A tree's partition layout: ``base_cell=<n>/leaf_cell=<n>``, with ``cell_<order>`` levels in between.

    Parquet leaves keep every column. Text leaves are indexed text, with coordinates in ``unit``.
    """

    orders: Sequence[int] = (0, 5)
    leaf_format: str = "parquet"
    index_order: int = INDEX_ORDER
    unit: str = "radians"

    def __post_init__(self) -> None:
        max_order = min(self.index_order, MAX_LEAF_ORDER)
        if not self.orders or list(self.orders) != sorted(
            set(self.orders) & set(range(max_order + 1))
        ):
            raise ValueError(
                f"a tree's orders must rise within [0, {max_order}], got {list(self.orders)}"
            )
        if self.leaf_format not in LEAF_FORMATS:
            raise ValueError(
                f"leaf_format must be one of {LEAF_FORMATS}, got {self.leaf_format!r}"
            )

    @classmethod
    def for_updates(
        cls, reference_df: DataFrame, path: str, leaf_order: int | None = None
    ) -> SkyTree:
        """Return a two-level layout with leaves small enough for cheap updates to a table the size of ``reference_df``.

        If ``leaf_order`` is omitted, an existing table keeps the order pinned in its settings at ``path``.
        """
        if leaf_order is None:
            n_leaves = estimated_bytes(reference_df) / _UPDATED_LEAF_BYTES
            orders = range(_MIN_UPDATED_LEAF_ORDER, MAX_LEAF_ORDER)
            default_order = next(
                (order for order in orders if healpix.cell_count(order) >= n_leaves),
                MAX_LEAF_ORDER,
            )
            leaf_order = files.read_pinned_settings(
                reference_df.sparkSession, path
            ).get("leaf_order", default_order)
        return cls((0, leaf_order))

    @property
    def folder_orders(self) -> dict[str, int]:
        """The HEALPix order of each partition column, from root to leaf."""
        *branch_orders, leaf_order = self.orders
        branches = {
            f"cell_{order}" if level else "base_cell": order
            for level, order in enumerate(branch_orders)
        }
        return {**branches, "leaf_cell": leaf_order}

    def with_folders(self, indexed_df: DataFrame) -> DataFrame:
        """Add the partition columns."""
        partition_exprs = {
            name: ancestor("pix", self.index_order, order)
            for name, order in self.folder_orders.items()
        }
        return add_columns(indexed_df, **partition_exprs)

    def write(self, indexed_df: DataFrame, path: str, mode: str = "error") -> None:
        """Write the non-empty leaf partitions, each sorted by ``pix`` and independently readable."""
        partition_cols = list(self.folder_orders)
        partitioned_df = repartition_for_write(
            self.with_folders(indexed_df), partition_cols, ["pix"]
        )
        with files.recording(
            indexed_df.sparkSession, path, mode, unit=self.unit, order=self.index_order
        ):
            if self.leaf_format == "text":
                lines = partitioned_df.selectExpr(
                    *partition_cols, f"{format_indexed_line(self.unit)} AS raw_line"
                )
                partitioned_writer(lines, partition_cols).mode(mode).text(
                    path, lineSep=CRLF
                )
            else:
                partitioned_writer(partitioned_df, partition_cols).mode(mode).parquet(
                    path
                )

    def read(
        self, spark: SparkSession, path: str, schema: str | None = None
    ) -> DataFrame:
        """Read all rows, including the partition columns. An empty Parquet tree requires an explicit ``schema``."""
        partition_schema = ", ".join(f"{name} long" for name in self.folder_orders)
        if self.leaf_format == "text":
            text_schema = f"raw_line string, {partition_schema}"
            has_leaves = bool(files.list_names(spark, path, "*=*"))
            lines = (
                read_partitioned_table(spark, path, text_schema, "text")
                if has_leaves
                else create_empty_df(spark, text_schema)
            )
            return get_valid_lines(
                parse_indexed_lines(lines, self.unit, self.index_order)
            )
        return read_partitioned_table(
            spark, path, f"{schema}, {partition_schema}" if schema else None
        )

    def in_cell(self, df: DataFrame, cell: int, order: int) -> DataFrame:
        """Filter a tree's rows to one cell, pruning the leaf partitions that do not overlap it."""
        filtered_df = select_cell(df, cell, order, self.index_order)
        pixels_per_cell = 4 ** (self.index_order - order)
        pixels_per_leaf = 4 ** (self.index_order - self.orders[-1])
        return filtered_df.filter(
            F.col("leaf_cell").between(
                cell * pixels_per_cell // pixels_per_leaf,
                ((cell + 1) * pixels_per_cell - 1) // pixels_per_leaf,
            )
        )

    def near_cells(self, df: DataFrame, cells: DataFrame) -> DataFrame:
        """Return the rows of the leaf partitions that overlap ``cells``, pruning all other partitions."""
        leaves = cells.selectExpr(
            f"explode({healpix.overlapping_cells('cell', 'cell_order', self.orders[-1])})"
        )
        # The grid size bounds this broadcast. Dynamic partition pruning requires a filter on the joined table.
        broadcast_leaves = F.broadcast(
            leaves.toDF("leaf_cell").filter("leaf_cell >= 0").distinct()
        )
        return df.join(broadcast_leaves, "leaf_cell", "left_semi").select(*df.columns)
