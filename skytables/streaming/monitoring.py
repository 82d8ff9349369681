"""Incremental aggregations over a detection stream: daily counts, alerts and the sky footprint."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession

from skytables.functions import dates
from skytables.functions.healpix import ancestor
from skytables.functions.sphere import ARCSEC
from skytables.operators.footprint import merge_leaves
from skytables.operators.index import with_pixel
from skytables.plans.stages import add_columns, aliased_columns
from skytables.sources.sky_tree import SkyTree
from skytables.sources.stored_table import StoredTable
from skytables.streaming.base import DetectionStreamJob, month_of
from skytables.streaming.known_sources import KnownSources


class RunningTotals(DetectionStreamJob):
    """Aggregates each distinct detection into the ``totals`` table exactly once.

    A ledger records the batch in which each detection first arrived, distinguishing duplicates from new rows
    even when a batch is replayed. Each batch is committed under its own change ID, so updates are idempotent.
    """

    totals: StoredTable

    def __init__(
        self, spark: SparkSession, output: str, entry_schema: str, **settings: float
    ) -> None:
        super().__init__(spark, output, **settings)
        schema = (
            f"detection_id long, {entry_schema}, batch_id long, delivered_month int"
        )
        self.ledger = self.table(
            "ledger", schema, ["delivered_month"], ["detection_id"]
        )

    @abstractmethod
    def entries(self, detections: DataFrame) -> DataFrame:
        """``detection_id``, ``delivered_month`` and the entry columns of the detections that count."""

    @abstractmethod
    def as_totals(self, entries: DataFrame) -> DataFrame:
        """Convert each ledger entry to a row of the totals table."""

    @abstractmethod
    def combine(self, totals: DataFrame) -> DataFrame:
        """Aggregate the rows of ``totals`` by key."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        change_id = f"batch-{batch_id}"
        self.totals.recover()
        if self.totals.last_change() == change_id:
            return
        incoming = add_columns(batch, delivered_month=month_of("delivered_at"))
        new_detections, months = self.ledger.not_stored(incoming, ["detection_id"])
        self.ledger.append(
            add_columns(self.entries(new_detections), batch_id=f"{batch_id}L")
        )
        increments = self.as_totals(
            self.ledger.read(months).filter(f"batch_id = {batch_id}")
        )
        partitions = self.totals.folders_of(increments)
        combined = (
            self.totals.read(partitions)
            .select(*increments.columns)
            .unionByName(increments)
        )
        self.totals.replace_folders(partitions, self.combine(combined), change_id)


class DailyCellCounter(RunningTotals):
    """Counts detections per UTC observation date and sky cell, including all late-arriving data."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        order: int = 5,
        late_after_hours: int = 48,
    ) -> None:
        entry_schema = "observed_on date, cell long, is_late boolean"
        super().__init__(
            spark, output, entry_schema, order=order, late_after_hours=late_after_hours
        )
        self._order = order
        self._late_micros = late_after_hours * dates.MICROS_PER_HOUR
        schema = "observed_on date, cell long, n_detections long, n_late long, observed_month int"
        self.totals = self.table(
            "counts", schema, ["observed_month"], ["observed_on", "cell"]
        )

    def entries(self, detections: DataFrame) -> DataFrame:
        return with_pixel(
            detections.filter("observed_at IS NOT NULL"), self._order, "cell"
        ).selectExpr(
            "detection_id",
            "delivered_month",
            f"{dates.utc_date('observed_at')} AS observed_on",
            "cell",
            f"unix_micros(delivered_at) - unix_micros(observed_at) > {self._late_micros} AS is_late",
        )

    def as_totals(self, entries: DataFrame) -> DataFrame:
        month = dates.month_number("observed_on")
        return entries.selectExpr(
            "observed_on",
            "cell",
            "1L AS n_detections",
            "bigint(is_late) AS n_late",
            f"{month} AS observed_month",
        )

    def combine(self, totals: DataFrame) -> DataFrame:
        grouped = totals.groupBy("observed_month", "observed_on", "cell")
        return grouped.agg(
            *aliased_columns(n_detections="sum(n_detections)", n_late="sum(n_late)")
        )

    def result(self) -> DataFrame:
        return self.totals.read().drop("observed_month")


class NewSourceAlerter(RunningTotals):
    """Counts detections that match no known source per ``pix``, and alerts once a count reaches ``min_detections``."""

    def __init__(
        self,
        sources: DataFrame,
        output: str,
        radius_deg: float = ARCSEC,
        min_detections: int = 2,
        leaf_order: int | None = None,
    ) -> None:
        self._tree = SkyTree.for_updates(sources, output, leaf_order)
        self._min_detections = min_detections
        settings = {
            "radius_deg": radius_deg,
            "min_detections": min_detections,
            "leaf_order": self._tree.orders[-1],
        }
        super().__init__(
            sources.sparkSession, output, "pix long, observed_at timestamp", **settings
        )
        self._known = KnownSources(sources, output, radius_deg)
        schema = """pix long, n_detections long, first_seen timestamp, last_seen timestamp,
                    is_alert boolean, base_cell long, leaf_cell long"""
        self.totals = self.table("alerts", schema, ["base_cell", "leaf_cell"], ["pix"])

    def entries(self, detections: DataFrame) -> DataFrame:
        unmatched = self._known.label(
            detections, "delivered_month", "observed_at"
        ).filter("source_id IS NULL")
        return with_pixel(unmatched).select(
            "detection_id", "delivered_month", "pix", "observed_at"
        )

    def as_totals(self, entries: DataFrame) -> DataFrame:
        increments = entries.selectExpr(
            "pix",
            "1L AS n_detections",
            "observed_at AS first_seen",
            "observed_at AS last_seen",
        )
        return self._tree.with_folders(increments)

    def combine(self, totals: DataFrame) -> DataFrame:
        agg_exprs = aliased_columns(
            n_detections="sum(n_detections)",
            first_seen="min(first_seen)",
            last_seen="max(last_seen)",
        )
        pixel_totals = totals.groupBy("base_cell", "leaf_cell", "pix").agg(*agg_exprs)
        return add_columns(
            pixel_totals, is_alert=f"n_detections >= {self._min_detections}"
        )

    def result(self) -> DataFrame:
        return (
            self.totals.read()
            .filter("is_alert")
            .drop("is_alert", "base_cell", "leaf_cell")
        )


class FootprintTracker(DetectionStreamJob):
    """Updates the merged ``footprint`` after every batch. ``covered_at`` is when each cell became fully covered.

    A row is appended to ``leaves`` only for a new leaf cell or an earlier coverage time, and only the
    base cells affected by the batch are merged again.
    """

    def __init__(self, spark: SparkSession, output: str, leaf_order: int = 10) -> None:
        super().__init__(spark, output, leaf_order=leaf_order)
        self._leaf_order = leaf_order
        self.leaves = self.table(
            "leaves",
            "cell long, covered_at timestamp, base_cell long",
            ["base_cell"],
            ["cell"],
        )
        schema = "cell_order int, cell long, covered_at timestamp, base_cell long"
        self.footprint = self.table(
            "footprint", schema, ["base_cell"], ["cell_order", "cell"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        min_covered_at = aliased_columns(covered_at="min(covered_at)")
        detections = batch.withColumnRenamed("delivered_at", "covered_at")
        by_cell = with_pixel(detections, self._leaf_order, "cell").groupBy("cell")
        incoming = add_columns(
            by_cell.agg(*min_covered_at),
            base_cell=ancestor("cell", self._leaf_order, 0),
        )
        base_cells = self.leaves.folders_of(incoming)
        stored = self.leaves.read(base_cells)
        self.leaves.append(
            incoming.join(
                stored,
                (incoming.cell == stored.cell)
                & (stored.covered_at <= incoming.covered_at),
                "left_anti",
            )
        )
        leaves = (
            self.leaves.read(base_cells)
            .groupBy("base_cell", "cell")
            .agg(*min_covered_at)
        )
        self.footprint.overwrite_folders(
            merge_leaves(
                leaves, self._leaf_order, by=["base_cell"], covered_at="max(covered_at)"
            )
        )

    def result(self) -> DataFrame:
        return self.footprint.read().drop("base_cell")
