"""Streaming cross-matching of detections against known sources and against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytables.functions import dates
from skytables.functions.sphere import MATCH_RADIUS_DEG
from skytables.operators.proximity import pairs_within
from skytables.plans.scratch import materialize, materialize_if_large
from skytables.plans.stages import add_columns
from skytables.plans.tasks import run_concurrently
from skytables.streaming.base import DetectionStreamJob, month_of
from skytables.streaming.known_sources import KnownSources


class DetectionLabeller(DetectionStreamJob):
    """Writes deduplicated detections to ``labelled`` with their nearest source, or nulls if unmatched."""

    def __init__(
        self, sources: DataFrame, output: str, radius_deg: float = MATCH_RADIUS_DEG
    ) -> None:
        super().__init__(sources.sparkSession, output, radius_deg=radius_deg)
        self._known = KnownSources(sources, output, radius_deg)
        self.labelled = self.table(
            "labelled",
            "detection_id long, source_id long, sep_deg double, delivered_month int",
            ["delivered_month"],
            ["detection_id"],
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        incoming = batch.selectExpr(
            "detection_id",
            "ra_deg",
            "dec_deg",
            f"{month_of('delivered_at')} AS delivered_month",
        )
        new_detections, _ = self.labelled.not_stored(incoming, ["detection_id"])
        self.labelled.append(
            self._known.label(new_detections, "delivered_month").drop(
                "ra_deg", "dec_deg"
            )
        )

    def result(self) -> DataFrame:
        return self.labelled.read().drop("delivered_month")


class RepeatPairFinder(DetectionStreamJob):
    """Writes each pair of detections that are close in position and time to ``pairs`` exactly once.

    A batch's new detections are joined with the stored ``history`` for the time slots in range, and the
    resulting pairs overwrite that batch's partition. The slot is also part of the join key, so detections
    in a frequently observed region are compared only with those observed around the same time.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        radius_deg: float = MATCH_RADIUS_DEG,
        max_gap_seconds: int = 3600,
    ) -> None:
        self._radius_deg = radius_deg
        self._gap_micros = max_gap_seconds * dates.MICROS_PER_SECOND
        if not 0 < self._gap_micros <= 7 * dates.MICROS_PER_DAY:
            raise ValueError(
                f"the gap must be above 0 and at most a week, got {max_gap_seconds} seconds"
            )
        super().__init__(
            spark, output, radius_deg=radius_deg, max_gap_seconds=max_gap_seconds
        )
        history_schema = "id long, ra_deg double, dec_deg double, observed_at timestamp, batch_id long, month int"
        self.history = self.table("history", history_schema, ["month"], ["observed_at"])
        self.pairs = self.table(
            "pairs", "a_id long, b_id long, sep_deg double, batch_id long", ["batch_id"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        incoming = batch.filter("observed_at IS NOT NULL").selectExpr(
            "detection_id AS id",
            "ra_deg",
            "dec_deg",
            "observed_at",
            f"{month_of('observed_at')} AS month",
        )
        window_bounds = [
            f"timestamp_micros(unix_micros(observed_at) {sign} {self._gap_micros})"
            for sign in "-+"
        ]
        window_months = incoming.selectExpr(
            f"explode(array({', '.join(map(month_of, window_bounds))})) AS month"
        )
        months, (earliest, latest), _ = run_concurrently(
            self.spark,
            lambda: self.history.folders_of(window_months),
            lambda: incoming.selectExpr(
                *(f"nvl(unix_micros({agg}(observed_at)), 0)" for agg in ("min", "max"))
            ).first(),
            lambda: self.history.append_new(
                add_columns(incoming, batch_id=f"{batch_id}L"), ["id"]
            ),
        )

        start_micros = earliest - self._gap_micros
        end_micros = latest + self._gap_micros
        time_filter = f"observed_at BETWEEN timestamp_micros({start_micros}) AND timestamp_micros({end_micros})"
        # Slots are twice the maximum gap, so each detection's time window spans two slots.
        history = self.history.read(months).filter(time_filter)
        slot_micros = 2 * self._gap_micros
        slots = ", ".join(
            dates.period_number(bound, slot_micros) for bound in window_bounds
        )
        new_detections = materialize_if_large(history.filter(f"batch_id = {batch_id}"))
        new_detections = add_columns(new_detections, slot=f"explode(array({slots}))")
        candidates = add_columns(
            history, slot=dates.period_number("observed_at", slot_micros)
        )
        candidates = candidates.join(
            materialize(new_detections.select("slot").distinct()), "slot", "left_semi"
        )
        within_gap = f"abs(unix_micros(a_observed_at) - unix_micros(b_observed_at)) <= {self._gap_micros}"
        dedup_filter = "(b_batch_id < a_batch_id OR b_id < a_id)"
        matches = pairs_within(
            new_detections, candidates, self._radius_deg, same=["slot"]
        ).filter(f"{within_gap} AND {dedup_filter}")
        pairs = matches.selectExpr(
            "least(a_id, b_id) AS a_id", "greatest(a_id, b_id) AS b_id", "sep_deg"
        )
        self.pairs.overwrite_folder((batch_id,), pairs)

    def result(self) -> DataFrame:
        return self.pairs.read().drop("batch_id")
