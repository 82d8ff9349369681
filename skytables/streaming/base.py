"""Base class for streaming jobs that consume detections."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skytables.functions import dates
from skytables.operators.proximity import select_positions
from skytables.plans.scratch import scratch_scope
from skytables.sources import files
from skytables.sources.stored_table import StoredTable
from skytables.streaming.arrivals import configure_stream_writer


def month_of(timestamp: str) -> str:
    """Return a SQL expression for a timestamp's UTC month number, used as a partition value."""
    return dates.month_number(dates.utc_date(timestamp))


class DetectionStreamJob(ABC):
    """A streaming job that maintains tables under ``output`` and resumes from a checkpoint in the same directory."""

    def __init__(self, spark: SparkSession, output: str, **settings: float) -> None:
        files.pin_settings(spark, output, job=type(self).__name__, **settings)
        self.spark, self.output = spark, output

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of IDs, valid positions and timestamps. A batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results stored so far."""

    def start(self, detections: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``), or an available-now trigger if unset."""
        positions = select_positions(
            detections, "detection_id", "observed_at", "delivered_at"
        )
        writer = positions.writeStream.foreachBatch(self._process_and_clean_up)
        return configure_stream_writer(
            writer, files.join(self.output, "checkpoint"), every
        ).start()

    def run(self, detections: DataFrame, every: str | None = None) -> DataFrame:
        """Call :meth:`start`, wait for the query to terminate and return :meth:`result`."""
        self.start(detections, every).awaitTermination()
        return self.result()

    def table(
        self,
        name: str,
        schema: str,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
    ) -> StoredTable:
        """Return a handle to the named table in the job's output directory."""
        return StoredTable(
            self.spark, files.join(self.output, name), schema, partition_by, sort_by
        )

    def _process_and_clean_up(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.process(batch, batch_id)
