"""Static reference catalog for stream matching, spatially partitioned so each batch reads only nearby sources."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from skytables.operators.counterparts import label_detections
from skytables.operators.proximity import deduplicate_to_sites, with_box
from skytables.plans.scratch import materialize
from skytables.plans.sizing import BYTES_PER_TASK, estimated_bytes
from skytables.sources import files
from skytables.sources.stored_table import StoredTable

# Level L of the zone grid has about 4^L boxes, each stored as one partition.
_MIN_LEVEL, _MAX_LEVEL = 2, 9

_SCHEMA = "source_id long, ra_deg double, dec_deg double, box long"


class KnownSources:
    """Sources deduplicated by position, written to ``<output>/sources`` on the first run and reused afterwards."""

    def __init__(self, sources: DataFrame, output: str, radius_deg: float) -> None:
        self.table = StoredTable(
            sources.sparkSession,
            files.join(output, "sources"),
            _SCHEMA,
            ["box"],
            ["dec_deg"],
        )
        target_level = math.ceil(
            math.log(1 + estimated_bytes(sources) / BYTES_PER_TASK, 4)
        )
        pinned = files.read_pinned_settings(self.table.spark, self.table.path)
        self._level = pinned.get(
            "level", min(max(target_level, _MIN_LEVEL), _MAX_LEVEL)
        )
        self._radius_deg = radius_deg
        files.pin_settings(self.table.spark, self.table.path, level=self._level)
        if not self.table.is_created():
            self.table.create(
                with_box(deduplicate_to_sites(sources).drop("copies"), self._level)
            )

    def near(self, detections: DataFrame) -> DataFrame:
        """Read sources from the partitions that come within the match radius of any detection."""
        nearby_boxes = with_box(
            detections.select("ra_deg", "dec_deg"), self._level, self._radius_deg
        )
        return self.table.read(self.table.folders_of(nearby_boxes)).drop("box")

    def label(self, detections: DataFrame, *columns: str) -> DataFrame:
        """Match detections to these sources using :func:`~skytables.operators.counterparts.label_detections`."""
        detections = materialize(detections)
        return label_detections(
            self.near(detections), detections, self._radius_deg, *columns
        )
