"""Queries that replay a full table through a streaming job and return the job's final stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytables.plans.scratch import new_scratch_path
from skytables.queries import inputs
from skytables.queries import plain_sql as sql
from skytables.sources.raw_csv import LAYOUTS
from skytables.sources.tables import load
from skytables.streaming.arrivals import replay_as_stream
from skytables.streaming.indexing import index_line_stream
from skytables.streaming.matching import DetectionLabeller, RepeatPairFinder
from skytables.streaming.monitoring import (
    DailyCellCounter,
    FootprintTracker,
    NewSourceAlerter,
)

N_BATCHES = 3


def _replay_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    detections = inputs.detections(spark, data_dir).select(
        "detection_id", "ra_deg", "dec_deg", "observed_at", "delivered_at"
    )
    return replay_as_stream(
        detections,
        new_scratch_path(spark, "inbox"),
        ["delivered_at", "detection_id"],
        N_BATCHES,
    )


def stream_index_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index a stream of optical CSV lines into a catalog partitioned by base cell."""
    lines = replay_as_stream(
        load(spark, data_dir, "optical_lines"),
        new_scratch_path(spark, "inbox"),
        ["file_name", "line_id"],
        N_BATCHES,
    )
    catalog = index_line_stream(
        lines, LAYOUTS["optical"], new_scratch_path(spark, "catalog")
    )
    return catalog.select("line_id", "ra_deg", "dec_deg", "pix", "base_cell")


STREAM_INDEX_LINES_SQL = f"""
SELECT line_id, ra_deg, dec_deg, pix, pix >> 30 AS base_cell
FROM {sql.with_cell(f"{sql.csv_lines('optical')} WHERE {sql.VALID_POSITION}")}"""


def stream_match_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each incoming detection with its nearest source, or with nulls if unmatched."""
    job = DetectionLabeller(
        inputs.sources(spark, data_dir), new_scratch_path(spark, "labels")
    )
    return job.run(_replay_detections(spark, data_dir))


STREAM_MATCH_DETECTIONS_SQL = f"""
SELECT detection_id, source_id, sep_deg FROM {sql.DISTINCT_DETECTIONS} LEFT JOIN {sql.matches()} USING (detection_id)
QUALIFY row_number() OVER (PARTITION BY detection_id ORDER BY sep_deg, source_id) = 1"""


def stream_daily_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total detections and late arrivals (over two days late) per day and order-5 cell."""
    return DailyCellCounter(spark, new_scratch_path(spark, "counts")).run(
        _replay_detections(spark, data_dir)
    )


STREAM_DAILY_CELL_COUNTS_SQL = f"""
SELECT make_timestamp(epoch_us(observed_at))::DATE AS observed_on, pix >> 20 AS cell, count(*) AS n_detections,
    count(*) FILTER (epoch_us(delivered_at) - epoch_us(observed_at) > 48 * 3600e6) AS n_late
FROM {sql.DISTINCT_DETECTIONS} WHERE observed_at IS NOT NULL GROUP BY 1, 2"""


def stream_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain the merged optical footprint, recording when each cell became fully covered."""
    return FootprintTracker(spark, new_scratch_path(spark, "footprint")).run(
        _replay_detections(spark, data_dir)
    )


STREAM_FOOTPRINT_SQL = f"""
WITH leaves AS (SELECT pix >> 10 AS cell, min(delivered_at) AS value FROM {sql.DETECTION_ROWS} GROUP BY 1)
SELECT cell_order, cell, value AS covered_at FROM {sql.merged("leaves", 10, combine="max")}"""


def stream_new_source_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells with two or more detections that have no known source within an arcsecond."""
    job = NewSourceAlerter(
        inputs.sources(spark, data_dir), new_scratch_path(spark, "alerts")
    )
    return job.run(_replay_detections(spark, data_dir))


STREAM_NEW_SOURCE_ALERTS_SQL = f"""
SELECT pix, count(*) AS n_detections, min(observed_at) AS first_seen, max(observed_at) AS last_seen
FROM {sql.DISTINCT_DETECTIONS} ANTI JOIN {sql.matches("(1 / 3600)")} USING (detection_id) GROUP BY 1 HAVING n_detections >= 2"""


def stream_repeat_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of repeat detections: those within the match radius and within an hour of each other."""
    return RepeatPairFinder(spark, new_scratch_path(spark, "repeats")).run(
        _replay_detections(spark, data_dir)
    )


STREAM_REPEAT_PAIRS_SQL = f"""
SELECT a.detection_id AS a_id, b.detection_id AS b_id, {sql.great_circle()} AS sep_deg
FROM {sql.DISTINCT_DETECTIONS} a JOIN {sql.DISTINCT_DETECTIONS} b ON {sql.closer_than(sql.MATCH_RADIUS)}
WHERE b_id - a_id > 0 AND abs(epoch_us(a.observed_at) - epoch_us(b.observed_at)) <= 3600e6"""
