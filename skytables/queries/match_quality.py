"""Queries that measure and model cross-match quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytables.functions.sphere import ARCSEC, MATCH_RADIUS_DEG
from skytables.jobs import scoring
from skytables.models import association
from skytables.models import separation_mixture as mixture
from skytables.operators import diagnostics
from skytables.plans.scratch import new_scratch_path
from skytables.queries import plain_sql as sql
from skytables.queries.inputs import load_catalogs
from skytables.sources.tables import load


def edge_loss_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the true matches found and missed by same-cell, flat-sky matching, per order-2 cell."""
    return diagnostics.edge_loss_by_cell(*load_catalogs(spark, data_dir), area_order=2)


EDGE_LOSS_BY_CELL_SQL = f"""
SELECT a.pix >> 26 AS cell, count(*) AS n_matches, count(*) FILTER (a.pix <> b.pix) AS n_split,
    count(*) FILTER (a.pix = b.pix AND {sql.FLAT_SEPARATION} >= {sql.MATCH_RADIUS}) AS n_flat_missed,
    n_matches - n_split - n_flat_missed AS n_found
FROM {sql.SOURCES} a JOIN {sql.DISTINCT_DETECTIONS} b ON {sql.closer_than(sql.MATCH_RADIUS)} GROUP BY 1"""


def radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches and ambiguous detections at 1, 2, 4, 8, 16 and 32 times the match radius."""
    return diagnostics.radius_sweep(
        *load_catalogs(spark, data_dir), factors=(1, 2, 4, 8, 16, 32)
    )


RADIUS_SWEEP_SQL = f"""
SELECT factor, count(sep_deg) AS n_pairs, count(DISTINCT source_id) AS n_sources,
    count(DISTINCT detection_id) AS n_detections, count(DISTINCT detection_id) FILTER (n_partners > 1) AS n_ambiguous
FROM (SELECT factor, source_id, detection_id, sep_deg, count(*) OVER (PARTITION BY factor, detection_id) AS n_partners
      FROM (VALUES (1), (2), (4), (8), (16), (32)) factors(factor)
      LEFT JOIN {sql.matches(f"32 * {sql.MATCH_RADIUS}")} ON sep_deg < factor * {sql.MATCH_RADIUS})
GROUP BY 1"""


def pair_cost_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cardinality and skew of a same-cell join at each order from 8 to 18."""
    return diagnostics.pair_cost_by_order(
        *load_catalogs(spark, data_dir), orders=range(8, 19)
    )


def _counts_by_order_sql(table: str) -> str:
    indexed_sql = sql.with_cell(f"{table} WHERE {sql.VALID_POSITION}", 18)
    return f"(SELECT k, pix >> 2 * (18 - k) AS cell, count(*) AS n FROM {indexed_sql}, range(8, 19) orders(k) GROUP BY 1, 2)"


PAIR_COST_BY_ORDER_SQL = f"""
SELECT k::INT AS cell_order, count(cell) AS n_shared_cells, coalesce(sum(pairs), 0)::BIGINT AS n_pairs,
    first(cell ORDER BY pairs DESC, cell) AS worst_cell, coalesce(max(pairs), 0) AS worst_pairs
FROM range(8, 19) orders(k) LEFT JOIN (
    SELECT k, cell, a.n * b.n AS pairs
    FROM {_counts_by_order_sql("infrared_sources")} a
    JOIN {_counts_by_order_sql("optical_detections")} b USING (k, cell)
) USING (k) GROUP BY k"""


def chance_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the chance match rate by counting matched sources with and without offsets of up to an arcminute."""
    radii_deg = {"n_matched": MATCH_RADIUS_DEG, "n_within_arcsec": ARCSEC}
    return diagnostics.chance_match_rate(
        *load_catalogs(spark, data_dir), (-60, -30, 0, 30, 60), radii_deg
    )


CHANCE_MATCH_RATE_SQL = f"""
WITH shifts(shift_arcsec) AS (VALUES (-60), (-30), (0), (30), (60)),
shifted AS (
    FROM (SELECT shift_arcsec, source_id, ra_deg, dec_deg + shift_arcsec / 3600 AS dec_deg FROM {sql.SOURCES}, shifts)
    WHERE {sql.VALID_POSITION}),
nearest AS (
    SELECT shift_arcsec, source_id, min({sql.great_circle()}) AS sep_deg
    FROM shifted a JOIN {sql.DETECTION_ROWS} b ON {sql.closer_than("(1 / 3600)")} GROUP BY 1, 2)
SELECT shift_arcsec, count(source_id) AS n_sources, count(*) FILTER (sep_deg < {sql.MATCH_RADIUS}) AS n_matched,
    count(sep_deg) AS n_within_arcsec
FROM shifts LEFT JOIN shifted USING (shift_arcsec) LEFT JOIN nearest USING (shift_arcsec, source_id) GROUP BY 1"""


def approx_separation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 separation of all pairs within two arcseconds, per base cell."""
    return diagnostics.approx_separation_quantiles(
        *load_catalogs(spark, data_dir), 2 * ARCSEC, (50, 90, 99)
    )


def separation_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the fraction and scatter of true counterparts among close pairs, and derive a match radius."""
    return mixture.fit_separation_mixture(*load_catalogs(spark, data_dir))


def match_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on vetted pairs and predict the match probability of every pair within two arcseconds."""
    vetted_pairs_df = load(spark, data_dir, "vetted_pairs")
    return scoring.train_match_model(
        *load_catalogs(spark, data_dir),
        vetted_pairs_df,
        new_scratch_path(spark, "model"),
    ).rows


def joint_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all sources and detections into objects, accounting for errors, motion and spurious detections."""
    return association.joint_association(*load_catalogs(spark, data_dir))
