"""Queries that store, compare and publish full catalog releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytables.jobs import ingest
from skytables.jobs import releases as jobs
from skytables.plans.scratch import new_scratch_path
from skytables.plans.sizing import BYTES_PER_TASK, estimated_bytes, shuffle_partitions
from skytables.plans.tasks import run_concurrently
from skytables.queries import inputs
from skytables.queries import plain_sql as sql
from skytables.sources import files
from skytables.sources.cell_store import CellStore
from skytables.sources.indexed_text import IndexedText
from skytables.sources.lines import read_lines


def match_stored_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both legacy releases partitioned by order-2 cell, deduplicating the optical one, and cross-match them."""
    infrared, optical = inputs.export_indexed_texts(spark, data_dir)
    n_buckets = min(
        1 + estimated_bytes(read_lines(spark, optical.path)) // BYTES_PER_TASK,
        shuffle_partitions(spark),
    )

    def build_store(text: IndexedText, distinct: bool) -> CellStore:
        output_dir = new_scratch_path(spark, "catalog")
        jobs.store_catalog(
            text, output_dir, order=2, n_buckets=n_buckets, distinct=distinct
        )
        return CellStore.at(spark, files.join(output_dir, "store"))

    stores = run_concurrently(
        spark,
        lambda: build_store(infrared, distinct=False),
        lambda: build_store(optical, distinct=True),
    )
    matches = jobs.match_stored_catalogs(
        *stores, new_scratch_path(spark, "matches")
    ).rows
    return matches.select(
        "cell", "pix", "a_phi", "a_theta", "b_phi", "b_theta", "sep_deg"
    )


MATCH_STORED_CATALOGS_SQL = f"""
SELECT pix >> 26 AS cell, pix, a.phi AS a_phi, a.theta AS a_theta, b.phi AS b_phi, b.theta AS b_theta,
    {sql.FLAT_SEPARATION} AS sep_deg
FROM {sql.INFRARED_INDEXED} a JOIN (SELECT DISTINCT * EXCLUDE (line_id) FROM {sql.OPTICAL_INDEXED}) b USING (pix)
WHERE sep_deg < {sql.MATCH_RADIUS}"""


def compare_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the new infrared release as text in degrees and diff it against the old one (kept, new and lost rows)."""
    output_dir = new_scratch_path(spark, "release")
    ingest.index_raw_catalogs(
        spark,
        inputs.export_raw_releases(spark, data_dir, ["infrared"]),
        output_dir,
        unit="degrees",
    )
    new_release = IndexedText.at(
        spark, files.join(output_dir, "indexed", "infrared"), "degrees"
    )
    (old_release,) = inputs.export_indexed_texts(spark, data_dir, ["infrared"])
    return jobs.compare_releases(
        new_release, old_release, new_scratch_path(spark, "comparison")
    ).rows


COMPARE_RELEASES_SQL = f"""
SELECT CASE WHEN b.pix IS NULL THEN 'new' WHEN a.pix IS NULL THEN 'lost' ELSE 'kept' END AS status,
    coalesce(a.pix, b.pix) AS pix, a.ra_deg AS new_ra, a.dec_deg AS new_dec, b.ra_deg AS old_ra, b.dec_deg AS old_dec,
    {sql.FLAT_SEPARATION} AS sep_deg
FROM {sql.with_cell(f"{sql.csv_lines('infrared')} WHERE {sql.VALID_POSITION}")} a
FULL JOIN {sql.INFRARED_INDEXED} b ON a.pix = b.pix AND {sql.FLAT_SEPARATION} < {sql.MATCH_RADIUS}"""


def publish_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the optical CSV files at order 10 in degrees, publish all three layouts and read them back."""
    (release,) = inputs.export_raw_releases(spark, data_dir, ["optical"])
    return jobs.publish_release(
        spark, release, new_scratch_path(spark, "release"), order=10, unit="degrees"
    ).rows


PUBLISH_RELEASE_SQL = f"""
WITH good AS (SELECT pix, ra_deg, dec_deg FROM {sql.with_cell(f"{sql.csv_lines('optical')} WHERE {sql.VALID_POSITION}", 10)}),
leaves AS (SELECT DISTINCT pix AS cell, 1 AS value FROM good)
SELECT 'partitions' AS layout, ((pix >> 16) % count(DISTINCT pix >> 16) OVER ())::INT AS folder, pix >> 16 AS cell, *
FROM good
UNION ALL SELECT 'tree', (pix >> 20)::INT, pix >> 10, * FROM good
UNION ALL SELECT 'footprint', cell_order, cell, good.* FROM good CROSS JOIN range(11) orders(k)
JOIN {sql.merged("leaves", 10)} ON cell_order = k AND cell = pix >> 2 * (10 - k)"""
