"""Queries that partition, store and update catalogs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skytables.jobs import layout as jobs
from skytables.jobs import maintenance, stores
from skytables.models import sky_patches as patches
from skytables.operators import cones, layout
from skytables.operators.index import with_pixel
from skytables.plans.scratch import new_scratch_path
from skytables.plans.tasks import run_concurrently
from skytables.queries import inputs
from skytables.queries import plain_sql as sql
from skytables.queries.neighbourhoods import CONE_SEARCH_SQL
from skytables.queries.sky_matches import MATCH_ACROSS_CELLS_SQL
from skytables.sources.sky_tree import SkyTree
from skytables.sources.tables import load

# Cell index and order of the heavily observed deep field.
DEEP_FIELD_CELL, DEEP_FIELD_ORDER = 4698, 5


def _partitioned_sql(relation: str) -> str:
    return f"(SELECT *, pix >> 26 AS cell, (cell % count(DISTINCT cell) OVER ())::INT AS partition_id FROM {relation})"


def partition_by_sky(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the optical indexed text with each order-2 cell in a single partition, and read it back."""
    (text,) = inputs.export_indexed_texts(spark, data_dir, ["optical"])
    saved_df = jobs.partition_by_sky(
        text, new_scratch_path(spark, "partitions"), order=2
    ).rows
    return saved_df.select("partition_id", "cell", "pix", "phi", "theta")


PARTITION_BY_SKY_SQL = f"SELECT partition_id, cell, pix, phi, theta FROM {_partitioned_sql(sql.OPTICAL_INDEXED)}"


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the skew that partitioning the detection rows by order-2 cell would produce."""
    return layout.partition_profile(
        with_pixel(inputs.detections(spark, data_dir)), order=2
    )


PARTITION_PROFILE_SQL = f"""
SELECT partition_id, count(*) AS n_rows, count(DISTINCT cell) AS n_cells, min(pix) AS min_pix, max(pix) AS max_pix
FROM {_partitioned_sql(sql.DETECTION_ROWS)} GROUP BY 1"""


def write_sky_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the optical indexed text as a text sky tree partitioned by base cell and order-5 cell, and read it back."""
    (text,) = inputs.export_indexed_texts(spark, data_dir, ["optical"])
    saved_df = jobs.write_sky_tree(
        text, new_scratch_path(spark, "tree"), SkyTree((0, 5), "text")
    ).rows
    return saved_df.select("base_cell", "leaf_cell", "pix", "phi", "theta")


WRITE_SKY_TREE_SQL = f"""
SELECT pix >> 30 AS base_cell, pix >> 20 AS leaf_cell, pix, phi, theta FROM {sql.OPTICAL_INDEXED}"""


def _round_trip_tree(tree: SkyTree, catalog: DataFrame) -> DataFrame:
    indexed_df = with_pixel(catalog)
    output_dir = new_scratch_path(catalog.sparkSession, "tree")
    tree.write(indexed_df, output_dir)
    return tree.read(catalog.sparkSession, output_dir, indexed_df.schema.toDDL())


def select_cell_in_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the detection rows as a sky tree and select the deep field, scanning only its leaf partition."""
    tree = SkyTree((0, 1))
    saved_df = _round_trip_tree(
        tree,
        inputs.detections(spark, data_dir).select("detection_id", "ra_deg", "dec_deg"),
    )
    return tree.in_cell(saved_df, DEEP_FIELD_CELL, DEEP_FIELD_ORDER).drop(
        *tree.folder_orders
    )


SELECT_CELL_IN_TREE_SQL = f"""
SELECT detection_id, ra_deg, dec_deg, pix FROM {sql.DETECTION_ROWS} WHERE pix >> 20 = {DEEP_FIELD_CELL}"""


def cone_search_in_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the sources as a sky tree and run the cone searches, scanning only leaf partitions they may overlap."""
    tree = SkyTree((0, 3))
    search_cones = load(spark, data_dir, "search_cones")
    saved_df = _round_trip_tree(
        tree, inputs.sources(spark, data_dir).select("source_id", "ra_deg", "dec_deg")
    )
    return cones.cone_search(
        search_cones,
        tree.near_cells(saved_df, cones.covering_cells(search_cones, tree.orders[-1])),
    )


CONE_SEARCH_IN_TREE_SQL = CONE_SEARCH_SQL


def fetch_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store detections as a sky tree with an ID lookup and fetch those in vetted pairs, using partition pruning."""
    store = stores.store_with_lookup(
        inputs.detections(spark, data_dir),
        new_scratch_path(spark, "tree"),
        "detection_id",
    )
    fetched_df = stores.fetch_by_id(
        store, load(spark, data_dir, "vetted_pairs"), new_scratch_path(spark, "fetched")
    ).rows
    return fetched_df.select(
        "detection_id", "leaf_cell", "ra_deg", "dec_deg", "band", "mag", "observed_at"
    )


FETCH_BY_ID_SQL = f"""
SELECT detection_id, pix >> 20 AS leaf_cell, ra_deg, dec_deg, band, mag, observed_at
FROM (SELECT DISTINCT detection_id FROM vetted_pairs) LEFT JOIN {sql.DISTINCT_DETECTIONS} USING (detection_id)"""


def match_with_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both catalogs with margins and find all matches without shuffling either side."""
    write_tasks = (
        partial(
            stores.store_with_margins,
            catalog.select(id_col, "ra_deg", "dec_deg"),
            new_scratch_path(spark, "margins"),
        )
        for catalog, id_col in zip(
            inputs.load_catalogs(spark, data_dir), ("source_id", "detection_id")
        )
    )
    matches = stores.match_with_margins(
        *run_concurrently(spark, *write_tasks), new_scratch_path(spark, "matches")
    ).rows
    return matches.select("source_id", "detection_id", "sep_deg")


MATCH_WITH_MARGINS_SQL = MATCH_ACROSS_CELLS_SQL


def append_and_compact_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the detections to a sky tree in yearly batches, compact its files and read it back."""
    detections = inputs.detections(spark, data_dir).select(
        "detection_id", "ra_deg", "dec_deg", "delivered_at"
    )
    saved_df = jobs.append_and_compact_tree(
        detections, new_scratch_path(spark, "tree"), SkyTree((0, 1))
    ).rows
    return saved_df.select(
        "detection_id",
        "base_cell",
        "leaf_cell",
        "pix",
        "ra_deg",
        "dec_deg",
        "delivered_at",
    )


APPEND_AND_COMPACT_TREE_SQL = f"""
SELECT detection_id, pix >> 30 AS base_cell, pix >> 28 AS leaf_cell, pix, ra_deg, dec_deg, delivered_at
FROM {sql.DISTINCT_DETECTIONS}"""


def adaptive_sky_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tile the sky adaptively, subdividing dense regions until each tile has at most 500 detection rows."""
    return layout.adaptive_sky_tiles(
        with_pixel(inputs.detections(spark, data_dir)), max_rows=500
    )


ADAPTIVE_SKY_TILES_SQL = f"""
FROM (SELECT k::INT AS cell_order, pix >> 2 * (15 - k) AS cell, count(*) AS n_rows
      FROM {sql.DETECTION_ROWS}, range(16) orders(k) GROUP BY 1, 2)
QUALIFY (n_rows <= 500 OR cell_order = 15)
    AND (cell_order = 0 OR sum(n_rows) OVER (PARTITION BY cell_order, cell // 4) > 500)"""


def balanced_sky_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the pixel index into 16 contiguous ranges with roughly equal detection row counts."""
    return layout.balanced_sky_ranges(
        with_pixel(inputs.detections(spark, data_dir)), n_ranges=16
    )


def sky_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each source to one of 16 compact patches that follow the infrared coverage."""
    return patches.assign_sky_patches(inputs.sources(spark, data_dir), n_patches=16)


def tile_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each source to its order-5 tile and replicate it to the margins of other tiles its order-10 cell touches."""
    replicated_df = layout.tile_margins(
        with_pixel(inputs.sources(spark, data_dir)), tile_order=5, margin_order=10
    )
    return replicated_df.select("tile", "source_id", "is_margin")


def apply_source_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the infrared catalog partitioned by base cell, apply all upserts and deletes, and read it back."""
    updates = load(spark, data_dir, "source_updates")
    return maintenance.apply_source_updates(
        inputs.sources(spark, data_dir), updates, new_scratch_path(spark, "catalog")
    ).rows


_CORRECTED_SOURCES_SQL = """(
    SELECT source_id, u.ra_deg, u.dec_deg, u.err_deg, u.mag, remarks, update_id
    FROM (FROM source_updates
          QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY issued_at DESC, update_id DESC) = 1) u
    LEFT JOIN infrared_sources USING (source_id) WHERE NOT withdrawn
    UNION ALL SELECT *, NULL FROM infrared_sources ANTI JOIN source_updates USING (source_id))"""

APPLY_SOURCE_UPDATES_SQL = f"""
WITH corrected AS {_CORRECTED_SOURCES_SQL}
SELECT c.* EXCLUDE (update_id), u.pix, c.update_id
FROM corrected c LEFT JOIN {sql.with_cell(f"corrected WHERE {sql.VALID_POSITION}")} u ON u.source_id = c.source_id"""


def refresh_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the original catalog's matches, refresh them with the source updates and return the changes."""
    sources, detections = inputs.load_catalogs(spark, data_dir)
    updates = load(spark, data_dir, "source_updates")
    return maintenance.refresh_matches(
        sources, updates, detections, new_scratch_path(spark, "matches")
    ).rows


REFRESH_MATCHES_SQL = f"""
SELECT source_id, detection_id,
    CASE WHEN earlier.sep_deg IS NULL THEN 'added' WHEN later.sep_deg IS NULL THEN 'removed'
         ELSE 'moved' END AS change_kind,
    later.sep_deg
FROM {sql.matches()} earlier FULL JOIN (
    SELECT source_id, detection_id, a.ra_deg, a.dec_deg, {sql.great_circle()} AS sep_deg
    FROM (FROM {_CORRECTED_SOURCES_SQL} WHERE {sql.VALID_POSITION}) a JOIN {sql.DISTINCT_DETECTIONS} b ON {sql.closer_than(sql.MATCH_RADIUS)}
) later USING (source_id, detection_id)
WHERE s.ra_deg IS DISTINCT FROM later.ra_deg OR s.dec_deg IS DISTINCT FROM later.dec_deg"""
