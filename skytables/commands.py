"""CLI subcommands. Each command reads its inputs, calls one job and returns the job's report."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from typing import Annotated, Literal

from pyspark.sql import DataFrame, SparkSession

from skytables.functions.healpix import INDEX_ORDER
from skytables.functions.sphere import ARCSEC, MATCH_RADIUS_DEG
from skytables.jobs import (
    footprints,
    ingest,
    layout,
    maintenance,
    matching,
    releases,
    scoring,
    stores,
)
from skytables.jobs.common import OVERWRITE_MODE, Report, finalize_job
from skytables.jobs.ingest import RawRelease
from skytables.operators import assignment, polygons
from skytables.queries.listing import discover_queries
from skytables.sources import files
from skytables.sources.cell_store import CellStore
from skytables.sources.id_tree import IdIndexedTree
from skytables.sources.indexed_text import IndexedText
from skytables.sources.lines import read_lines
from skytables.sources.margin_store import MarginStore
from skytables.sources.raw_csv import LAYOUTS, CsvLayout, parse_csv_lines
from skytables.sources.sky_tree import SkyTree
from skytables.sources.tables import DETECTIONS_SCHEMA, write_table
from skytables.streaming.arrivals import read_parquet_stream, read_line_stream
from skytables.streaming.indexing import index_line_stream
from skytables.streaming.matching import DetectionLabeller, RepeatPairFinder
from skytables.streaming.monitoring import (
    DailyCellCounter,
    FootprintTracker,
    NewSourceAlerter,
)

CsvPath = Annotated[str, "raw CSV file or folder"]
IndexedTextPath = Annotated[
    str, "file or folder of (pix,phi,theta) or (pix,ra,dec) lines"
]
StorePath = Annotated[str, "the store folder that store-catalog wrote"]
MarginStorePath = Annotated[str, "the store folder that store-with-margins wrote"]
CatalogPath = Annotated[str, "Parquet table with ra_deg and dec_deg"]
SourcesPath = Annotated[str, "Parquet table of sources"]
DetectionsPath = Annotated[str, "Parquet table of detections"]
UpdatesPath = Annotated[str, "Parquet table of source updates"]
LandingPath = Annotated[str, "folder in which files arrive"]
OutputPath = Annotated[
    str, "output folder; a rerun replaces or updates the job's own subfolders"
]
Survey = Annotated[Literal["infrared", "optical"], "the release's name and CSV layout"]
FieldNumber = Annotated[
    int | None, "field number, counting from 1, if not that of the layout"
]
Order = Annotated[int, "HEALPix order"]
Unit = Annotated[Literal["radians", "degrees"], "unit of the written coordinates"]
TextUnit = Annotated[
    str | None,
    "radians or degrees; by default as recorded beside the text, or else radians",
]
TextOrder = Annotated[
    int | None, "order of the text's pix; by default as recorded beside it, or else 15"
]
LeafOrder = Annotated[
    int | None,
    "HEALPix order of the stored folders; by default chosen from the size of the sources",
]
Orders = Annotated[str, "HEALPix orders of the folder levels, separated by commas"]
Radius = Annotated[float, "match radius in degrees"]
Format = Annotated[Literal["parquet", "text"], "format of the written files"]
Strict = Annotated[bool, "stop at a bad line instead of setting it aside"]
Compact = Annotated[
    bool, "merge the patches into the plain rows now, and not only once that is due"
]
TriggerInterval = Annotated[
    str | None,
    "keep running at this interval, such as '1 minute', instead of stopping when caught up",
]
FilesPerBatch = Annotated[int | None, "most files to take in one batch"]

Command = Callable[..., Report | None]
COMMANDS: list[Command] = []


def _register_command(function: Command) -> Command:
    COMMANDS.append(function)
    return function


def _resolve_csv_layout(
    survey: str, ra_field: int | None, dec_field: int | None
) -> CsvLayout:
    overrides = {"ra_field": ra_field, "dec_field": dec_field}
    return replace(
        LAYOUTS[survey],
        **{name: number for name, number in overrides.items() if number is not None},
    )


def _tree(orders: str, leaf_format: str = "parquet") -> SkyTree:
    return SkyTree([int(order) for order in orders.split(",")], leaf_format)


def _read_tables(spark: SparkSession, *paths: str) -> list[DataFrame]:
    return [spark.read.parquet(path) for path in paths]


@_register_command
def index_csv(
    spark: SparkSession,
    csv: CsvPath,
    output: OutputPath,
    survey: Survey = "infrared",
    ra_field: FieldNumber = None,
    dec_field: FieldNumber = None,
    order: Order = INDEX_ORDER,
    unit: Unit = "radians",
    strict: Strict = False,
) -> Report:
    """Convert raw CSV to indexed text."""
    release = RawRelease(survey, csv, _resolve_csv_layout(survey, ra_field, dec_field))
    return ingest.index_raw_catalogs(
        spark, [release], output, order, unit, strict
    ).report


@_register_command
def validate_csv(
    spark: SparkSession,
    csv: CsvPath,
    output: OutputPath,
    survey: Survey = "infrared",
    ra_field: FieldNumber = None,
    dec_field: FieldNumber = None,
) -> Report:
    """Quarantine CSV lines that cannot be indexed, and count valid and invalid lines per file."""
    parsed = parse_csv_lines(
        read_lines(spark, csv), _resolve_csv_layout(survey, ra_field, dec_field)
    )
    return ingest.validate_lines(parsed, output).report


@_register_command
def match_indexed(
    spark: SparkSession,
    a: IndexedTextPath,
    b: IndexedTextPath,
    output: OutputPath,
    radius: Radius = MATCH_RADIUS_DEG,
    file_format: Format = "parquet",
    a_unit: TextUnit = None,
    b_unit: TextUnit = None,
    index_order: TextOrder = None,
    strict: Strict = False,
) -> Report:
    """Cross-match two indexed text catalogs by shared cell and flat-sky distance."""
    catalogs = IndexedText.at(spark, a, a_unit, index_order), IndexedText.at(
        spark, b, b_unit, index_order
    )
    return matching.match_indexed_files(
        *catalogs, output, radius, file_format, strict
    ).report


@_register_command
def match_csv(
    spark: SparkSession,
    infrared: CsvPath,
    optical: CsvPath,
    output: OutputPath,
    radius: Radius = MATCH_RADIUS_DEG,
    order: Order = INDEX_ORDER,
    strict: Strict = False,
) -> Report:
    """Validate, index, store and cross-match two raw releases in one restartable run."""
    a = RawRelease("infrared", infrared, LAYOUTS["infrared"])
    b = RawRelease("optical", optical, LAYOUTS["optical"])
    return matching.match_raw_catalogs(
        spark, a, b, output, radius, order, strict
    ).report


@_register_command
def match_report(
    spark: SparkSession,
    a: IndexedTextPath,
    b: IndexedTextPath,
    output: OutputPath,
    a_unit: TextUnit = None,
    b_unit: TextUnit = None,
    index_order: TextOrder = None,
    strict: Strict = False,
) -> Report:
    """List every source in catalog a with its distance to each catalog b source in the same cell."""
    catalogs = IndexedText.at(spark, a, a_unit, index_order), IndexedText.at(
        spark, b, b_unit, index_order
    )
    return matching.match_report(*catalogs, output, strict).report


@_register_command
def store_catalog(
    spark: SparkSession,
    indexed: IndexedTextPath,
    output: OutputPath,
    order: Order = 2,
    n_buckets: Annotated[int, "files per cell, and tasks of a later match"] = 8,
    distinct: Annotated[bool, "store equal entries once"] = False,
    unit: TextUnit = None,
    index_order: TextOrder = None,
    strict: Strict = False,
) -> Report:
    """Store indexed text partitioned by sky cell for repeated cross-matching."""
    indexed_text = IndexedText.at(spark, indexed, unit, index_order)
    return releases.store_catalog(
        indexed_text, output, order, n_buckets, distinct, strict
    ).report


@_register_command
def match_stored(
    spark: SparkSession,
    a: StorePath,
    b: StorePath,
    output: OutputPath,
    radius: Radius = MATCH_RADIUS_DEG,
) -> Report:
    """Cross-match two stored catalogs using their existing partitioning, and save the matches by cell."""
    return releases.match_stored_catalogs(
        CellStore.at(spark, a), CellStore.at(spark, b), output, radius
    ).report


@_register_command
def compare_releases(
    spark: SparkSession,
    new: IndexedTextPath,
    old: IndexedTextPath,
    output: OutputPath,
    radius: Radius = MATCH_RADIUS_DEG,
    new_unit: TextUnit = None,
    old_unit: TextUnit = None,
    index_order: TextOrder = None,
    strict: Strict = False,
) -> Report:
    """List the entries retained, added and removed in a new release."""
    catalogs = IndexedText.at(spark, new, new_unit, index_order), IndexedText.at(
        spark, old, old_unit, index_order
    )
    return releases.compare_releases(*catalogs, output, radius, strict).report


@_register_command
def publish_release(
    spark: SparkSession,
    csv: CsvPath,
    output: OutputPath,
    survey: Survey = "optical",
    index_order: Order = INDEX_ORDER,
    unit: Unit = "degrees",
    partition_order: Order = 2,
    tree_orders: Orders = "0,5",
    footprint_order: Order = 10,
    strict: Strict = False,
) -> Report:
    """Index raw CSV as text, then write its partitions, sky tree and footprint levels."""
    layouts = releases.ReleaseLayouts(
        partition_order, _tree(tree_orders, "text"), footprint_order
    )
    release = RawRelease(survey, csv, LAYOUTS[survey])
    return releases.publish_release(
        spark, release, output, index_order, unit, layouts, strict
    ).report


@_register_command
def merge_catalogs(
    spark: SparkSession,
    sources: SourcesPath,
    detections: DetectionsPath,
    output: OutputPath,
    radius: Radius = MATCH_RADIUS_DEG,
) -> Report:
    """Publish a merged catalog of matched, optical-only and infrared-only entries."""
    return matching.publish_merged_catalog(
        *_read_tables(spark, sources, detections), output, radius
    ).report


@_register_command
def light_curves(
    spark: SparkSession,
    sources: SourcesPath,
    detections: DetectionsPath,
    output: OutputPath,
    radius: Radius = ARCSEC,
    folder_order: Order = 0,
) -> Report:
    """Save a light curve for each source and band."""
    return matching.save_light_curves(
        *_read_tables(spark, sources, detections), output, radius, folder_order
    ).report


@_register_command
def partition(
    spark: SparkSession,
    indexed: IndexedTextPath,
    output: OutputPath,
    order: Order = 2,
    n: Annotated[
        int | None, "number of partitions, if not that of the occupied cells"
    ] = None,
    unit: TextUnit = None,
    index_order: TextOrder = None,
    strict: Strict = False,
) -> Report:
    """Repartition indexed text by coarse cell and save it."""
    return layout.partition_by_sky(
        IndexedText.at(spark, indexed, unit, index_order), output, order, n, strict
    ).report


@_register_command
def sky_tree(
    spark: SparkSession,
    indexed: IndexedTextPath,
    output: OutputPath,
    orders: Orders = "0,5",
    file_format: Format = "text",
    unit: TextUnit = None,
    index_order: TextOrder = None,
    strict: Strict = False,
) -> Report:
    """Partition indexed text into a directory tree by sky cell."""
    indexed_text = IndexedText.at(spark, indexed, unit, index_order)
    return layout.write_sky_tree(
        indexed_text, output, _tree(orders, file_format), strict
    ).report


@_register_command
def grow_tree(
    spark: SparkSession,
    detections: DetectionsPath,
    output: OutputPath,
    orders: Orders = "0,1",
) -> Report:
    """Append detections to a sky tree without creating duplicates, then compact its small files."""
    return layout.append_and_compact_tree(
        spark.read.parquet(detections), output, _tree(orders)
    ).report


@_register_command
def footprint(
    spark: SparkSession,
    catalog: CatalogPath,
    output: OutputPath,
    leaf_order: Order = 10,
    n_files: Annotated[int, "number of merged files"] = 1,
) -> Report:
    """Save a catalog's footprint, both per level and merged."""
    return footprints.save_footprint(
        spark.read.parquet(catalog), output, leaf_order, n_files
    ).report


@_register_command
def footprint_levels(
    spark: SparkSession,
    indexed: IndexedTextPath,
    output: OutputPath,
    leaf_order: Order = 14,
    min_order: Order = 12,
    unit: TextUnit = None,
    index_order: TextOrder = None,
    strict: Strict = False,
) -> Report:
    """Save indexed text rows partitioned by the level of their footprint cell."""
    indexed_text = IndexedText.at(spark, indexed, unit, index_order)
    return footprints.write_footprint_levels(
        indexed_text, output, leaf_order, min_order, strict
    ).report


@_register_command
def coarse_footprint(
    spark: SparkSession,
    indexed: IndexedTextPath,
    output: OutputPath,
    leaf_order: Order = 2,
    unit: TextUnit = None,
    index_order: TextOrder = None,
    strict: Strict = False,
) -> Report:
    """Save the footprint of indexed text with each cell's members, and report the totals per level."""
    indexed_text = IndexedText.at(spark, indexed, unit, index_order)
    return footprints.coarse_footprint(indexed_text, output, leaf_order, strict).report


@_register_command
def apply_updates(
    spark: SparkSession,
    sources: SourcesPath,
    updates: UpdatesPath,
    output: OutputPath,
    leaf_order: LeafOrder = None,
    compact: Compact = False,
) -> Report:
    """Merge source updates, inserts and deletes into a stored catalog."""
    return maintenance.apply_source_updates(
        *_read_tables(spark, sources, updates), output, leaf_order, compact
    ).report


@_register_command
def refresh_matches(
    spark: SparkSession,
    sources: SourcesPath,
    updates: UpdatesPath,
    detections: DetectionsPath,
    output: OutputPath,
    radius: Radius = MATCH_RADIUS_DEG,
    leaf_order: LeafOrder = None,
    compact: Compact = False,
) -> Report:
    """Refresh a stored match table after source updates."""
    tables = _read_tables(spark, sources, updates, detections)
    return maintenance.refresh_matches(
        *tables, output, radius, leaf_order, compact
    ).report


@_register_command
def store_with_lookup(
    spark: SparkSession,
    catalog: CatalogPath,
    output: OutputPath,
    id_column: Annotated[str, "the column of integer ids"] = "detection_id",
    orders: Orders = "0,5",
) -> None:
    """Store a catalog as a sky tree with a lookup table from id to leaf partition."""
    stores.store_with_lookup(
        spark.read.parquet(catalog), output, id_column, _tree(orders)
    )


@_register_command
def fetch_by_id(
    spark: SparkSession,
    store: Annotated[str, "the store folder that store-with-lookup wrote"],
    ids: Annotated[str, "Parquet table with the store's id column"],
    output: OutputPath,
) -> Report:
    """Fetch rows by id, reading only the leaf partitions that contain them."""
    return stores.fetch_by_id(
        IdIndexedTree.at(spark, store), spark.read.parquet(ids), output
    ).report


@_register_command
def store_with_margins(
    spark: SparkSession,
    catalog: CatalogPath,
    output: OutputPath,
    margin: Annotated[
        float, "the largest radius to match at later, in degrees"
    ] = ARCSEC,
    order: Order = 0,
    n_buckets: Annotated[int, "files per folder, and tasks of a match"] = 8,
) -> None:
    """Store a catalog with margins, so matching across cell boundaries needs no shuffle."""
    stores.store_with_margins(
        spark.read.parquet(catalog), output, margin, order, n_buckets
    )


@_register_command
def match_with_margins(
    spark: SparkSession,
    a: MarginStorePath,
    b: MarginStorePath,
    output: OutputPath,
    radius: Radius = MATCH_RADIUS_DEG,
) -> Report:
    """Cross-match two margin stores without repartitioning, including pairs that span cell boundaries."""
    return stores.match_with_margins(
        MarginStore.at(spark, a), MarginStore.at(spark, b), output, radius
    ).report


@_register_command
def search_polygons(
    spark: SparkSession,
    shapes: Annotated[
        str, "Parquet table with polygon_id and rings of ra_deg and dec_deg"
    ],
    catalog: CatalogPath,
    output: OutputPath,
) -> Report:
    """Find the catalog rows inside each of the given sky polygons."""
    members_df = polygons.polygon_search(*_read_tables(spark, shapes, catalog))
    saved_df = write_table(members_df, files.join(output, "members"), OVERWRITE_MODE)
    return finalize_job(output, saved_df, n_members=saved_df.count()).report


@_register_command
def assign_detections(
    spark: SparkSession,
    sources: SourcesPath,
    detections: DetectionsPath,
    output: OutputPath,
    n_sigma: Annotated[
        float, "the farthest candidate, in combined position errors"
    ] = 3.0,
) -> Report:
    """Compute a minimum-cost one-to-one assignment of detections to sources. Sources may remain unassigned."""
    assignment_df = assignment.min_cost_assignment(
        *_read_tables(spark, sources, detections), n_sigma
    )
    saved_df = write_table(
        assignment_df, files.join(output, "assignment"), OVERWRITE_MODE
    )
    totals = saved_df.selectExpr(
        "count(detection_id) AS n_assigned", "sum(cost) AS total_cost"
    ).first()
    return finalize_job(output, saved_df, **totals.asDict()).report


@_register_command
def object_catalog(
    spark: SparkSession,
    sources: SourcesPath,
    detections: DetectionsPath,
    output: OutputPath,
    radius: Radius = MATCH_RADIUS_DEG,
    folder_order: Order = 0,
) -> Report:
    """Combine repeated detections into a catalog of objects."""
    return matching.publish_object_catalog(
        *_read_tables(spark, sources, detections), output, radius, folder_order
    ).report


@_register_command
def learn_probability(
    spark: SparkSession,
    sources: SourcesPath,
    detections: DetectionsPath,
    vetted: Annotated[str, "Parquet table of vetted pairs"],
    output: OutputPath,
) -> Report:
    """Train a match probability model on vetted pairs, and score all close pairs."""
    return scoring.train_match_model(
        *_read_tables(spark, sources, detections, vetted), output
    ).report


@_register_command
def score_pairs(
    spark: SparkSession,
    sources: SourcesPath,
    detections: DetectionsPath,
    model: Annotated[str, "model.json saved by learn-probability"],
    output: OutputPath,
) -> Report:
    """Score all close pairs with a saved model."""
    return scoring.score_close_pairs(
        *_read_tables(spark, sources, detections), model, output
    ).report


@_register_command
def stream_index(
    spark: SparkSession,
    inbox: LandingPath,
    output: OutputPath,
    survey: Survey = "optical",
    every: TriggerInterval = None,
    files_per_batch: FilesPerBatch = None,
) -> None:
    """Index raw CSV files as they arrive."""
    index_line_stream(
        read_line_stream(spark, inbox, files_per_batch),
        LAYOUTS[survey],
        output,
        every=every,
    )


@_register_command
def stream_labels(
    spark: SparkSession,
    sources: SourcesPath,
    inbox: LandingPath,
    output: OutputPath,
    radius: Radius = MATCH_RADIUS_DEG,
    every: TriggerInterval = None,
    files_per_batch: FilesPerBatch = None,
) -> None:
    """Label each incoming detection with its nearest source."""
    job = DetectionLabeller(spark.read.parquet(sources), output, radius)
    job.run(
        read_parquet_stream(spark, inbox, DETECTIONS_SCHEMA, files_per_batch), every
    )


@_register_command
def stream_alerts(
    spark: SparkSession,
    sources: SourcesPath,
    inbox: LandingPath,
    output: OutputPath,
    radius: Radius = ARCSEC,
    every: TriggerInterval = None,
    files_per_batch: FilesPerBatch = None,
) -> None:
    """Flag cells with recurring detections that match no known source."""
    job = NewSourceAlerter(spark.read.parquet(sources), output, radius)
    job.run(
        read_parquet_stream(spark, inbox, DETECTIONS_SCHEMA, files_per_batch), every
    )


@_register_command
def stream_monitor(
    spark: SparkSession,
    what: Annotated[
        Literal["counts", "footprint", "repeats"], "the table to keep current"
    ],
    inbox: LandingPath,
    output: OutputPath,
    every: TriggerInterval = None,
    files_per_batch: FilesPerBatch = None,
) -> None:
    """Incrementally update the daily counts, footprint or repeat pairs from incoming detections."""
    job = {
        "counts": DailyCellCounter,
        "footprint": FootprintTracker,
        "repeats": RepeatPairFinder,
    }[what](spark, output)
    job.run(
        read_parquet_stream(spark, inbox, DETECTIONS_SCHEMA, files_per_batch), every
    )


@_register_command
def query(
    spark: SparkSession,
    name: Annotated[str, "a name from list-queries"],
    data_dir: Annotated[str, "folder of the standard tables"],
    output: Annotated[
        str | None, "new folder for the result; without it the first rows are shown"
    ] = None,
) -> None:
    """Run a built-in query."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(f"there is no query {name!r}; see list-queries")
    result_df = queries[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()
