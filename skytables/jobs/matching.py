"""Jobs that cross-match two catalogs and write the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from skytables.functions.healpix import INDEX_ORDER
from skytables.functions.sphere import ARCSEC, MATCH_RADIUS_DEG, double
from skytables.jobs.common import (
    OVERWRITE_MODE,
    JobResult,
    Report,
    finalize_job,
    quarantine_invalid_positions,
    ingest_csv,
    ingest_match_inputs,
)
from skytables.jobs.ingest import RawRelease
from skytables.operators import (
    clustering,
    counterparts,
    measurements,
    objects,
    same_cell,
)
from skytables.operators.index import with_pixel
from skytables.plans.scratch import materialize
from skytables.plans.stages import aliased_columns
from skytables.plans.tasks import run_concurrently
from skytables.sources import files
from skytables.sources.folders import list_data_files, write_partitioned_table
from skytables.sources.indexed_text import IndexedText
from skytables.sources.matches import write_match_report, write_matches
from skytables.sources.tables import write_table


def match_indexed_files(
    a: IndexedText,
    b: IndexedText,
    output: str,
    radius_deg: float = MATCH_RADIUS_DEG,
    file_format: str = "parquet",
    strict: bool = False,
) -> JobResult:
    """Write the same-cell, flat-sky matches of two indexed text catalogs to ``matches`` and report the counts."""
    catalogs, line_counts = ingest_match_inputs(output, strict, a=a, b=b)
    pairs = same_cell.with_separation(same_cell.candidate_pairs(*catalogs))
    observation = Observation()
    count_exprs = aliased_columns(
        n_candidates="count(*)", n_matches=f"count_if(sep_deg < {double(radius_deg)})"
    )
    matches = same_cell.filter_within_radius(
        pairs.observe(observation, *count_exprs), radius_deg
    )
    saved_df = write_matches(
        matches, files.join(output, "matches"), file_format, OVERWRITE_MODE
    )
    return finalize_job(
        output,
        saved_df,
        lines=line_counts,
        n_a=line_counts["a"]["n_good"],
        n_b=line_counts["b"]["n_good"],
        **observation.get,
    )


def match_report(
    a: IndexedText, b: IndexedText, output: str, strict: bool = False
) -> JobResult:
    """Write ``distances``: one text block per source in ``a``, listing its distance to each same-cell source in ``b``."""
    catalogs, line_counts = ingest_match_inputs(output, strict, a=a, b=b)
    entries = materialize(same_cell.report_entries(*catalogs))
    write_match_report(entries, files.join(output, "distances"), OVERWRITE_MODE)
    return finalize_job(
        output,
        same_cell.aggregate_report(entries).drop("ra_deg", "dec_deg"),
        lines=line_counts,
    )


def match_raw_catalogs(
    spark: SparkSession,
    a: RawRelease,
    b: RawRelease,
    output: str,
    radius_deg: float = MATCH_RADIUS_DEG,
    order: int = INDEX_ORDER,
    strict: bool = False,
) -> JobResult:
    """Validate, index and store two raw releases under ``indexed``, then write their ``matches``.

    Later runs reuse a stored catalog if its write completed and its input files and settings are unchanged.
    """
    (a_df, a_report), (b_df, b_report) = run_concurrently(
        spark,
        lambda: _load_or_build_index(spark, a, "a", output, order, strict),
        lambda: _load_or_build_index(spark, b, "b", output, order, strict),
    )
    matches = same_cell.match_catalogs(a_df, b_df, radius_deg)
    matches = write_matches(matches, files.join(output, "matches"), mode=OVERWRITE_MODE)
    return finalize_job(output, matches, a=a_report, b=b_report)


def publish_merged_catalog(
    sources: DataFrame,
    detections: DataFrame,
    output: str,
    radius_deg: float = MATCH_RADIUS_DEG,
) -> JobResult:
    """Write the merged catalog of both surveys to ``catalog``, partitioned by base cell."""
    merged_df, _, _ = run_concurrently(
        sources.sparkSession,
        lambda: with_pixel(
            counterparts.merged_catalog(sources, detections, radius_deg), 0, "base_cell"
        ),
        lambda: quarantine_invalid_positions(sources, output, "sources"),
        lambda: quarantine_invalid_positions(detections, output, "detections"),
    )
    saved_df = write_partitioned_table(
        merged_df,
        files.join(output, "catalog"),
        ["base_cell"],
        ["dec_deg"],
        OVERWRITE_MODE,
    )
    return finalize_job(output, saved_df, radius_deg=radius_deg)


def save_light_curves(
    sources: DataFrame,
    detections: DataFrame,
    output: str,
    radius_deg: float = ARCSEC,
    partition_order: int = 0,
) -> JobResult:
    """Write each source's light curve to ``curves``, partitioned by the source's ``cell``."""
    points = with_pixel(
        measurements.light_curves(sources, detections, radius_deg),
        partition_order,
        "cell",
    )
    saved_df = write_partitioned_table(
        points,
        files.join(output, "curves"),
        ["cell"],
        ["source_id", "band", "point_no"],
        OVERWRITE_MODE,
    )
    return finalize_job(
        output, saved_df, radius_deg=radius_deg, folder_order=partition_order
    )


def publish_object_catalog(
    sources: DataFrame,
    detections: DataFrame,
    output: str,
    radius_deg: float = MATCH_RADIUS_DEG,
    partition_order: int = 0,
) -> JobResult:
    """Cluster detections with friends-of-friends and write one row per cluster to ``objects``, partitioned by ``cell``.

    Each object uses its smallest detection ID as its ID and is matched to its nearest source. ``members`` maps
    detections to objects.
    """
    clusters, *_ = run_concurrently(
        sources.sparkSession,
        lambda: clustering.friends_of_friends(detections, radius_deg),
        lambda: quarantine_invalid_positions(sources, output, "sources"),
        lambda: quarantine_invalid_positions(detections, output, "detections"),
    )
    members = clusters.toDF("detection_id", "object_id", "n_detections")
    members = write_table(members, files.join(output, "members"), OVERWRITE_MODE)
    objects_df = objects.with_counterparts(
        objects.combine_detections(detections, members), sources, radius_deg
    )
    indexed_df = with_pixel(objects_df, partition_order, "cell")
    saved_df = write_partitioned_table(
        indexed_df,
        files.join(output, "objects"),
        ["cell"],
        ["object_id"],
        OVERWRITE_MODE,
    )
    counts = (
        saved_df.agg(
            *aliased_columns(n_objects="count(*)", n_with_source="count(source_id)")
        )
        .first()
        .asDict()
    )
    return finalize_job(
        output, saved_df, radius_deg=radius_deg, folder_order=partition_order, **counts
    )


def _load_or_build_index(
    spark: SparkSession,
    release: RawRelease,
    side: str,
    output: str,
    order: int,
    strict: bool,
) -> tuple[DataFrame, Report]:
    """Load or build a release's indexed catalog. Its manifest is invalidated before a write and committed after it."""
    indexed_path = files.join(output, "indexed", side)
    manifest_path = f"{indexed_path}.json"
    digest_df = list_data_files(spark, release.path).agg(
        *aliased_columns(digest="bit_xor(xxhash64(path, length, modificationTime))")
    )
    cache_key = {
        "files": digest_df.first().digest,
        "position_fields": [release.layout.ra_field, release.layout.dec_field],
        "order": order,
        "strict": strict,
    }
    manifest = files.read_json(spark, manifest_path) or {}
    is_cached = manifest.get("recipe") == cache_key and files.exists(
        spark, files.join(indexed_path, "_SUCCESS")
    )
    if not is_cached:
        files.write_json(spark, manifest_path, {})
        valid_df, line_counts = ingest_csv(
            spark, release.path, release.layout, output, side, strict
        )
        with_pixel(valid_df, order).write.parquet(indexed_path, mode=OVERWRITE_MODE)
        manifest = {"recipe": cache_key, "lines": line_counts}
        files.write_json(spark, manifest_path, manifest)
    indexed_df = spark.read.schema("ra_deg double, dec_deg double, pix long").parquet(
        indexed_path
    )
    return indexed_df, {
        "survey": release.survey,
        "reused": is_cached,
        **manifest["lines"],
    }
