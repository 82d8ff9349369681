"""Tests for in-place updates to stored tables, including recovery from interrupted jobs."""

import shutil
from datetime import datetime, timezone

import numpy as np
import pytest

from skytables.cli import main
from skytables.functions.sphere import MATCH_RADIUS_DEG
from skytables.jobs import layout, maintenance
from skytables.operators.counterparts import match_across_cells
from skytables.operators.index import filter_invalid_positions
from skytables.queries.sky_matches import MERGED_CATALOG_SQL
from skytables.sources.patched_table import PatchedTable
from skytables.sources.sky_tree import SkyTree
from skytables.sources.stored_table import StoredTable
from skytables.sources.tables import SCHEMAS
from tests import brute_force as brute
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows
from tests.stops import Stopped, inject_failure_once

SOURCES = [
    (1, 45.0, 45.0, 1e-5, 10.0, "moves"),
    (2, 0.0, 0.0, 1e-5, 11.0, "returns"),
    (3, None, None, None, None, None),
]


def day(day_of_month):
    return datetime(2022, 1, day_of_month, tzinfo=timezone.utc)


def test_append_ignores_uncommitted_files_from_interrupted_write(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id long, part long", ["part"])
    df = spark.range(10).selectExpr("id", "id % 2 AS part")
    table.append_new(df, ["id"])
    # Simulate an interrupted job commit: one partition is published, the other is still staged as task output.
    staging_dir = (
        tmp_path / "rows" / "_temporary" / "0" / "task_202201010000_0001_m_000000"
    )
    staging_dir.mkdir(parents=True)
    shutil.move(tmp_path / "rows" / "part=1", staging_dir)
    assert table.read().count() == 5
    table.append_new(df.union(df), ["id"])
    assert sorted(collect_rows(table.read())) == collect_rows(df)


def test_sky_tree_handles_replayed_batches_and_interrupted_compaction(
    spark, tmp_path, monkeypatch
):
    detections = brute.catalog(
        spark,
        "detection_id",
        brute.sample_uniform_sky(np.random.default_rng(1), 200),
        repeats=20,
    )
    tree = layout.IncrementalSkyTree(detections, str(tmp_path), SkyTree([0]))
    for batch in (detections.filter("detection_id < 120"), detections, detections):
        tree.append(batch)
    assert tree.unplaced.read().count() == len(brute.INVALID_POSITIONS)
    with pytest.raises(ValueError, match="cannot be continued"):
        layout.IncrementalSkyTree(detections, str(tmp_path), SkyTree([1]))

    inject_failure_once(monkeypatch, StoredTable, "overwrite_folders", after=False)
    with pytest.raises(Stopped):
        tree.compact()
    compacted = tree.compact()
    assert compacted.report == {"files_before": 24, "files_after": 12}
    assert sorted(collect_rows(compacted.rows, "detection_id")) == [
        (detection_id,) for detection_id in range(200)
    ]


@pytest.mark.parametrize("stop_after_overwrite", [False, True])
def test_updates_apply_exactly_once_regardless_of_arrival_order(
    spark, tmp_path, monkeypatch, stop_after_overwrite
):
    def apply_updates(*updates):
        sources = brute.table(spark, SCHEMAS["infrared_sources"], SOURCES)
        result = maintenance.apply_source_updates(
            sources,
            brute.table(spark, SCHEMAS["source_updates"], updates),
            str(tmp_path),
        )
        return sorted(
            collect_rows(
                result.rows, "source_id", "dec_deg", "mag", "remarks", "update_id"
            )
        )

    position_update = (10, 1, day(5), False, 45.0, -45.0, None, None)
    deletion = (11, 2, day(5), True, None, None, None, None)
    inject_failure_once(
        monkeypatch, StoredTable, "overwrite_folders", after=stop_after_overwrite
    )
    with pytest.raises(Stopped):
        apply_updates(position_update, position_update, deletion)
    expected = [(1, -45.0, None, "moves", 10), (3, None, None, None, None)]
    assert apply_updates(position_update, position_update, deletion) == expected
    assert spark.read.parquet(f"{tmp_path}/catalog/rows/base_cell=0").count() == 0

    assert (
        apply_updates(
            (12, 2, day(4), False, 1.0, 1.0, None, 1.0),
            (13, 9, day(4), True, None, None, None, None),
        )
        == expected
    )
    reinsert = (14, 2, day(5), False, 2.0, 2.0, None, 2.0)
    insert = (15, 4, day(1), False, 400.0, 4.0, None, 4.0)
    assert apply_updates(reinsert, insert) == sorted(
        [*expected, (2, 2.0, 2.0, "returns", 14), (4, 4.0, 4.0, None, 15)]
    )


def test_refreshed_matches_equal_full_recompute(spark, data_dir, tmp_path):
    sources_path, updates_path, detections_path = (
        f"{data_dir}/{name}.parquet"
        for name in ("infrared_sources", "source_updates", "optical_detections")
    )
    assert (
        main(["apply-updates", sources_path, updates_path, str(tmp_path), "--compact"])
        == 0
    )
    expected = collect_rows(
        match_across_cells(
            spark.read.parquet(f"{tmp_path}/catalog/rows"),
            spark.read.parquet(detections_path),
        )
    )
    for expects_changes in (True, False):
        assert (
            main(
                [
                    "refresh-matches",
                    sources_path,
                    updates_path,
                    detections_path,
                    str(tmp_path),
                ]
            )
            == 0
        )
        assert (
            spark.read.parquet(f"{tmp_path}/last_changes").isEmpty() != expects_changes
        )
        table = PatchedTable.at(spark, f"{tmp_path}/matches")
        assert_same_rows(
            collect_rows(table.read(), "source_id", "detection_id", "sep_deg"), expected
        )
    table.compact()
    assert_same_rows(
        collect_rows(
            spark.read.parquet(table.base.rows_path),
            "source_id",
            "detection_id",
            "sep_deg",
        ),
        expected,
    )


def test_sparse_all_sky_update_leaves_most_files_unchanged(
    spark, as_if_large, tmp_path
):
    points = brute.sample_uniform_sky(np.random.default_rng(2), 150).tolist()
    sources = brute.table(
        spark,
        SCHEMAS["infrared_sources"],
        [(n, *point) for n, point in enumerate(points)],
    )
    updates = brute.table(
        spark,
        SCHEMAS["source_updates"],
        [(n, n, day(1), False, *points[n], 0.1) for n in range(24)],
    )
    files_before = set(
        maintenance.apply_source_updates(
            sources, updates.limit(0), str(tmp_path)
        ).rows.inputFiles()
    )
    updated_df = maintenance.apply_source_updates(sources, updates, str(tmp_path)).rows
    assert (
        len(files_before & set(updated_df.inputFiles())) >= len(files_before) - 24 > 70
    )
    assert sorted(collect_rows(updated_df, "source_id", "err_deg")) == [
        (n, 0.1 if n < 24 else None) for n in range(150)
    ]


@pytest.mark.parametrize("stop_after", ["overwrite_folders", "replace_folders"])
def test_interrupted_refresh_reports_changes_on_retry(
    spark, tmp_path, monkeypatch, request, stop_after
):
    if stop_after == "replace_folders":
        request.getfixturevalue("as_if_large")
    sources = brute.table(spark, SCHEMAS["infrared_sources"], SOURCES)
    updates = brute.table(
        spark,
        SCHEMAS["source_updates"],
        [(10, 1, day(5), False, 45.0, -45.0, None, None)],
    )
    detections = brute.catalog(
        spark, "detection_id", np.array([[45.0, 45.0], [45.0, -45.0], [0.0, 0.0]])
    )

    def refresh():
        return sorted(
            collect_rows(
                maintenance.refresh_matches(
                    sources, updates, detections, str(tmp_path)
                ).rows
            )
        )

    inject_failure_once(monkeypatch, StoredTable, stop_after, after=True)
    with pytest.raises(Stopped):
        refresh()
    assert refresh() == [(1, 0, "removed", None), (1, 1, "added", 0.0)]
    assert refresh() == []


def test_republishing_overwrites_merged_catalog(spark, data_dir, tmp_path):
    input_paths = [
        f"{data_dir}/{name}.parquet"
        for name in ("infrared_sources", "optical_detections")
    ]
    for radius in ("0.001", str(MATCH_RADIUS_DEG)):
        assert (
            main(["merge-catalogs", *input_paths, str(tmp_path), "--radius", radius])
            == 0
        )
    assert spark.read.parquet(f"{tmp_path}/catalog").count() == len(
        fetch_sql_rows(data_dir, MERGED_CATALOG_SQL)
    )
    assert len(list((tmp_path / "catalog").glob("base_cell=*"))) == 12
    n_invalid = filter_invalid_positions(spark.read.parquet(input_paths[1])).count()
    assert (
        spark.read.parquet(f"{tmp_path}/rejected/detections").count() == n_invalid > 0
    )
