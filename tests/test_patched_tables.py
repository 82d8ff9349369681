"""Tests for incremental updates, partition pruning, ID lookups and margin stores."""

from datetime import datetime, timezone

import numpy as np
import pytest

from skytables.cli import main
from skytables.functions.sphere import ARCSEC, MATCH_RADIUS_DEG
from skytables.jobs import maintenance, stores
from skytables.plans.skew import ROWS_PER_PART_SETTING
from skytables.sources import files, id_lookup, patched_table
from skytables.sources.id_lookup import IdLookup
from skytables.sources.id_tree import IdIndexedTree
from skytables.sources.margin_store import MarginStore
from skytables.sources.patched_table import PatchedTable
from skytables.sources.sky_tree import SkyTree
from skytables.sources.stored_table import StoredTable
from skytables.sources.tables import SCHEMAS
from tests import brute_force as brute
from tests.compare import assert_same_rows, collect_rows
from tests.stops import Stopped, inject_failure_once

ISSUED = datetime(2022, 1, 1, tzinfo=timezone.utc)


def moves(spark, first_update_id, positions_by_id):
    rows = [
        (first_update_id + n, n, ISSUED, False, *position)
        for n, position in positions_by_id.items()
    ]
    return brute.table(spark, SCHEMAS["source_updates"], rows)


def get_parquet_file_sizes(directory):
    return {path: path.stat().st_size for path in directory.rglob("*.parquet")}


def corrupt_files_except(directory, *excluded_partitions):
    """Corrupt Parquet files outside the given partitions so that a job fails if it reads them."""
    paths_to_corrupt = [
        path
        for path in get_parquet_file_sizes(directory)
        if not set(excluded_partitions) & set(path.parts)
    ]
    for path in paths_to_corrupt:
        path.write_bytes(b"not a table")
    assert paths_to_corrupt


def test_bytes_written_scale_with_update_size(spark, tmp_path):
    points = brute.sample_uniform_sky(np.random.default_rng(1), 20_000).tolist()
    sources = brute.table(
        spark,
        SCHEMAS["infrared_sources"],
        [(n, *point) for n, point in enumerate(points)],
    )
    maintenance.apply_source_updates(
        sources, moves(spark, 0, {}), str(tmp_path), leaf_order=1
    )
    table_bytes = sum(get_parquet_file_sizes(tmp_path / "catalog" / "rows").values())
    for n_moved in (200, 2000):
        sizes_before = get_parquet_file_sizes(tmp_path)
        updates_df = moves(
            spark, n_moved, {n: points[-n_moved + n] for n in range(n_moved)}
        )
        current_df = maintenance.apply_source_updates(
            sources, updates_df, str(tmp_path)
        ).rows
        sizes_after = get_parquet_file_sizes(tmp_path)
        assert sizes_before.items() <= sizes_after.items()
        assert sum(sizes_after.values()) - sum(
            sizes_before.values()
        ) < 20_000 + 2 * table_bytes * n_moved / len(points)
    expected = [(n, *point) for n, point in enumerate(points[-2000:] + points[2000:])]
    assert (
        sorted(collect_rows(current_df, "source_id", "ra_deg", "dec_deg")) == expected
    )


def test_incremental_run_reads_only_partitions_near_updated_sources(spark, tmp_path):
    points = brute.cell_centres(1, range(48))
    sources = brute.table(
        spark,
        SCHEMAS["infrared_sources"],
        [(n, *point) for n, point in enumerate(points.tolist())],
    )
    detections = brute.catalog(spark, "detection_id", points)
    output_dir = str(tmp_path)
    maintenance.refresh_matches(
        sources, moves(spark, 0, {}), detections, output_dir, leaf_order=1
    )
    maintenance.apply_source_updates(
        sources, moves(spark, 0, {}), output_dir, leaf_order=1
    )
    for table in ("catalog", "matches"):
        corrupt_files_except(tmp_path / table / "rows", "leaf_cell=5")
    leaves_near_target = np.flatnonzero(
        brute.pairwise_separations(points[[20]], points)[0] < 40
    )
    corrupt_files_except(
        tmp_path / "matches" / "detections",
        *(f"leaf_cell={leaf}" for leaf in leaves_near_target),
    )

    updates_df = moves(spark, 0, {5: points[20].tolist()})
    changes_df = maintenance.refresh_matches(
        sources.limit(0), updates_df, detections.limit(0), output_dir
    ).rows
    assert sorted(collect_rows(changes_df)) == [
        (5, 5, "removed", None),
        (5, 20, "added", 0.0),
    ]
    assert (
        maintenance.apply_source_updates(
            sources.limit(0), updates_df, output_dir
        ).report["n_changed"]
        == 1
    )
    result_df = PatchedTable.at(spark, f"{output_dir}/catalog").find(
        updates_df.select("source_id")
    )
    assert collect_rows(result_df, "source_id", "leaf_cell") == [(5, 20)]


def test_patches_survive_failures_merging_and_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(patched_table, "MAX_PATCHES", 2)
    schema = "id long, value string, part long"
    table = PatchedTable(StoredTable(spark, str(tmp_path), schema, ["part"]), ["id"])
    table.create(brute.table(spark, schema, [(1, "a", 0), (2, "b", 0), (3, "c", 1)]))

    def apply_patch(rows, deleted_keys):
        table.patch(
            brute.table(spark, schema, rows),
            brute.table(spark, "id long, part long", deleted_keys),
        )

    inject_failure_once(monkeypatch, files, "write_json", after=False)
    with pytest.raises(Stopped):
        apply_patch([(9, "lost", 0)], [(3, 1)])
    apply_patch([(1, "moved", 2)], [(1, 0), (2, 0)])
    apply_patch([(2, "back", 0), (4, "new", 1)], [(2, 0)])
    apply_patch([(1, "again", 3)], [(1, 2), (4, 1)])
    expected = [(1, "again", 3), (2, "back", 0), (3, "c", 1)]
    assert sorted(collect_rows(table.read())) == expected and table.last_patch() == 3

    inject_failure_once(monkeypatch, StoredTable, "overwrite_folders", after=True)
    with pytest.raises(Stopped):
        table.compact()
    table.recover()
    assert table.compact() == 0 and sorted(collect_rows(table.base.read())) == expected
    assert (
        collect_rows(table.find(brute.table(spark, "id long", [(1,), (4,)])))
        == expected[:1]
    )


def test_fetch_by_id_prunes_partitions_and_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(id_lookup, "IDS_PER_BUCKET", 5)
    catalog = brute.catalog(
        spark, "detection_id", brute.cell_centres(1, range(48)), repeats=9
    )
    stores.store_with_lookup(catalog, str(tmp_path), "detection_id", SkyTree((0, 1)))
    requests = brute.table(
        spark, "detection_id long", [(7,), (7,), (30,), (50,), (999,)]
    )
    requests.write.parquet(f"{tmp_path}/requests")
    corrupt_files_except(tmp_path / "store" / "rows", "leaf_cell=7", "leaf_cell=30")
    buckets = collect_rows(requests.selectExpr("pmod(xxhash64(detection_id), 10)"))
    corrupt_files_except(
        tmp_path / "store" / "lookup", *(f"bucket={bucket}" for (bucket,) in buckets)
    )

    assert (
        main(
            [
                "fetch-by-id",
                f"{tmp_path}/store",
                f"{tmp_path}/requests",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    fetched = collect_rows(
        spark.read.parquet(f"{tmp_path}/out/fetched"), "detection_id", "leaf_cell"
    )
    assert_same_rows(fetched, [(7, 7), (30, 30), (50, None), (999, None)])
    assert files.read_json(spark, f"{tmp_path}/out/report.json") == {
        "n_found": 2,
        "n_leaves_opened": 2,
        "n_missing": 2,
    }


def test_tree_and_lookup_are_replaced_together(spark, tmp_path, monkeypatch):
    def write_store(cells):
        catalog = brute.catalog(spark, "id", brute.cell_centres(0, range(12))[cells])
        return IdIndexedTree.write(catalog, f"{tmp_path}/store", "id", SkyTree([0]))

    assert collect_rows(
        write_store([]).fetch(spark.range(1))[0], "id", "leaf_cell"
    ) == [(0, None)]
    inject_failure_once(monkeypatch, IdLookup, "write", after=False)
    with pytest.raises(Stopped):
        write_store([4, 5, 6])
    with pytest.raises(ValueError, match="not written to its end"):
        IdIndexedTree.at(spark, f"{tmp_path}/store")
    assert sorted(
        collect_rows(write_store([9, 4]).fetch(spark.range(3))[0], "id", "leaf_cell")
    ) == [(0, 9), (1, 4), (2, None)]


def test_margin_store_join_finds_all_pairs_and_shuffles_only_skewed_keys(
    spark, tmp_path, setting, capsys
):
    rng = np.random.default_rng(2)
    a, b = (
        brute.sample_gaussian_clusters(rng, brute.EDGE_CASE_POSITIONS, n, ARCSEC / 2)
        for n in (40, 60)
    )
    a_store, b_store = (
        MarginStore.write(
            brute.catalog(spark, "id", points, repeats=20),
            f"{tmp_path}/{name}",
            ARCSEC,
            n_buckets=3,
        )
        for name, points in (("a", a), ("b", b))
    )
    assert (
        a_store.read().filter("is_margin").count() > 0
        and MarginStore.at(spark, a_store.path) == a_store
    )
    for radius_deg, rows_per_part in ((ARCSEC, 20_000), (MATCH_RADIUS_DEG, 30)):
        setting(ROWS_PER_PART_SETTING, str(rows_per_part))
        with a_store.paired_with(b_store, radius_deg) as pairs:
            assert sorted(collect_rows(pairs, "a_id", "b_id")) == brute.mask_to_pairs(
                brute.pairwise_separations(a, b) < radius_deg
            )
            pairs.explain()
        assert ("Exchange" in capsys.readouterr().out) == (rows_per_part == 30)
    assert (
        main(
            [
                "match-with-margins",
                a_store.path,
                b_store.path,
                str(tmp_path),
                "--radius",
                "0.1",
            ]
        )
        == 2
    )
