"""Test the text file jobs through the CLI, using synthetic catalogs with deliberately malformed lines."""

import json
import math

import pytest
from pyspark.sql import DataFrameWriter

from skytables.cli import main
from skytables.operators.same_cell import match_catalogs
from skytables.sources.cell_store import CellStore
from skytables.sources.indexed_text import read_indexed_text
from skytables.sources.lines import unpack_lines
from skytables.sources.matches import read_match_text
from skytables.sources.sky_tree import SkyTree
from tests import brute_force as brute
from tests.compare import assert_same_rows, collect_rows
from tests.stops import Stopped, inject_failure_once

PIXELS = [0, 4, 8, 12, 12, 4**10, 5 * 4**15 + 7]


@pytest.fixture
def run(spark, tmp_path):
    def run_command(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        report_path = tmp_path / "out" / "report.json"
        return json.loads(report_path.read_text()) if report_path.exists() else None

    return run_command


@pytest.fixture
def indexed_file(tmp_path):
    return write(
        tmp_path / "indexed.txt", *(f"({pix},0.5,1.5)" for pix in PIXELS), "(cut"
    )


def write(path, *lines):
    path.write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    return path


def folders(path):
    return sorted(
        str(child.relative_to(path)) for child in path.rglob("*=*") if child.is_dir()
    )


def test_indexing_quarantines_bad_lines_and_rerun_overwrites_only_its_own_output(
    spark, run, tmp_path
):
    out = tmp_path / "out"
    first_csv = write(tmp_path / "first.csv", "dec,ra", "1,2", "3,4")
    assert run("index-csv", first_csv, out, "--ra-field", 2, "--dec-field", 1) == {
        "lines": {"infrared": {"n_good": 2, "n_bad": 1}}
    }
    assert collect_rows(spark.read.parquet(f"{out}/rejected/infrared")) == [
        ("first.csv", "dec,ra\r", "not_a_number")
    ]

    run("index-csv", first_csv, out, "--strict", status=1)
    assert read_indexed_text(spark, f"{out}/indexed/infrared").count() == 2

    unrelated_file = write(out / "notes.txt", "someone else's file")
    run(
        "index-csv",
        write(tmp_path / "second.csv", "0,0"),
        out,
        "--order",
        0,
        "--strict",
    )
    assert collect_rows(read_indexed_text(spark, f"{out}/indexed/infrared")) == [
        (4, 0.0, math.pi / 2)
    ]
    assert (
        spark.read.parquet(f"{out}/rejected/infrared").count() == 0
        and unrelated_file.exists()
    )


def test_validation_counts_per_file(spark, run, tmp_path):
    (tmp_path / "in").mkdir()
    write(tmp_path / "in" / "a.csv", "1,2", "")
    write(tmp_path / "in" / "b.csv", "1,2", "3,4")
    assert run("validate-csv", tmp_path / "in", tmp_path / "out") == {
        "n_files": 2,
        "n_good": 3,
        "n_bad": 1,
    }
    assert sorted(collect_rows(spark.read.parquet(f"{tmp_path}/out/file_counts"))) == [
        ("a.csv", 1, 1),
        ("b.csv", 2, 0),
    ]


def test_match_indexed_reports_counts(spark, run, tmp_path):
    a = write(tmp_path / "a.txt", "(7,1.0,1.0)", "(8,1.0,1.0)")
    b = write(
        tmp_path / "b.txt", "(7,(1.0,1.0))", "(7,1.0,1.001)", "(9,1.0,1.0)", "junk"
    )
    report = run("match-indexed", a, b, tmp_path / "out", "--file-format", "text")
    assert [report[name] for name in ("n_a", "n_b", "n_candidates", "n_matches")] == [
        2,
        3,
        2,
        1,
    ]
    assert collect_rows(
        read_match_text(spark, f"{tmp_path}/out/matches"), "pix", "sep_deg"
    ) == [(7, 0.0)]
    assert run("match-indexed", a, b, tmp_path / "out", "--radius", 1)["n_matches"] == 2
    assert spark.read.parquet(f"{tmp_path}/out/matches").count() == 2


def test_report_blocks_are_not_split_across_files(run, either_plan, tmp_path):
    a = write(tmp_path / "a.txt", *(f"({pix},1.0,1.0)" for pix in (7, 7, 8, 9)))
    b = write(
        tmp_path / "b.txt",
        *(f"(7,1.0,{1 + step / 100})" for step in range(30, 0, -1)),
        "(9,1.0,1.0)",
    )
    run("match-report", a, b, tmp_path / "out")
    blocks = []
    for text in (
        path.read_bytes().decode()
        for path in (tmp_path / "out" / "distances").glob("part-*")
    ):
        prefix, *file_blocks = text.split("== ")
        assert prefix == ""
        blocks += [block.split("\r\n")[:-1] for block in file_blocks]
    actual = sorted(
        (header, [float(line) for line in lines]) for header, *lines in blocks
    )
    dense_block = ("(7,1.0,1.0)", pytest.approx([step / 100 for step in range(1, 31)]))
    assert actual == [
        dense_block,
        dense_block,
        ("(8,1.0,1.0)", []),
        ("(9,1.0,1.0)", [0.0]),
    ]


def test_restart_reuses_only_complete_and_up_to_date_indexes(spark, run, tmp_path):
    out = tmp_path / "out"
    a = write(tmp_path / "a.csv", "10.5,20.5")
    b = write(tmp_path / "b.csv", "t,10.5,20.5", "t,50,50")

    def run_match_csv():
        report = run("match-csv", a, b, out)
        return (
            report["a"]["reused"],
            report["b"]["reused"],
            spark.read.parquet(f"{out}/matches").count(),
        )

    assert run_match_csv() == (False, False, 1)
    assert run_match_csv() == (True, True, 1)
    manifest_path = out / "indexed" / "b.json"
    manifest_path.write_text(manifest_path.read_text()[:20])
    assert run_match_csv() == (True, False, 1)
    write(a, "10.5,20.5", "50,50")
    assert run_match_csv() == (False, True, 2)


def test_partitioning_colocates_rows_by_cell(run, indexed_file, tmp_path):
    report = run("partition", indexed_file, tmp_path / "out")
    assert (report["n_rows"], report["n_cells"]) == (7, 2)
    assert folders(tmp_path / "out" / "partitions") == ["partition_id=0"]
    run("partition", indexed_file, tmp_path / "out", "--order", 15, "--n", 4)
    assert folders(tmp_path / "out" / "partitions") == [
        "partition_id=0",
        "partition_id=3",
    ]


@pytest.mark.parametrize("leaf_format", ["text", "parquet"])
def test_sky_tree_omits_empty_leaves_and_supports_partition_pruning(
    spark, run, indexed_file, tmp_path, leaf_format
):
    root = tmp_path / "out" / "tree"
    run("sky-tree", indexed_file, tmp_path / "out", "--orders", "0,1,2")
    run("sky-tree", indexed_file, tmp_path / "out", "--file-format", leaf_format)
    leaves = [
        "base_cell=0/leaf_cell=0",
        "base_cell=0/leaf_cell=1",
        "base_cell=5/leaf_cell=5120",
    ]
    assert folders(root) == sorted(["base_cell=0", "base_cell=5", *leaves])
    leaf = str(root / leaves[0])
    assert (
        read_indexed_text(spark, leaf)
        if leaf_format == "text"
        else spark.read.parquet(leaf)
    ).count() == 5

    tree = SkyTree(leaf_format=leaf_format)
    df = tree.read(spark, str(root))
    assert sorted(collect_rows(df, "pix", "phi", "theta")) == [
        (pix, 0.5, 1.5) for pix in PIXELS
    ]
    assert collect_rows(tree.in_cell(df, 3, 14), "pix") == [(12,), (12,)]
    assert tree.in_cell(df, 0, 0).count() == 6
    # Corrupt this leaf so the read fails with a checksum error unless the partition is pruned.
    for part_file in (root / leaves[0]).glob("part-*"):
        part_file.write_bytes(part_file.read_bytes()[::-1])
    target_cells_df = brute.table(
        spark, "cell_order int, cell long", [(0, 5), (15, 4**10 + 99)]
    )
    assert sorted(collect_rows(tree.near_cells(df, target_cells_df), "pix")) == [
        (pix,) for pix in PIXELS[-2:]
    ]


def test_footprint_jobs_write_each_row_once(spark, run, indexed_file, tmp_path):
    out = tmp_path / "out"
    run("footprint-levels", indexed_file, out)
    assert folders(out / "levels") == ["cell_order=13", "cell_order=14"]
    promoted_df = spark.read.parquet(f"{out}/levels/cell_order=13")
    assert sorted(collect_rows(promoted_df, "quadrant")) == [
        (0,),
        (1,),
        (2,),
        (3,),
        (3,),
    ]

    levels = run("coarse-footprint", indexed_file, out, "--leaf-order", 14)["levels"]
    assert levels == [
        {"cell_order": 13, "n_cells": 1, "n_sources": 5},
        {"cell_order": 14, "n_cells": 2, "n_sources": 2},
    ]
    assert len(
        set(collect_rows(spark.read.parquet(f"{out}/members"), "source_id"))
    ) == len(PIXELS)


def test_unpacked_lines_are_quarantined_with_original_file_name(spark, run, tmp_path):
    lines_df = brute.table(
        spark,
        "file_name string, raw_line string",
        [("a/b.csv", "junk"), ("c.csv", "1,2")],
    )
    run("index-csv", unpack_lines(lines_df, str(tmp_path / "in")), tmp_path / "out")
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/out/rejected/infrared"), "file_name"
    ) == [("a/b.csv",)]


def test_jobs_use_unit_and_order_metadata_and_reject_mismatches(
    spark, run, tmp_path, monkeypatch
):
    csv = write(tmp_path / "in.csv", "3,1", "100,50", "250,-70")
    out = tmp_path / "out"
    run("index-csv", csv, tmp_path / "usual")
    run("index-csv", csv, tmp_path / "other", "--unit", "degrees", "--order", 10)
    default_path, custom_path = (
        tmp_path / name / "indexed" / "infrared" for name in ("usual", "other")
    )
    trees = []
    for indexed_path in (default_path, custom_path):
        assert (
            run("match-indexed", indexed_path, indexed_path, out, "--strict")[
                "n_matches"
            ]
            == 3
        )
        matched = collect_rows(spark.read.parquet(f"{out}/matches"), "a_ra", "b_dec")
        assert_same_rows(matched, [(3.0, 1.0), (100.0, 50.0), (250.0, -70.0)])
        run("sky-tree", indexed_path, out)
        trees.append(folders(out / "tree"))
    assert trees[0] == trees[1] and len(trees[0]) == 6
    assert collect_rows(
        read_indexed_text(spark, f"{out}/tree/{trees[0][-1]}"), "ra_deg", "dec_deg"
    ) == [(3.0, 1.0)]

    run("match-indexed", default_path, custom_path, out, status=2)
    run("partition", custom_path, out, "--unit", "radians", status=2)
    run("sky-tree", custom_path, out, "--index-order", 15, status=2)
    run(
        "footprint-levels",
        custom_path,
        out,
        "--leaf-order",
        11,
        "--min-order",
        9,
        status=2,
    )
    inject_failure_once(monkeypatch, DataFrameWriter, "text", after=True)
    with pytest.raises(Stopped):
        run("index-csv", csv, tmp_path / "other")
    run("partition", custom_path, out, status=2)


def test_bucketed_stores_join_without_shuffle_and_reject_layout_mismatch(
    spark, run, tmp_path, setting, capsys
):
    distant_pix = 5 * 4**15
    a = write(
        tmp_path / "a.txt",
        "(7,1.0,1.0)",
        "(7,1.0,1.0)",
        f"({distant_pix},2.0,2.0)",
        f"({2 * distant_pix},3.0,3.0)",
    )
    b = write(
        tmp_path / "b.txt",
        "(7,1.0,1.0)",
        "(7,(1,1e0))",
        f"({distant_pix},2.0,2.0)",
        "(8,1.0,1.0)",
        "junk",
    )
    run("store-catalog", a, tmp_path / "a", "--n-buckets", 2)
    run("store-catalog", b, tmp_path / "b", "--n-buckets", 2, "--order", 1)
    stores = [tmp_path / name / "store" for name in "ab"]
    run("match-stored", *stores, tmp_path / "out", status=2)
    run("store-catalog", b, tmp_path / "b", "--n-buckets", 2, "--distinct")
    run("match-stored", *stores, tmp_path / "out")
    assert sorted(
        collect_rows(spark.read.parquet(f"{tmp_path}/out/matches"), "cell", "pix")
    ) == [(0, 7), (0, 7), (80, distant_pix)]

    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    with CellStore.at(spark, str(stores[0])).opened() as left_df, CellStore.at(
        spark, str(stores[1])
    ).opened() as right_df:
        match_catalogs(left_df, right_df).explain()
        assert (
            match_catalogs(left_df, right_df).count() == 3
            and "Exchange" not in capsys.readouterr().out
        )


def test_compare_releases_handles_different_units(spark, run, tmp_path):
    new = write(tmp_path / "new.txt", "(7,180,0)", "(7,180,0.001)", "(7,180,0.001)")
    old = write(tmp_path / "old.txt", *[f"(7,{math.pi},{math.pi / 2})"] * 2, "(8,0,0)")
    report = run(
        "compare-releases", new, old, tmp_path / "out", "--new-unit", "degrees"
    )
    assert (report["n_kept"], report["n_new"], report["n_lost"]) == (2, 2, 1)
    retained_row = ("kept", 7, 180.0, 0.0, 180.0, 0.0, 0.0)
    added_row = ("new", 7, 180.0, 0.001, None, None, None)
    expected = [
        retained_row,
        retained_row,
        added_row,
        added_row,
        ("lost", 8, None, None, 0.0, 90.0, None),
    ]
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/out/comparison")), expected
    )


def test_republishing_overwrites_all_three_layouts(run, tmp_path):
    out = tmp_path / "out"
    run(
        "publish-release",
        write(tmp_path / "first.csv", "t,100,50"),
        out,
        "--unit",
        "radians",
    )
    second_csv = write(tmp_path / "second.csv", "t,45,89.9", "junk")
    run("publish-release", second_csv, out, "--index-order", 9, status=2)
    assert run("publish-release", second_csv, out, "--index-order", 10)["lines"] == {
        "n_good": 1,
        "n_bad": 1,
    }
    tree_dirs = ["tree/base_cell=0", "tree/base_cell=0/leaf_cell=1023"]
    assert folders(out) == [
        "levels/cell_order=10",
        "partitions/partition_id=0",
        *tree_dirs,
    ]


def test_footprint_is_merged_into_single_file(spark, run, data_dir, tmp_path):
    run("footprint", f"{data_dir}/optical_detections.parquet", tmp_path / "out")
    [merged_file] = (tmp_path / "out" / "merged").glob("part-*")
    assert (
        spark.read.parquet(str(merged_file)).count()
        == spark.read.parquet(f"{tmp_path}/out/levels").count()
        > 0
    )


def test_queries_can_be_listed_and_run(spark, run, data_dir, tmp_path, capsys):
    run("list-queries")
    assert "head_sources: A preview" in capsys.readouterr().out
    run("query", "head_sources", data_dir, "--output", tmp_path / "head")
    assert spark.read.parquet(f"{tmp_path}/head").count() == 5
    run("query", "no_such_query", data_dir, status=2)
