"""Test the physical plan properties that queries rely on to scale."""

import re

import pytest

from skytables.operators import same_cell
from skytables.operators.index import degrade_catalog, with_pixel
from skytables.operators.same_cell import match_catalogs
from skytables.queries import inputs
from skytables.queries.listing import discover_queries
from skytables.sources.buckets import opened_buckets, write_bucketed_table
from skytables.sources.sky_tree import SkyTree


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "candidate_pairs",
        "match_across_cells",
        "crowded_sources",
        "cone_search",
        "normalize_regions",
        "sources_outside_masks",
    ],
)
def test_plan_has_no_nested_loop_join_python_udf_or_single_partition(
    spark, data_dir, either_plan, plan_of, name
):
    plan = plan_of(discover_queries()[name](spark, data_dir))
    assert not re.search(
        "NestedLoop|Cartesian|EvalPython|MapInArrow|SinglePartition", plan
    )


def test_match_uses_column_pruning_and_predicate_pushdown(spark, data_dir, plan_of):
    plan = plan_of(discover_queries()["match_across_cells"](spark, data_dir))
    assert sorted(re.findall("ReadSchema: (.*)", plan)) == [
        f"struct<{id_col}:bigint,ra_deg:double,dec_deg:double>"
        for id_col in ("detection_id", "source_id")
    ]
    assert all(
        "LessThanOrEqual(dec_deg,90.0)" in filters
        for filters in re.findall("PushedFilters: (.*)", plan)
    )


@pytest.mark.parametrize(
    "name", ["match_report", "match_indexed_files", "compare_releases"]
)
def test_matching_job_builds_candidate_pairs_once(spark, data_dir, monkeypatch, name):
    original_fn, joins = same_cell.candidate_pairs, []
    monkeypatch.setattr(
        same_cell,
        "candidate_pairs",
        lambda *args: joins.append(original_fn(*args)) or joins[-1],
    )
    discover_queries()[name](spark, data_dir)
    assert len(joins) == 1


def test_cell_filter_does_not_duplicate_pixel_expression(spark, data_dir, plan_of):
    plan = plan_of(discover_queries()["select_cell"](spark, data_dir))
    assert plan.count("COS(") == 1
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(dec_deg,-?0\.\d+\)", plan)


def test_sky_tree_cell_read_uses_partition_pruning(spark, data_dir, tmp_path, plan_of):
    tree = SkyTree((0, 1))
    tree.write(with_pixel(inputs.sources(spark, data_dir)), str(tmp_path / "tree"))
    plan = plan_of(tree.in_cell(tree.read(spark, str(tmp_path / "tree")), 4698, 5))
    assert re.search("PartitionFilters: .*leaf_cell", plan) and re.search(
        r"PushedFilters: .*LessThan\(pix", plan
    )


def test_bucketed_catalogs_match_without_shuffle(
    spark, data_dir, tmp_path, plan_of, setting
):
    unbucketed_dfs = [
        with_pixel(catalog) for catalog in inputs.load_catalogs(spark, data_dir)
    ]
    paths = [str(tmp_path / name) for name in inputs.SURVEYS]
    table_spec = "pix long, ra_deg double, dec_deg double, cell long", "pix", 4
    for df, path in zip(unbucketed_dfs, paths):
        write_bucketed_table(degrade_catalog(df, 0), path, "pix", 4)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    with opened_buckets(spark, paths[0], *table_spec) as left, opened_buckets(
        spark, paths[1], *table_spec
    ) as right:
        matches = match_catalogs(left, right)
        assert "Exchange" not in plan_of(matches)
        assert matches.count() == match_catalogs(*unbucketed_dfs).count() > 0
