"""Test each built-in query against its reference SQL, using the sample tables with edge-case rows added."""

import pytest

from skytables.queries.listing import discover_queries, get_reference_sql
from tests.compare import assert_equals_sql
from tests.odd_tables import write_empty_tables, write_edge_case_tables

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def odd_dir(data_dir, tmp_path_factory):
    return write_edge_case_tables(data_dir, tmp_path_factory.mktemp("odd"))


def assert_matches_reference_sql(spark, name, data_dir):
    assert_equals_sql(
        QUERIES_WITH_SQL[name](spark, data_dir),
        data_dir,
        get_reference_sql(QUERIES_WITH_SQL[name]),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, odd_dir, name):
    assert_matches_reference_sql(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "match_catalogs",
        "crowded_sources",
        "merged_catalog",
        "counterpart_photometry",
        "assign_footprint_cells",
    ],
)
def test_large_data_plan_matches_reference_sql(spark, as_if_large, odd_dir, name):
    assert_matches_reference_sql(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "count_occupied_cells",
        "radius_sweep",
        "pair_cost_by_order",
        "chance_match_rate",
        "write_sky_tree",
        "match_indexed_files",
        "match_stored_catalogs",
        "publish_release",
    ],
)
def test_empty_tables(spark, data_dir, tmp_path, name):
    assert_matches_reference_sql(spark, name, write_empty_tables(data_dir, tmp_path))
