"""Tests for salted joins, global row numbering, connected components and scratch storage."""

import tracemalloc
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skytables.plans import components, scratch, skew
from skytables.plans.components import connected_components
from skytables.plans.numbering import with_row_number
from skytables.plans.sizing import broadcast_limit_bytes
from skytables.plans.skew import balanced_join
from skytables.sources import files
from tests import brute_force as brute
from tests.compare import assert_same_rows, collect_rows

LEFT = (
    [(1, value % 7) for value in range(60)]
    + [(2, 0), (3, 5), (None, 1)]
    + [(5, 1)] * 20
)
RIGHT_ROWS = (
    [(1, value % 5) for value in range(12)]
    + [(2, value) for value in range(40)]
    + [(4, 0), (None, 9)]
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("condition", [None, "x < y"])
def test_balanced_join_matches_nested_loop_join(spark, either_plan, how, condition):
    expected = []
    for key, x in LEFT:
        matches = [
            (key, x, y)
            for right_key, y in RIGHT_ROWS
            if key is not None and key == right_key and (not condition or x < y)
        ]
        expected += {
            "inner": matches,
            "left": matches or [(key, x, None)],
            "left_semi": [(key, x)] * bool(matches),
            "left_anti": [(key, x)] * (not matches),
        }[how]
    left = brute.table(spark, "key long, x long", LEFT)
    right = brute.table(spark, "key long, y long", RIGHT_ROWS)
    assert_same_rows(
        collect_rows(balanced_join(left, right, ["key"], how, condition)), expected
    )


def test_hot_key_is_split_across_partitions(spark, as_if_large, setting):
    left = spark.range(3000).selectExpr("0L AS key", "id AS x")
    joined_df = balanced_join(
        left, spark.range(3).selectExpr("0L AS key", "id AS y"), ["key"]
    )
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    partition_sizes = Counter(
        collect_rows(joined_df.selectExpr("spark_partition_id()"))
    )
    assert (
        partition_sizes.total() == 9000 and max(partition_sizes.values()) < 0.6 * 9000
    )


@pytest.mark.parametrize(
    ("how", "n_left", "n_right"), [("left", 50, 200_000), ("inner", 12_000, 12_000)]
)
def test_high_fanout_key_is_split_at_default_partition_size(
    spark, setting, how, n_left, n_right
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    left = spark.range(n_left).selectExpr("id DIV 1000000 AS key", "id AS x")
    right = spark.range(n_right).selectExpr("id DIV 1000000 AS key", "id AS y")
    partition_ids_df = balanced_join(left, right, ["key"], how).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        n for (n,) in collect_rows(partition_ids_df.groupBy("task").count(), "count")
    ]
    assert sum(partition_sizes) == n_left * n_right and max(
        partition_sizes
    ) < 0.6 * sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_repartitioning_before_broadcast_join_preserves_result(spark, setting, how):
    setting(skew.ROWS_PER_PART_SETTING, "100")
    left = brute.table(spark, "key int, x long", LEFT)
    right = brute.table(
        spark, "key long, y long", RIGHT_ROWS + [(1, 3), (None, 0)] * 300
    )
    assert skew.repartition_by_join_cost(left, right, ["key"]) is not left
    expected_df = left.join(
        right.toDF("other", "y"), F.expr("key = other AND x < y"), how
    ).drop("other")
    assert_same_rows(
        collect_rows(balanced_join(left, right, ["key"], how, "x < y")),
        collect_rows(expected_df),
    )


@pytest.mark.parametrize("key", ["_key", "_KEY_HASH", "_n_partners"])
def test_repartition_by_join_cost_handles_column_name_collisions(spark, setting, key):
    setting(skew.ROWS_PER_PART_SETTING, "100")
    left = brute.table(spark, f"{key} long, x long", LEFT)
    right = brute.table(spark, f"{key} long", [(1,)] * 300)
    repartitioned_df = skew.repartition_by_join_cost(left, right, [key])
    assert repartitioned_df is not left and repartitioned_df.columns == left.columns
    assert_same_rows(collect_rows(repartitioned_df), LEFT)


def test_hot_keys_are_salted_when_too_many_to_broadcast(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_HOT_KEYS", 3)
    left = spark.range(2000).selectExpr("id % 10 AS key", "id AS x")
    right = spark.range(10).toDF("key")
    key_partitions = collect_rows(
        balanced_join(left, right, ["key"]).selectExpr("key", "spark_partition_id()")
    )
    assert (
        len(key_partitions) == 2000
        and min(Counter(key for key, _ in set(key_partitions)).values()) > 1
    )


@pytest.mark.parametrize("n_rows", [0, 1, 5000])
def test_row_numbers_are_consecutive_in_sort_order(spark, setting, n_rows):
    df = spark.range(0, n_rows, numPartitions=7).selectExpr(
        "if(id % 3 = 0, 50, id * 7919 % 101) AS value"
    )
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_rows = collect_rows(with_row_number(df, ["value"], "number", start=1))
    assert numbered_rows == [
        (value, number) for number, (value,) in enumerate(sorted(collect_rows(df)), 1)
    ]


@pytest.mark.parametrize("edges_per_chunk", [60, 1_000_000])
def test_connected_components_on_chain_star_and_random_edges(spark, edges_per_chunk):
    rng = np.random.default_rng(4)
    nodes = rng.choice(10**12, 500, replace=False).tolist()
    edges = [
        *zip(nodes[:299], nodes[1:300]),
        *((nodes[300], leaf) for leaf in nodes[301:400]),
    ]
    edges += [tuple(pair) for pair in rng.choice(nodes[400:], (60, 2)).tolist()] + [
        (-5, -5),
        edges[0],
    ]
    actual = collect_rows(
        connected_components(
            brute.table(spark, "a long, b long", edges), edges_per_chunk
        ),
        "node",
        "component",
    )
    expected = brute.label_components({node for edge in edges for node in edge}, edges)
    assert sorted(node for node, _ in actual) == sorted(expected)
    assert all(expected[node] == expected[component] for node, component in actual)
    assert len({component for _, component in actual}) == len(set(expected.values()))


def test_labelling_full_chunk_keeps_peak_memory_below_input_size():
    # Chains of seven nodes. Each edge appears four times, with the duplicates far apart in the input.
    starts = np.tile(np.flatnonzero(np.arange(583_331) % 7 < 6), 4)
    edges = pa.table({"a": starts, "b": starts + 1})
    tracemalloc.start()
    try:
        [labels] = components._label_chunks(
            iter(edges.to_batches(10_000)), components.EDGES_PER_CHUNK, seed=0
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    nodes = labels["node"].to_numpy()
    roots = labels["root"].to_numpy()
    assert np.array_equal(np.sort(nodes), np.arange(583_331))
    assert np.array_equal(nodes // 7, roots // 7) and len(set(roots)) == len(nodes) // 7
    assert peak_bytes < edges.nbytes


def test_connected_components_on_empty_graph(spark):
    assert connected_components(brute.table(spark, "a long, b long", [])).count() == 0


def test_scratch_scope_removes_only_its_own_directory(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.exists() and scoped_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scoped_file.exists() and unscoped_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    fake_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(fake_session, "step")


def test_path_join_rejects_path_traversal():
    assert files.join("hdfs:///out", "rejected", "a") == "hdfs:///out/rejected/a"
    for name in ("", "..", "/home", "a/../.."):
        with pytest.raises(ValueError):
            files.join("out", name)


@pytest.mark.parametrize(
    ("threshold", "n_bytes"),
    [("-1", -1), ("10485760b", 10 * 1024**2), ("2MB", 2 * 1024**2)],
)
def test_broadcast_limit_uses_session_config(spark, setting, threshold, n_bytes):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert broadcast_limit_bytes(spark) == n_bytes
