"""Tests for data mixing: per-source targets, exponentially tilted sampling rates and integer copy counts."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytables.llm.mixing import (
    cycling_weights,
    weights_from_table,
    plan_mix,
    word_count,
)
from tests import brute_force as brute
from tests.compare import collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, with_clashing_columns, extract_words


def create_document_sizes_df(spark, counts_by_source):
    rng = np.random.default_rng(1)
    sources = [source for source, n in counts_by_source.items() for _ in range(n)]
    sizes = np.ceil(rng.lognormal(4, 1, len(sources))).astype(int).tolist()
    return brute.table(
        spark,
        "doc_id long, source string, n long",
        list(zip(range(len(sizes)), sources, sizes)),
    )


def group_by_source(copies_df):
    rows_by_source = defaultdict(list)
    for source, *values in collect_rows(
        copies_df, "source", "size", "rate", "copies", "target"
    ):
        rows_by_source[source].append(values)
    return {source: np.array(rows).T for source, rows in rows_by_source.items()}


def solve_rates_by_bisection(sizes, target, max_copies=3):
    low, high = -0.1, 0.1
    for _ in range(80):
        rates = np.minimum(np.exp((low + high) / 2 * sizes), max_copies)
        low, high = (
            ((low + high) / 2, high)
            if sizes @ rates < target
            else (low, (low + high) / 2)
        )
    return rates


def test_caps_targets_and_redistributes_excess(spark):
    rows = [(0, "Z", 10), (1, "a", 100), (2, "é", 290), (3, None, 200)]
    docs_df = brute.table(spark, "doc_id long, source string, n long", rows)
    plan = plan_mix(docs_df, F.col("n"), cycling_weights([5, 2, 1]), total_share=1.2)
    # Of the 720-word budget, Z is capped at 20, then the null source at 400; the remaining 300 are split 2:1.
    targets = dict(collect_rows(plan.with_copies(docs_df), "source", "target"))
    assert targets == pytest.approx({"Z": 20, "a": 200, "é": 100, None: 400})


def test_tilted_rates_meet_targets_and_copy_counts_match_rates(spark, either_plan):
    docs_df = create_document_sizes_df(
        spark, {"down": 3000, "up": 500, "full": 20, "unlisted": 50}
    )
    weights_df = brute.table(
        spark,
        "source string, weight double",
        [("down", 1.0), ("up", 1.0), ("full", 1.0)],
    )
    plan = plan_mix(
        docs_df,
        F.col("n"),
        weights_from_table(weights_df),
        total_share=0.6,
        max_copies=3,
    )
    by_source = group_by_source(plan.with_copies(docs_df))
    for sizes, rates, copies, targets in by_source.values():
        assert sizes @ rates == pytest.approx(targets[0], rel=1e-4)
        assert abs(sizes @ copies - targets[0]) <= sizes.max() / 2
        assert (
            (np.floor(rates) <= copies).all()
            and (copies <= np.ceil(rates)).all()
            and rates.max() <= 3
        )
        assert copies.mean() == pytest.approx(rates.mean(), abs=0.06)
    for source in ("down", "up"):
        assert by_source[source][1] == pytest.approx(
            solve_rates_by_bisection(by_source[source][0], by_source[source][3][0]),
            rel=0.02,
        )
        sizes, rates = by_source[source][:2, by_source[source][1] < 3]
        assert np.ptp(np.log(rates) / sizes) < 1e-12
    assert set(by_source["full"][2]) == {3} and set(by_source["unlisted"][2]) == {0}


def test_mix_is_deterministic_and_uses_no_python_udfs(spark, capsys):
    docs_df = create_document_sizes_df(spark, {"a": 200, "b": 300})
    mixed_dfs = [
        plan_mix(df, F.col("n"), cycling_weights([1])).mixed(df)
        for df in (docs_df, docs_df.repartition(5))
    ]
    original_rows, repartitioned_rows = (
        sorted(collect_rows(df, "doc_id", "copy_no", "copies")) for df in mixed_dfs
    )
    copies_by_id = {doc_id: n for doc_id, _, n in original_rows}
    assert (
        original_rows
        == repartitioned_rows
        == [
            (doc_id, copy_no, n)
            for doc_id, n in copies_by_id.items()
            for copy_no in range(n)
        ]
    )
    mixed_dfs[0].explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "texts", [EDGE_CASE_TEXTS, [None, ""], []], ids=["odd", "wordless", "empty"]
)
def test_handles_edge_case_rows(spark, texts):
    rows = [
        (index or None, text, [None, "", "a"][index % 3])
        for index, text in enumerate(texts)
    ] * 2
    docs_df = with_clashing_columns(
        brute.table(spark, "doc_id long, text string, source string", rows)
    )
    copies_df = plan_mix(
        docs_df, word_count("text"), cycling_weights([1]), total_share=2
    ).with_copies(docs_df)
    actual = collect_rows(copies_df, "text", "size", "copies", "key", "row")
    assert len(actual) == len(rows)
    assert all(
        row[1:]
        == (
            len(extract_words(row[0])),
            2 * bool(extract_words(row[0])),
            "extra",
            "extra",
        )
        for row in actual
    )


def test_rounds_copy_counts_per_row_for_null_or_duplicate_ids(spark):
    rows = [(None, "nameless", 10, index) for index in range(1000)] + [
        (7, "repeated", 10, 0)
    ] * 1000
    docs_df = brute.table(
        spark, "doc_id long, source string, n long, content long", rows
    )
    plan = plan_mix(docs_df, F.col("n"), cycling_weights([1]), total_share=1.5)
    original_rows, repartitioned_rows = (
        sorted(collect_rows(plan.with_copies(df), "source", "content", "copies"))
        for df in (docs_df, docs_df.repartition(5))
    )
    assert original_rows == repartitioned_rows and len(original_rows) == 2000
    for source_name in ("nameless", "repeated"):
        assert (
            sum(
                10 * copies
                for source, _, copies in original_rows
                if source == source_name
            )
            == 15_000
        )
