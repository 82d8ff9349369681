"""Tests for the predefined queries on the sample corpus, checked against reference SQL or held-out labels."""

import html
import re
import zlib

import pytest

from skytables.llm import corpus, queries
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import query_dataframes


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.rule_verdicts, queries.TEXT_STATISTICS_SQL),
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.source_mix, queries.SOURCE_TARGETS_SQL),
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["statistics", "groups", "targets", "overlap"],
)
def test_leading_query_columns_match_reference_sql(spark, corpus_dir, query, sql):
    expected = query_dataframes(
        sql,
        **{
            name: corpus.load(spark, corpus_dir, name)
            for name in ("documents", "benchmark")
        }
    )
    assert_same_rows(
        [row[: len(expected[0])] for row in collect_rows(query(spark, corpus_dir))],
        expected,
    )


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.quality_scores, "quality", 0.3), (queries.toxicity_scores, "toxic", 0.5)],
)
def test_classifier_predictions_match_held_out_labels(
    spark, larger_data_dir, query, label, threshold
):
    labels = dict(
        collect_rows(corpus.load(spark, larger_data_dir, "labels"), "doc_id", label)
    )
    is_correct = []
    for doc_id, held_out, score, predicted in collect_rows(
        query(spark, larger_data_dir)
    ):
        assert held_out == (
            zlib.crc32(str(doc_id).encode()) % 5 == 0
        ) and predicted == (score >= threshold)
        is_correct += (
            [predicted == labels[doc_id]] if held_out and doc_id in labels else []
        )
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_language_predictions_match_held_out_labels(spark, larger_data_dir):
    docs = corpus.load(spark, larger_data_dir, "documents")
    predictions_df = (
        queries.document_languages(spark, larger_data_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert predictions_df.selectExpr("avg(int(lang_pred = lang))").first()[0] >= 0.97


def test_page_texts_match_article_content(spark, data_dir):
    expected = []
    for page_id, url, page_html in collect_rows(corpus.load(spark, data_dir, "pages")):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(collect_rows(queries.page_texts(spark, data_dir)), expected)


def test_held_out_and_training_log_likelihoods_are_similar(spark, data_dir):
    totals_df = (
        queries.text_likelihoods(spark, data_dir)
        .groupBy("held_out")
        .sum("score", "n_subwords")
    )
    per_subword = {
        held_out: total / n for held_out, total, n in collect_rows(totals_df)
    }
    assert -2.4 < per_subword[True] < 0 and per_subword[True] == pytest.approx(
        per_subword[False], rel=0.15
    )
