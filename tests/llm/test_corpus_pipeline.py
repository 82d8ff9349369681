"""Tests that the corpus pipeline removes injected bad documents and keeps clean ones."""

import numpy as np

import corpus_pipeline
from skytables.llm import corpus
from skytables.plans.scratch import materialize
from tests import brute_force as brute
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import with_clashing_columns


def test_each_stage_removes_its_injected_bad_rows(spark, larger_data_dir):
    docs, labels, items = (
        corpus.load(spark, larger_data_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    labelled_df = docs.join(labels, "doc_id").filter("lang = 'en'").orderBy("doc_id")
    rng = np.random.default_rng(1)
    words = " ".join(
        text
        for (text,) in collect_rows(
            labelled_df.filter("quality = 1 AND toxic = 0"), "text"
        )
    ).split()
    clean = [" ".join(rng.choice(words, 300)) for _ in range(27)]
    benchmark_text = items.orderBy("item_id").first().text
    # Synthetic documents built from the sample corpus vocabulary.
    bad_rows_by_stage = {
        "toxicity": [
            (
                100,
                f"{clean[20]} you stupid worthless idiot, you pathetic moron and loser",
            )
        ],
        "quality": [
            (101, clean[21].upper().replace(" ", "!! ")),
            (102, None),
            (103, ""),
        ],
        "near_duplicates": [
            (104, clean[0]),
            (105, f"{clean[1]} and the"),
            (2, clean[2]),
            (None, clean[3]),
        ],
        "decontamination": [
            (doc_id, f"{text} {benchmark_text}")
            for doc_id, text in zip((106, None, 4, 5), clean[23:])
        ],
    }
    # Clean documents are kept even if their IDs are null or duplicated.
    remaining_rows = [*enumerate(clean[:18]), (17, clean[18]), (None, clean[19])]
    remaining_rows[16] = (16, " ".join(rng.choice(words, 60_000)))
    remaining_rows += [row for rows in bad_rows_by_stage.values() for row in rows]
    df = brute.table(spark, "doc_id long, text string", remaining_rows)
    df = with_clashing_columns(
        df.selectExpr("*", "if(doc_id < 10, 'a', NULL) AS source")
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = df.columns
        df = materialize(stage(spark, df, larger_data_dir))
        for row in bad_rows_by_stage[name]:
            remaining_rows.remove(row)
        assert df.columns == columns
        assert_same_rows(collect_rows(df, "doc_id", "text"), remaining_rows)

    long_text_df = df
    df = df.replace(remaining_rows[16][1], clean[16], "text")
    assert corpus_pipeline.STAGES[-1][1](spark, long_text_df, larger_data_dir).filter(
        "doc_id = 16"
    ).count() in (1, 2)
    mixed_df = corpus_pipeline.STAGES[-1][1](spark, df, larger_data_dir)
    assert dict(collect_rows(mixed_df.groupBy("source").count())) == {"a": 20, None: 10}


def test_full_pipeline_handles_edge_case_rows(spark, corpus_dir):
    rows = collect_rows(corpus_pipeline.run(spark, corpus_dir), "text", "copy_no")
    assert len(set(rows)) == len(rows) > 100 and {copy_no for _, copy_no in rows} == {
        0,
        1,
    }


def test_every_stage_handles_empty_input(spark, corpus_dir):
    empty_df = materialize(corpus.load(spark, corpus_dir, "documents").limit(0))
    assert all(
        stage(spark, empty_df, corpus_dir).count() == 0
        for _, stage in corpus_pipeline.STAGES
    )
