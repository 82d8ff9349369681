"""Tests for phrase and proximity search, checked against a brute-force scan of every window at every position."""

import numpy as np
import pytest

from skytables.llm import decontamination
from skytables.llm.decontamination import (
    build_contamination_report,
    find_contaminated_passages,
)
from skytables.llm.positional_index import build_index
from tests import brute_force as brute
from tests.compare import collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    documents,
    generate_text,
    with_clashing_columns,
    extract_words,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark(spark, items):
    return with_clashing_columns(brute.table(spark, "item_id long, text string", items))


def holds(words, phrase):
    remaining_words = iter(words)
    return all(word in remaining_words for word in phrase)


def expected_report(texts, items, window, slop=0):
    phrases = [
        (item_id, words[offset : offset + window])
        for item_id, words in (
            (item_id, extract_words(text, WORD_PATTERN)) for item_id, text in items
        )
        for offset in range(max(len(words) - window + 1, bool(words)))
    ]
    report = []
    for doc_id, words in enumerate(extract_words(text, WORD_PATTERN) for text in texts):
        hits = {
            (item_id, position)
            for item_id, phrase in phrases
            for start in range(len(words))
            if words[start] == phrase[0]
            for span in (
                words[start : start + len(phrase) + extra] for extra in range(slop + 1)
            )
            if holds(span, phrase)
            and not holds(span[1:], phrase)
            and not holds(span[:-1], phrase)
            for position in range(start, start + len(span))
        }
        item_ids = sorted({str(item_id) for item_id, _ in hits if item_id is not None})
        report.append(
            (doc_id, len(words), len({position for _, position in hits}), item_ids)
        )
    return report


@pytest.mark.parametrize(
    ("window", "slop", "block_bytes"),
    [(4, 0, 2**20), (4, 0, 150), (4, 1, 2**20), (5, 3, 2**20)],
)
def test_search_matches_brute_force(spark, window, slop, block_bytes):
    rng = np.random.default_rng(1)
    texts = [generate_text(rng, rng.integers(60), n_distinct=9) for _ in range(60)]
    items = [
        (item_id, generate_text(rng, rng.integers(3, 9), n_distinct=9))
        for item_id in range(5, 17)
    ]
    index = build_index(documents(spark, texts))
    passages = find_contaminated_passages(
        index,
        benchmark(spark, items),
        window=window,
        slop=slop,
        block_bytes=block_bytes,
    )
    expected = expected_report(texts, items, window, slop)
    assert sorted(collect_rows(build_contamination_report(index, passages))) == expected
    assert (
        0
        < sum(n_matched for _, _, n_matched, _ in expected)
        < 0.9 * sum(n_words for _, n_words, _, _ in expected)
    )


@pytest.mark.parametrize(
    ("broadcast_limit", "bundle_bytes", "n_bundles"),
    [("1m", 9000, 1), ("99", 9000, 1), ("1m", 300, 3)],
)
def test_segment_is_opened_once_per_bundle(
    spark, setting, monkeypatch, broadcast_limit, bundle_bytes, n_bundles
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    segment_cls = decontamination.Segment
    n_opened = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        decontamination, "Segment", lambda row: n_opened.add(1) or segment_cls(row)
    )
    rng = np.random.default_rng(2)
    texts = [generate_text(rng, 50, n_distinct=9) for _ in range(40)]
    items = [
        (item_id, generate_text(rng, 9, n_distinct=9)[:20]) for item_id in range(40)
    ]
    index = build_index(documents(spark, texts))
    passages = find_contaminated_passages(
        index,
        benchmark(spark, items),
        window=4,
        block_bytes=80,
        bundle_bytes=bundle_bytes,
    )
    assert sorted(
        collect_rows(build_contamination_report(index, passages))
    ) == expected_report(texts, items, 4)
    assert n_opened.value == n_bundles * index.count()


def test_persisted_index_returns_positions_and_never_matches_across_documents(
    spark, tmp_path
):
    texts = [
        "So: The QUICK, brown fox-jumps!",
        "the quick",
        "brown fox",
        "the quick red brown",
    ]
    build_index(
        documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id"),
        str(tmp_path / "index"),
    )
    index = spark.read.parquet(str(tmp_path / "index"))
    items = benchmark(spark, [(7, "the quick brown fox jumps")])
    assert collect_rows(find_contaminated_passages(index, items, window=3)) == [
        (0, "7", 1, 6)
    ]
    assert sorted(
        collect_rows(find_contaminated_passages(index, items, window=3, slop=1))
    ) == [(0, "7", 1, 6), (3, "7", 0, 4)]


def test_handles_edge_case_rows(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "12"),
        (4, "One"),
        (4, "One"),
        (10, VERY_LONG_TEXT[-90:]),
        (9, "İ"),
    ]
    index = build_index(
        documents(
            spark, EDGE_CASE_TEXTS, [(None, "one"), (3, "one"), (3, "a lesser text")]
        )
    )
    for item_subset in (items, items[:3], []):
        report = build_contamination_report(
            index, find_contaminated_passages(index, benchmark(spark, item_subset))
        )
        assert sorted(collect_rows(report)) == expected_report(
            EDGE_CASE_TEXTS, item_subset, 10
        )


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_corpus_without_words(spark, texts):
    index = build_index(documents(spark, texts))
    report = build_contamination_report(
        index, find_contaminated_passages(index, benchmark(spark, [(1, "one")]))
    )
    assert collect_rows(report) == [(0, 0, 0, [])] * len(texts)
