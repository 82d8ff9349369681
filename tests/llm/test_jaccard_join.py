"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from skytables.llm import prefix_filter
from skytables.llm.arrays import lengths_to_offsets
from skytables.llm.jaccard_join import jaccard_join
from skytables.llm.prefix_filter import PrefixIndex
from tests import brute_force as brute
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    documents,
    generate_text,
    extract_shingles,
)


def find_similar_pairs(sets, threshold):
    scored_pairs = (
        (a, b, Fraction(len(x & y), len(x | y) or 1))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in scored_pairs
        if similarity >= threshold
    ]


def expected_components(texts, shingle_words, threshold):
    sets = [extract_shingles(text, shingle_words) for text in texts]
    component_ids = brute.label_components(
        range(len(sets)), [pair[:2] for pair in find_similar_pairs(sets, threshold)]
    )
    return [
        (doc_id, len(sets[doc_id]), component_ids[doc_id])
        for doc_id in range(len(sets))
    ]


def generate_near_duplicate_texts(rng, n_clusters, cluster_size):
    """Return clusters of near-duplicates. Each variant edits a few words of an earlier member, so matches form chains."""
    texts = []
    for _ in range(n_clusters):
        cluster = [
            f"{generate_text(rng, rng.integers(1, 90))} and a passage that all of them share".split()
        ]
        for _ in range(cluster_size - 1):
            words = list(cluster[rng.integers(len(cluster))])
            for _ in range(rng.integers(3)):
                words[rng.integers(len(words))] = generate_text(rng, rng.integers(3))
            cluster.append(words)
        texts += map(" ".join, cluster)
    return rng.permutation(texts).tolist()


def build_prefix_index(sets, threshold):
    frequency = Counter(token for tokens in sets for token in tokens)
    rank = {
        token: i
        for i, token in enumerate(
            sorted(frequency, key=lambda token: (frequency[token], token))
        )
    }
    shared_tokens = [
        sorted(rank[token] for token in tokens if frequency[token] > 1)
        for tokens in sets
    ]
    tokens = np.array(sum(shared_tokens, []), np.int64)
    offsets = lengths_to_offsets(np.array(list(map(len, shared_tokens))))
    return PrefixIndex(np.array(list(map(len, sets))), tokens, offsets, threshold)


@pytest.mark.parametrize("threshold", [Fraction(3, 10), Fraction(4, 5), Fraction(1)])
@pytest.mark.parametrize(
    "step_cost", [2000, -(10**9)], ids=["adaptive", "always longer"]
)
def test_prefix_filter_finds_all_pairs_at_any_prefix_length(
    monkeypatch, threshold, step_cost
):
    monkeypatch.setattr(prefix_filter, "_STEP_COST", step_cost)
    sets = sorted(
        (
            extract_shingles(text, 1)
            for text in [
                *generate_near_duplicate_texts(np.random.default_rng(1), 12, 12),
                "a",
                "a",
            ]
        ),
        key=len,
    )
    index = build_prefix_index(sets, threshold)
    expected = find_similar_pairs(sets, threshold)
    assert_same_rows(
        [(a, b, similarity) for b, a, similarity in index.all_links()], expected
    )

    spanning_edges = [edge[:2] for edge in index.spanning_links(np.arange(len(sets)))]
    set_ids = range(len(sets))
    components = brute.label_components(set_ids, [pair[:2] for pair in expected])
    assert brute.label_components(set_ids, spanning_edges) == components and len(
        spanning_edges
    ) == len(sets) - len(set(components.values()))


def test_prefix_is_extended_only_when_there_are_many_false_positives(monkeypatch):
    rng = np.random.default_rng(2)
    index = build_prefix_index(
        [set(rng.choice(1500, 100, replace=False).tolist()) for _ in range(600)],
        Fraction(4, 5),
    )
    (_, early_matches), (pruned_candidates, late_matches) = index.candidates(
        5
    ), index.candidates(599)
    monkeypatch.setattr(prefix_filter, "MAX_MATCHES", 1)
    assert (
        early_matches == 1
        and late_matches > 2
        and 5 * len(pruned_candidates) < len(index.candidates(599)[0])
    )


@pytest.mark.parametrize("cell_load", [400, 250_000])
def test_components_and_pairs_match_brute_force(spark, cell_load):
    texts = generate_near_duplicate_texts(np.random.default_rng(3), 6, 30)
    join = jaccard_join(
        documents(spark, texts), shingle_words=4, threshold=0.85, cell_load=cell_load
    )
    assert sorted(collect_rows(join.components())) == expected_components(
        texts, 4, Fraction(17, 20)
    )

    sets = [extract_shingles(text, 4) for text in texts]
    representative_ids = {sets.index(shingles) for shingles in sets}
    expected_pairs = [
        pair
        for pair in find_similar_pairs(sets, Fraction(17, 20))
        if representative_ids.issuperset(pair[:2])
    ]
    assert_same_rows(collect_rows(join.pairs()), expected_pairs)


def test_handles_large_near_duplicate_cluster_with_hot_shingles(spark, as_if_large):
    rng = np.random.default_rng(4)
    base_text = generate_text(rng, 30)
    texts = [f"{base_text} copy{doc_id % 1400}" for doc_id in range(1600)] + [
        f"{base_text} {generate_text(rng, 30)}"
    ]
    join = jaccard_join(documents(spark, texts), cell_load=20_000)
    assert sorted(collect_rows(join.components(), "doc_id", "component_id")) == [
        (n, n // 1600 * n) for n in range(1601)
    ]
    assert join.visits.count() == 1400


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{letter}{i}" for i in range(n))
        for letter, n in zip("aabb", (17, 20, 16, 19))
    ]
    components_df = jaccard_join(
        documents(spark, texts), shingle_words=1, threshold=0.85
    ).components()
    assert sorted(collect_rows(components_df)) == [
        (0, 17, 0),
        (1, 20, 0),
        (2, 16, 2),
        (3, 19, 3),
    ]


@pytest.mark.parametrize(
    "texts", [[*EDGE_CASE_TEXTS, f"{VERY_LONG_TEXT} more"], []], ids=["odd", "empty"]
)
def test_handles_edge_case_rows(spark, texts):
    extra_rows = [(None, "one"), (3, "one"), (3, "a lesser text")] if texts else []
    components_df = jaccard_join(documents(spark, texts, extra_rows)).components()
    assert sorted(collect_rows(components_df)) == expected_components(
        texts, 5, Fraction(4, 5)
    )
