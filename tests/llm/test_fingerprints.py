"""Tests for SimHash against a bit-by-bit reference, and for its block tables against an all-pairs comparison."""

from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from skytables.llm import block_tables
from skytables.llm.block_tables import BlockTables, build_block_tables, table_masks
from skytables.llm.fingerprints import fingerprint_documents, with_similarity
from skytables.llm.simhash import to_hex, simhash
from tests import brute_force as brute
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    extract_words,
)

GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def term_hash(words, width):
    state, *remaining_hashes = [
        xxhash.xxh3_64_intdigest(word.encode()) for word in words
    ] + [0] * (width - len(words))
    for word_hash in remaining_hashes:
        state = state * GOLDEN_GAMMA % 2**64
        state = ((state ^ state >> 29) + word_hash) % 2**64
    return state >> 22


def splitmix(state):
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        state = (state ^ state >> shift) * multiplier % 2**64
    return state


def reference_simhash(text, n_lanes=2, width=2):
    words = extract_words(text)
    counts = Counter(
        term_hash(words[start : start + width], width) for start in range(len(words))
    )
    weights = {
        term: counts[term].bit_length() + (rank == 0) / 2
        for rank, term in enumerate(sorted(counts))
    }
    hex_digest = ""
    for lane in range(1, n_lanes + 1):
        weighted_hashes = [
            (splitmix((term + lane * GOLDEN_GAMMA) % 2**64), weight)
            for term, weight in weights.items()
        ]
        bit_sums = [
            sum(
                weight if bits >> bit & 1 else -weight
                for bits, weight in weighted_hashes
            )
            for bit in range(64)
        ]
        hex_digest += f"{sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0):016x}"
    return hex_digest


def generate_clustered_bits(rng, n_bits, cluster_sizes, flip_probability):
    centres = np.repeat(
        rng.random((len(cluster_sizes), n_bits)) < 0.5, cluster_sizes, axis=0
    )
    return rng.permutation(centres ^ (rng.random(centres.shape) < flip_probability))


def create_fingerprints_df(spark, bits):
    rows = [
        *enumerate(np.packbits(bits, axis=1).view("<i8").tolist()),
        (None, [1, 1]),
        (-1, None),
    ]
    return with_clashing_columns(
        brute.table(spark, "doc_id long, fingerprint array<long>", rows)
    )


@pytest.mark.parametrize(("bits", "term_words"), [(128, 2), (64, 1), (192, 3)])
def test_fingerprints_match_reference_simhash(spark, bits, term_words):
    rng = np.random.default_rng(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, n_words) for n_words in (2, 3, 40, 900)),
    ]
    result_df = documents(spark, texts).select(
        "doc_id", to_hex(simhash("text", bits=bits, term_words=term_words))
    )
    assert dict(collect_rows(result_df)) == {
        n: reference_simhash(text, bits // 64, term_words)
        for n, text in enumerate(texts)
    }


def test_similarity_approximates_text_overlap(spark):
    rng = np.random.default_rng(2)
    rows = []
    for n_shared in np.repeat([0, 200, 360, 400], 30).tolist():
        prefix, *suffixes = (
            generate_text(rng, n_words, n_distinct=10**6)
            for n_words in (n_shared, 400 - n_shared, 400 - n_shared)
        )
        rows.append((n_shared / 400, *(f"{prefix} {suffix}" for suffix in suffixes)))
    pairs_df = brute.table(spark, "share double, a string, b string", rows).withColumn(
        "fingerprint", simhash("a")
    )
    means = dict(
        collect_rows(
            with_similarity(pairs_df, {"b": simhash("b")})
            .groupBy("share")
            .agg(F.avg("near_b"))
        )
    )
    assert means[1.0] == 1 and all(
        abs(mean - overlap) < 0.09 for overlap, mean in means.items()
    )


@pytest.mark.parametrize(
    ("n_bits", "radius", "rows_per_bucket"),
    [(64, 3, 16), (128, 7, 16), (64, 2, 0), (64, 0, 16)],
)
def test_block_tables_find_each_fingerprint_within_radius_once(
    spark, monkeypatch, n_bits, radius, rows_per_bucket
):
    monkeypatch.setattr(block_tables, "_ROWS_PER_BUCKET", rows_per_bucket)
    cluster_sizes = [150, 20, *[3] * 30, *[1] * 40]
    bits = generate_clustered_bits(
        np.random.default_rng(3), n_bits, cluster_sizes, (radius + 1) / n_bits / 1.5
    )
    distances = (bits[:, None] != bits).sum(axis=2)
    is_first = distances.argmin(axis=1) == np.arange(len(bits))
    near_pairs = [
        (a, b, distances[a, b])
        for a, b in brute.mask_to_pairs((distances <= radius) & is_first)
    ]

    tables = build_block_tables(create_fingerprints_df(spark, bits), radius=radius)
    assert (
        sorted(collect_rows(tables.near(create_fingerprints_df(spark, bits))))
        == near_pairs
    )
    assert sorted(collect_rows(tables.pairs())) == [
        pair for pair in near_pairs if pair[0] < pair[1] and is_first[pair[0]]
    ]
    assert dict(collect_rows(tables.groups(part_rows=6))) == brute.label_components(
        range(300), (pair[:2] for pair in near_pairs)
    )


def test_key_length_grows_with_fingerprint_count():
    key_bits = [
        np.bitwise_count(table_masks(64, 3, n).view(np.uint64)).min()
        for n in (10**6, 10**8, 10**10)
    ]
    assert key_bits == [16, 25, 31] and len(table_masks(64, 3, 10**10)) == 20


def test_large_connected_component_is_grouped_without_all_pairs_comparison(
    spark, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    original_links = BlockTables._links
    comparison_counts = []

    def links_spy(tables, probes, entries, part_rows):
        comparison_counts.append(probes.count() * min(part_rows, 6000))
        return original_links(tables, probes, entries, part_rows)

    monkeypatch.setattr(BlockTables, "_links", links_spy)
    bits = np.zeros((6000, 128), bool)
    bits[:, :18] = np.random.default_rng(4).random((6000, 18)) < 0.5
    assert set(
        collect_rows(
            build_block_tables(create_fingerprints_df(spark, bits)).groups(), "group_id"
        )
    ) == {(0,)}
    assert sum(comparison_counts) < 0.1 * 6000**2


def test_exact_and_near_duplicates_are_grouped_regardless_of_id(spark, either_plan):
    rng = np.random.default_rng(5)
    base_text, other_text = (
        generate_text(rng, 3000, n_distinct=10**5) for _ in range(2)
    )
    extra_rows = [(None, base_text.upper()), (3, f"{base_text} the end"), (9, None)]
    result_df = fingerprint_documents(
        documents(spark, ["", base_text, "short", other_text], extra_rows)
    )
    expected = [(0, 0), (9, 0), (1, 1), (None, 1), (3, 1), (2, 2), (3, 3)]
    assert_same_rows(collect_rows(result_df, "doc_id", "group_id"), expected)


def test_empty_input_produces_no_fingerprints(spark):
    assert collect_rows(fingerprint_documents(documents(spark, []))) == []
