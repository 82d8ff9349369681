"""Tests for the attention network, context windows, and attention and unigram model scoring."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skytables.llm.arrays import lengths_to_offsets
from skytables.llm.attention import AttentionNetwork
from skytables.llm.attention_model import (
    context_windows,
    encode_subwords,
    fit_attention_model,
)
from skytables.llm.inputs import select_id_and_text
from skytables.llm.lm_scoring import language_model_scores
from skytables.llm.subwords import SubwordEncoder, pack_ids, read_vocabulary, unpack_ids
from skytables.llm.unigram import fit_unigram
from skytables.plans.scratch import materialize
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, extract_words

TINY_NETWORK = AttentionNetwork(
    n_embeddings=9,
    width=3,
    hidden=4,
    n_classes=5,
    window=6,
    class_sizes=(1, 3, 1, 2, 5),
)
BYTE_VOCABULARY = [bytes([code]) for code in range(256)]


def make_tiny_weights_and_batch():
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 0.7, len(TINY_NETWORK.initial_weights(np.ones(12), 0)))
    return weights, rng.integers(9, size=(3, 6)), rng.integers(12, size=(3, 6))


def unigram_scores(training_texts, texts):
    counts = Counter(
        token for text in training_texts for token in [*extract_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        (
            doc_id,
            len(token_counts),
            np.count_nonzero(token_counts),
            sum(math.log10((count + 0.5) / smoothed_total) for count in token_counts),
        )
        for doc_id, token_counts in enumerate(
            [counts[token] for token in [*extract_words(text), None]] for text in texts
        )
    ]


def test_gradient_matches_finite_differences():
    weights, inputs, slots = make_tiny_weights_and_batch()
    loss_mask = np.arange(18).reshape(3, 6) % 5 > 0

    def compute_loss(perturbed_weights):
        return -TINY_NETWORK.log_probabilities(perturbed_weights, inputs, slots)[
            loss_mask
        ].mean()

    numerical_gradient = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert TINY_NETWORK.gradient(weights, inputs, slots, loss_mask) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_attention_is_causal_and_limited_to_its_window():
    weights, inputs, slots = make_tiny_weights_and_batch()
    perturbed_inputs = inputs.copy()
    perturbed_inputs[1, 3] = (perturbed_inputs[1, 3] + 1) % 9
    changed_mask = TINY_NETWORK.log_probabilities(
        weights, inputs, slots
    ) != TINY_NETWORK.log_probabilities(weights, perturbed_inputs, slots)
    assert np.argwhere(changed_mask).tolist() == [[1, 3], [1, 4], [1, 5]]


def test_context_affects_odds_between_and_within_classes():
    weights, inputs, _ = make_tiny_weights_and_batch()
    perturbed_inputs = inputs.copy()
    perturbed_inputs[0, 3] = (perturbed_inputs[0, 3] + 1) % 9
    probs_before, probs_after = (
        np.exp(
            [
                TINY_NETWORK.log_probabilities(weights, context, np.full((3, 6), slot))[
                    0, 5
                ]
                for slot in range(12)
            ]
        )
        for context in (inputs, perturbed_inputs)
    )
    assert probs_before.sum() == pytest.approx(
        1
    ) and probs_after.sum() == pytest.approx(1)
    # Slots 0 and 4 are singleton classes; slots 1 and 2 belong to the same class.
    for slot_a, slot_b in ((0, 4), (1, 2)):
        assert probs_before[slot_a] / probs_before[slot_b] != pytest.approx(
            probs_after[slot_a] / probs_after[slot_b]
        )


@pytest.mark.parametrize("overlap", [0, 4])
def test_windows_score_each_token_once_and_respect_document_boundaries(overlap):
    offsets = lengths_to_offsets(np.arange(1, 60))
    windows = context_windows(offsets, 16, overlap)
    assert [
        position
        for _, score_start, stop in windows
        for position in range(score_start, stop)
    ] == list(range(offsets[-1]))
    for start, score_start, stop in windows:
        assert stop - start <= 16 and not ((offsets > start) & (offsets < stop)).any()
        assert score_start - start == (0 if start in offsets else overlap)


def test_subword_encoding_and_packing_round_trip():
    vocabulary = read_vocabulary()
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>"]
    encoder = SubwordEncoder(vocabulary)
    ids, offsets = unpack_ids(
        pack_ids(*encoder.encode(pa.array(texts)), encoder.end_id), encoder.end_id
    )
    decoded = [
        b"".join(vocabulary[token_id] for token_id in ids[start : stop - 1])
        for start, stop in zip(offsets, offsets[1:])
    ]
    assert decoded == [
        "".join(f" {word}" for word in extract_words(text)).encode() for text in texts
    ]


def test_training_learns_from_context_and_is_independent_of_partitioning(spark):
    # Each word ends with its first letter, so predicting the last letter requires attention.
    rng = np.random.default_rng(2)
    texts = [
        " ".join(f"{letter}--{letter}" for letter in rng.choice(list("abcdefgh"), 200))
        for _ in range(1200)
    ]
    encoded_df = documents(spark, texts).selectExpr("doc_id AS id", "text")
    encoded_df = materialize(
        encoded_df.select(
            "id", encode_subwords("text", BYTE_VOCABULARY).alias("subwords")
        )
    )
    settings = {
        "network": AttentionNetwork(n_embeddings=64, width=16, hidden=32, n_classes=16),
        "tokens_per_shard": 100_000,
    }
    model, repartitioned_model = (
        fit_attention_model(df, BYTE_VOCABULARY, **settings)
        for df in (encoded_df, encoded_df.repartition(2))
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)

    def next_token_probability(token_id):
        ids = np.array([*b" a--a g--", token_id, model.end_id])
        return math.exp(model.token_log_probabilities(ids, np.array([0, len(ids)]))[-2])

    assert next_token_probability(ord("g")) > 0.8
    assert sum(map(next_token_probability, range(model.end_id + 1))) == pytest.approx(
        1, abs=1e-4
    )


def test_attention_scores_match_per_token_reference(spark):
    texts = [
        generate_text(np.random.default_rng(n_words), n_words) for n_words in range(12)
    ]
    encoded_df = select_id_and_text(documents(spark, texts), "doc_id", "text")
    encoded_df = materialize(
        encoded_df.select(
            "id", encode_subwords("text", BYTE_VOCABULARY).alias("subwords")
        )
    )
    model = fit_attention_model(encoded_df, BYTE_VOCABULARY, TINY_NETWORK)
    params = model.network.unpack(model.weights.astype(float))
    slot_to_class = np.repeat(
        np.arange(TINY_NETWORK.n_classes), model.network.class_sizes
    )

    def log_probability(context, token):
        embeddings = params["embeddings"][model.slot_of[context]]
        biases = params["distance_bias"][0, : len(embeddings)][::-1]
        attention = np.exp(
            embeddings @ (embeddings[-1] @ params["query"]) / TINY_NETWORK.width
            + biases
        )
        hidden = np.tanh(
            embeddings[-1] @ params["own"]
            + attention / attention.sum() @ embeddings @ params["attended"]
        )
        class_logits = hidden @ params["output"] + params["class_bias"][0]
        slot = model.slot_of[token]
        slot_logits = hidden @ params["slot_output"] + params["slot_bias"][0]
        within_class_log_prob = slot_logits[slot] - np.logaddexp.reduce(
            slot_logits[slot_to_class == slot_to_class[slot]]
        )
        return (
            class_logits[slot_to_class[slot]]
            - np.logaddexp.reduce(class_logits)
            + within_class_log_prob
            + model.log_share[token]
        )

    def reference_score(text):
        ids = [
            model.end_id,
            *"".join(f" {word}" for word in extract_words(text)).encode(),
            model.end_id,
        ]
        # Window size 6 with overlap 1 gives a stride of 5. Windows after the first do not score their first token.
        contexts = (
            ids[max(position - 1, 0) // 5 * 5 : position + 1]
            for position in range(len(ids) - 1)
        )
        return sum(map(log_probability, contexts, ids[1:])) / math.log(10)

    actual = dict(
        collect_rows(encoded_df.select("id", model.score(encoded_df.subwords)))
    )
    assert actual == pytest.approx(
        dict(enumerate(map(reference_score, texts))), rel=1e-5
    )


@pytest.mark.parametrize(
    ("settings", "n_passes"),
    [
        ({}, 1),
        ({"tokens_per_shard": 10}, 1),
        ({"tokens_per_shard": 10, "n_passes": 3}, 3),
    ],
)
def test_trains_on_each_text_once_per_pass_regardless_of_shard_count(
    spark, monkeypatch, settings, n_passes
):
    key_counts = Counter()

    def record_keys(shards_df, model, *_):
        key_counts.update(collect_rows(shards_df, "key"))
        return np.zeros_like(model.weights)

    monkeypatch.setattr("skytables.llm.attention_model._mean_update", record_keys)
    texts_df = select_id_and_text(documents(spark, ["a text"] * 20), "doc_id", "text")
    encoded_df = materialize(
        texts_df.select(
            "id", encode_subwords("text", BYTE_VOCABULARY).alias("subwords")
        )
    )
    fit_attention_model(encoded_df, BYTE_VOCABULARY, TINY_NETWORK, **settings)
    assert list(key_counts.values()) == [n_passes] * 20


@pytest.mark.parametrize("max_sent_words", [0, 25, 10**6])
def test_unigram_scores_are_exact_regardless_of_max_sent_words(spark, max_sent_words):
    rng = np.random.default_rng(3)
    texts = [generate_text(rng, 40) for _ in range(30)] + EDGE_CASE_TEXTS[:-1]
    texts_df = select_id_and_text(documents(spark, texts), "doc_id", "text")
    scores_df = fit_unigram(texts_df.filter("id % 2 = 0")).score(
        texts_df, max_sent_words
    )
    assert_same_rows(collect_rows(scores_df), unigram_scores(texts[::2], texts))


@pytest.mark.parametrize(
    ("texts", "n_training"),
    [(EDGE_CASE_TEXTS, 6), ([None, "a"], 0), ([], 0)],
    ids=["odd", "untrained", "empty"],
)
def test_handles_edge_case_rows(spark, texts, n_training):
    rows = [*enumerate(texts), (None, "no id"), (0, None)] if texts else []
    scores_df = materialize(
        language_model_scores(
            documents(spark, [], rows), lambda doc_id: doc_id < n_training
        )
    )
    training_texts = [text for doc_id, text in rows if doc_id in range(n_training)]
    expected = [
        (rows[index][0], *rest)
        for index, *rest in unigram_scores(training_texts, [text for _, text in rows])
    ]
    assert_same_rows(
        collect_rows(scores_df, "doc_id", "n_tokens", "n_known", "base_score"), expected
    )
    for score, n_subwords in collect_rows(scores_df, "score", "n_subwords"):
        assert -math.inf < score < 0
        assert n_training or score == pytest.approx(
            -n_subwords * math.log10(len(read_vocabulary()) + 1)
        )
