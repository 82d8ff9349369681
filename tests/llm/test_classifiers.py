"""Tests for the quality and toxicity classifiers, including their accuracy on unseen texts."""

import math
import zlib

import numpy as np
import pytest
import zstandard

from skytables.llm import corpus, toxicity
from skytables.llm.inputs import sample_examples
from skytables.llm.logistic import fit_calibration, sigmoid
from skytables.llm.quality_classifier import fit_quality_classifier
from skytables.llm.toxicity import ToxicityModel, fit_toxicity, non_negative_risk
from tests import brute_force as brute
from tests.compare import collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, extract_words


def score_texts(spark, model, texts):
    scored_df = documents(spark, texts).select("doc_id", model.score("text"))
    return np.array([score for _, score in sorted(collect_rows(scored_df))])


def generate_quality_samples(rng, n):
    """Return synthetic texts and their quality labels. Every fourth text is deliberately corrupted."""
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", " | "),
    ]
    texts = [generate_text(rng, rng.integers(30, 300)) for _ in range(n)]
    labels = np.arange(n) % 4 > 0
    return [
        text if is_good else corruptions[rng.integers(2)](text)
        for text, is_good in zip(texts, labels)
    ], labels


def generate_toxicity_samples(rng, n):
    """Return synthetic texts and their toxicity labels. Every fifth text contains fake insults that share a stem."""
    labels = np.arange(n) % 5 == 0
    insults = [
        " ".join(f"Grumf{word}!" for word in generate_text(rng, 3).split())
        * int(is_toxic)
        for is_toxic in labels
    ]
    return [
        f"{generate_text(rng, rng.integers(5, 150))} {insult} {generate_text(rng, 20)}"
        for insult in insults
    ], labels


def test_quality_classifier_is_accurate_and_calibrated(spark):
    rng = np.random.default_rng(1)
    (texts, labels), (test_texts, test_labels) = generate_quality_samples(
        rng, 200
    ), generate_quality_samples(rng, 200)
    label_rows = [
        *enumerate(labels.astype(int).tolist()),
        (0, 0),
        (200, 1),
        (201, None),
        (None, 1),
        (9999, 0),
        (202, 7),
    ]
    docs = documents(spark, texts + EDGE_CASE_TEXTS, [(None, "no id"), (0, texts[0])])
    model = fit_quality_classifier(
        docs, brute.table(spark, "doc_id long, quality int", label_rows)
    )
    scores, edge_scores = np.split(
        score_texts(spark, model, test_texts + EDGE_CASE_TEXTS), [len(test_texts)]
    )
    assert (
        np.mean((scores >= 0.3) == test_labels) >= 0.98
        and abs(scores.mean() - 0.75) < 0.03
    )
    assert (
        edge_scores[0] == edge_scores[1] == 0
        and edge_scores[7] == edge_scores[8]
        and ((edge_scores >= 0) & (edge_scores <= 1)).all()
    )

    good_prefix = test_texts[1]
    assert score_texts(
        spark, model, [good_prefix, good_prefix + test_texts[0] * 200]
    ).round().tolist() == [1, 0]


@pytest.mark.parametrize(
    ("marks", "expected"), [([], 0.5), ([(0, 1)], 2 / 3), ([(0, 0)], 1 / 3)]
)
def test_quality_classifier_handles_zero_or_one_label(spark, marks, expected):
    model = fit_quality_classifier(
        documents(spark, ["a"] * len(marks)),
        brute.table(spark, "doc_id long, quality int", marks),
    )
    assert score_texts(spark, model, ["a"]) == pytest.approx([expected], abs=0.01)
    assert len(score_texts(spark, model, [])) == 0


def test_toxicity_classifier_is_accurate_when_most_positives_are_unlabelled(spark):
    rng = np.random.default_rng(2)
    (texts, labels), (test_texts, test_labels) = generate_toxicity_samples(
        rng, 600
    ), generate_toxicity_samples(rng, 300)
    positive_rows = [
        (doc_id,)
        for doc_id in [*np.flatnonzero(labels)[:30].tolist(), 0, None, 600, 9999]
    ]
    docs = documents(spark, texts + EDGE_CASE_TEXTS, [(None, "no id"), (0, texts[0])])
    model = fit_toxicity(
        docs, brute.table(spark, "doc_id long", positive_rows), prior=0.2
    )
    scores, edge_scores = np.split(
        score_texts(spark, model, texts + test_texts + EDGE_CASE_TEXTS), [900]
    )
    assert np.mean((scores >= 0.5) == np.append(labels, test_labels)) >= 0.98
    assert (
        edge_scores[0] == edge_scores[1]
        and ((edge_scores > 0) & (edge_scores < 0.1)).all()
    )

    non_toxic_prefix = generate_text(rng, 3000)
    assert score_texts(
        spark, model, [non_toxic_prefix, non_toxic_prefix + " grumfa" * 40]
    ).round().tolist() == [0, 1]


def test_toxic_passage_score_is_independent_of_position_and_text_length(spark):
    # Use the same fake insult in a short, dense passage and in a long, sparse one.
    model = ToxicityModel([b"grumf"], np.ones(1))
    rng = np.random.default_rng(4)
    dense = " grumfa" * 3 + " "
    sparse = f" grumfa {generate_text(rng, 150)}" * 30
    short = generate_text(rng, 255)
    long = generate_text(rng, 200_000)
    texts = [
        long,
        long + sparse,
        short + dense,
        dense + long,
        short + dense + long,
        long + dense,
    ]
    scores = score_texts(spark, model, texts)
    assert scores.round().tolist() == [0, 1, 1, 1, 1, 1] and scores[
        3:
    ] == pytest.approx(scores[2])


def test_cue_selection_uses_all_documents_regardless_of_sample_size(spark):
    # With only three sampled documents as the baseline, no word could reach the z-score threshold.
    texts = [f"{'zig' * (n < 3)} all {n}" for n in range(200)]
    positives_df = brute.table(spark, "doc_id long", [(0,), (1,), (2,)])
    assert fit_toxicity(
        documents(spark, texts), positives_df, prior=0.02, max_examples=3
    ).cues == [b"zig "]


def test_all_significant_words_are_selected_as_cues(spark):
    # Fake insults.
    insults = [f"grumf{n}" for n in range(5000)]
    texts = [f"{' '.join(insults) * (n < 5)} plain {n}" for n in range(100)]
    model = fit_toxicity(
        documents(spark, texts),
        brute.table(spark, "doc_id long", [(n,) for n in range(5)]),
        0.05,
    )
    assert {f"{word} ".encode() for word in insults} <= set(model.cues)


@pytest.mark.parametrize("texts", [[], [None, ""], ["some words"]])
def test_toxicity_scores_are_low_without_training_signal(spark, texts):
    model = fit_toxicity(
        documents(spark, texts), brute.table(spark, "doc_id long", [(0,)]), prior=0.1
    )
    assert (score_texts(spark, model, [None, "some words"]) < 0.1).all()


def test_risk_is_prior_corrected_and_non_negative():
    is_positive = np.array([True, False, False, False, False])
    risk, gradients = non_negative_risk(np.zeros(5), is_positive, prior=0.25)
    assert (
        risk == pytest.approx(0.25 * 0.5 + (0.5 - 0.25 * 0.5))
        and gradients[0] < 0 < gradients[1]
    )
    risk, gradients = non_negative_risk(
        np.array([9.0, -9, -9, -9, -9]), is_positive, prior=0.25
    )
    assert 0 <= risk < 1e-3 and gradients[1] < 0 < gradients[0]


def test_calibration_recovers_known_coefficients():
    rng = np.random.default_rng(3)
    features = rng.normal(size=(20_000, 1))
    slopes, intercept = fit_calibration(
        features, rng.random(20_000) < sigmoid(2 * features[:, 0] - 1)
    )
    assert (slopes[0], intercept) == pytest.approx((2, -1), abs=0.1)


def test_sampling_is_bounded_and_independent_of_partitioning(spark):
    texts_df = spark.range(500).selectExpr(
        "id", "lpad(string(id), if(id % 2 = 0, 5, 100), 'x') AS text"
    )
    labels_df = texts_df.selectExpr("id", "int(id % 2) AS label")
    samples = [
        sorted(
            collect_rows(sample_examples(texts_df.repartition(n), labels_df, 20, 1000))
        )
        for n in (1, 5)
    ]
    assert samples[0] == samples[1] and np.bincount(
        [label for label, _ in samples[0]]
    ).tolist() == [20, 10]


def test_oversized_texts_do_not_displace_other_examples(spark):
    texts_df = spark.range(60).selectExpr(
        "id", "lpad(string(id), array(990, 5000, 9, 9, 9, 9)[int(id % 6)], 'x')"
    )
    sample_df = sample_examples(
        texts_df.toDF("id", "text"), texts_df.selectExpr("id", "1 AS label"), 100, 1000
    )
    assert [len(text) for _, text in collect_rows(sample_df)] == [9] * 40


def test_unlabelled_risk_uses_all_texts_regardless_of_positive_sample_size(
    spark, monkeypatch
):
    # Stub the optimiser to return the mean cue count of a shard's unlabelled texts.
    def mean_cue_count(features, *_):
        return np.array(
            [
                np.mean(
                    [
                        sum(row["values"])
                        for row in features.to_pylist()
                        if not row["label"]
                    ]
                )
            ]
        )

    monkeypatch.setattr(toxicity, "_minimise_risk", mean_cue_count)
    texts = [f"{'zig' if n < 7 else 'the'} {n}" for n in range(500)]
    positives_df = brute.table(spark, "doc_id long", [(0,), (1,), (2,)])
    model = fit_toxicity(
        documents(spark, texts),
        positives_df,
        prior=0.02,
        max_examples=3,
        counts_per_shard=100,
    )
    assert model.weights == pytest.approx([7 / 500 * math.sqrt(50 / 52)])


def test_toxicity_scores_match_sliding_window_reference(spark):
    # Fake insults with arbitrary weights.
    weights = {b"grumf": 0.4, b"grumfa ": 0.7, b"eta ": 0.05}
    rng = np.random.default_rng(5)
    texts = [
        f"{generate_text(rng, n)} GRUMFA, grumfed {generate_text(rng, n)} eta"
        for n in (0, 30, 200, 700)
    ]

    def reference_score(text):
        encoded_words = [word.encode() for word in extract_words(text, "[a-z]+")]
        word_weights = [
            weights.get(word + b" ", 0) + weights.get(word[:5], 0)
            for word in encoded_words
        ]
        windows = [
            word_weights[i : i + width]
            for width in (256, 512, 1024)
            for i in range(len(word_weights) - width + 1)
        ]
        max_window_score = max(
            sum(window) * math.sqrt(50 / (len(window) + 50))
            for window in [word_weights, *windows]
        )
        return 1 / (1 + math.exp(4 - 4 * max_window_score))

    model = ToxicityModel(list(weights), np.array(list(weights.values())))
    assert score_texts(spark, model, texts) == pytest.approx(
        list(map(reference_score, texts))
    )


def test_quality_scores_match_compression_reference_and_ignore_held_out_labels(
    spark, tmp_path
):
    texts, true_labels = generate_quality_samples(np.random.default_rng(6), 60)
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(60)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    scores = []
    for labels in (true_labels, true_labels ^ held_out):
        rows = [
            (doc_id, int(is_good), int(not is_good))
            for doc_id, is_good in enumerate(labels)
        ]
        labels_df = brute.table(spark, "doc_id long, quality int, toxic int", rows)
        labels_df.write.parquet(f"{tmp_path}/labels.parquet", "overwrite")
        scores.append(
            score_texts(
                spark, model := corpus.train_quality_model(spark, str(tmp_path)), texts
            ).tolist()
        )

    def compressed_size(text, dictionary):
        options = {"write_content_size": False, "write_dict_id": False}
        compressor = zstandard.ZstdCompressor(
            3, zstandard.ZstdCompressionDict(dictionary), **options
        )
        return sum(
            len(compressor.compress(text[offset : offset + 512]))
            for offset in range(0, len(text), 512)
        )

    def reference_score(text):
        features = [
            [
                *(
                    compressed_size(text, bad_dict) - compressed_size(text, good_dict)
                    for bad_dict, good_dict in fold
                ),
                compressed_size(text, fold[0][1]),
                64,
            ]
            for fold in model.halves
        ]
        return sigmoid(
            np.mean(features, axis=0) / (len(text) + 64) @ model.slopes
            + model.intercept
        )

    assert (
        scores[0]
        == scores[1]
        == pytest.approx([reference_score(text.encode()) for text in texts])
    )


def test_toxicity_ignores_held_out_labels(spark, tmp_path):
    texts, true_labels = generate_toxicity_samples(np.random.default_rng(7), 200)
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(200)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    models = []
    for labels in (true_labels, true_labels ^ held_out):
        labels_df = brute.table(
            spark,
            "doc_id long, toxic int",
            list(enumerate(labels.astype(int).tolist())),
        )
        labels_df.write.parquet(f"{tmp_path}/labels.parquet", "overwrite")
        models.append(corpus.train_toxicity_model(spark, str(tmp_path)))
    assert models[0].weights.any()
    assert models[0].cues == models[1].cues and np.array_equal(
        models[0].weights, models[1].weights
    )
