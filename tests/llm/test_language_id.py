"""Tests for language identification and span detection, using synthetic languages."""

import zlib
from collections import Counter

import numpy as np
import pytest

from skytables.llm.arrays import lengths_to_offsets
from skytables.llm.language_id import fit_language_model
from skytables.llm.queries import document_languages
from skytables.llm.viterbi import decode_spans
from tests import brute_force as brute
from tests.compare import collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

ALPHABETS_BY_LANGUAGE = {
    "north": "aeioustnrl",
    "south": "aeoukzmnrñ",
    "east": "абвгдеиклм",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = np.random.default_rng(1)
    rows = [
        (generate_text(rng, 200, alphabet), lang)
        for lang, alphabet in ALPHABETS_BY_LANGUAGE.items()
        for _ in range(10)
    ]
    rows += [(None, "north"), ("", "south"), ("unlabelled words", None), rows[0]]
    return fit_language_model(
        with_clashing_columns(brute.table(spark, "text string, lang string", rows))
    )


def identify_languages(spark, model, texts):
    return [
        prediction
        for _, prediction in sorted(
            collect_rows(
                documents(spark, texts).select("doc_id", model.identify("text"))
            )
        )
    ]


def best_path_score(scores, penalty):
    path_scores = np.zeros(len(scores), int)
    for step_scores in scores.T:
        path_scores = np.maximum(path_scores, path_scores.max() - penalty) + step_scores
    return path_scores.max()


@pytest.mark.parametrize("penalty", [0, 4, 30, 10_000])
def test_viterbi_finds_optimal_path(penalty):
    offsets = lengths_to_offsets(np.array([0, 1, 700, 0, 128, 3, 1500, 0]))
    scores = np.random.default_rng(penalty).integers(
        -9, 1, (3, offsets[-1]), dtype=np.int32
    )
    span_offsets, span_labels = decode_spans(scores, offsets, penalty)
    labels = np.repeat(span_labels, np.diff(span_offsets))
    assert set(offsets) <= set(span_offsets)
    for start, stop in zip(offsets, offsets[1:]):
        path_score = scores[labels[start:stop], np.arange(start, stop)].sum()
        path_score -= penalty * np.count_nonzero(np.diff(labels[start:stop]))
        assert path_score == best_path_score(scores[:, start:stop], penalty)


def test_identifies_language_of_unseen_texts(spark, model):
    rng = np.random.default_rng(2)
    langs = list(ALPHABETS_BY_LANGUAGE) * 40
    predictions = identify_languages(
        spark,
        model,
        [
            generate_text(rng, 8, ALPHABETS_BY_LANGUAGE[lang], n_distinct=2000).title()
            for lang in langs
        ],
    )
    assert (
        np.mean(
            [prediction["lang"] == lang for prediction, lang in zip(predictions, langs)]
        )
        >= 0.98
    )
    assert np.median([prediction["score"] for prediction in predictions]) > 0.95


def test_splits_mixed_text_into_spans_ignoring_single_loanword(spark, model):
    rng = np.random.default_rng(3)
    north = f"😀 {generate_text(rng, 40)} {generate_text(rng, 1, ALPHABETS_BY_LANGUAGE['south'])} {generate_text(rng, 40)}"
    south = generate_text(rng, 20, ALPHABETS_BY_LANGUAGE["south"])
    east = generate_text(rng, 1, ALPHABETS_BY_LANGUAGE["east"])
    text = f"{north}. {south}{east}"
    [prediction] = identify_languages(spark, model, [text])
    spans = [
        (span["lang"], text[span["start"] : span["end"]])
        for span in prediction["spans"]
    ]
    assert spans == [("north", north[2:]), ("south", south), ("east", east)]
    assert prediction["lang"] == "north" and 0.7 < prediction["score"] < 0.9


def test_handles_edge_case_texts(spark, model):
    texts = [*EDGE_CASE_TEXTS, "\u0301", "漢字"]
    for text, prediction in zip(texts, identify_languages(spark, model, texts)):
        if any(map(str.isalpha, text or "")):
            assert (
                prediction["lang"] in ALPHABETS_BY_LANGUAGE
                and 0 < prediction["score"] <= 1
            )
        else:
            assert prediction == {"lang": "und", "score": 0, "spans": []}
    assert prediction["score"] == pytest.approx(1 / 3)
    assert identify_languages(spark, model, [None]) == [
        {"lang": "und", "score": 0, "spans": []}
    ]
    assert identify_languages(spark, model, []) == []


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = fit_language_model(
        brute.table(spark, "text string, lang string", [])
    )
    assert [
        prediction["lang"]
        for prediction in identify_languages(spark, untrained_model, ["words", None])
    ] == ["und", "und"]


def test_predictions_match_ngram_count_reference(spark):
    training_texts = {
        "north": "sten stol ten lot sol",
        "south": "kona kan sona nok tan",
    }
    texts = ["sten", "kan", "tol", "sok", "ton ton", "lan", "s", "o"]

    def extract_ngrams(text):
        padded_words = [(f"#{word}####", len(word) + 1) for word in text.split()]
        return [
            word[start : start + order]
            for word, n in padded_words
            for start in range(n)
            for order in (1, 3, 5)
        ]

    def reference_prediction(text):
        frequencies = np.array(
            [
                [counts[ngram] / counts.total() for ngram in extract_ngrams(text)]
                for counts in ngram_counts
            ]
        )
        log_likelihoods = (
            np.log(0.95 * frequencies + 0.05 * frequencies.mean(axis=0) + 1e-12).sum(
                axis=1
            )
            / 3
        )
        confidence = np.exp(
            log_likelihoods.max() - np.logaddexp.reduce(log_likelihoods)
        )
        return list(training_texts)[log_likelihoods.argmax()], pytest.approx(
            confidence, abs=0.005
        )

    ngram_counts = [Counter(extract_ngrams(text)) for text in training_texts.values()]
    fitted_model = fit_language_model(
        brute.table(spark, "lang string, text string", list(training_texts.items()))
    )
    actual = [
        (prediction["lang"], prediction["score"])
        for prediction in identify_languages(spark, fitted_model, texts)
    ]
    assert actual == list(map(reference_prediction, texts))


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    rng = np.random.default_rng(4)
    langs = list(ALPHABETS_BY_LANGUAGE) * 8
    predictions = []
    texts = [generate_text(rng, 30, ALPHABETS_BY_LANGUAGE[lang]) for lang in langs]
    is_held_out = [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(len(texts))
    ]
    for labels in (langs, np.where(is_held_out, "west", langs).tolist()):
        docs_df = brute.table(
            spark,
            "doc_id long, text string, lang string",
            list(zip(range(len(texts)), texts, labels)),
        )
        docs_df.write.parquet(f"{tmp_path}/documents.parquet", "overwrite")
        predictions.append(
            sorted(
                collect_rows(
                    document_languages(spark, str(tmp_path)),
                    "doc_id",
                    "lang_pred",
                    "score",
                )
            )
        )
    assert any(is_held_out) and predictions[0] == predictions[1]
