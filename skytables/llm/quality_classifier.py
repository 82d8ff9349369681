"""Classify text quality by comparing how well a text compresses against good and bad examples.

Zstandard dictionaries are trained on each class. The difference between a text's two compressed sizes,
divided by its length, is calibrated into a probability on examples held out from dictionary training.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytables.llm.arrays import lengths_to_offsets, row_sums
from skytables.llm.inputs import sample_examples, select_id_and_text
from skytables.llm.logistic import fit_calibration, log_odds, sigmoid
from skytables.llm.words import as_bytes, make_text_udf
from skytables.plans.stages import quoted
from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Small dictionaries mostly capture a class's character statistics; large ones capture its words and phrases.
DICTIONARY_BYTES = (1024, 8192, 65536)

# Compress texts in independent blocks. Otherwise a long text would soon act as its own dictionary.
BLOCK_BYTES = 512

_LEVEL = 3

# Added to every length so that a difference of a byte or two cannot dominate the score of a very short text.
_LENGTH_DAMPING = 64

# One (bad, good) dictionary pair for each size in DICTIONARY_BYTES.
Dictionaries = list[tuple[bytes, bytes]]


@dataclass(frozen=True)
class CompressionClassifier:
    """Dictionaries trained on each of two folds, and calibration parameters for their averaged features."""

    halves: list[Dictionaries]
    slopes: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good, or 0 if it is null or empty."""
        return make_text_udf(self._score, "double")(text)

    def _score(self, chunk: pa.Array) -> pa.Array:
        texts = as_bytes(chunk).to_pylist()
        features = np.mean(
            [compression_features(texts, dictionaries) for dictionaries in self.halves],
            axis=0,
        )
        has_text = np.array([text != b"" for text in texts], bool)
        return pa.array(sigmoid(features @ self.slopes + self.intercept) * has_text)


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 4_000,
    max_bytes: int = 12 * 1024**2,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> CompressionClassifier:
    """Fit a classifier on the documents labelled 1 (good) or 0 (bad) in ``labels``; other labels are ignored.

    Collects at most ``max_examples`` full texts and ``max_bytes`` per class to the driver. The calibration is
    adjusted to the class priors of all labelled documents. With no examples, every text scores 0.5.
    Texts are deduplicated, texts that exceed the byte limit are skipped, and other columns are ignored.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    doc_labels = labels.select(
        F.col(quoted(id_col)).alias("id"),
        F.col(quoted(label_col)).cast("int").alias("label"),
    )
    sample = sample_examples(texts, doc_labels, max_examples, max_bytes).toArrow()
    # Near-duplicates usually share a prefix, so splitting the sorted texts into runs keeps them in the same fold.
    sample = sample.sort_by([("label", "ascending"), ("text", "ascending")])
    examples = as_bytes(sample["text"]).to_numpy()
    is_good = sample["label"].to_numpy() == 1
    fold_ids = np.arange(len(examples)) // (1 + len(examples) // 200) % 2

    fold_dictionaries = []
    features = np.zeros((len(examples), len(DICTIONARY_BYTES) + 2))
    for train_mask in (fold_ids == 0, fold_ids == 1):
        bad_texts, good_texts = (
            examples[train_mask & ~is_good],
            examples[train_mask & is_good],
        )
        fold_dictionaries.append(
            [
                (
                    _train_dictionary(bad_texts, size),
                    _train_dictionary(good_texts, size),
                )
                for size in DICTIONARY_BYTES
            ]
        )
        features[~train_mask] = compression_features(
            examples[~train_mask], fold_dictionaries[-1]
        )
    slopes, intercept = fit_calibration(features, is_good)

    class_counts = doc_labels.join(texts.select("id"), "id", "left_semi").selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    )
    prior_shift = log_odds(*class_counts.first()) - log_odds(
        is_good.sum(), (~is_good).sum()
    )
    return CompressionClassifier(fold_dictionaries, slopes, intercept + prior_shift)


def compression_features(
    texts: Sequence[bytes], dictionaries: Dictionaries
) -> np.ndarray:
    """Return, per text, the bytes saved per input byte by each good dictionary over its bad one, plus two controls.

    The control features are compression ratio and inverse length. Both affect how large the difference
    can be: a text that repeats one word compresses to almost nothing with any dictionary.
    """
    lengths = np.array([len(text) for text in texts], np.int64)
    blocks = _blocks(texts)
    block_offsets = lengths_to_offsets(-(-lengths // BLOCK_BYTES))

    def compute_compressed_sizes(dictionary: bytes) -> np.ndarray:
        compressor = zstandard.ZstdCompressor(
            _LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_content_size=False,
            write_dict_id=False,
        )
        return row_sums(
            np.fromiter(
                map(len, map(compressor.compress, blocks)), np.int64, len(blocks)
            ),
            block_offsets,
        )

    sizes = [
        (compute_compressed_sizes(bad_dict), compute_compressed_sizes(good_dict))
        for bad_dict, good_dict in dictionaries
    ]
    controls = [sizes[0][1], np.full(len(texts), _LENGTH_DAMPING)]
    return (
        np.column_stack(
            [*(bad_sizes - good_sizes for bad_sizes, good_sizes in sizes), *controls]
        )
        / (lengths + _LENGTH_DAMPING)[:, None]
    )


def _blocks(texts: Sequence[bytes]) -> list[bytes]:
    return [
        text[start : start + BLOCK_BYTES]
        for text in texts
        for start in range(0, len(text), BLOCK_BYTES)
    ]


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, _blocks(texts), k=64, d=6, split_point=1.0, level=_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # There is too little data to train on, so use the raw text as the dictionary.
        return b"".join(texts)[:size]
