"""Language identification for text that may mix languages.

Each word's script determines its candidate languages, which are scored using character n-grams. Viterbi
decoding with a language switch penalty then segments each text into single-language spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytables.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    to_list_array,
)
from skytables.llm.scripts import N_SCRIPTS, ScriptSplitter, ScriptWords
from skytables.llm.vector_sums import (
    ENTRIES_SCHEMA,
    to_sparse_entries,
    sum_sparse_entries,
)
from skytables.llm.viterbi import decode_spans
from skytables.llm.words import CHUNK_BYTES, combine_hashes, text_chunks, make_text_udf
from skytables.plans.stages import quoted
from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

NGRAM_ORDERS = (1, 3, 5)
_HASH_BITS = 17

# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.02

# Interpolation weight for smoothing each language's n-gram frequencies toward the mean over all languages.
_SMOOTHING_WEIGHT = 0.05

# Scores are fixed-point integers with this many units per nat, so that decoding is exact.
_UNITS_PER_NAT = 256
_EXCLUDED_SCORE = -(2**28)

# Limit on chunk bytes times language count, since decoding keeps a score in memory for every word and language.
_SCORED_BYTES = 16 * 1024**2

_RESULT_TYPE = "struct<lang string, score double, spans array<struct<lang string, start long, end long>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language scores for hashed n-grams, and a mask of the candidate languages for each script."""

    languages: list[str]
    ngram_scores: np.ndarray
    candidates: np.ndarray
    splitter: ScriptSplitter

    def identify(self, text: Column | str, switch_penalty: float = 16.0) -> Column:
        """Return a struct with the text's primary ``lang``, a ``score`` from 0 to 1, and its language ``spans``.

        Each span has a ``lang`` and zero-based code point offsets ``start`` (inclusive) and ``end`` (exclusive).
        Switching languages costs ``switch_penalty`` nats. The primary language is the one with the most letters,
        with ties broken by ascending name. The score is its fraction of the letters times its probability on those
        letters. Null texts and texts without letters return ``und`` with score 0 and no spans. Words in an unknown
        script score equally for all languages.
        """
        penalty = round(switch_penalty * _UNITS_PER_NAT)
        chunk_bytes = min(CHUNK_BYTES, _SCORED_BYTES // len(self.languages))
        return make_text_udf(
            lambda texts: self._identify(texts, penalty), _RESULT_TYPE, chunk_bytes
        )(text)

    def _identify(self, texts: pa.Array, penalty: int) -> pa.Array:
        words = self.splitter.split(texts)
        scores = self._word_scores(words).take(words.ids, axis=1)
        span_bounds, span_language = decode_spans(scores, words.bounds, penalty)
        text_span_offsets = np.searchsorted(span_bounds, words.bounds)
        span_to_text = offsets_to_row_indices(text_span_offsets)

        letter_counts = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            letter_counts,
            (span_to_text, span_language),
            row_sums(words.lengths, span_bounds),
        )
        primary_language = letter_counts.argmax(axis=1)
        span_scores = np.column_stack([row_sums(row, span_bounds) for row in scores])
        logits = (
            row_sums(
                span_scores
                * (span_language == primary_language[span_to_text])[:, None],
                text_span_offsets,
            )
            / _UNITS_PER_NAT
        )
        probability = np.exp(
            logits[np.arange(len(texts)), primary_language]
            - np.logaddexp.reduce(logits, axis=1)
        )
        score = (
            probability
            * letter_counts.max(axis=1)
            / np.maximum(letter_counts.sum(axis=1), 1)
        )

        labels = pa.array([*self.languages, UNDETERMINED])
        first_words = span_bounds[:-1]
        last_words = span_bounds[1:] - 1
        span_fields = [
            labels.take(span_language),
            words.starts[first_words],
            words.starts[last_words] + words.lengths[last_words],
        ]
        spans = to_list_array(
            pa.StructArray.from_arrays(span_fields, ["lang", "start", "end"]),
            text_span_offsets,
        )
        lang = labels.take(
            np.where(np.diff(words.bounds) > 0, primary_language, len(self.languages))
        )
        return pa.StructArray.from_arrays(
            [lang, score, spans], ["lang", "score", "spans"]
        )

    def _word_scores(self, words: ScriptWords) -> np.ndarray:
        """Score each language (rows) on each distinct word (columns), relative to the word's best candidate."""
        ngrams, bounds = _ngram_buckets(words)
        scores = np.array(
            [
                row_sums(sum(row.take(buckets) for buckets in ngrams), bounds)
                for row in self.ngram_scores
            ]
        )
        is_candidate = self.candidates[:, words.scripts]
        best_scores = scores.max(
            axis=0, where=is_candidate, initial=np.iinfo(np.int64).min // 2
        )
        relative_scores = np.where(
            is_candidate,
            np.maximum(scores - best_scores, _EXCLUDED_SCORE // 2),
            _EXCLUDED_SCORE,
        )
        return (relative_scores * is_candidate.any(axis=0)).astype(np.int32)


def fit_language_model(
    docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Fit a model from the script and n-gram counts of labelled rows. Only totals are collected to the driver.

    With no labelled rows, the model only predicts ``und``. Raises ``ValueError`` for more than ``MAX_LANGUAGES``
    languages. Rows are not deduplicated, null texts contribute no counts, and other columns are ignored.
    """
    labelled = docs.select(
        F.col(quoted(lang_col)).cast("string").alias("lang"),
        F.col(quoted(text_col)).alias("text"),
    )
    labelled = labelled.filter("lang IS NOT NULL")
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    ) or [UNDETERMINED]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values")
    splitter = ScriptSplitter()
    shape = (len(languages), N_SCRIPTS + 2**_HASH_BITS)

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in text_chunks(texts):
                    counts[languages.index(language)] += _count_features(
                        splitter.split(texts[chunk])
                    )
        yield to_sparse_entries(counts.ravel())

    totals = sum_sparse_entries(
        labelled.mapInArrow(count_partition_features, ENTRIES_SCHEMA),
        shape[0] * shape[1],
    ).reshape(shape)
    script_freqs, ngram_freqs = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1)
        for part in np.hsplit(totals, [N_SCRIPTS])
    )
    log_probs = np.log(
        (1 - _SMOOTHING_WEIGHT) * ngram_freqs
        + _SMOOTHING_WEIGHT * ngram_freqs.mean(axis=0)
        + 1e-12
    )
    # All n-gram orders cover the same letters, so their scores are averaged rather than summed.
    ngram_scores = np.rint(
        (log_probs - log_probs.max(axis=0)) * _UNITS_PER_NAT / len(NGRAM_ORDERS)
    ).astype(np.int16)
    return LanguageModel(
        languages, ngram_scores, script_freqs >= _MIN_SCRIPT_SHARE, splitter
    )


def _count_features(words: ScriptWords) -> np.ndarray:
    """Return word counts per script, followed by n-gram counts per hash bucket."""
    word_counts = np.bincount(words.ids, minlength=len(words.scripts))
    ngrams, bounds = _ngram_buckets(words)
    weights = np.repeat(word_counts, np.diff(bounds)).astype(float)
    bucket_counts = sum(
        np.bincount(buckets, weights, 2**_HASH_BITS) for buckets in ngrams
    )
    return np.append(
        np.bincount(words.scripts, word_counts, N_SCRIPTS), bucket_counts
    ).astype(np.int64)


def _ngram_buckets(words: ScriptWords) -> tuple[list[np.ndarray], np.ndarray]:
    """Hash each distinct word's n-grams, returning one bucket array per order and the word offsets into them.

    N-grams start at each letter and at a boundary marker before the word. Those that extend past the end of
    the word are padded with boundary markers.
    """
    codes = np.insert(words.spellings, words.spelling_bounds[:-1], 0)
    padded_codes = np.pad(codes, (0, max(NGRAM_ORDERS)))
    hashes = codes.astype(np.uint64)
    in_word = np.ones(len(codes), bool)
    buckets = []
    for order in range(1, max(NGRAM_ORDERS) + 1):
        next_codes = padded_codes[order : order + len(codes)]
        in_word &= next_codes > 0
        hashes = combine_hashes(hashes, np.uint64(order))
        if order in NGRAM_ORDERS:
            buckets.append((hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64))
        hashes += next_codes * in_word
    return buckets, lengths_to_offsets(np.diff(words.spelling_bounds) + 1)
