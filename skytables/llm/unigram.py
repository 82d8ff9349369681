"""A smoothed word unigram model over an exact vocabulary of any size, as a baseline for other models."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytables.llm.arrays import lengths_to_offsets, row_sums, to_list_array
from skytables.llm.words import CHUNK_BYTES, Words, split_words, text_chunks
from skytables.plans.scratch import materialize
from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

SMOOTHING = 0.5

MAX_BROADCAST_WORDS = 250_000

# Only words up to this length are broadcast, which bounds the lookup table in bytes as well as rows.
_MAX_BROADCAST_WORD_BYTES = 32

PARTIAL_SCORES_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, rare array<binary>"
)


@dataclass(frozen=True)
class UnigramModel:
    """A materialized table of ``word`` and ``count``, with corpus totals. Every text adds one end token."""

    counts: DataFrame
    n_texts: int
    n_words: int
    n_distinct_words: int

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return self.n_words + self.n_texts

    def score(
        self, texts: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
    ) -> DataFrame:
        """Compute ``n_tokens``, ``n_known`` and ``log10_probability`` for each ``text``, keyed by a unique ``id``.

        Tasks look up the most frequent words in a table of at most ``max_broadcast_words`` rows. All other words
        are joined with the full counts, so the result is exact and frequent words cannot skew the join.
        """
        lookup_words = self.word_lookup(max_broadcast_words)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in text_chunks(batch["text"], 2 * CHUNK_BYTES):
                    yield pa.record_batch(
                        {
                            "id": batch["id"][chunk],
                            **lookup_words(split_words(batch["text"][chunk])),
                        }
                    )

        return self.score_parts(
            materialize(
                texts.mapInArrow(
                    score_batches,
                    f"id {dict(texts.dtypes)['id']}, {PARTIAL_SCORES_SCHEMA}",
                )
            )
        )

    def word_lookup(
        self, max_broadcast_words: int = MAX_BROADCAST_WORDS
    ) -> Callable[[Words], dict[str, np.ndarray | pa.Array]]:
        """Return a task-side function mapping words to ``PARTIAL_SCORES_SCHEMA`` columns (step 1 of :meth:`score`)."""
        words, counts = self._frequent_words(max_broadcast_words)
        return partial(_compute_partial_scores, sent_words=words, sent_counts=counts)

    def score_parts(self, partial_scores: DataFrame) -> DataFrame:
        """Compute final scores from a materialized table of ``id`` and partial scores (step 2 of :meth:`score`)."""
        rare_words = partial_scores.select("id", F.explode("rare").alias("word")).join(
            self.counts, "word"
        )
        log_count_correction = F.log10(F.col("count") / SMOOTHING + 1)
        totals = (
            partial_scores.select("id", "n_tokens", "n_known", "log_counts")
            .union(rare_words.select("id", F.lit(0), F.lit(1), log_count_correction))
            .groupBy("id")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("n_tokens", "n_known", "log_counts")
                )
            )
        )
        end_token_in_vocab = int(self.n_texts > 0)
        log_total = math.log10(
            self.n_tokens + SMOOTHING * (self.n_distinct_words + end_token_in_vocab + 1)
        )
        log_counts = F.col("log_counts") + math.log10(self.n_texts + SMOOTHING)
        return totals.select(
            "id",
            "n_tokens",
            (F.col("n_known") + end_token_in_vocab).alias("n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("log10_probability"),
        )

    def _frequent_words(self, limit: int) -> tuple[pa.Array, np.ndarray]:
        # A corpus of N words has fewer than sqrt(2 N) distinct counts, so the histogram is small enough to collect.
        short_words = self.counts.filter(F.length("word") <= _MAX_BROADCAST_WORD_BYTES)
        histogram = (
            short_words.groupBy("count")
            .agg(F.count("*").alias("n"))
            .toArrow()
            .sort_by([("count", "descending")])
        )
        exceeds_limit = np.cumsum(histogram["n"].to_numpy()) > limit
        table = short_words.filter(
            F.col("count")
            > int(histogram["count"].to_numpy()[exceeds_limit].max(initial=0))
        ).toArrow()
        return table["word"].combine_chunks(), table["count"].to_numpy()


def fit_unigram(texts: DataFrame) -> UnigramModel:
    """Fit a unigram model by counting the words in ``text``, lowercasing A-Z. Null texts are treated as empty."""
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word binary, count long"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_words, n_distinct = counts.agg(F.sum("count"), F.count("*")).first()
    return UnigramModel(counts, texts.count(), n_words or 0, n_distinct)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch["text"], 2 * CHUNK_BYTES):
            words = split_words(batch["text"][chunk])
            yield pa.record_batch(
                {"word": words.vocabulary, "count": np.bincount(words.ids)}
            )


def _compute_partial_scores(
    words: Words, sent_words: pa.Array, sent_counts: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Compute per-text sums, treating words outside ``sent_words`` as out-of-vocabulary and listing them in ``rare``."""
    counts = (
        pa.array(sent_counts)
        .take(pc.index_in(words.vocabulary, sent_words))
        .fill_null(0)
        .to_numpy()
    )
    is_rare = (counts == 0)[words.ids]
    n_rare = row_sums(is_rare, words.bounds)
    return {
        "n_tokens": words.counts + 1,
        "n_known": words.counts - n_rare,
        "log_counts": row_sums(np.log10(counts + SMOOTHING)[words.ids], words.bounds),
        "rare": to_list_array(
            words.vocabulary.take(words.ids[is_rare]), lengths_to_offsets(n_rare)
        ),
    }
