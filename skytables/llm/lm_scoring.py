"""Score documents by their likelihood under language models trained on the corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytables.llm.attention import AttentionNetwork
from skytables.llm.attention_model import (
    SUBWORDS_TYPE,
    fit_attention_model,
    pack_subwords,
)
from skytables.llm.inputs import repartition_if_small
from skytables.llm.keys import assign_document_keys
from skytables.llm.subwords import SubwordEncoder, read_vocabulary
from skytables.llm.unigram import PARTIAL_SCORES_SCHEMA, UnigramModel, fit_unigram
from skytables.llm.words import CHUNK_BYTES, split_words, text_chunks
from skytables.plans.scratch import materialize


def language_model_scores(
    docs: DataFrame,
    is_training: Callable[[Column], Column],
    *,
    vocabulary_path: str | None = None,
    network: AttentionNetwork = AttentionNetwork(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train on the documents whose id satisfies ``is_training``, then score the full text of every document.

    Returns the id, ``n_subwords`` and ``score`` (the log10 probability under a self-attention model), plus
    ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` from a word unigram baseline.

    A null or empty text is scored as the end token alone. Rows with null or duplicate ids are counted and
    scored like any other. Other columns are ignored, and empty input returns no rows. Each text is encoded in
    one piece, so a task needs memory of a few tens of times the size of its longest text.
    """
    keyed_docs = assign_document_keys(docs, id_col, text_col).rows
    texts = repartition_if_small(
        keyed_docs.selectExpr("key AS id", "id AS own_id", "text")
    )
    train_filter = is_training(F.col("own_id"))
    vocabulary = read_vocabulary(vocabulary_path)
    unigram = fit_unigram(texts.filter(train_filter))
    encoded = materialize(_with_subwords_and_unigram_sums(texts, vocabulary, unigram))
    model = fit_attention_model(
        encoded.filter(train_filter).select("id", "subwords"), vocabulary, network
    )
    scores = encoded.withColumns(
        {
            "n_subwords": encoded.subwords["count"],
            "score": model.score(encoded.subwords),
        }
    )
    joined_scores = scores.select("id", "own_id", "score", "n_subwords").join(
        unigram.score_parts(encoded), "id"
    )
    return joined_scores.select(
        F.col("own_id").alias(id_col),
        "n_tokens",
        "n_known",
        F.lit(unigram.n_tokens).cast("long").alias("train_tokens"),
        F.col("log10_probability").alias("base_score"),
        "score",
        "n_subwords",
    )


def _with_subwords_and_unigram_sums(
    texts: DataFrame, vocabulary: list[bytes], unigram: UnigramModel
) -> DataFrame:
    """Replace each text with its ``subwords`` and unigram sums, reading and tokenizing it only once."""
    lookup_words = unigram.word_lookup()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SubwordEncoder(vocabulary)
        for batch in batches:
            for chunk in text_chunks(batch["text"], 2 * CHUNK_BYTES):
                words = split_words(batch["text"][chunk])
                ids = {name: batch[name][chunk] for name in ("id", "own_id")}
                yield pa.record_batch(
                    {
                        **ids,
                        "subwords": pack_subwords(words, encoder),
                        **lookup_words(words),
                    }
                )

    return texts.mapInArrow(
        encode,
        f"{texts.drop('text').schema.toDDL()}, subwords {SUBWORDS_TYPE}, {PARTIAL_SCORES_SCHEMA}",
    )
