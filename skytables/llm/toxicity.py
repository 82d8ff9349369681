"""A toxicity classifier trained with positive-unlabelled (PU) learning from confirmed toxic and unlabelled texts.

Training minimises the non-negative risk of Kiryo, Niu, du Plessis and Sugiyama ("Positive-unlabeled
learning with non-negative risk estimator", 2017). The model is linear in the counts of *cues*: the
words and word stems that are significantly more frequent in the confirmed texts than in the unlabelled ones.

Every text contributes to the unlabelled risk. The cue counts are randomly partitioned into shards, each shard
runs gradient descent on its own risk estimate, and Spark averages the weights (Zinkevich, Weimer, Smola and Li,
"Parallelized stochastic gradient descent", 2010).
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
    from_list_array,
    offsets_to_row_indices,
    row_sums,
    to_list_array,
)
from skytables.llm.inputs import (
    sample_examples,
    select_id_and_text,
    repartition_if_small,
)
from skytables.llm.logistic import sigmoid
from skytables.llm.vector_sums import (
    ENTRIES_SCHEMA,
    to_sparse_entries,
    sum_sparse_entries,
)
from skytables.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    split_words,
    text_chunks,
    make_text_udf,
)
from skytables.plans.scratch import materialize, materialize_with_total
from skytables.plans.sizing import task_count
from skytables.plans.stages import quoted
from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Word prefixes of these byte lengths are counted as stems, so that cues generalise to unseen inflections.
STEM_BYTES = (4, 5, 6, 7)

# Minimum frequency ratio and z-score (confirmed vs. unlabelled texts) for a form to be selected as a cue.
_MIN_LIFT = 2.0
_MIN_Z = 2.5

# Sentinel key for the total text count. No word or stem is empty, so it cannot collide.
_EVERY_TEXT = b""

_STEPS = 500
_STEP_SIZE = 0.3
_RIDGE = 2.0

# Weights are summed in fixed point with this unit, so the model does not depend on summation order.
_WEIGHT_UNIT = 2.0**-40

# The sigmoid loss sets the decision boundary but not the scale. With this, a text without cues scores about 0.02.
_SHARPNESS = 4.0

# Smallest sliding window that is scored separately, roughly the length of a typical text.
_WINDOW_WORDS = 256


@dataclass(frozen=True)
class ToxicityModel:
    """Cue weights, where a weighted sum of 1 or more means toxic. Whole-word cues end in a space; stems do not."""

    cues: list[bytes]
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the maximum score over the whole text and its passages, from 0 to 1 with a threshold of 0.5.

        Null and empty texts get the same score as any text without cues.
        """
        return make_text_udf(self._score, "double")(F.lower(text))

    def _score(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, NOT_ALPHANUMERIC)
        word_weights = np.append(self.weights, 0.0)[
            _lookup_cue_indices(words, self.cues)
        ].sum(axis=0)
        weights = word_weights[words.ids]
        offsets = words.bounds
        raw_scores = row_sums(weights, offsets) * _length_scale(words.counts)
        for row in np.flatnonzero(words.counts > _WINDOW_WORDS):
            raw_scores[row] = max(
                raw_scores[row],
                _max_passage_score(weights[offsets[row] : offsets[row + 1]]),
            )
        return pa.array(sigmoid(_SHARPNESS * (raw_scores - 1)))


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    *,
    max_examples: int = 10_000,
    max_bytes: int = 48 * 1024**2,
    counts_per_shard: int = 1_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model to ``docs``, using the ids in ``confirmed`` as known toxic examples.

    ``prior`` is the fraction of toxic documents in ``docs``. Every word form that is significantly more frequent
    in the confirmed sample than in ``docs`` becomes a cue. The sample is capped at ``max_examples`` whole texts
    and ``max_bytes``, and only its cue counts are collected. All of ``docs`` is used as the unlabelled set, in
    shards of about ``counts_per_shard`` cue counts. Texts are deduplicated for the risk estimate, null and empty
    texts are dropped, and other columns are ignored. With no confirmed texts or a prior of 0, the model
    classifies everything as non-toxic.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"prior must be between 0 and 1, got {prior}")
    texts = select_id_and_text(docs, id_col, text_col)
    positives = confirmed.select(
        F.col(quoted(id_col)).alias("id"), F.lit(1).alias("label")
    )
    sampled = sample_examples(texts, positives, max_examples, max_bytes)
    examples = sampled.repartition(task_count(sampled)).select(
        "label", F.lower("text").alias("text")
    )
    unlabelled = (
        repartition_if_small(texts)
        .filter("text != ''")
        .select(F.lit(0).alias("label"), F.lower("text").alias("text"))
    )
    cues = _select_cues(examples.union(unlabelled))
    if not cues or not prior:
        return ToxicityModel([], np.zeros(0))

    count_cues = make_text_udf(
        lambda chunk: _count_cues(chunk, cues),
        "struct<cues array<int>, values array<float>>",
    )
    cue_counts = examples.union(unlabelled).withColumns(
        {"key": F.xxhash64("text"), "found": count_cues("text")}
    )
    deduplicated = cue_counts.dropDuplicates(["label", "key"]).select(
        "label", "key", "found.*"
    )
    features, n_counts = materialize_with_total(
        deduplicated, "sum(if(label = 0, size(cues) + 1, 0))"
    )
    return ToxicityModel(
        cues,
        _fit_and_average_shards(
            features, 1 + n_counts // counts_per_shard, prior, len(cues)
        ),
    )


def non_negative_risk(
    margins: np.ndarray, is_confirmed: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the prior-corrected risk under the sigmoid loss, and the training gradient for each margin.

    The negative-class risk is the unlabelled risk minus the contribution of toxic texts. A value below
    zero can only come from overfitting, so it is clamped to zero and the gradient is set to raise it again.
    """
    probabilities = sigmoid(margins)
    positive_weights = prior * is_confirmed / max(is_confirmed.sum(), 1)
    negative_weights = ~is_confirmed / max((~is_confirmed).sum(), 1) - positive_weights
    positive_risk = positive_weights @ (1 - probabilities)
    negative_risk = negative_weights @ probabilities
    direction = (
        negative_weights - positive_weights if negative_risk >= 0 else -negative_weights
    )
    return float(positive_risk + max(negative_risk, 0)), direction * probabilities * (
        1 - probabilities
    )


def _get_word_forms(words: Words) -> list[pa.Array]:
    """Return the whole-word form and stems of each distinct word. A stem is null if the word is too short."""
    lengths = pc.binary_length(words.vocabulary)
    stems = [
        pc.if_else(
            pc.greater_equal(lengths, size),
            pc.binary_slice(words.vocabulary, 0, size),
            None,
        )
        for size in STEM_BYTES
    ]
    return [pc.binary_join_element_wise(words.vocabulary, b" ", b""), *stems]


def _lookup_cue_indices(words: Words, cues: list[bytes]) -> np.ndarray:
    """Return the cue index for each form (rows) of each distinct word (columns), or -1 if it is not a cue."""
    cue_array = pa.array(cues, pa.binary())
    return np.array(
        [
            pc.index_in(form, cue_array).fill_null(-1).to_numpy()
            for form in _get_word_forms(words)
        ]
    )


def _length_scale(n_words: np.ndarray | int) -> np.ndarray:
    """Return the length normalisation factor. Longer texts and passages match more weak cues by chance."""
    return np.sqrt(50 / (n_words + 50))


def _max_passage_score(weights: np.ndarray) -> float:
    """Return a text's maximum sliding-window score, with window sizes doubling from ``_WINDOW_WORDS``."""
    prefix_sums = np.append(0, np.cumsum(weights))
    window_size = _WINDOW_WORDS
    max_score = 0.0
    while window_size < len(weights):
        max_score = max(
            max_score,
            (prefix_sums[window_size:] - prefix_sums[:-window_size]).max()
            * _length_scale(window_size),
        )
        window_size *= 2
    return max_score


def _count_forms_per_text(
    words: Words, numbers: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct form ids, their counts, and the per-text offsets into both arrays."""
    form_ids = numbers[:, words.ids]
    keys, counts = np.unique(
        (offsets_to_row_indices(words.bounds) << 32 | form_ids)[form_ids >= 0],
        return_counts=True,
    )
    return (
        keys.astype(np.int32),
        counts,
        np.searchsorted(keys >> 32, np.arange(len(words.bounds))),
    )


def _count_cues(texts: pa.Array, cues: list[bytes]) -> pa.Array:
    words = split_words(texts, NOT_ALPHANUMERIC)
    cue_indices, counts, offsets = _count_forms_per_text(
        words, _lookup_cue_indices(words, cues)
    )
    values = (
        counts * _length_scale(words.counts)[offsets_to_row_indices(offsets)]
    ).astype(np.float32)
    return pa.StructArray.from_arrays(
        [to_list_array(cue_indices, offsets), to_list_array(values, offsets)],
        ["cues", "values"],
    )


def _count_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-chunk document frequencies of each form in the confirmed and unlabelled texts."""
    names = ["form", "confirmed", "unlabelled"]
    for batch in batches:
        n_unlabelled, n_confirmed = np.bincount(
            batch["label"].to_numpy(), minlength=2
        ).tolist()
        yield pa.record_batch([[_EVERY_TEXT], [n_confirmed], [n_unlabelled]], names)
        for chunk in text_chunks(batch["text"]):
            words = split_words(batch["text"][chunk], NOT_ALPHANUMERIC)
            forms = pa.concat_arrays(_get_word_forms(words)).dictionary_encode()
            vocab_form_ids = (
                forms.indices.fill_null(-1)
                .to_numpy()
                .reshape(1 + len(STEM_BYTES), len(words.vocabulary))
            )
            form_ids, _, offsets = _count_forms_per_text(words, vocab_form_ids)
            labels = batch["label"][chunk].to_numpy()[offsets_to_row_indices(offsets)]
            counts = [
                np.bincount(form_ids[labels == label], minlength=len(forms.dictionary))
                for label in (1, 0)
            ]
            yield pa.record_batch([forms.dictionary, *counts], names)


def _select_cues(examples: DataFrame) -> list[bytes]:
    """Select all forms that are overrepresented in the confirmed texts, using a two-proportion z-test."""
    partial_counts = examples.mapInArrow(
        _count_forms, "form binary, confirmed long, unlabelled long"
    )
    totals = partial_counts.groupBy("form").agg(
        F.sum("confirmed").alias("p"), F.sum("unlabelled").alias("u")
    )
    counts = materialize(totals.filter("p >= 2"))
    n_confirmed, n_unlabelled = counts.filter(F.col("form") == _EVERY_TEXT).select(
        "p", "u"
    ).first() or (0, 0)
    if not n_confirmed or not n_unlabelled:
        return []
    confirmed_rate = F.col("p") / n_confirmed
    unlabelled_rate = F.col("u") / n_unlabelled
    pooled_rate = (F.col("p") + F.col("u")) / (n_confirmed + n_unlabelled)
    z = F.try_divide(
        confirmed_rate - unlabelled_rate,
        F.sqrt(pooled_rate * (1 - pooled_rate) * (1 / n_confirmed + 1 / n_unlabelled)),
    )
    significant_forms = counts.filter(
        (confirmed_rate >= _MIN_LIFT * unlabelled_rate) & (z >= _MIN_Z)
    )
    return sorted(significant_forms.select("form").toArrow()["form"].to_pylist())


def _fit_and_average_shards(
    features: DataFrame, n_shards: int, prior: float, n_cues: int
) -> np.ndarray:
    """Fit each unlabelled shard against the confirmed texts and average the models, weighted by shard size."""
    unlabelled = features.filter("label = 0")
    confirmed = features.filter("label = 1").toArrow().sort_by("key")
    n_texts = unlabelled.count()

    def fit_shard(shard: pa.Table) -> pa.Table:
        training_data = pa.concat_tables(
            [
                shard.drop_columns("shard").sort_by("key").cast(confirmed.schema),
                confirmed,
            ]
        )
        scaled_weights = (
            _minimise_risk(training_data, prior, n_cues) * shard.num_rows / n_texts
        )
        return pa.Table.from_batches(
            [to_sparse_entries(np.rint(scaled_weights / _WEIGHT_UNIT).astype(np.int64))]
        )

    shards = unlabelled.withColumn(
        "shard", F.pmod("key", n_shards).cast("int")
    ).repartitionById(n_shards, "shard")
    return (
        sum_sparse_entries(
            shards.groupBy("shard").applyInArrow(fit_shard, ENTRIES_SCHEMA), n_cues
        )
        * _WEIGHT_UNIT
    )


def _minimise_risk(features: pa.Table, prior: float, n_cues: int) -> np.ndarray:
    """Run projected gradient descent with momentum. The ridge penalty is stronger with fewer confirmed texts."""
    (columns, offsets), (values, _) = from_list_array(
        features["cues"]
    ), from_list_array(features["values"])
    rows = offsets_to_row_indices(offsets)
    is_confirmed = features["label"].to_numpy() == 1
    ridge = _RIDGE / is_confirmed.sum()
    weights = np.zeros(n_cues)
    velocity = np.zeros(n_cues)
    # Reuse one buffer across steps. To fill it without a copy, take() needs intp indices and no bounds check.
    columns, terms = columns.astype(np.intp), np.empty(len(columns))
    for _ in range(_STEPS):
        np.multiply(weights.take(columns, out=terms, mode="clip"), values, out=terms)
        _, gradients = non_negative_risk(
            row_sums(terms, offsets) - 1, is_confirmed, prior
        )
        np.multiply(gradients.take(rows, out=terms, mode="clip"), values, out=terms)
        velocity = (
            0.9 * velocity
            + np.bincount(columns, terms, n_cues) / prior
            + ridge * weights
        )
        weights = np.maximum(weights - _STEP_SIZE * velocity, 0)
    return weights
