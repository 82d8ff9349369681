"""Train a causal self-attention language model on a whole corpus and use it to score texts.

The network uses the context to predict the next subword's frequency class and then the subword within that class.
Training uses local SGD: shards of bounded size start from the same weights, and Spark averages their
updates. Every training token is used.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytables.llm.arrays import concat_ranges, row_sums
from skytables.llm.attention import AttentionNetwork
from skytables.llm.subwords import SubwordEncoder, pack_ids, unpack_ids
from skytables.llm.vector_sums import (
    ENTRIES_SCHEMA,
    to_sparse_entries,
    sum_sparse_entries,
)
from skytables.llm.words import (
    CHUNK_BYTES,
    Words,
    split_words,
    text_chunks,
    make_text_udf,
)
from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

SUBWORDS_TYPE = "struct<packed binary, count long>"

# Maximum tokens per training batch. Batches are smaller if a shard would otherwise run too few steps.
_TOKENS_PER_BATCH = 4096
_MIN_STEPS_PER_SHARD = 300
_SCORING_TOKENS_PER_BATCH = 8192

_UNSEEN_PSEUDOCOUNT = 0.01

# Updates are summed in fixed point at this resolution, so the model does not depend on summation order.
_UPDATE_UNIT = 2.0**-40


@dataclass(frozen=True)
class AttentionModel:
    """A network, its weights and the mapping from each subword to its *slot* (its input and output index).

    Frequent subwords get dedicated slots, while rare ones share slots. ``log_share`` is the log probability of a
    subword within its slot, and is the only context-independent term of a score.
    """

    network: AttentionNetwork
    weights: np.ndarray
    slot_of: np.ndarray
    log_share: np.ndarray

    @property
    def end_id(self) -> int:
        """The id of the end-of-text token, which is also the only context for a text's first token."""
        return len(self.slot_of) - 1

    def score(self, subwords: Column) -> Column:
        """Return the log10 probability of each text, given the output of :func:`encode_subwords`."""
        return make_text_udf(self._score, "double")(subwords["packed"])

    def token_log_probabilities(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each token's natural log probability. Windows overlap by 25%; the overlap only provides context."""
        result = self.log_share.take(ids)
        slots = self.slot_of.take(ids)
        window = self.network.window
        windows = context_windows(offsets, window, overlap=window // 4)
        for positions, mask in _batch_windows(
            windows, window, _SCORING_TOKENS_PER_BATCH
        ):
            slot_log_probs = self.network.log_probabilities(
                self.weights, *_inputs_and_targets(slots, positions), mask
            )
            result[positions[mask]] += slot_log_probs[mask]
        return result

    def trained_weights(
        self, ids: np.ndarray, offsets: np.ndarray, step_size: float, seed: int
    ) -> np.ndarray:
        """Train for one epoch on the shuffled windows of these texts and return the updated weights."""
        windows = np.random.default_rng(seed).permutation(
            context_windows(offsets, self.network.window, overlap=0)
        )
        batches = _batch_windows(
            windows,
            self.network.window,
            min(_TOKENS_PER_BATCH, len(ids) // _MIN_STEPS_PER_SHARD),
        )
        slots = self.slot_of.take(ids)
        train_batches = (
            (*_inputs_and_targets(slots, positions), mask)
            for positions, mask in batches
        )
        return self.network.train(self.weights, train_batches, step_size)

    def _score(self, packed: pa.Array) -> pa.Array:
        ids, offsets = unpack_ids(packed, self.end_id)
        return pa.array(
            row_sums(self.token_log_probabilities(ids, offsets), offsets) / math.log(10)
        )


def encode_subwords(text: Column | str, vocabulary: list[bytes]) -> Column:
    """Encode text as a struct of ``packed`` subword ids and their ``count``. Null or empty text is one end token."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = SubwordEncoder(vocabulary)
        for texts in batches:
            for chunk in text_chunks(texts, 2 * CHUNK_BYTES):
                yield pack_subwords(split_words(texts[chunk]), encoder)

    return F.arrow_udf(encode, SUBWORDS_TYPE)(text)


def pack_subwords(words: Words, encoder: SubwordEncoder) -> pa.Array:
    """Build the :func:`encode_subwords` structs from pre-split words, so that a task can reuse the words."""
    ids, offsets = encoder.encode_words(words)
    fields = [pack_ids(ids, offsets, encoder.end_id), pa.array(np.diff(offsets))]
    return pa.StructArray.from_arrays(fields, ["packed", "count"])


def fit_attention_model(
    encoded_df: DataFrame,
    vocabulary: list[bytes],
    network: AttentionNetwork = AttentionNetwork(),
    *,
    n_passes: int = 1,
    n_merges: int = 4,
    tokens_per_shard: int = 1_200_000,
    step_size: float = 0.02,
    seed: int = 0,
) -> AttentionModel:
    """Train on all of ``encoded_df``, a materialized table of ``id`` and ``subwords`` (see :func:`encode_subwords`).

    Every text is used ``n_passes`` times, regardless of corpus size. Training runs in ``n_merges`` rounds, each of
    which processes a subset of the texts and then averages the weights. The model depends only on the rows and
    ``seed``, not on partitioning. Empty input gives a uniform distribution over subwords.
    """
    if not 1 <= n_passes <= n_merges:
        raise ValueError(f"n_passes must be between 1 and n_merges, got {n_passes}")
    texts = encoded_df.select(
        F.xxhash64("id", F.lit(seed)).alias("key"), "subwords.packed"
    )
    counts = _count_subwords(texts, len(vocabulary))
    model = _init_model(counts, network, seed)
    n_tokens = int(counts.sum())
    if not n_tokens:
        return model
    n_shards = max(1, n_tokens * n_passes // n_merges // tokens_per_shard)
    for round_index in range(n_merges):
        round_texts = texts.filter(
            F.pmod(F.pmod("key", n_merges) - round_index, n_merges) < n_passes
        )
        shards = round_texts.withColumn(
            "shard", F.pmod(F.xxhash64("key"), n_shards).cast("int")
        )
        # Shards are small but compute-heavy, so give each its own partition that AQE will not coalesce.
        shards = shards.repartitionById(n_shards, "shard")
        update = _mean_update(
            shards,
            model,
            step_size * (1 - round_index / n_merges),
            seed + round_index,
            n_tokens,
        )
        model = replace(model, weights=model.weights + update)
    return model


def context_windows(offsets: np.ndarray, window: int, overlap: int) -> np.ndarray:
    """Split each text into sliding windows, returned as rows of (start, first scored position, end).

    Each token is scored by exactly one window.
    """
    stride = window - overlap
    n_windows = np.maximum(-(-(np.diff(offsets) - overlap) // stride), 1)
    text_index = np.repeat(np.arange(len(n_windows)), n_windows)
    window_index = concat_ranges(np.zeros_like(n_windows), n_windows)
    starts = offsets[text_index] + stride * window_index
    return np.column_stack(
        [
            starts,
            starts + overlap * (window_index > 0),
            np.minimum(starts + window, offsets[text_index + 1]),
        ]
    )


def _batch_windows(
    windows: np.ndarray, window: int, n_tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the token positions and scoring mask of each batch, padding short windows with their last position."""
    batch_size = max(1, n_tokens // window)
    for batch_start in range(0, len(windows), batch_size):
        starts, score_starts, stops = windows[batch_start : batch_start + batch_size].T[
            :, :, None
        ]
        positions = starts + np.arange(window)
        yield np.minimum(positions, stops - 1), (positions >= score_starts) & (
            positions < stops
        )


def _inputs_and_targets(
    slots: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    # Each text follows the previous text's end token; for the first text, index -1 wraps to the last end token.
    return slots.take(positions - 1).astype(np.intp), slots.take(positions).astype(
        np.intp
    )


def _count_subwords(texts: DataFrame, end_id: int) -> np.ndarray:
    """Count the occurrences of each subword id across all texts."""
    vocab_size = end_id + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for chunk in text_chunks(batch["packed"]):
                counts += np.bincount(
                    unpack_ids(batch["packed"][chunk], end_id)[0], minlength=vocab_size
                )
        yield to_sparse_entries(counts)

    return sum_sparse_entries(
        texts.select("packed").mapInArrow(count_partition, ENTRIES_SCHEMA), vocab_size
    )


def _init_model(
    counts: np.ndarray, network: AttentionNetwork, seed: int
) -> AttentionModel:
    """Initialize a model. Frequent subwords get dedicated slots; the rest share the last eighth round-robin."""
    priors = (counts + _UNSEEN_PSEUDOCOUNT) / (counts + _UNSEEN_PSEUDOCOUNT).sum()
    rank = np.argsort(np.argsort(-counts, kind="stable"))
    n_shared = max(1, network.n_embeddings // 8)
    n_dedicated = network.n_embeddings - n_shared
    id_to_slot = np.where(
        rank < n_dedicated, rank, n_dedicated + (rank - n_dedicated) % n_shared
    )
    id_to_slot = id_to_slot.astype(np.min_scalar_type(network.n_embeddings))
    slot_priors = np.bincount(id_to_slot, priors)
    network = replace(network, class_sizes=_class_sizes(slot_priors, network.n_classes))
    weights = network.initial_weights(slot_priors, seed)
    return AttentionModel(
        network, weights, id_to_slot, np.log(priors / slot_priors[id_to_slot])
    )


def _class_sizes(slot_priors: np.ndarray, n_classes: int) -> tuple[int, ...]:
    """Split the slots into classes with equal sums of square-root priors, minimizing the second-level softmax cost.

    See Zweig and Makarychev, "Speed regularization and optimality in word classing", 2013.
    """
    if n_classes > len(slot_priors):
        raise ValueError(f"{len(slot_priors)} slots cannot fill {n_classes} classes")
    prefix_sums = np.append(0, np.cumsum(np.sqrt(slot_priors)))
    starts = [0]
    for classes_left in range(n_classes, 1, -1):
        target = (
            prefix_sums[starts[-1]]
            + (prefix_sums[-1] - prefix_sums[starts[-1]]) / classes_left
        )
        starts.append(
            min(
                max(starts[-1] + 1, np.abs(prefix_sums - target).argmin()),
                len(prefix_sums) - classes_left,
            )
        )
    return tuple(np.diff([*starts, len(slot_priors)]).tolist())


def _mean_update(
    shards: DataFrame, model: AttentionModel, step_size: float, seed: int, n_tokens: int
) -> np.ndarray:
    """Train on each shard and return the mean weight update, weighted by shard token count."""

    def train_shard(shard: pa.Table) -> pa.Table:
        ids, offsets = unpack_ids(shard.sort_by("key")["packed"], model.end_id)
        delta = model.trained_weights(ids, offsets, step_size, seed) - model.weights
        weighted_delta = np.append(delta, 1.0) * len(ids) / n_tokens
        return pa.Table.from_batches(
            [to_sparse_entries(np.rint(weighted_delta / _UPDATE_UNIT).astype(np.int64))]
        )

    total = sum_sparse_entries(
        shards.groupBy("shard").applyInArrow(train_shard, ENTRIES_SCHEMA),
        len(model.weights) + 1,
    )
    return (total[:-1] / max(total[-1], 1)).astype(np.float32)
