"""A small causal self-attention network for next-token prediction, implemented in NumPy.

Each position attends to itself and the earlier positions in its window, with a learned relative position
bias. A hidden layer combines the token embedding with the attention output. All windows in a batch are
processed by the same few matrix multiplications.

The output is a two-level hierarchical softmax (Goodman, "Classes for fast maximum entropy training", 2001). The
hidden state predicts both levels: first a class, then one of the *slots* (output units) within that class.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from skytables.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from skytables.llm.class_softmax import ClassSoftmax, exponentiate
from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)


@dataclass(frozen=True)
class AttentionNetwork:
    """The network architecture. Weights are passed as a single flat vector, so they are easy to average.

    ``class_sizes`` holds the number of slots in each class. It is derived from the corpus when a model is fitted.
    """

    n_embeddings: int = 1024
    width: int = 8
    hidden: int = 16
    n_classes: int = 16
    window: int = 16
    class_sizes: tuple[int, ...] = ()

    def unpack(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Return views into the flat weight vector, keyed by parameter name."""
        views, start = {}, 0
        for name, shape in self._shapes().items():
            views[name] = weights[start : start + shape[0] * shape[1]].reshape(shape)
            start += views[name].size
        return views

    def initial_weights(self, slot_priors: np.ndarray, seed: int) -> np.ndarray:
        """Return random initial weights that predict ``slot_priors`` regardless of the context."""
        weights = np.zeros(
            sum(rows * columns for rows, columns in self._shapes().values()), np.float32
        )
        params = self.unpack(weights)
        rng = np.random.default_rng(seed)
        for name, scale in (
            ("embeddings", 0.3),
            ("query", 0.05),
            ("own", 0.25),
            ("attended", 0.25),
        ):
            params[name][:] = rng.normal(0, scale, params[name].shape)
        classes = offsets_to_row_indices(lengths_to_offsets(self.class_sizes))
        class_priors = np.bincount(classes, slot_priors)
        params["class_bias"][:] = np.log(class_priors)
        params["slot_bias"][:] = np.log(slot_priors / class_priors[classes])
        return weights

    def log_probabilities(
        self,
        weights: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        mask: np.ndarray | bool = True,
    ) -> np.ndarray:
        """Return the natural log probability of ``targets[w, t]`` given ``inputs[w, :t + 1]``; 0 outside ``mask``."""
        params = self.unpack(weights)
        result = np.zeros(targets.size, weights.dtype)
        rows = self._rows_by_class(targets, mask)
        attended = self._attend(params, inputs)["attended"].take(rows, axis=0)
        _, class_softmax, slot_softmax = self._predict(
            params, inputs.take(rows), attended, targets.take(rows)
        )
        result[rows] = (
            class_softmax.log_probabilities() + slot_softmax.log_probabilities()
        )
        return result.reshape(targets.shape)

    def gradient(
        self,
        weights: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        mask: np.ndarray,
    ) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood over the positions where ``mask`` is true."""
        gradient = np.zeros_like(weights)
        params = self.unpack(weights)
        grads = self.unpack(gradient)
        state = self._attend(params, inputs)
        rows = self._rows_by_class(targets, mask)
        embedded = state["embedded"]
        attention = state["attention"]
        attended = state["attended"]
        flat_embedded = embedded.reshape(-1, self.width)
        attended_rows = attended.take(rows, axis=0)
        hidden, class_softmax, slot_softmax = self._predict(
            params, inputs.take(rows), attended_rows, targets.take(rows)
        )

        d_rows = class_softmax.back_propagate(
            1 / len(rows), grads["output"], grads["class_bias"]
        )
        d_rows += slot_softmax.back_propagate(
            1 / len(rows), grads["slot_output"], grads["slot_bias"]
        )
        d_rows *= 1 - hidden * hidden
        grads["own"][:], grads["attended"][:] = (
            flat_embedded.take(rows, axis=0).T @ d_rows,
            attended_rows.T @ d_rows,
        )

        position_to_row = np.zeros(targets.size, np.intp)
        position_to_row[rows] = np.arange(len(rows))
        d_hidden = d_rows.take(position_to_row, axis=0)
        d_hidden[~mask.ravel()] = 0
        d_attended = d_hidden @ np.ascontiguousarray(params["attended"].T)
        d_attended *= state["scale"]
        expected_grad = _totals(d_attended * attended).reshape(*inputs.shape, 1)
        d_attended = d_attended.reshape(embedded.shape)
        d_scores = d_attended @ state["keys"]
        d_scores -= expected_grad
        d_scores *= attention
        grads["distance_bias"][:] = np.bincount(
            np.abs(self._distances()).ravel(), d_scores.sum(axis=0).ravel()
        )

        d_queries = (d_scores @ embedded).reshape(flat_embedded.shape)
        grads["query"][:] = flat_embedded.T @ d_queries / self.width
        d_embedded = attention.swapaxes(1, 2) @ d_attended
        d_embedded += d_scores.swapaxes(1, 2) @ state["queries"]
        d_flat_embedded = d_embedded.reshape(flat_embedded.shape)
        d_flat_embedded += d_hidden @ np.ascontiguousarray(params["own"].T)
        d_flat_embedded += d_queries @ np.ascontiguousarray(
            params["query"].T / self.width
        )
        flat_indices = np.arange(grads["embeddings"].size).reshape(-1, self.width)
        sums = np.bincount(
            flat_indices.take(inputs, axis=0).ravel(),
            d_flat_embedded.ravel(),
            flat_indices.size,
        )
        grads["embeddings"][:] = sums.reshape(flat_indices.shape)
        return gradient

    def train(
        self,
        weights: np.ndarray,
        batches: Iterable[tuple[np.ndarray, ...]],
        step_size: float,
    ) -> np.ndarray:
        """Run one Adam step per batch of :meth:`gradient` arguments and return the updated weights."""
        weights, exp_avg, exp_avg_sq = (
            weights.copy(),
            np.zeros_like(weights),
            np.zeros_like(weights),
        )
        for step, batch in enumerate(batches, 1):
            # The epsilon keeps the moving averages of unused embeddings from decaying into slow subnormal floats.
            gradient = self.gradient(weights, *batch) + 1e-15
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient * gradient - exp_avg_sq)
            weights -= (
                step_size
                * min(1, step / 20)
                * exp_avg
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-6)
            )
        return weights

    def _shapes(self) -> dict[str, tuple[int, int]]:
        # No key or value projections are needed: with a single head, they fold into "query" and "attended".
        return {
            "embeddings": (self.n_embeddings, self.width),
            "query": (self.width, self.width),
            "distance_bias": (1, self.window),
            "own": (self.width, self.hidden),
            "attended": (self.width, self.hidden),
            "output": (self.hidden, self.n_classes),
            "class_bias": (1, self.n_classes),
            "slot_output": (self.hidden, sum(self.class_sizes)),
            "slot_bias": (1, sum(self.class_sizes)),
        }

    def _distances(self) -> np.ndarray:
        return np.subtract.outer(np.arange(self.window), np.arange(self.window))

    def _rows_by_class(
        self, targets: np.ndarray, mask: np.ndarray | bool
    ) -> np.ndarray:
        """Return the flat indices where ``mask`` is true, sorted by target class."""
        rows = np.flatnonzero(np.broadcast_to(mask, targets.shape))
        slot_to_class = offsets_to_row_indices(
            lengths_to_offsets(self.class_sizes)
        ).astype(np.min_scalar_type(self.n_classes))
        return rows[np.argsort(slot_to_class[targets.take(rows)], kind="stable")]

    def _attend(
        self, params: dict[str, np.ndarray], inputs: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the attention output (``attended``) and intermediates. ``scale`` normalizes ``attention`` rows."""
        embedded = params["embeddings"].take(inputs, axis=0)
        keys = np.ascontiguousarray(embedded.swapaxes(1, 2))
        queries = (params["embeddings"] @ (params["query"] / self.width)).take(
            inputs, axis=0
        )
        distances = self._distances()
        attention = exponentiate(queries @ keys)
        attention *= np.exp(params["distance_bias"][0])[distances] * (distances >= 0)
        scale = 1 / _totals(attention)[:, None]
        attended = (attention @ embedded).reshape(-1, self.width)
        attended *= scale
        return {
            "embedded": embedded,
            "keys": keys,
            "queries": queries,
            "attention": attention,
            "scale": scale,
            "attended": attended,
        }

    def _predict(
        self,
        params: dict[str, np.ndarray],
        inputs: np.ndarray,
        attended: np.ndarray,
        targets: np.ndarray,
    ) -> tuple[np.ndarray, ClassSoftmax, ClassSoftmax]:
        """Return the hidden states and the class-level and slot-level softmax. Rows must be sorted by class."""
        hidden = (params["embeddings"] @ params["own"]).take(inputs, axis=0)
        hidden += attended @ params["attended"]
        np.tanh(hidden, out=hidden)
        class_offsets = lengths_to_offsets(self.class_sizes)
        root_offsets = np.array([0, self.n_classes])
        classes = offsets_to_row_indices(class_offsets)[targets]
        return (
            hidden,
            ClassSoftmax(
                params["output"],
                params["class_bias"],
                root_offsets,
                hidden,
                np.zeros_like(classes),
                classes,
            ),
            ClassSoftmax(
                params["slot_output"],
                params["slot_bias"],
                class_offsets,
                hidden,
                classes,
                targets,
            ),
        )


def _totals(values: np.ndarray) -> np.ndarray:
    """Sum along the last axis. For short rows a matrix product is several times faster than ``sum``."""
    return values.reshape(-1, values.shape[-1]) @ np.ones(
        values.shape[-1], values.dtype
    )
