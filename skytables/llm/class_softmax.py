"""Class-based softmax: each row of a batch is normalized over the slots of its own class only.

Rows are sorted by class, so each class needs one matrix product and all exponentiated logits share one flat array.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from skytables.llm.arrays import lengths_to_offsets
from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Logits are clipped to this magnitude, which is cheaper than subtracting each row's maximum.
_MAX_EXPONENT = 25.0


def exponentiate(logits: np.ndarray) -> np.ndarray:
    """Clip and exponentiate logits in place."""
    if max(logits.max(), -logits.min()) > _MAX_EXPONENT:
        logits.clip(-_MAX_EXPONENT, _MAX_EXPONENT, out=logits)
    return np.exp(logits, out=logits)


class ClassSoftmax:
    """Compute the probability of each row's target slot within its class, given the row's ``hidden`` state.

    Class ``c`` covers the slots from ``class_offsets[c]`` up to the next offset, and ``classes`` must be sorted.
    ``weights`` has one column per slot. The ``bias`` is applied as a multiplicative factor in the row sums,
    which saves a pass over the exponentiated logits.
    """

    def __init__(
        self,
        weights: np.ndarray,
        bias: np.ndarray,
        class_offsets: np.ndarray,
        hidden: np.ndarray,
        classes: np.ndarray,
        targets: np.ndarray,
    ) -> None:
        self._weights = weights
        self._factors = np.exp(bias.ravel())
        self._hidden = hidden
        row_offsets = np.searchsorted(classes, np.arange(len(class_offsets)))
        score_offsets = lengths_to_offsets(np.diff(class_offsets)[classes])
        self._chosen, self._chosen_factors = (
            score_offsets[:-1] + targets - class_offsets[classes],
            self._factors[targets],
        )
        self._odds = np.empty(score_offsets[-1], weights.dtype)
        self._totals = np.empty(len(targets), weights.dtype)
        self._blocks = [
            (rows, cols, self._odds[flat].reshape(-1, cols.stop - cols.start))
            for rows, cols, flat in zip(
                *map(
                    _offsets_to_slices,
                    (row_offsets, class_offsets, score_offsets[row_offsets]),
                )
            )
            if rows.stop > rows.start
        ]
        for rows, cols, scores in self._blocks:
            np.dot(hidden[rows], np.ascontiguousarray(weights[:, cols]), out=scores)
        exponentiate(self._odds)
        for rows, cols, scores in self._blocks:
            np.dot(scores, self._factors[cols], out=self._totals[rows])

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log probability of each row's target slot."""
        return np.log(self._odds[self._chosen] * self._chosen_factors / self._totals)

    def back_propagate(
        self, loss_scale: float, d_weights: np.ndarray, d_bias: np.ndarray
    ) -> np.ndarray:
        """Backpropagate the summed negative log-likelihood times ``loss_scale``. Overwrites the cached scores.

        Fills ``d_weights`` and ``d_bias``, which must be zero-initialized, and returns the hidden state gradients.
        """
        self._odds[self._chosen] -= self._totals / self._chosen_factors
        scale = loss_scale / self._totals
        scale_matrix = np.repeat(scale, self._hidden.shape[1]).reshape(
            self._hidden.shape
        )
        scaled_hidden = self._hidden * scale_matrix
        scaled_weights = np.ascontiguousarray((self._weights * self._factors).T)
        d_hidden = np.empty_like(scaled_hidden)
        for rows, cols, errors in self._blocks:
            d_weights[:, cols], d_bias[0, cols] = np.dot(
                scaled_hidden[rows].T, errors
            ), np.dot(scale[rows], errors)
            np.dot(errors, scaled_weights[cols], out=d_hidden[rows])
        d_weights *= self._factors
        d_bias *= self._factors
        d_hidden *= scale_matrix
        return d_hidden


def _offsets_to_slices(bounds: np.ndarray) -> list[slice]:
    return [slice(start, stop) for start, stop in pairwise(bounds.tolist())]
