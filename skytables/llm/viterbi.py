"""Exact, batched Viterbi decoding with a uniform penalty for switching labels."""

from __future__ import annotations

import numpy as np

from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

_LANE_LENGTH = 128


def decode_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Label the items of each sequence to maximise the total score minus ``penalty`` per label switch.

    ``scores[label, item]`` are integers and ``offsets`` delimit the sequences. Returns the offsets and labels
    of the same-label spans, which never cross a sequence boundary. Ties prefer not switching, and then
    the smaller label.
    """
    n_items = scores.shape[1]
    non_empty = np.flatnonzero(np.diff(offsets))
    relative_scores = _forward_pass(scores, offsets[non_empty], penalty)

    # A span starts at the start of a sequence, or where switching from the best label scores higher than staying.
    is_span_start = np.ones(scores.shape, bool)
    is_span_start[:, 1:] = relative_scores[:, :-1] < -penalty
    is_span_start[:, offsets[non_empty]] = True
    backpointers = np.maximum.accumulate(
        is_span_start * np.arange(n_items, dtype=np.int32), axis=1
    )

    label_at_start = np.full(n_items, -1)
    sequence_starts = offsets[non_empty]
    span_ends = offsets[non_empty + 1] - 1
    while len(span_ends):
        labels = relative_scores[:, span_ends].argmax(axis=0)
        starts = backpointers[labels, span_ends]
        label_at_start[starts] = labels
        sequence_starts, span_ends = (
            sequence_starts[starts > sequence_starts],
            starts[starts > sequence_starts] - 1,
        )
    starts = np.flatnonzero(label_at_start >= 0)
    return np.append(starts, n_items), label_at_start[starts]


def _forward_pass(
    scores: np.ndarray, sequence_starts: np.ndarray, penalty: int
) -> np.ndarray:
    """Return the best path score for each label and item, relative to the best path up to that item.

    Items are split into lanes that are processed in parallel, each from a speculative initial state. A lane is
    recomputed until its initial state matches the previous lane's final state. Scores converge quickly regardless
    of the initial state, so two passes are typical (Maleki, Musuvathi and Mytkowicz, "Parallelizing dynamic
    programming through rank convergence", 2014).
    """
    n_labels, n_items = scores.shape
    n_lanes = -(-n_items // _LANE_LENGTH)
    padded = np.pad(scores, ((0, 0), (0, n_lanes * _LANE_LENGTH - n_items)))
    steps = np.ascontiguousarray(
        padded.reshape(n_labels, n_lanes, _LANE_LENGTH).transpose(2, 0, 1)
    )
    floors = np.full(n_lanes * _LANE_LENGTH, -penalty, scores.dtype)
    floors[sequence_starts] = 0
    floors = floors.reshape(n_lanes, _LANE_LENGTH).T

    relative_scores = np.empty_like(steps)
    initial_states = np.zeros((n_labels, n_lanes), scores.dtype)
    active_lanes = np.arange(n_lanes)
    while len(active_lanes):
        state = initial_states[:, active_lanes]
        active_steps = steps.take(active_lanes, axis=2)
        for step, floor in zip(active_steps, floors.take(active_lanes, axis=1)):
            step += np.maximum(state, floor)
            step -= step.max(axis=0)
            state = step
        relative_scores[:, :, active_lanes] = active_steps
        active_lanes = (
            np.flatnonzero(
                (relative_scores[-1, :, :-1] != initial_states[:, 1:]).any(axis=0)
            )
            + 1
        )
        initial_states[:, active_lanes] = relative_scores[-1][:, active_lanes - 1]
    return relative_scores.transpose(1, 2, 0).reshape(n_labels, n_lanes * _LANE_LENGTH)[
        :, :n_items
    ]
