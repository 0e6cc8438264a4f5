"""Viterbi decoding of a label sequence, with a penalty for each label change."""

import numpy as np

_SEGMENT_LENGTH = 128


def viterbi_decode(scores: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Return the labels that maximise the sum of ``scores[item, label]`` minus change penalties.

    ``penalties[i]`` applies if item ``i`` has a different label from the previous item, so a
    penalty of 0 starts an independent sequence. Both are integer arrays. Ties go to the lower label.

    The Viterbi recursion is sequential, but its dependence on the initial state fades quickly. The
    items are therefore split into segments that are decoded together from a guessed state, and a
    segment is recomputed whenever its boundary state changes. The result is exact, and usually
    takes two passes.
    """
    num_items, num_labels = scores.shape
    num_segments = num_items // _SEGMENT_LENGTH + 1
    padding = num_segments * _SEGMENT_LENGTH - num_items
    emissions = np.pad(scores, ((0, padding), (0, 0))).reshape(
        num_segments, _SEGMENT_LENGTH, num_labels
    )
    padded_penalties = np.pad(penalties, (0, padding + 1))
    path_costs = _forward_pass(
        emissions.transpose(1, 2, 0).copy(),
        padded_penalties[:-1].reshape(num_segments, -1).T.copy(),
    )
    return _backtrack(
        path_costs, padded_penalties[1:].reshape(num_segments, -1).T.copy()
    ).T.ravel()[:num_items]


def _forward_pass(emissions: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Return the best path cost by step, label and segment, relative to that step's best label."""
    path_costs = np.empty_like(emissions)
    initial_states = np.zeros_like(emissions[0])
    pending = np.arange(emissions.shape[2])
    while len(pending):
        state = initial_states[:, pending]
        for step in range(_SEGMENT_LENGTH):
            cost = np.minimum(state, penalties[step].take(pending)) - emissions[
                step
            ].take(pending, axis=1)
            path_costs[step][:, pending] = state = cost - cost.min(axis=0)
        pending = 1 + np.flatnonzero(
            (initial_states[:, 1:] != path_costs[-1][:, :-1]).any(axis=0)
        )
        initial_states[:, pending] = path_costs[-1][:, pending - 1]
    return path_costs


def _backtrack(path_costs: np.ndarray, next_penalties: np.ndarray) -> np.ndarray:
    """Return the labels on the best path, indexed by step and segment."""
    best_labels = path_costs.argmin(axis=1)
    path = np.empty_like(best_labels)
    next_labels = best_labels[-1].copy()
    pending = np.arange(path_costs.shape[2])
    while len(pending):
        label = next_labels[pending]
        for step in reversed(range(_SEGMENT_LENGTH)):
            keep_label = path_costs[step][label, pending] < next_penalties[step].take(
                pending
            )
            path[step][pending] = label = np.where(
                keep_label, label, best_labels[step].take(pending)
            )
        pending = np.flatnonzero(next_labels[:-1] != path[0][1:])
        next_labels[pending] = path[0][pending + 1]
    return path
