"""Batched forward-backward algorithm for linear-chain conditional random fields."""

import numpy as np

from leadrank.llm.batches import lengths_to_offsets, offsets_to_parent_indices

# Label scores are clipped to within this gap of the maximum to prevent float32 underflow.
MAX_SCORE_GAP = 40


def forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-token label marginals and expected transition counts.

    ``emissions`` come from ``potentials``, one row per token; sequence i spans rows ``offsets[i]``
    to ``offsets[i + 1]``. Rows are reordered time-major with the longest sequences first, so that
    each time step is one matrix product over all sequences still active at that step.
    """
    lengths = np.diff(offsets)
    batch_sizes = np.bincount(lengths)[:0:-1].cumsum()[::-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    positions = offsets_to_parent_indices(step_offsets)
    seq_ids = np.argsort(-lengths, kind="stable")[
        np.arange(len(positions)) - step_offsets[positions]
    ]
    order = offsets[seq_ids] + positions
    starts = step_offsets.tolist()
    steps = [
        (slice(prev_start, prev_start + stop - start), slice(start, stop))
        for prev_start, start, stop in zip(starts, starts[1:], starts[2:])
    ]

    unary = emissions.take(order, axis=0)
    pairwise = np.exp(transitions).astype(emissions.dtype)
    ones = np.ones_like(pairwise[:, :1])
    forward = unary / (unary @ ones)
    for prev, curr in steps:
        unnormalized = (forward[prev] @ pairwise) * unary[curr]
        forward[curr] = unnormalized / (unnormalized @ ones)

    backward = np.ones_like(unary)
    expected = np.zeros_like(pairwise)
    for prev, curr in reversed(steps):
        message = unary[curr] * backward[curr]
        message /= ((forward[prev] @ pairwise) * message) @ ones
        backward[prev] = message @ pairwise.T
        expected += forward[prev].T @ message

    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return (forward * backward).take(inverse_order, axis=0), expected * pairwise


def potentials(scores: np.ndarray) -> np.ndarray:
    """Exponentiate label scores after subtracting each row's maximum."""
    return np.exp((scores - scores.max(axis=1, keepdims=True)).clip(-MAX_SCORE_GAP))
