"""Inference for semi-Markov conditional random fields (Sarawagi and Cohen, 2004).

A segmentation splits a token sequence into entities of bounded length and single non-entity
tokens. Its score is the sum of the entity scores, plus a transition score for each pair of adjacent
entities. Non-entity tokens score zero.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

Segment = tuple[int, int, int]
MAX_EXPONENT = 700


def segment_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute entity marginals and expected transition counts with the forward-backward algorithm.

    ``scores[sequence, start, length - 1, label]`` is ``-inf`` for invalid entity spans.
    """
    batch_size, seq_len, max_span, num_labels = scores.shape
    potentials = np.exp(
        scores.clip(max=MAX_EXPONENT / seq_len - np.log(2 * num_labels))
    )
    exp_trans = np.vstack([np.ones(num_labels), np.exp(transitions)])

    alpha = np.zeros((batch_size, seq_len + max_span, num_labels + 1))
    alpha[:, 0, 0] = 1
    for start in range(seq_len):
        incoming = alpha[:, start] @ exp_trans
        alpha[:, start + 1 : start + 1 + max_span, 1:] += (
            incoming[:, None] * potentials[:, start]
        )
        alpha[:, start + 1, 0] = alpha[:, start].sum(axis=1)

    beta = np.ones_like(alpha)
    outgoing = np.zeros((batch_size, seq_len, num_labels))
    end_beta = sliding_window_view(beta[:, 1:, 1:], max_span, axis=1).swapaxes(2, 3)
    for start in reversed(range(seq_len)):
        outgoing[:, start] = (potentials[:, start] * end_beta[:, start]).sum(axis=1)
        beta[:, start] = beta[:, start + 1, :1] + outgoing[:, start] @ exp_trans.T

    norm_alpha = alpha[:, :seq_len] / beta[:, :1, :1]
    expected_counts = np.einsum("lta,ltb->ab", norm_alpha, outgoing) * exp_trans
    return (norm_alpha @ exp_trans)[
        :, :, None
    ] * potentials * end_beta, expected_counts[1:]


def best_segments(
    candidates: Iterable[tuple[int, int, int, float]], transitions: np.ndarray
) -> list[Segment]:
    """Find the best segmentation from (start, stop, label, score) candidates by Viterbi decoding.

    If no transition score is positive, candidates with negative scores can be pruned beforehand.
    """
    candidates = sorted(candidates, key=lambda candidate: candidate[1])
    stops = [stop for _, stop, _, _ in candidates]
    path_scores = []
    backpointers = []
    prefix_best = [(0.0, -1)]
    for start, _, label, score in candidates:
        adjacent = range(bisect_left(stops, start), bisect_right(stops, start))
        options = [
            (path_scores[i] + transitions[candidates[i][2], label], i) for i in adjacent
        ]
        prev_score, prev_index = max([prefix_best[adjacent.start], *options])
        prefix_best.append(max(prefix_best[-1], (prev_score + score, len(path_scores))))
        path_scores.append(prev_score + score)
        backpointers.append(prev_index)
    segments, i = [], prefix_best[-1][1]
    while i >= 0:
        segments.append(candidates[i][:3])
        i = backpointers[i]
    return segments[::-1]
