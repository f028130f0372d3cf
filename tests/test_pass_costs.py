"""Reducing the non-aggregation overhead of a boosting pass does not change its results."""

import gc
import tracemalloc

import numpy as np
import pytest

from leadrank.models import bins
from leadrank.models.boosting import BoostedTrees


def test_pass_freezes_worker_objects_to_reduce_gc_overhead(spark):
    def get_gc_counts_after_pass(_):
        list(bins._task_histograms({}, [], []))
        return len(gc.get_objects()), gc.get_freeze_count()

    [(tracked_count, frozen_count)] = (
        spark.sparkContext.range(1).map(get_gc_counts_after_pass).collect()
    )
    assert tracked_count < frozen_count / 10


def test_gradient_and_hessian_match_formula_without_temporary_arrays():
    rng = np.random.default_rng(0)
    log_odds = np.append(rng.normal(0, 5, 100_000), [0, -1e3, 1e3, -np.inf, np.inf])
    responses = rng.integers(0, 2, len(log_odds), np.uint8)
    log_odds_copy = log_odds.copy()
    tracemalloc.start()
    try:
        terms = BoostedTrees.terms(log_odds_copy, responses)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    probability = 1 / (1 + np.exp(np.minimum(-log_odds, 60)))
    assert np.array_equal(
        terms, [responses - probability, probability * (1 - probability)]
    )
    assert np.array_equal(log_odds_copy, log_odds)
    assert peak_bytes < 2.5 * log_odds.nbytes


@pytest.mark.parametrize("depth", range(1, 10))
def test_selects_exactly_the_cells_in_visited_leaves(depth):
    rng = np.random.default_rng(depth)
    leaf_ids = np.arange(1 << depth)
    matrix = rng.integers(0, 2, (depth, 9000), np.uint8)
    cells = np.arange(9000)
    split_conditions = [(index, 0) for index in range(depth)]
    cell_leaves = (1 << np.arange(depth)[::-1]) @ matrix
    for visited in (
        leaf_ids == 0,
        leaf_ids == leaf_ids[-1],
        rng.permutation(leaf_ids) % 2 == 0,
    ):
        [actual] = bins._visited_cells([(matrix, cells)], split_conditions, visited)
        mask = visited[cell_leaves]
        np.testing.assert_equal(
            actual, (cell_leaves[mask], [matrix[:, mask], cells[mask]])
        )
