"""Boosting's memory, scan and network optimisations do not change the fitted trees."""

import pickle
import uuid

import numpy as np
import pytest

from leadrank.models import bins
from leadrank.models.boosting import AdaBoost, BoostedTrees, boost
from tests.support import create_prepared_df
from tests.test_learners import compute_reference_boosting_scores, sample, scores


def described(model):
    return {
        split: [(tree.inputs, tree.thresholds, list(tree.leaves)) for tree in trees]
        for split, trees in model.trees.items()
    }


def test_identically_binned_leads_are_aggregated_with_counts(spark, monkeypatch):
    monkeypatch.setattr(bins, "LEADS_PER_BLOCK", 100)
    inputs, responses = sample(20_000, levels=3)
    df = create_prepared_df(spark, inputs, responses)
    learner = BoostedTrees(rounds=3, depth=2)
    with bins.BinnedLeads(df, [(0, bins.candidate_edges(df)[0])]) as binned_leads:
        [counts] = binned_leads.each_fit(
            lambda _, blocks: [block[2] for block in blocks]
        )[0]
    assert len(counts) <= 2 * 3**3 and counts.sum() == 20_000 and counts.max() > 255
    split_masks = [values > level for values in inputs.T for level in np.unique(values)]
    expected = compute_reference_boosting_scores(
        inputs, responses, learner, split_masks
    )
    assert scores(learner.fit(df), df) == pytest.approx(expected, abs=1e-6)


def test_distributed_fits_match_single_task_fits(spark, monkeypatch):
    df = create_prepared_df(spark, *sample(3000), split=np.arange(3000) % 2)
    learners = [BoostedTrees(rounds=6, depth=3), AdaBoost(rounds=14)]
    single_task_models = boost(df, learners)
    monkeypatch.setattr(bins, "LEADS_PER_BLOCK", 300)
    monkeypatch.setattr(bins, "BLOCKS_PER_UNDIVIDED_FIT", 1)
    monkeypatch.setattr("leadrank.models.boosting.TREES_PER_CHECKPOINT", 8)
    assert list(map(described, boost(df, learners))) == list(
        map(described, single_task_models)
    )


def test_histogram_skips_excluded_features():
    matrix = np.array([[200] * 4, [0, 1, 1, 2], [200] * 4], np.uint8)
    block = matrix, np.uint8([1, 0, 1, 1]), np.uint8([1, 2, 3, 4]), np.zeros(4)
    request = BoostedTrees.terms, [], [], np.array([True])
    gradient, hessian = bins.histogram([block], request, np.array([0, 1, 4, 5]))
    assert gradient.tolist() == [[3, 0.5, 0.5, 2, 3]]
    assert hessian.tolist() == [[2.5, 0.25, 1.25, 1, 2.5]]


def test_grid_using_all_cores_avoids_a_job_per_tree_level(spark, monkeypatch):
    monkeypatch.setattr(bins, "LEADS_PER_BLOCK", 300)
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    grid = [BoostedTrees(rounds=25, leaf_l2=n) for n in range(sc.defaultParallelism)]
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        models = boost(create_prepared_df(spark, *sample(1000)), grid)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert [len(model.trees[0]) for model in models] == [25] * len(grid)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(job_group)) < 25


@pytest.mark.parametrize("filled", [0, 0.5])
def test_histogram_compresses_losslessly_to_under_a_third_of_its_size(filled):
    rng = np.random.default_rng(0)
    shape = (2, 16, 901)
    units = rng.integers(-(2**30), 2**30, shape) * (rng.random(shape) < filled)
    histogram = units * bins.TERM_UNIT
    compressed = bins._compress_histogram(histogram)
    assert len(pickle.dumps(compressed)) < histogram.nbytes / 3
    assert np.array_equal(bins._decompress_histogram(compressed), histogram)


def test_cells_are_stored_in_runs_and_run_sums_match_per_cell_sums(spark):
    discrete_inputs, responses = sample(20_000, levels=4)
    continuous_input = np.random.default_rng(1).normal(size=len(discrete_inputs))
    df = create_prepared_df(
        spark, np.column_stack([continuous_input, discrete_inputs]), responses
    )
    edges = bins.candidate_edges(df)[0]
    with bins.BinnedLeads(df, [(0, edges)]) as binned_leads:
        [block] = binned_leads.each_fit(lambda _, blocks: blocks)[0]
    matrix, cell_responses, counts, _ = block
    assert (matrix[1:, 1:] != matrix[1:, :-1]).any(axis=0).sum() == 4**3 - 1
    request = BoostedTrees.terms, [], [(0, 100)], np.array([False, True])
    [gradient], _ = bins.histogram([block], request, bins.bin_bounds(edges))
    cell_gradients = (cell_responses - 0.5) * counts * (matrix[0] > 100)
    expected = [
        np.bincount(bin_ids, cell_gradients, len(bin_edges) + 1)
        for bin_ids, bin_edges in zip(matrix, edges)
    ]
    assert np.array_equal(gradient, np.concatenate(expected))
