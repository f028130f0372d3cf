"""A single-task boosting fit computes each lead's gradient and Hessian once per tree."""

import numpy as np

from leadrank.models import bins, boosting


def test_in_task_fit_computes_gradients_once_per_tree_and_matches_multi_pass_fit(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    learner = boosting.BoostedTrees(rounds=3, depth=9)
    matrix = rng.integers(0, 200, (4, 5000), np.uint8)
    matrix[0].sort()
    responses = (rng.random(5000) < matrix[0] / 200).astype(np.uint8)
    blocks = [(matrix, responses, np.ones(5000, np.uint8), np.zeros(5000))]

    def create_fit_state():
        return boosting._FitState(
            learner, 0, 5000, [np.arange(199.0)] * 4, [([], np.zeros(1))]
        )

    multi_pass_state = create_fit_state()
    while not multi_pass_state.is_done:
        bounds = bins.bin_bounds(multi_pass_state.edges)
        multi_pass_state.add_level(
            bins.histogram(blocks, multi_pass_state.request, bounds)
        )
    call_sizes, original_terms = [], learner.terms

    def terms_spy(log_odds, responses):
        call_sizes.append(len(responses))
        return original_terms(log_odds, responses)

    monkeypatch.setattr(boosting.BoostedTrees, "terms", staticmethod(terms_spy))
    np.testing.assert_equal(
        boosting._grow_in_task(blocks, create_fit_state()), multi_pass_state.trees
    )
    assert call_sizes == [5000] * 3
