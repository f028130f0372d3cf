"""A boosting fit scales its task count, and therefore its histogram traffic, with data size."""

import pytest

from leadrank.models import bins
from leadrank.models.boosting import BoostedTrees
from tests.support import create_prepared_df
from tests.test_boosting_passes import described
from tests.test_learners import sample


@pytest.mark.parametrize(("blocks", "tasks"), [(10, 2), (60, 4)])
def test_histogram_count_scales_with_blocks_and_trees_are_unchanged(
    spark, monkeypatch, blocks, tasks
):
    df = create_prepared_df(spark, *sample(3000))
    learner = BoostedTrees(rounds=2, depth=3)
    single_task_model = learner.fit(df)
    histogram_counts = []
    original_totals = bins._totals

    def totals_spy(task_histograms):
        histogram_counts.append(len(task_histograms))
        return original_totals(task_histograms)

    monkeypatch.setattr(bins, "_totals", totals_spy)
    monkeypatch.setattr(bins, "LEADS_PER_BLOCK", 3000 // blocks)
    assert described(learner.fit(df)) == described(single_task_model)
    assert histogram_counts == [min(tasks, spark.sparkContext.defaultParallelism)] * 6
