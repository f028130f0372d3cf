"""Tests for how boosting shuffles, writes and caches its training blocks."""

import numpy as np

from leadrank.models import bins
from leadrank.models.boosting import AdaBoost, BoostedTrees, boost
from leadrank.sources import folders
from tests.support import create_prepared_df
from tests.test_boosting_passes import described
from tests.test_learners import sample


def test_long_fit_writes_blocks_once_and_matches_single_block_fit(spark, monkeypatch):
    train_df = create_prepared_df(spark, *sample(900))
    learner = BoostedTrees(rounds=40, depth=1)
    baseline_model = learner.fit(train_df)
    written_columns = []
    original_stored = folders._stored

    def spy_stored(df, path):
        written_columns.append(df.columns)
        return original_stored(df, path)

    monkeypatch.setattr(folders, "_stored", spy_stored)
    monkeypatch.setattr(bins, "LEADS_PER_BLOCK", 300)
    assert described(learner.fit(train_df)) == described(baseline_model)
    assert sum("log_odds" in columns for columns in written_columns) == 1


def test_cache_refresh_does_not_leak_persisted_rdds(spark):
    train_df = create_prepared_df(spark, *sample(300))
    persisted_counts = []
    with bins.BinnedLeads(train_df, [(0, bins.candidate_edges(train_df)[0])]) as leads:
        for _ in range(3):
            leads.histograms({0: (BoostedTrees.terms, [], [], np.array([True]))})
            persisted_counts.append(spark.sparkContext._jsc.getPersistentRDDs().size())
            leads.absorb({0: [([], np.ones(1))]}, checkpoint=False)
    assert max(persisted_counts) == persisted_counts[0]


def test_shuffle_batches_cells_and_aggregates_duplicate_rows(spark):
    inputs, responses = sample(6000)
    inputs[1000:], responses[1000:] = inputs[0], responses[0]
    train_df = create_prepared_df(spark, inputs, responses).repartition(2)
    fits = {0: (0, bins.candidate_edges(train_df)[0], range(3))}
    batches = bins._partition_cells(train_df, fits, piles=3).collect()
    counts = np.concatenate([np.frombuffer(row.counts, np.uint32) for row in batches])
    assert len(batches) == 2 * 3 and len(counts) <= 1001 and counts.sum() == 6000


def test_executor_side_histogram_aggregation_produces_same_trees(spark, monkeypatch):
    train_df = create_prepared_df(spark, *sample(1800), split=np.arange(1800) % 3)
    learners = [BoostedTrees(rounds=2, depth=2), AdaBoost(rounds=2)]
    baseline_models = boost(train_df, learners)
    monkeypatch.setattr(bins, "LEADS_PER_BLOCK", 100)
    monkeypatch.setattr(bins, "BLOCKS_PER_UNDIVIDED_FIT", 1)
    monkeypatch.setattr(bins, "HISTOGRAMS_AT_ONCE", 3)
    assert list(map(described, boost(train_df, learners))) == list(
        map(described, baseline_models)
    )
