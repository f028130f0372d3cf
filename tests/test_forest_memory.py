"""Random forests with large caches are fitted sequentially."""

import time

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from leadrank.models import mllib
from tests.support import create_prepared_df
from tests.test_learners import sample, scores


@pytest.fixture
def running_fits(monkeypatch):
    """Limit the cache budget to one small forest and record the concurrency as each fit starts."""
    active_fits = set()
    active_counts = []
    original_fit = RandomForestRegressor.fit

    def fit_spy(self, df):
        active_fits.add(id(self))
        active_counts.append(len(active_fits))
        time.sleep(0.2)
        model = original_fit(self, df)
        active_fits.remove(id(self))
        return model

    monkeypatch.setattr(RandomForestRegressor, "fit", fit_spy)
    monkeypatch.setattr(mllib, "CONCURRENT_CACHE_BYTES", 100_000)
    return active_counts


def test_large_folds_are_fitted_sequentially_and_match_standalone_fit(
    spark, running_fits
):
    df = create_prepared_df(spark, *sample(600), split=np.arange(600) % 2)
    forest = mllib.RandomForest(5)
    model = forest.fit(df)
    second_split_df = df.where("split = 1")
    assert running_fits == [1, 1]
    assert list(scores(model, second_split_df)) == list(
        scores(forest.fit(second_split_df), second_split_df)
    )
