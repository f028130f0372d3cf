"""Tests that boosters with different features share data passes and match separate training."""

from leadrank.models import boosting
from leadrank.models.boosting import BoostedTrees
from leadrank.models.scorer import Scorer
from leadrank.operators.features import MODEL_INPUTS
from leadrank.plans.inputs import training_leads
from leadrank.plans.serving import train_challenger_model
from leadrank.sources.output import Output
from tests.test_boosting_passes import described


def test_challenger_shares_training_passes_with_current_model(
    spark, small_data, tmp_path, monkeypatch
):
    feature_counts_per_call = []
    original_grow = boosting._grow

    def grow_spy(training_data, fits):
        feature_counts_per_call.append([len(fit.edges) for fit in fits])
        original_grow(training_data, fits)

    monkeypatch.setattr(boosting, "_grow", grow_spy)
    challenger_features = ["vintage", "region_code", "age", "previously_insured"]
    train_challenger_model(
        spark, small_data, str(tmp_path), inputs=challenger_features, rounds=20
    )
    assert feature_counts_per_call == [[6, 4]]

    leads_df = training_leads(spark, small_data, challenger_features)
    standalone_scorers = {
        "current": Scorer.train(leads_df, inputs=MODEL_INPUTS),
        "challenger": Scorer.train(
            leads_df, BoostedTrees(20, 0.1, 4, 3), challenger_features
        ),
    }
    for model_name, expected in standalone_scorers.items():
        actual = Scorer.load(Output(spark, str(tmp_path / model_name)))
        assert actual.learner == expected.learner
        assert list(actual.inputs.items()) == list(expected.inputs.items())
        assert described(actual.model) == described(expected.model)
        assert set(actual.state.table.collect()) == set(expected.state.table.collect())
