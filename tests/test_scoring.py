"""Tests that a saved model gives the same scores in batch, request and streaming scoring."""

import json
from datetime import UTC, date, datetime

import pytest

from leadrank.models.boosting import BoostedTrees
from leadrank.models.scorer import Scorer
from leadrank.operators.feature_state import FeatureState
from leadrank.operators.schedule import generate_monthly_call_lists
from leadrank.plans import campaign, feeds, inputs
from leadrank.sources.output import Output
from leadrank.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    create_df,
    read_arrow_table,
    collect_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def scorer(spark, small_data):
    return Scorer.train(inputs.training_leads(spark, small_data), BoostedTrees())


@pytest.fixture(scope="module")
def model_dir(spark, scorer, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("model"))
    scorer.save(Output(spark, output_dir))
    return output_dir


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_saved_model_preserves_prospects_and_matches_in_memory_scores(
    spark, request, data, scorer, model_dir
):
    data_dir = request.getfixturevalue(data)
    scored_df = campaign.score_prospects(spark, data_dir, model_dir=model_dir)
    prospects_df = read_table(spark, data_dir, "prospects")
    assert_same_rows(scored_df.drop("score"), prospects_df.toArrow())
    assert scored_df.exceptAll(scorer.score(prospects_df)).isEmpty()
    scored_pdf = scored_df.toPandas()
    is_scorable = (
        scored_pdf.annual_premium.notna()
        & scored_pdf.vehicle_damage.isin(["Yes", "No"])
        & (scored_pdf[["age", "vintage"]].fillna(0) != 0).all(axis=1)
    )
    assert list(scored_pdf.score.between(0, 1)) == list(is_scorable)


def test_replayed_holdout_requests_match_batch_scores(spark, small_data, model_dir):
    replayed_pdf = campaign.replay_holdout_requests(
        spark, small_data, model_dir
    ).toPandas()
    assert replayed_pdf.agrees.all() and replayed_pdf.reply_score.notna().mean() > 0.9


def test_resumed_stream_prepares_each_record_exactly_once(
    spark, small_data, model_dir, tmp_path
):
    requests = read_arrow_table(small_data, "score_requests")
    for batch in (requests[40:], requests[:60]):
        input_dir = write_tables(tmp_path / "in", score_requests=batch)
        resumed_df = feeds.prepare_request_stream(
            spark, input_dir, f"{tmp_path}/out", model_dir
        )
    single_run_df = feeds.prepare_request_stream(spark, small_data, model_dir=model_dir)
    assert_same_rows(resumed_df, single_run_df.toArrow())


def test_backlog_carries_into_months_without_listings_with_no_repeat_calls(spark):
    listings = [
        (1, 1, 0.9),
        (2, 1, 0.5),
        (3, 1, 0.5),
        (1, 6, 1.0),
        (4, 6, 0.2),
        (5, 6, 0.1),
    ]
    rows = [
        (id, datetime(2025, month, 30, 23, tzinfo=UTC), score)
        for id, month, score in listings
    ]
    scored_df = create_df(
        spark, [*rows, (6, None, 1.0)], "id long, listed_at timestamp, score double"
    )
    assert [
        (name, collect_tuples(calls_df))
        for name, calls_df in generate_monthly_call_lists(scored_df, 1)
    ] == [
        (f"2025-0{month}", [(date(2025, month, 1), 1, id, score)])
        for month, id, score in [(1, 1, 0.9), (2, 2, 0.5), (3, 3, 0.5), (6, 4, 0.2)]
    ]


def test_monthly_schedule_matches_pandas_reference(
    spark, small_data, scorer, model_dir
):
    pending_pdf = (
        scorer.score(read_table(spark, small_data, "prospects")).toArrow().to_pandas()
    )
    schedule_df = campaign.monthly_call_schedule(
        spark, small_data, model_dir=model_dir, calls=40
    )
    expected = []
    for month in (3, 4, 5):
        max_scores = (
            pending_pdf[pending_pdf.listed_at.dt.month <= month]
            .groupby("id")
            .score.max()
            .dropna()
        )
        top_scores = max_scores.sort_values(ascending=False, kind="stable").head(40)
        expected += [
            (date(2025, month, 1), rank, *call)
            for rank, call in enumerate(top_scores.items(), 1)
        ]
        pending_pdf = pending_pdf[~pending_pdf.id.isin(top_scores.index)]
    assert sorted(collect_tuples(schedule_df)) == expected


def test_call_list_contains_top_customers_in_score_order(
    spark, small_data, scorer, model_dir
):
    scored_pdf = scorer.score(read_table(spark, small_data, "prospects")).toPandas()
    max_scores = (
        scored_pdf.groupby("id")
        .score.max()
        .dropna()
        .sort_values(ascending=False, kind="stable")
    )
    calls_df = campaign.campaign_call_list(
        spark, small_data, model_dir=model_dir, calls=50
    )
    assert collect_tuples(calls_df) == list(
        zip(range(1, 51), max_scores.index, max_scores)
    )


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_forecast_sums_max_score_per_customer(spark, request, data, scorer, model_dir):
    data_dir = request.getfixturevalue(data)
    scored_pdf = scorer.score(read_table(spark, data_dir, "prospects")).toPandas()
    cumulative_hits = (
        scored_pdf.groupby("id")
        .score.max()
        .dropna()
        .sort_values()[::-1]
        .cumsum()
        .to_numpy()
    )
    forecast = campaign.forecast_campaign(
        spark, data_dir, model_dir, budgets=[2, 9999]
    ).collect()
    assert {row.question: row.calls for row in forecast} == {
        "calls_2": 2,
        "calls_9999": len(cumulative_hits),
        "reach_80": (cumulative_hits < 0.8 * cumulative_hits[-1]).sum() + 1,
    }
    for row in forecast:
        assert row.expected_hits == pytest.approx(
            cumulative_hits[row.calls - 1], abs=1e-6 * row.calls
        )


def test_campaign_metrics_match_saved_gain_curve(
    spark, small_data, model_dir, tmp_path
):
    metrics = campaign.campaign_plan(
        spark, small_data, str(tmp_path), model_dir
    ).collect()
    gain = (
        spark.read.parquet(f"{tmp_path}/gain_curve")
        .toPandas()
        .set_index("ranking")
        .gain
    )
    assert len(metrics) == 3
    assert all(
        row.reach == gain[row.calls] == row.hits / row.positives for row in metrics
    )


def test_overwriting_feature_state_preserves_loaded_model_but_fails_reload(
    spark, awkward_data, scorer, tmp_path
):
    output = Output(spark, str(tmp_path))
    prospects_df = read_table(spark, awkward_data, "prospects")
    scorer.save(output)
    loaded_scorer = Scorer.load(output)
    FeatureState.fit(inputs.training_leads(spark, awkward_data), ["age"], output)
    assert_same_rows(
        loaded_scorer.score(prospects_df), scorer.score(prospects_df).toArrow()
    )
    with pytest.raises(ValueError, match="do not match"):
        Scorer.load(output)
