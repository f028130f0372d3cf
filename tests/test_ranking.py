"""Tests for ranking metrics on hand-computed cases and for approximation error bounds."""

import numpy as np
import pandas as pd
import pytest

from leadrank.operators import ranking
from leadrank.plans import evaluation
from tests.support import auc, create_df, read_arrow_table, collect_tuples, write_tables

SCHEMA = "id bigint, score double, response bigint"
SCORES = [0.9, 0.8, 0.7, 0.7, 0.5, 0.4, 0.4, 0.2, 0.1, 0.1]
RESPONSES = [1, 1, 0, 1, 0, 0, 1, 0, 0, 0]


@pytest.fixture(scope="module")
def ten(spark):
    return create_df(spark, zip(range(1, 11), SCORES, RESPONSES), SCHEMA)


def test_top_percent_metrics_include_next_row_capped_at_row_count(ten):
    metrics_df = ranking.compute_top_percent_metrics(ten, [20, 30, 100]).drop(
        "leads", "positives"
    )
    assert sorted(collect_tuples(metrics_df)) == [
        (20, 3, 2, 2 / 3, 1 / 2, 4 / 7),
        (30, 4, 3, 3 / 4, 3 / 4, 3 / 4),
        (100, 10, 4, 2 / 5, 1, 4 / 7),
    ]


def test_top_percent_metrics_exclude_next_row_when_not_inclusive(ten):
    metrics_df = ranking.compute_top_percent_metrics(
        ten, [5, 20], inclusive=False
    ).drop("leads", "positives")
    assert sorted(collect_tuples(metrics_df)) == [
        (5, 0, 0, None, 0, 0),
        (20, 2, 2, 1, 1 / 2, 2 / 3),
    ]


def test_campaign_metrics(ten):
    assert sorted(
        collect_tuples(ranking.compute_campaign_metrics(ten, [3, 50], 80, [20]))
    ) == [
        ("calls_3", 10, 4, 3, 2, 0.5),
        ("calls_50", 10, 4, 10, 4, 1.0),
        ("reach_80", 10, 4, 7, 4, 1.0),
        ("top_20_percent", 10, 4, 2, 2, 0.5),
    ]


@pytest.mark.parametrize(("kept", "size"), [("response = 0", 6), ("false", 0)])
def test_campaign_metrics_without_positives(ten, kept, size):
    assert sorted(
        collect_tuples(ranking.compute_campaign_metrics(ten.where(kept), [50], 80))
    ) == [
        ("calls_50", size, 0, size, 0, None),
        ("reach_80", size, 0, 0, 0, None),
    ]


@pytest.mark.parametrize("rows_per_task", [2, 100])
def test_top_customers_are_deduplicated_by_highest_score(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE", rows_per_task)
    rows = [
        (1, 0.1),
        (1, 0.9),
        (3, 0.5),
        (2, 0.5),
        (4, 0.5),
        (5, None),
        (6, 0.0),
        (7, 0.0),
    ]
    top_df = ranking.select_top_customers(
        create_df(spark, rows, "id bigint, score double"), 3
    )
    assert sorted(collect_tuples(top_df)) == [(1, 1, 0.9), (2, 2, 0.5), (3, 3, 0.5)]


def test_ranked_leads_are_written_in_sorted_order(spark, small_data, tmp_path):
    evaluation.rank_scored_leads(spark, small_data, str(tmp_path))
    ranked_pdf = pd.concat(
        map(pd.read_parquet, sorted(tmp_path.glob("ranked_leads/*.parquet")))
    )
    sort_keys = list(zip(ranked_pdf.model_name, ranked_pdf.ranking))
    assert sort_keys == sorted(sort_keys)


@pytest.fixture(scope="module")
def hard_scores(medium_data, tmp_path_factory):
    """Write the stored scores plus large edge cases: near-ties, ties, and few or no positives."""
    rng, num_rows = np.random.default_rng(2), 30_000
    signal = rng.random(num_rows)
    edge_cases = {
        "crowded": (0.5 + signal * 1e-10, rng.random(num_rows) < signal / 4),
        "tied": (np.round(signal * 3) / 3, rng.random(num_rows) < signal / 4),
        "rare": (signal, (signal > 0.985) & (signal < 0.995)),
        "hopeless": (signal, signal < 0),
    }
    rows = [
        (lead_id, model_name, 1, score, int(response))
        for model_name, (scores, responses) in edge_cases.items()
        for lead_id, (score, response) in enumerate(zip(scores, responses))
    ]
    data_dir = tmp_path_factory.mktemp("scores")
    write_tables(data_dir, scored_leads=read_arrow_table(medium_data, "scored_leads"))
    return write_tables(data_dir, scored_leads=rows)


def load_valid_scored_leads(data_dir, *required_columns):
    return (
        read_arrow_table(data_dir, "scored_leads")
        .to_pandas()
        .dropna(subset=list(required_columns))
    )


def test_approx_roc_auc_is_within_error_bound(spark, hard_scores):
    fold_groups = load_valid_scored_leads(hard_scores, "score", "response").groupby(
        ["model_name", "fold"]
    )
    estimates = evaluation.roc_area_approx(spark, hard_scores).collect()
    assert len(estimates) == fold_groups.ngroups
    for row in estimates:
        fold_pdf = fold_groups.get_group((row.model_name, row.fold))
        assert (row.positives, row.negatives) == (
            fold_pdf.response.sum(),
            (1 - fold_pdf.response).sum(),
        )
        exact_auc = auc(fold_pdf.score, fold_pdf.response) if row.positives else None
        assert row.auc == pytest.approx(exact_auc, abs=0.0012)


def test_approx_gain_curve_is_within_error_bound(spark, hard_scores):
    curves_pdf = (
        evaluation.gain_curve_approx(spark, hard_scores)
        .orderBy("list_percent")
        .toPandas()
    )
    for model_name, leads_pdf in load_valid_scored_leads(
        hard_scores, "score", "response"
    ).groupby("model_name"):
        curve_pdf = curves_pdf[curves_pdf.model_name == model_name]
        positives = leads_pdf.response.sum()
        assert list(curve_pdf.list_percent) == list(range(1, 101))
        assert set(curve_pdf.positives) == {positives}
        if not positives:
            assert curve_pdf.gain.isna().all() and curve_pdf.lift.isna().all()
            continue
        cumulative_pdf = (
            leads_pdf.groupby(-leads_pdf.score).response.agg(["size", "sum"]).cumsum()
        )
        call_counts = curve_pdf.list_percent * len(leads_pdf) / 100
        hits = np.interp(
            call_counts, [0, *cumulative_pdf["size"]], [0, *cumulative_pdf["sum"]]
        )
        assert np.abs(curve_pdf.gain - hits / positives).max() <= 0.005 + 1 / positives
        assert curve_pdf.gain.is_monotonic_increasing and curve_pdf.gain.iloc[-1] == 1
        assert np.allclose(
            curve_pdf.lift, 100 * curve_pdf.gain / curve_pdf.list_percent
        )


def test_approx_cutoffs_select_target_fraction(spark, hard_scores):
    model_groups = load_valid_scored_leads(hard_scores, "score").groupby("model_name")
    cutoffs = evaluation.call_cutoff_approx(spark, hard_scores).collect()
    assert len(cutoffs) == 2 * model_groups.ngroups
    for row in cutoffs:
        scores = model_groups.get_group(row.model_name).score
        fraction = row.k_percent / 100
        assert row.leads == len(scores)
        assert row.rows_above == (scores > row.cutoff_score).sum()
        assert row.rows_at == (scores == row.cutoff_score).sum()
        assert row.rows_above <= (fraction + 0.0001) * row.leads + 1
        assert row.rows_above + row.rows_at >= (fraction - 0.0001) * row.leads - 1
