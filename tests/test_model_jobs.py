"""End-to-end tests of the modelling jobs for holdout quality and label leakage."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from leadrank.models.validation import Splits
from leadrank.operators.features import MODEL_INPUTS
from leadrank.plans import (
    inputs,
    modelling,
    preparation_sql,
)
from leadrank.session import run_concurrently
from tests.support import auc, run_sql, read_arrow_table, write_tables


@pytest.fixture(scope="module")
def sides(medium_data):
    """Return the prepared training and holdout leads, computed independently of Spark."""
    leads_pdf = (
        run_sql(medium_data, preparation_sql.TRAINING_SET).to_pandas().sort_values("id")
    )
    return leads_pdf[~leads_pdf.holdout], leads_pdf[leads_pdf.holdout]


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("jobs")


def entropy(rate):
    return -rate * np.log(rate) - (1 - rate) * np.log(1 - rate)


def compute_reference_knn_scores(training_pdf, query_pdf):
    points = training_pdf[list(MODEL_INPUTS)].to_numpy()
    responses = training_pdf.response.to_numpy()

    def score_query(query):
        distances = ((points - query) ** 2).sum(axis=1)
        candidates = np.flatnonzero(distances <= np.partition(distances, 6)[6])
        return responses[
            candidates[np.argsort(distances[candidates], kind="stable")[:7]]
        ].mean()

    return [score_query(query) for query in query_pdf[list(MODEL_INPUTS)].to_numpy()]


def test_knn_job_matches_brute_force(spark, medium_data, sides):
    training_pdf, holdout_pdf = sides
    scored_pdf = modelling.knn_score(spark, medium_data).orderBy("id").toPandas()
    assert list(scored_pdf.id) == list(holdout_pdf.id)
    assert list(scored_pdf.score) == compute_reference_knn_scores(
        training_pdf, holdout_pdf
    )


def test_approximate_knn_job_meets_min_recall_across_regions(spark, large_data):
    leads_pdf = (
        run_sql(large_data, preparation_sql.TRAINING_SET).to_pandas().set_index("id")
    )
    features_pdf = leads_pdf[list(MODEL_INPUTS)]
    scored_pdf = modelling.knn_score_approx(spark, large_data).toPandas()
    assert sorted(scored_pdf.id) == sorted(leads_pdf.index[leads_pdf.holdout])
    points = features_pdf[~leads_pdf.holdout].to_numpy()
    hits = []
    for row in scored_pdf.sample(400, random_state=0).itertuples():
        query = features_pdf.loc[row.id].to_numpy()
        neighbours = features_pdf.loc[row.neighbour_ids].to_numpy()
        kth_distance = np.partition(((points - query) ** 2).sum(axis=1), 6)[6]
        hits.extend(((neighbours - query) ** 2).sum(axis=1) <= kth_distance)
    assert len(hits) == 2800 and np.mean(hits) >= 0.9


def test_logistic_coefficients_are_at_the_optimum(spark, medium_data, sides):
    training_pdf, _ = sides
    design = training_pdf.assign(intercept=1.0)[["intercept", *MODEL_INPUTS]]
    report_pdf = modelling.logistic_coefficients(spark, medium_data).toPandas()
    assert (
        set(report_pdf.training_leads) == {len(training_pdf)} and len(report_pdf) == 14
    )
    for c, terms_pdf in report_pdf.groupby("c"):
        weights = terms_pdf.set_index("term").coefficient[design.columns]
        errors = 1 / (1 + np.exp(-design @ weights)) - training_pdf.response
        gradient = c * design.T @ errors + weights.where(
            weights.index != "intercept", 0
        )
        assert np.abs(gradient).max() < 1e-5


def test_holdout_responses_do_not_leak_into_scores(spark, small_data, tmp_path):
    leads_pdf = run_sql(small_data, preparation_sql.TRAINING_SET).to_pandas()
    insurance_table = read_arrow_table(small_data, "insurance")
    insurance_pdf = insurance_table.to_pandas()
    insurance_pdf.loc[
        insurance_pdf.id.isin(leads_pdf.id[leads_pdf.holdout]), "response"
    ] = (1 - insurance_pdf.response)
    flipped_data = write_tables(
        tmp_path,
        users=read_arrow_table(small_data, "users"),
        vehicle=read_arrow_table(small_data, "vehicle"),
        insurance=pa.Table.from_pandas(
            insurance_pdf[::-1], insurance_table.schema, preserve_index=False
        ),
    )
    final_model_job = partial(
        modelling.train_final_model, inputs=(*MODEL_INPUTS, "region_code"), rounds=5
    )
    jobs = (final_model_job, modelling.random_forest_score, modelling.adaboost_score)
    data_dirs = (small_data, flipped_data)
    runs = {
        (job, data_dir): partial(job, spark, data_dir)
        for job in jobs
        for data_dir in data_dirs
    }
    results = run_concurrently(spark, runs)
    for job in jobs:
        original_pdf, flipped_pdf = (
            results[job, data_dir].orderBy("id").toPandas() for data_dir in data_dirs
        )
        assert list(original_pdf.response) == list(1 - flipped_pdf.response)
        assert list(original_pdf.score) == list(flipped_pdf.score)


def test_folds_partition_leads_and_refit_preprocessing(spark, small_data):
    leads_df = inputs.training_leads(spark, small_data)
    splits = Splits.folds(leads_df, folds=3, seed=1, repeats=2)
    ids = sorted(leads_df.toPandas().id)
    training_groups, validation_groups = (
        df.select("split", "id", "response", "inputs.*").toPandas().groupby("split")
        for df in (splits.training, splits.validation)
    )
    assert splits.count == training_groups.ngroups == 6
    for split, training_pdf in training_groups:
        assert sorted([*training_pdf.id, *validation_groups.get_group(split).id]) == ids
        assert training_pdf.policy_sales_channel.mean() == pytest.approx(
            training_pdf.response.mean(), abs=0.005
        )
        assert (training_pdf.age.min(), training_pdf.age.max()) == (0, 1)
        q1, median, q3 = training_pdf.premium_per_day.quantile([0.25, 0.5, 0.75])
        assert (median, q3 - q1) == pytest.approx((0, 1), abs=1e-12)
