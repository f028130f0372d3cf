"""Tests that samples, splits and folds are correctly sized, unbiased and deterministic per seed."""

import math

import numpy as np
import pandas as pd
import pytest

from leadrank.operators.sampling import assign_folds, exact_split
from leadrank.plans import exploration, preparation, preparation_sql, profiling
from tests.support import (
    JOINED_LEADS,
    assert_same_rows,
    run_sql,
    read_arrow_table,
    collect_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def reordered_data(small_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("reordered")
    for table_name in ("users", "insurance", "vehicle"):
        reversed_table = read_arrow_table(small_data, table_name)[::-1]
        for start in range(0, len(reversed_table), 250):
            write_tables(data_dir, **{table_name: reversed_table[start : start + 250]})
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        profiling.sample_leads,
        preparation.train_test_split,
        preparation.stratified_folds,
        preparation.repeated_stratified_folds,
        exploration.age_band_bootstrap,
    ],
    ids=lambda job: job.__name__,
)
def test_output_depends_on_seed_but_not_input_order(
    spark, small_data, reordered_data, job
):
    baseline = job(spark, small_data).toArrow()
    assert_same_rows(job(spark, reordered_data), baseline)
    with pytest.raises(AssertionError):
        assert_same_rows(job(spark, small_data, seed=99), baseline)


@pytest.mark.parametrize(("size", "expected"), [(20, 20), (100, 45)])
def test_sample_contains_distinct_unmodified_leads(spark, awkward_data, size, expected):
    sample_df = profiling.sample_leads(spark, awkward_data, size)
    draw_numbers, ids = zip(*collect_tuples(sample_df.select("draw_no", "id")))
    assert sorted(draw_numbers) == list(range(1, expected + 1))
    source_rows = run_sql(awkward_data, f"{JOINED_LEADS} WHERE id IN {ids}")
    assert_same_rows(sample_df.drop("draw_no"), source_rows)


def test_split_has_exact_size_and_no_id_or_response_bias(spark, medium_data):
    split_pdf = preparation.train_test_split(spark, medium_data).toPandas()
    assert split_pdf.id.is_unique and split_pdf.holdout.sum() == math.ceil(
        len(split_pdf) / 5
    )
    for group_keys in (
        pd.qcut(split_pdf.id, 4, labels=False),
        split_pdf.id % 5,
        split_pdf.response,
    ):
        assert split_pdf.holdout.groupby(group_keys).mean().between(0.17, 0.23).all()


@pytest.mark.parametrize("size", [0, 1, 6])
def test_splits_and_folds_handle_small_inputs(spark, size):
    df = spark.range(size).selectExpr("id", "0 AS response")
    assert exact_split(df).where("holdout").count() == math.ceil(size / 5)
    assert (
        sorted(row.fold for row in assign_folds(df).collect())
        == [1, 1, 2, 3, 4, 5][:size]
    )


def test_repeated_folds_are_balanced_and_independent(spark, medium_data):
    folds_pdf = preparation.repeated_stratified_folds(spark, medium_data).toPandas()
    fold_sizes = folds_pdf.value_counts(["repeat_no", "response", "fold"]).unstack()
    assert (
        fold_sizes.shape == (6, 10) and np.ptp(fold_sizes.to_numpy(), axis=1).max() <= 1
    )
    folds_by_repeat = folds_pdf.pivot(index="id", columns="repeat_no", values="fold")
    joint_distribution = pd.crosstab(
        folds_by_repeat[1], folds_by_repeat[2], normalize=True
    )
    assert np.abs(joint_distribution - 0.01).max(axis=None) < 0.003


def test_bootstrap_intervals_match_reference_with_more_resamples(spark, small_data):
    leads_pdf = run_sql(small_data, JOINED_LEADS).to_pandas()
    bands = exploration.age_band_bootstrap(spark, small_data).collect()
    rng = np.random.default_rng(0)
    assert len(bands) == 24
    for band in bands:
        band_pdf = leads_pdf[leads_pdf.age.between(band.band_lo + 1, band.band_hi)]
        means = band_pdf.groupby("age")[band.measure].mean().dropna()
        bootstrap_means = rng.choice(means, (50_000, len(means))).mean(axis=1)
        bounds = np.percentile(bootstrap_means, [0.5, 6, 94, 99.5]) + [
            -1e-9,
            1e-9,
            -1e-9,
            1e-9,
        ]
        assert (band.ages, band.mean_of_means) == (
            len(means),
            pytest.approx(means.mean()),
        )
        assert (
            bounds[0] <= band.ci_low <= bounds[1]
            and bounds[2] <= band.ci_high <= bounds[3]
        )


def test_approx_quartiles_are_within_rank_error_bound(spark, medium_data):
    leads_pdf = run_sql(medium_data, preparation_sql.ENGINEERED_LEADS).to_pandas()
    estimates = profiling.feature_quartiles_approx(spark, medium_data).collect()
    assert len(estimates) == 15
    for row in estimates:
        values = leads_pdf[row.feature].dropna()
        fraction = row.quartile / 4
        assert row.leads == len(values)
        assert (values < row.estimate).sum() <= (fraction + 0.0001) * row.leads + 1
        assert (values <= row.estimate).sum() >= (fraction - 0.0001) * row.leads - 1
