"""Logistic regression shares each scan of the leads across all regularisation strengths."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from leadrank.models.logistic import Logistic, fit_logistic
from leadrank.models.validation import Splits
from tests.support import create_prepared_df
from tests.test_learners import logistic, sample


def test_every_penalty_converges_without_replicating_leads(spark, monkeypatch):
    monkeypatch.delattr("leadrank.models.logistic._with_weights")
    (inputs, responses), splits, c_values = (
        sample(3000),
        np.arange(3000) % 3,
        (100, 1, 0.01),
    )
    models = fit_logistic(
        create_prepared_df(spark, inputs, responses, split=splits), c_values
    )
    for c, model in zip(c_values, models):
        assert model.converged == {0, 1, 2}
        for split, weights in model.coefficients.items():
            design = np.column_stack([np.ones(1000), inputs[splits == split]])
            gradient = design.T @ (
                logistic(design @ weights) - responses[splits == split]
            )
            assert gradient + np.append(0, weights[1:]) / c == pytest.approx(
                0, abs=1e-8
            )


def test_leads_with_null_features_do_not_affect_coefficients(spark):
    df = create_prepared_df(spark, *sample(500))
    inputs_with_nulls = col("inputs").withField(
        "x1", when(col("id") >= 20, col("inputs.x1"))
    )
    actual = Logistic().fit(df.withColumn("inputs", inputs_with_nulls)).coefficients[0]
    assert actual == pytest.approx(Logistic().fit(df.where("id >= 20")).coefficients[0])


def test_packed_folds_store_each_lead_once_per_repeat_and_unpack_to_training_rows(
    spark,
):
    leads_df = spark.range(90).selectExpr(
        "id",
        "bigint(id % 4 = 0) AS response",
        "double(CASE WHEN id < 5 THEN 100 + id WHEN id > 9 THEN id % 3 END) policy_sales_channel",
        "if(id % 5 < 2, 'Yes', 'No') AS vehicle_damage",
        "20 + id AS age",
        "if(id = 7, 9000D, 3000D) AS annual_premium",
        "1 + id % 17 AS vintage",
    )
    splits = Splits.folds(leads_df, folds=3, seed=1, repeats=2)
    (packed_df, unpack), training_rows = splits.packed(), splits.training.collect()
    [batch] = packed_df.toArrow().combine_chunks().to_batches()
    assert len(batch) == 2 * 90
    for split in range(6):
        actual = sorted(map(tuple, np.vstack(unpack(batch, split)).T.tolist()))
        expected = sorted(
            (*row.inputs, row.response) for row in training_rows if row.split == split
        )
        assert actual and actual == expected
