"""Jobs that fit one classifier on the training set, then score the holdout or explain the model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadrank.models.base import Learner
from leadrank.models.boosting import AdaBoost, BoostedTrees
from leadrank.models.logistic import Logistic, fit_logistic
from leadrank.models.mllib import RandomForest
from leadrank.models.neighbours import NearestNeighbours
from leadrank.models.scorer import FINAL_MODEL
from leadrank.models.tuning import mean_losses
from leadrank.operators.features import ALL_FEATURES, MODEL_INPUTS
from leadrank.operators.frames import cached, create_literal_table
from leadrank.plans import steps
from leadrank.plans.inputs import prepare_holdout_split, materialize_modelling_leads
from leadrank.sources.output import Output
from leadrank.sources.tables import read_leads


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all twelve features by their importance for predicting the response."""
    return steps.rank_all_features(
        materialize_modelling_leads(read_leads(spark, data_dir), ALL_FEATURES)
    )


def knn_score(spark: SparkSession, data_dir: str, neighbours: int = 7) -> DataFrame:
    """Score holdout leads with exact k-NN: the mean response of their nearest training leads."""
    return _score_holdout(spark, data_dir, NearestNeighbours(neighbours)).drop(
        "neighbour_ids"
    )


def knn_score_approx(
    spark: SparkSession, data_dir: str, neighbours: int = 7, min_recall: float = 0.9
) -> DataFrame:
    """Score holdout leads with approximate k-NN; neighbour recall is at least ``min_recall``."""
    return _score_holdout(spark, data_dir, NearestNeighbours(neighbours, min_recall))


def logistic_score(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Score holdout leads with an L2-penalised logistic regression."""
    return _score_holdout(spark, data_dir, Logistic(c))


def logistic_coefficients(
    spark: SparkSession, data_dir: str, strengths: Sequence[float] = (1.0, 0.01)
) -> DataFrame:
    """Report the logistic regression coefficients (log-odds) for the default and tuned ``c``."""
    with cached(prepare_holdout_split(spark, data_dir).training) as training:
        training_count = training.count()
        models = fit_logistic(training, strengths)
    rows = [
        (c, term, training_count, coefficient)
        for c, model in zip(strengths, models)
        for term, coefficient in zip(
            ("intercept", *MODEL_INPUTS), model.coefficients.get(0, [])
        )
    ]
    schema = "c double, term string, training_leads bigint, coefficient double"
    return create_literal_table(spark, rows, schema)


def random_forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score holdout leads with a random forest of 100 trees of depth 3."""
    return _score_holdout(spark, data_dir, RandomForest())


def adaboost_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score holdout leads with an AdaBoost ensemble of 50 decision stumps."""
    return _score_holdout(spark, data_dir, AdaBoost())


def boosted_trees_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score holdout leads with untuned gradient-boosted trees, the baseline for tuning."""
    return _score_holdout(spark, data_dir, BoostedTrees())


def train_final_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    inputs: Sequence[str] = MODEL_INPUTS,
    depth: int = FINAL_MODEL.depth,
    rounds: int = FINAL_MODEL.rounds,
    learning_rate: float = FINAL_MODEL.learning_rate,
    leaf_l2: int = FINAL_MODEL.leaf_l2,
) -> DataFrame:
    """Train the tuned model, save it, and score the holdout with the reloaded copy.

    Input features and hyperparameters can be overridden and are saved with the model.
    """
    leads = materialize_modelling_leads(read_leads(spark, data_dir), inputs)
    learner = BoostedTrees(rounds, learning_rate, depth, leaf_l2)
    return steps.publish_model(
        leads, Output.at(spark, model_dir), learner=learner, inputs=inputs
    )


def boosting_loss_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final model's training and holdout log loss after each boosting round."""
    split = prepare_holdout_split(spark, data_dir)
    model = split.fit(FINAL_MODEL)
    tree_counts = range(1, FINAL_MODEL.rounds + 1)
    train_losses, holdout_losses = (
        mean_losses(df, [model], tree_counts).withColumnRenamed("log_loss", loss_column)
        for loss_column, df in (
            ("train_loss", split.training),
            ("holdout_loss", split.validation),
        )
    )
    return train_losses.join(holdout_losses, "setting", "left").select(
        (col("setting") + 1).alias("round_no"), "train_loss", "holdout_loss"
    )


def _score_holdout(spark: SparkSession, data_dir: str, learner: Learner) -> DataFrame:
    split = prepare_holdout_split(spark, data_dir)
    return split.fit(learner).transform(split.validation).drop("split", "inputs")
