"""Jobs that serve an alternative model once an experiment shows it outperforms the final model."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from leadrank.models.base import Learner
from leadrank.models.boosting import BoostedTrees
from leadrank.models.scorer import FINAL_MODEL, Scorer
from leadrank.operators.feature_state import FeatureState
from leadrank.operators.features import ALL_FEATURES, MODEL_INPUTS
from leadrank.operators.frames import create_literal_table, union_by_name
from leadrank.operators.ranking import compute_top_percent_metrics
from leadrank.operators.thresholds import exact_levels
from leadrank.plans import steps
from leadrank.plans.inputs import materialize_modelling_leads, training_leads
from leadrank.session import run_concurrently
from leadrank.sources.folders import stage
from leadrank.sources.output import Output
from leadrank.sources.tables import read_leads, read_table

TREE_PARAM_TYPES = {
    "depth": "int",
    "rounds": "int",
    "learning_rate": "double",
    "leaf_l2": "int",
}


def serve_saved_classifiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the five candidate classifiers, then reload each and score the prospects.

    Each is saved under ``models/<name>``, which any scoring job accepts as its ``model_dir``.
    Returns the ``classifier_scores`` table: each customer's highest score per classifier.
    """
    output = Output.at(spark, output_dir)
    leads = training_leads(spark, data_dir)
    state = FeatureState.fit(leads, MODEL_INPUTS)
    learners = steps.candidate_learners(neighbours=7)

    def train_and_score(name: str, learner: Learner) -> DataFrame:
        store = output.below(f"models/{name}")
        Scorer.train(leads, learner, state=state).save(store)
        scored = Scorer.load(store).score(read_table(spark, data_dir, "prospects"))
        return stage(scored.select("id", col("score").alias(f"{name}_score")))

    scores = run_concurrently(
        spark,
        {name: partial(train_and_score, name, learners[name]) for name in learners},
    )
    max_scores = [F.max(f"{name}_score").alias(f"{name}_score") for name in learners]
    return output.write(
        "classifier_scores",
        union_by_name(scores.values()).groupBy("id").agg(*max_scores),
    )


def train_challenger_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    inputs: Sequence[str] = (*MODEL_INPUTS, "region_code", "previously_insured"),
    depth: int = 4,
    rounds: int = 200,
    learning_rate: float = 0.1,
    leaf_l2: int = 3,
) -> DataFrame:
    """Train a boosted-tree challenger and serve it only if it outperforms the current model.

    Models are compared on holdout precision in the top 30%, and a tie keeps the current model.
    The current model is loaded from ``model_dir``; if unset, a final model is trained here.
    The challenger is saved under ``challenger``. ``holdout_scores`` contains both models' scores,
    and ``scored_prospects`` contains the winning model's.
    """
    output = Output.at(spark, output_dir)
    # A caller-supplied model may depend on any feature.
    leads = materialize_modelling_leads(
        read_leads(spark, data_dir), ALL_FEATURES if model_dir else inputs
    )
    current_store = Output(spark, model_dir) if model_dir else output.below("current")
    stores = {"current": current_store, "challenger": output.below("challenger")}
    model_specs = {
        "challenger": (BoostedTrees(rounds, learning_rate, depth, leaf_l2), inputs)
    }
    if not model_dir:
        model_specs["current"] = FINAL_MODEL, MODEL_INPUTS
    trained_scorers = Scorer.train_boosted(
        leads.where(~col("holdout")), list(model_specs.values())
    )
    for name, scorer in zip(model_specs, trained_scorers):
        scorer.save(stores[name])

    scorers = {name: Scorer.load(store) for name, store in stores.items()}
    scored_holdouts = [
        steps.score_holdout(leads, scorer).withColumn("model_name", lit(name))
        for name, scorer in scorers.items()
    ]
    scores = output.write("holdout_scores", union_by_name(scored_holdouts))
    metrics = compute_top_percent_metrics(scores, [30], ["model_name"])
    precisions = dict(metrics.select("model_name", "precision_at_k").collect())
    best_model_name = max(scorers, key=lambda name: precisions.get(name, 0))
    prospects = read_table(spark, data_dir, "prospects")
    output.write("scored_prospects", scorers[best_model_name].score(prospects))

    model_summary = _describe_models(spark, scorers, precisions)
    auc_by_model = steps.roc_areas(exact_levels(scores, ["model_name"]), list(scorers))
    return model_summary.join(auc_by_model, "model_name").select(
        "model_name",
        "inputs",
        *[col(name).cast(data_type) for name, data_type in TREE_PARAM_TYPES.items()],
        "holdout_leads",
        "positives",
        "precision_at_k",
        "auc",
        (col("model_name") == best_model_name).alias("serving"),
    )


def _describe_models(
    spark: SparkSession, scorers: dict[str, Scorer], precisions: dict[str, float]
) -> DataFrame:
    """List each model's inputs, precision and boosting hyperparameters (null if not applicable)."""
    rows = [
        (
            name,
            ",".join(sorted(scorer.inputs)),
            precisions.get(name),
            *[getattr(scorer.learner, param, None) for param in TREE_PARAM_TYPES],
        )
        for name, scorer in scorers.items()
    ]
    numeric_fields = ", ".join(
        f"{name} double" for name in ["precision_at_k", *TREE_PARAM_TYPES]
    )
    return create_literal_table(
        spark, rows, f"model_name string, inputs string, {numeric_fields}"
    )
