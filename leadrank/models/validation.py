"""Train/validation splitting, validation scoring and cross-validation."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from leadrank.models.base import Learner, Model, impute_inputs, input_means
from leadrank.operators.feature_state import (
    FeatureState,
    BatchUnpacker,
    replicate_to_training_splits,
    with_default_split,
)
from leadrank.operators.features import MODEL_INPUTS
from leadrank.operators.frames import cached, union_by_name
from leadrank.operators.ranking import compute_top_percent_metrics
from leadrank.operators.sampling import assign_folds, assign_repeated_folds
from leadrank.session import run_concurrently
from leadrank.sources.folders import stage


@dataclass(frozen=True)
class Splits:
    """Preprocessed rows for one or more splits, with feature state fitted on training rows only.

    K-fold splits also set ``packed``, which returns ``training`` in the format of
    ``FeatureState.for_other_folds``.
    """

    count: int
    training: DataFrame
    validation: DataFrame
    packed: Callable[[], tuple[DataFrame, BatchUnpacker]] | None = None

    @classmethod
    def holdout(
        cls,
        leads: DataFrame,
        is_holdout: Column,
        features: Sequence[str] = MODEL_INPUTS,
    ) -> "Splits":
        """Create a single train/validation split, numbered 0."""
        training, validation = (
            with_default_split(leads).where(condition)
            for condition in (~is_holdout, is_holdout)
        )
        return cls._prepare(
            1, FeatureState.fit(training, features), training, validation, features
        )

    @classmethod
    def folds(
        cls, leads: DataFrame, folds: int, seed: int, repeats: int = 1
    ) -> "Splits":
        """Create one split per stratified fold and repeat, numbered from 0.

        Each lead is staged once per repeat. Feature states are fitted from the staged rows, which
        are lazily replicated to the training splits on each pass of a learner.
        """
        if repeats == 1:
            assigned = assign_folds(leads, folds, seed).withColumn("repeat_no", lit(1))
        else:
            assigned = assign_repeated_folds(leads, folds, repeats, seed)
        split_id = (col("repeat_no") - 1) * folds + col("fold") - 1
        staged = stage(assigned.withColumn("split", split_id))
        state = FeatureState.fit_folds(staged, folds, MODEL_INPUTS)
        splits = cls._prepare(
            folds * repeats,
            state,
            replicate_to_training_splits(staged, folds),
            staged,
            MODEL_INPUTS,
        )
        return replace(splits, packed=partial(state.for_other_folds, staged, folds))

    def with_gaps_filled(self) -> "Splits":
        """Impute missing inputs with their training means so that no lead is excluded."""
        imputed_inputs = impute_inputs(input_means(self.training))
        datasets = [
            rows.withColumn("inputs", imputed_inputs)
            for rows in (self.training, self.validation)
        ]
        return Splits(self.count, *datasets)

    def fit(self, learner: Learner) -> Model:
        with cached(self.training):
            return learner.fit(self.training)

    @classmethod
    def _prepare(
        cls,
        num_splits: int,
        state: FeatureState,
        training: DataFrame,
        validation: DataFrame,
        features: Sequence[str],
    ) -> "Splits":
        datasets = [
            state.transform(rows, features).select("split", "id", "response", "inputs")
            for rows in (training, validation)
        ]
        return cls(num_splits, *datasets)


class NoSkill:
    """A baseline that gives every lead the same score."""

    def fit(self, training: DataFrame) -> "NoSkill":
        return self

    def transform(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("score", lit(0.0))


def score_validation_sets(splits: Splits, learners: Mapping[str, Learner]) -> DataFrame:
    """Fit the named learners concurrently and stage their validation scores."""

    def fit_and_score(name: str, learner: Learner) -> DataFrame:
        scored = learner.fit(splits.training).transform(splits.validation)
        model_scores = scored.withColumn("model_name", lit(name))
        return stage(
            model_scores.select("model_name", "split", "id", "response", "score")
        )

    fit_jobs = {
        name: partial(fit_and_score, name, learner)
        for name, learner in learners.items()
    }
    with cached(splits.training):
        return union_by_name(
            run_concurrently(splits.training.sparkSession, fit_jobs).values()
        )


def cross_validate(
    leads: DataFrame,
    learners: Mapping[str, Learner],
    folds: int = 5,
    seed: int = 7,
    percent: int = 30,
) -> DataFrame:
    """Return precision, recall and F1 for the top ``percent`` of leads, per model and fold."""
    scores = score_validation_sets(Splits.folds(leads, folds, seed), learners)
    fold_scores = scores.withColumn("fold", col("split") + 1)
    return compute_top_percent_metrics(
        fold_scores, [percent], ["model_name", "fold"]
    ).drop("k_percent")
