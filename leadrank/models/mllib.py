"""Learners backed by MLlib estimators, including random forest, and feature importance ranking."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, when

from leadrank.models.base import has_all_inputs, input_names
from leadrank.operators.frames import cached, create_literal_table, union_by_name
from leadrank.session import MAX_CONCURRENT_ACTIONS, run_concurrently
from leadrank.sources.output import Output

MAX_LEADS_PER_TASK = 1_000_000
MIN_LEADS_PER_TASK = 20_000
TARGET_TASKS = 256
# During fitting, MLlib caches every lead with one weight per tree.
BYTES_PER_LEAD, BYTES_PER_WEIGHT = 250, 4
CONCURRENT_CACHE_BYTES = 2 << 30
SPLITS_TABLE = "mllib_splits"


@dataclass(frozen=True)
class MLlibLearner:
    """Adapter for any MLlib classifier or regressor that uses the default column names."""

    estimator: Estimator

    def fit(self, training: DataFrame) -> "MLlibModel":
        spark = training.sparkSession
        split_sizes = dict(training.groupBy("split").count().collect())
        max_rows = max(split_sizes.values(), default=1)
        num_tasks = max(
            min(max_rows / MIN_LEADS_PER_TASK, TARGET_TASKS),
            max_rows / MAX_LEADS_PER_TASK,
        )

        def fit_split(split: int) -> Transformer:
            split_df = training.where(col("split") == split)
            # MLlib sampling depends on partition and row order, so make both deterministic.
            partitioned = split_df.repartition(
                math.ceil(num_tasks), "id"
            ).sortWithinPartitions("id")
            label = col("response").cast("double").alias("label")
            with cached(
                _with_feature_vector(partitioned).select("features", label)
            ) as rows:
                return self.estimator.copy().fit(rows)

        has_trees = self.estimator.hasParam("numTrees")
        parallelism = max_concurrent_fits(
            max_rows, self.estimator.getOrDefault("numTrees") if has_trees else 1
        )
        fit_jobs = {split: partial(fit_split, split) for split in split_sizes}
        return MLlibModel(run_concurrently(spark, fit_jobs, parallelism))


@dataclass(frozen=True)
class MLlibModel:
    fitted: Mapping[int, Transformer]

    @classmethod
    def load(cls, store: Output) -> "MLlibModel":
        splits = sorted(
            row.split for row in store.read(SPLITS_TABLE, "split int").collect()
        )
        models = PipelineModel.load(store.path("mllib")).stages if splits else []
        return cls(dict(zip(splits, models, strict=True)))

    def save(self, store: Output) -> None:
        splits = sorted(self.fitted)
        models = PipelineModel([self.fitted[split] for split in splits])
        models.write().overwrite().save(store.path("mllib"))
        store.write(
            SPLITS_TABLE, create_literal_table(store.spark, zip(splits), "split int")
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        def score_split(split: int, model: Transformer) -> DataFrame:
            predictions = model.transform(
                _with_feature_vector(rows.where(col("split") == split))
            )
            score = col("prediction")
            if "probability" in predictions.columns:
                score = vector_to_array(col("probability"))[1]
            return predictions.select(
                *rows.columns, when(is_complete, score).alias("score")
            )

        is_complete = has_all_inputs(rows)
        unscored = rows.where(~col("split").isin(list(self.fitted)))
        scored_splits = [
            score_split(split, model) for split, model in self.fitted.items()
        ]
        return union_by_name(
            [*scored_splits, unscored.withColumn("score", lit(None).cast("double"))]
        )


@dataclass(frozen=True)
class RandomForest:
    """A random forest that scores a lead by the mean positive rate of its leaves.

    Uses regression trees on the 0/1 response, which gives the same splits as Gini impurity.
    MLlib's classification trees would merge sibling leaves with the same majority class, which
    is nearly all of them when positives are rare.
    """

    trees: int = 100
    depth: int = 3
    inputs_per_split: int = 2
    seed: int = 0

    def fit(self, training: DataFrame) -> MLlibModel:
        forest = RandomForestRegressor(
            numTrees=self.trees,
            maxDepth=self.depth,
            featureSubsetStrategy=str(self.inputs_per_split),
            seed=self.seed,
        )
        return MLlibLearner(forest).fit(training)

    def load(self, store: Output) -> MLlibModel:
        return MLlibModel.load(store)


def max_concurrent_fits(leads: int, trees: int) -> int:
    """Return how many fits can run concurrently without their caches spilling to disk."""
    cache_bytes = max(leads, 1) * (BYTES_PER_LEAD + BYTES_PER_WEIGHT * trees)
    return min(max(CONCURRENT_CACHE_BYTES // cache_bytes, 1), MAX_CONCURRENT_ACTIONS)


def rank_features(
    training: DataFrame, trees: int = 100, depth: int = 5, seed: int = 0
) -> DataFrame:
    """Rank the features of split 0 by impurity-based random forest importance.

    Each tree trains on all leads (no bootstrap) and considers a random feature subset per node.
    """
    feature_names = input_names(training)
    forest = RandomForestRegressor(
        numTrees=trees,
        maxDepth=depth,
        bootstrap=False,
        featureSubsetStrategy="sqrt",
        seed=seed,
    )
    models = MLlibLearner(forest).fit(training).fitted
    importances = (
        models[0].featureImportances.toArray().tolist()
        if models
        else [0.0] * len(feature_names)
    )
    ranked = sorted(
        zip(feature_names, importances), key=lambda item: (-item[1], item[0])
    )
    return create_literal_table(
        training.sparkSession,
        [(*item, position) for position, item in enumerate(ranked, start=1)],
        "feature string, importance double, position int",
    )


def _with_feature_vector(rows: DataFrame) -> DataFrame:
    values = [coalesce(col("inputs")[name], lit(0.0)) for name in input_names(rows)]
    return rows.withColumn("features", array_to_vector(array(*values)))
