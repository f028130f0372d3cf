"""Fitted scaling and target-encoding statistics that transform raw leads into model inputs."""

import hashlib
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    struct,
)

from leadrank.functions.values import nested_literal
from leadrank.operators.encoding import encode
from leadrank.operators.features import (
    ALL_FEATURES,
    MODEL_INPUTS,
    MINMAX_SCALED,
    ROBUST_SCALED,
    TARGET_ENCODED,
    add_engineered_features,
    feature,
)
from leadrank.operators.frames import unpivot_values, union_by_name
from leadrank.operators.joins import Lookup
from leadrank.operators.quantiles import exact_quantiles, out_of_fold_quantiles
from leadrank.operators.scaling import range_scaled, robust_scaled, robust_statistics
from leadrank.sources.folders import stage
from leadrank.sources.output import Output

STATE_TABLE = "feature_state"
STATE_SCHEMA = (
    "split int, feature string, statistic string, category double, value double"
)
MIN_MAX_STATISTICS = ("min", "max")

# Extracts one split's training data from a batch: (inputs with one row per feature, responses).
BatchUnpacker = Callable[[pa.RecordBatch, int], tuple[np.ndarray, np.ndarray]]


def with_default_split(df: DataFrame) -> DataFrame:
    """Add a ``split`` column set to 0 if the DataFrame does not have one.

    A split identifies one train/validation split of the leads. Fitting is grouped by split, so
    all cross-validation folds share the same passes over the data.
    """
    return df if "split" in df.columns else df.withColumn("split", lit(0))


def replicate_to_training_splits(df: DataFrame, num_folds: int) -> DataFrame:
    """Replicate each ``split``'s held-out rows to every split that trains on them.

    Every ``num_folds`` consecutive splits form one cross-validation repeat.
    """
    replicated_df = df.withColumn("_turn", explode(lit(list(range(1, num_folds)))))
    training_split = expr(
        f"split - split % {num_folds} + (split + _turn) % {num_folds}"
    )
    return replicated_df.withColumn("split", training_split).drop("_turn")


class FeatureState:
    """A persisted table of fitted statistics per split. Create it with ``fit`` or ``load``."""

    def __init__(self, lookup: Lookup):
        self._stored = lookup
        # Safe to collect: two values per scaled feature and split. Only rates grow with the data.
        scalars = self.table.where(col("statistic") != "rate").collect()
        self._scalars = {
            (row.split, row.feature, row.statistic): row.value for row in scalars
        }

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str] = ALL_FEATURES,
        store: Output | None = None,
    ) -> "FeatureState":
        """Fit ``features`` on raw labelled leads and save to ``store`` or the scratch folder."""
        store = store or Output.at(train_df.sparkSession, None)
        store.write(
            STATE_TABLE,
            _fit_feature_statistics(with_default_split(train_df), features).hint(
                "rebalance"
            ),
        )
        return cls.load(store)

    @classmethod
    def fit_folds(
        cls, leads: DataFrame, num_folds: int, features: Sequence[str]
    ) -> "FeatureState":
        """Fit each split as if on ``replicate_to_training_splits`` output, without copying rows."""
        store = Output.at(leads.sparkSession, None)
        store.write(
            STATE_TABLE,
            _fit_feature_statistics(leads, features, num_folds).hint("rebalance"),
        )
        return cls.load(store)

    @classmethod
    def load(cls, store: Output) -> "FeatureState":
        """Load a snapshot of the saved state that is unaffected by later overwrites."""
        return cls(
            Lookup.load(store.spark, store.path(STATE_TABLE), STATE_SCHEMA).detached()
        )

    def save(self, store: Output) -> None:
        store.write(STATE_TABLE, self.table.hint("rebalance"))

    @property
    def table(self) -> DataFrame:
        return self._stored.table

    @property
    def fingerprint(self) -> str:
        """Return a hash of the fitted scalars, used to match a model to its feature state."""
        return hashlib.sha256(repr(sorted(self._scalars.items())).encode()).hexdigest()

    def only(self, features: Sequence[str]) -> "FeatureState":
        """Return the subset of the state that ``fit`` would produce for ``features``."""
        is_needed = col("feature").isin("response", *features)
        return FeatureState(self._stored.narrow(lambda table: table.where(is_needed)))

    def transform(
        self, df: DataFrame, features: Sequence[str] = MODEL_INPUTS
    ) -> DataFrame:
        """Add an ``inputs`` struct of transformed features to a raw batch or streaming DataFrame.

        Null or unseen categories fall back to the overall training response rate. Any other
        missing value produces nulls only in the inputs that depend on it.
        """
        rate_cols = {
            name: f"_{name}_rate" for name in features if name in TARGET_ENCODED
        }
        rate_lookup = self._stored.narrow(
            lambda table: table.withColumnsRenamed(
                {"feature": "attribute", "value": "response_rate"}
            )
        )

        def transform_feature(name: str) -> Column:
            if name in TARGET_ENCODED:
                return coalesce(rate_cols[name], self._scalar("response", "mean"))
            if name in MINMAX_SCALED:
                return range_scaled(feature(name), partial(self._scalar, name))
            if name in ROBUST_SCALED:
                return robust_scaled(feature(name), partial(self._scalar, name))
            return feature(name).cast("double")

        inputs = struct(*[transform_feature(name).alias(name) for name in features])
        encoded_df = encode(
            with_default_split(df), rate_lookup, rate_cols, by=["split"]
        )
        return encoded_df.select(*df.columns, inputs.alias("inputs"))

    def for_other_folds(
        self, leads: DataFrame, num_folds: int, features: Sequence[str] = MODEL_INPUTS
    ) -> tuple[DataFrame, BatchUnpacker]:
        """Return one row per lead and a function to extract a split's training data from a batch.

        The extracted data matches ``transform(replicate_to_training_splits(leads, num_folds))``,
        so replicated rows do not have to be sent to the tasks.
        """
        feature_cols = [feature(name).cast("double").alias(name) for name in features]
        repeat = expr(f"split div {num_folds}").alias("repeat")
        df = leads.select("split", repeat, "response", *feature_cols)
        scalars = self._scalars
        for name in [name for name in features if name in TARGET_ENCODED]:
            rates = self.table.where(col("feature") == name).withColumnRenamed(
                "category", name
            )
            fold_rates = [
                expr(
                    f"max(if(split % {num_folds} = {fold}, value, NULL)) AS {name}_{fold}"
                )
                for fold in range(num_folds)
            ]
            lookup = Lookup.of(rates.groupBy(repeat, name).agg(*fold_rates))
            df = lookup.attach(df, ["repeat", name]).drop(name)

        def unpack_batch(
            batch: pa.RecordBatch, split: int
        ) -> tuple[np.ndarray, np.ndarray]:
            holdout_split = batch["split"].to_numpy()
            train_indices = np.flatnonzero(
                (holdout_split // num_folds == split // num_folds)
                & (holdout_split != split)
            )

            def get_values(column: str) -> np.ndarray:
                return batch[column].to_numpy(zero_copy_only=False).take(train_indices)

            def get_stat(name: str, statistic: str) -> float:
                return scalars.get((split, name, statistic), np.nan)

            def transform_feature(name: str) -> np.ndarray:
                if name in TARGET_ENCODED:
                    rate = get_values(f"{name}_{split % num_folds}")
                    return np.where(np.isnan(rate), get_stat("response", "mean"), rate)
                if name in MINMAX_SCALED:
                    minimum = get_stat(name, "min")
                    return (get_values(name) - minimum) / (
                        get_stat(name, "max") - minimum or 1.0
                    )
                if name in ROBUST_SCALED:
                    return (get_values(name) - get_stat(name, "median")) / (
                        get_stat(name, "iqr") or 1.0
                    )
                return get_values(name)

            return np.stack([transform_feature(name) for name in features]), get_values(
                "response"
            )

        return df.drop("repeat"), unpack_batch

    def _scalar(self, name: str, statistic: str) -> Column:
        splits = range(max((split for split, _, _ in self._scalars), default=0) + 1)
        values = [self._scalars.get((split, name, statistic)) for split in splits]
        return get(nested_literal(values, "array<double>"), "split")


def _fit_feature_statistics(
    leads: DataFrame, features: Sequence[str], num_folds: int = 0
) -> DataFrame:
    minmax_cols, robust_cols, encoded_cols = (
        [name for name in group if name in features]
        for group in (MINMAX_SCALED, ROBUST_SCALED, TARGET_ENCODED)
    )
    totals = stage(_totals(leads, minmax_cols, encoded_cols))
    if num_folds:
        totals = replicate_to_training_splits(totals, num_folds)
    rate_expr = "try_divide(sum(positives), sum(answered))"
    scalar_exprs = [f"struct('response', 'mean', {rate_expr})"] + [
        f"struct('{name}', '{stat}', {stat}({name}_{stat}))"
        for name in minmax_cols
        for stat in MIN_MAX_STATISTICS
    ]
    stat_dfs = [
        totals.groupBy("split")
        .agg(expr(f"array({', '.join(scalar_exprs)}) AS scalars"))
        .selectExpr("split", "inline(scalars) AS (feature, statistic, value)"),
        totals.dropna(subset=["category"])
        .groupBy("split", "feature", lit("rate").alias("statistic"), "category")
        .agg(expr(f"{rate_expr} AS value")),
    ]
    if robust_cols:
        values = unpivot_values(
            add_engineered_features(leads, robust_cols),
            robust_cols,
            keep=["split"],
            name="feature",
        )
        if num_folds:
            quartiles = out_of_fold_quantiles(values, ["feature"], num_folds)
        else:
            quartiles = exact_quantiles(values, ["split", "feature"])
        stat_dfs.append(robust_statistics(quartiles, ["split", "feature"]))
    state_df = union_by_name(stat_dfs).dropna(subset=["value"])
    return state_df.select("split", "feature", "statistic", "category", "value")


def _totals(
    leads: DataFrame, minmax_cols: Sequence[str], encoded_cols: Sequence[str]
) -> DataFrame:
    """Pre-aggregate leads by split and category for the mean, min/max and response rates."""
    categories = [
        struct(
            lit(name).alias("feature"), feature(name).cast("double").alias("category")
        )
        for name in encoded_cols
    ] or [expr("struct('' AS feature, double(NULL) AS category)")]
    minmax_aggs = [
        expr(f"double({stat}({name})) AS {name}_{stat}")
        for name in minmax_cols
        for stat in MIN_MAX_STATISTICS
    ]
    return (
        leads.select("split", "response", *minmax_cols, inline(array(categories)))
        .groupBy("split", "feature", "category")
        .agg(
            count("response").alias("answered"),
            F.sum("response").alias("positives"),
            *minmax_aggs,
        )
    )
