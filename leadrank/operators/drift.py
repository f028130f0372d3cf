"""Feature drift between training leads and prospects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, expr, try_divide

from leadrank.operators.frames import (
    materialize_as_literal,
    union_sources,
    add_missing_keys,
)
from leadrank.operators.ordering import OrderedRows
from leadrank.sources.folders import stage

DATASET_LABELS = ("training", "prospect")


def compute_feature_drift(
    training: DataFrame,
    prospects: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Compare two tables of numerically encoded features, returning one row per ``feature``.

    ``distance`` is the exact Kolmogorov-Smirnov statistic for numeric features and the total
    variation distance for categorical ones. ``outside`` counts prospect values outside the training
    range or in an unseen category. Both ignore nulls, and are null if either dataset has no values.
    """
    feature_names = [*numeric_cols, *categorical_cols]
    double_cols = [col(name).cast("double") for name in feature_names]
    counts = stage(
        union_sources(
            training=training.select(double_cols),
            prospect=prospects.select(double_cols),
        )
        .unpivot("source", feature_names, "feature", "value")
        .groupBy("feature", "value")
        .agg(
            *[count_if(col("source") == label).alias(label) for label in DATASET_LABELS]
        )
    )
    non_null_totals = [
        expr(f"sum(if(value IS NULL, 0, {label})) AS {label}_total")
        for label in DATASET_LABELS
    ]
    null_rates = [
        expr(
            f"try_divide(sum(if(value IS NULL, {label}, 0)), sum({label})) AS {label}_missing"
        )
        for label in DATASET_LABELS
    ]
    totals = materialize_as_literal(
        counts.groupBy("feature").agg(*non_null_totals, *null_rates)
    )
    value_counts = counts.dropna()
    is_numeric = col("feature").isin(list(numeric_cols))
    drift = _numeric_drift(value_counts.where(is_numeric)).union(
        _categorical_drift(
            value_counts.where(~is_numeric).join(broadcast(totals), "feature")
        )
    )
    report = add_missing_keys(totals, "feature", feature_names).join(
        drift.dropna(), "feature", "left"
    )
    return report.select(
        "feature", "training_missing", "prospect_missing", "distance", "outside"
    )


def _numeric_drift(counts: DataFrame) -> DataFrame:
    sum_exprs = {"rows": "1", **{label: label for label in DATASET_LABELS}}
    cumulative = OrderedRows(
        counts, ["feature"], ["value"], sum_exprs, distinct=True
    ).running_totals()
    training_cdf, prospect_cdf = (
        expr(f"try_divide({label}_before + {label}, {label}_total)")
        for label in DATASET_LABELS
    )
    return cumulative.groupBy("feature").agg(
        F.max(F.abs(training_cdf - prospect_cdf)).alias("distance"),
        expr(
            "sum(if(training = 0 AND training_before IN (0, training_total), prospect, 0)) outside"
        ),
    )


def _categorical_drift(counts: DataFrame) -> DataFrame:
    training_freq, prospect_freq = (
        try_divide(label, f"{label}_total") for label in DATASET_LABELS
    )
    return counts.groupBy("feature").agg(
        (F.sum(F.abs(training_freq - prospect_freq)) / 2).alias("distance"),
        expr("sum(if(training = 0, prospect, 0)) AS outside"),
    )
