"""Target encoding of categories and segments using unsmoothed response rates."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from leadrank.operators.features import feature
from leadrank.operators.frames import unpivot_values
from leadrank.operators.joins import Lookup


def response_rates(leads: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``answered``, ``positives`` and ``response_rate`` per group of labelled leads."""
    return (
        leads.where(col("response").isNotNull())
        .groupBy(*keys)
        .agg(count("*").alias("answered"), F.sum("response").alias("positives"))
        .withColumn("response_rate", col("positives") / col("answered"))
    )


def compute_category_rates(
    leads: DataFrame, attributes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the response rates per ``attribute`` and non-null ``category`` in a single pass."""
    features = leads.select(
        *by, "response", *[feature(name).alias(name) for name in attributes]
    )
    unpivoted = unpivot_values(
        features, attributes, keep=[*by, "response"], value="category"
    )
    return response_rates(unpivoted, [*by, "attribute", "category"])


def encode(
    rows: DataFrame,
    rates: Lookup,
    output_cols: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a target-encoded column per attribute in ``output_cols``; null for unseen categories."""

    def select_attribute_rates(attribute: str, table: DataFrame) -> DataFrame:
        rate = col("response_rate").alias(output_cols[attribute])
        attribute_rates = table.where(col("attribute") == attribute)
        return attribute_rates.select(*by, col("category").alias("_category"), rate)

    for attribute in output_cols:
        keyed = rows.withColumn("_category", feature(attribute).cast("double"))
        rows = rates.narrow(partial(select_attribute_rates, attribute)).attach(
            keyed, [*by, "_category"]
        )
    return rows.drop("_category")


def encode_out_of_fold(leads: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
    """Apply out-of-fold target encoding; unseen categories get the out-of-fold global rate."""
    rates = compute_category_rates(leads, list(output_cols), by=["fold"])
    lookup = Lookup.of(_out_of_fold_rates(rates, ["attribute", "category"]))
    global_rate = _out_of_fold_global_rate(leads)
    encoded = encode(leads, lookup, output_cols, by=["fold"])
    return encoded.withColumns(
        {name: coalesce(name, global_rate) for name in output_cols.values()}
    )


def score_by_segment(
    rows: DataFrame, history: DataFrame, segment_cols: Sequence[str]
) -> DataFrame:
    """Add ``score``: the segment's response rate in ``history``, or the global rate if unseen."""
    rates = Lookup.of(response_rates(history, segment_cols))
    global_rate = rates.table.agg(F.sum("positives") / F.sum("answered")).first()[0]
    return _join_rates_as_score(rows, rates, segment_cols, lit(global_rate))


def score_by_segment_out_of_fold(
    leads: DataFrame, segment_cols: Sequence[str]
) -> DataFrame:
    """Add ``score`` as ``score_by_segment`` does, using out-of-fold response rates."""
    join_keys = ["fold", *segment_cols]
    rates = Lookup.of(
        _out_of_fold_rates(response_rates(leads, join_keys), segment_cols)
    )
    return _join_rates_as_score(
        leads, rates, join_keys, _out_of_fold_global_rate(leads)
    )


def _join_rates_as_score(
    rows: DataFrame, rates: Lookup, join_keys: Sequence[str], default_rate: Column
) -> DataFrame:
    scores = rates.narrow(
        lambda table: table.select(*join_keys, col("response_rate").alias("score"))
    )
    return scores.attach(rows, join_keys).withColumn(
        "score", coalesce("score", default_rate)
    )


def _out_of_fold_rates(rates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute out-of-fold rates by subtracting each fold's counts from the per-key totals.

    Expects at most one row per key and fold.
    """

    def sum_other_folds(count_col: str) -> Column:
        return F.sum(count_col).over(Window.partitionBy(*keys)) - col(count_col)

    rate = try_divide(sum_other_folds("positives"), sum_other_folds("answered"))
    return rates.select("fold", *keys, rate.alias("response_rate"))


def _out_of_fold_global_rate(leads: DataFrame) -> Column:
    fold_stats = response_rates(leads, ["fold"]).collect()
    answered = sum(row.answered for row in fold_stats)
    positives = sum(row.positives for row in fold_stats)
    rates = [
        when(
            col("fold") == row.fold,
            (positives - row.positives) / (answered - row.answered),
        )
        for row in fold_stats
        if row.answered < answered
    ]
    return coalesce(*rates, lit(None).cast("double"))
