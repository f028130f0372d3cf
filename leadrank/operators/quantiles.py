"""Exact and approximate per-group quantiles of a non-null ``value`` column."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    percentile_approx,
    struct,
)

from leadrank.operators.ordering import RankCutoff, OrderedRows

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def exact_quantiles(
    df: DataFrame, by: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Return a column per named quantile p, interpolated at the zero-based position p * (n - 1).

    Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This uses
    histograms to find the two values around each position and sorts only the ranges holding them.
    """
    cutoff_df = OrderedRows(df, by, ["value"], {"rows": "1"}).at(
        _quantile_cutoffs("rows", quantiles)
    )
    return cutoff_df.groupBy(*by).agg(*_interpolate_quantiles("rows_total", quantiles))


def out_of_fold_quantiles(
    df: DataFrame,
    by: Sequence[str],
    num_folds: int,
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Return exact quantiles for each ``split``, computed over the other folds in its repeat.

    Every ``num_folds`` consecutive splits form one cross-validation repeat. Each repeat is sorted
    once, with one running count per fold that excludes that fold's own values.
    """
    counts = {
        f"without{fold}": f"int(split % {num_folds} != {fold})"
        for fold in range(num_folds)
    }
    cutoffs = [
        cutoff
        for count_col in counts
        for cutoff in _quantile_cutoffs(count_col, quantiles)
    ]
    repeats_df = df.withColumn("first_split", expr(f"split - split % {num_folds}"))
    cutoff_df = OrderedRows(
        repeats_df, [*by, "first_split"], ["value"], {"rows": "1", **counts}
    ).at(cutoffs)
    fold = array_position(lit(list(counts)), col("count")).cast("int") - 1
    train_size = get(array([f"{count_col}_total" for count_col in counts]), fold)
    per_split_df = cutoff_df.withColumns(
        {"split": col("first_split") + fold, "size": train_size}
    )
    return (
        per_split_df.where("size > 0")
        .groupBy("split", *by)
        .agg(*_interpolate_quantiles("size", quantiles))
    )


def approx_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's three quartiles in a single pass using a mergeable sketch."""
    probabilities = list(QUARTILES.values())
    sketches = [
        struct(
            lit(name).alias("feature"),
            count(name).alias("leads"),
            percentile_approx(
                col(name).cast("double"), probabilities, SKETCH_ACCURACY
            ).alias("found"),
        )
        for name in columns
    ]
    return (
        df.agg(array(*sketches).alias("sketches"))
        .select(inline("sketches"))
        .withColumn("quartile", explode(lit([1, 2, 3])))
        .select(
            "feature",
            "quartile",
            "leads",
            expr("found[quartile - 1]").alias("estimate"),
        )
    )


def _quantile_cutoffs(
    count_col: str, quantiles: Mapping[str, float]
) -> list[RankCutoff]:
    return [
        RankCutoff(
            name,
            count_col,
            f"{count_col}_total - {round_fn}({probability}D * ({count_col}_total - 1))",
        )
        for name, probability in quantiles.items()
        for round_fn in ("floor", "ceil")
    ]


def _interpolate_quantiles(
    size_col: str, quantiles: Mapping[str, float]
) -> Iterator[Column]:
    for name, probability in quantiles.items():
        low, high = (
            f"{agg_fn}(value) FILTER (WHERE label = {name!r})"
            for agg_fn in ("min", "max")
        )
        yield expr(
            f"{low} + ({high} - {low}) * ({probability}D * (max({size_col}) - 1) % 1)"
        ).alias(name)
