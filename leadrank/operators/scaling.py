"""Min-max and robust scaling.

MLlib's scalers are not used: they estimate quartiles without interpolating, map a constant column
to 0.5, and require complete vectors, so one missing value would invalidate all of a row's features.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from leadrank.operators.frames import unpivot_values
from leadrank.operators.quantiles import exact_quantiles

FittedValue = Callable[[str], Column]


def fit_range(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``feature``, ``statistic`` and ``value`` rows with each column's min and max."""
    keys = [*by, "feature"]
    long_df = unpivot_values(rows, columns, keep=by, name="feature")
    min_max = long_df.groupBy(*keys).agg(
        F.min("value").alias("min"), F.max("value").alias("max")
    )
    return min_max.unpivot(keys, ["min", "max"], "statistic", "value")


def fit_robust(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``feature``, ``statistic`` and ``value`` rows with each column's median and IQR."""
    keys = [*by, "feature"]
    quartiles = exact_quantiles(
        unpivot_values(rows, columns, keep=by, name="feature"), keys
    )
    return robust_statistics(quartiles, keys)


def robust_statistics(quartiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert each group's quartiles to ``statistic`` and ``value`` rows for its median and IQR."""
    iqr = (col("q3") - col("q1")).alias("iqr")
    return quartiles.unpivot(list(keys), [col("median"), iqr], "statistic", "value")


def range_scaled(value: Column, fitted: FittedValue) -> Column:
    """Scale the fitted range to [0, 1]; values outside it are not clipped."""
    return _scale_value(value, fitted("min"), fitted("max") - fitted("min"))


def robust_scaled(value: Column, fitted: FittedValue) -> Column:
    """Centre on the fitted median and divide by the interquartile range."""
    return _scale_value(value, fitted("median"), fitted("iqr"))


def rescale(
    rows: DataFrame,
    columns: Sequence[str],
    statistics: DataFrame,
    scale_fn: Callable[[Column, FittedValue], Column],
) -> DataFrame:
    """Replace ``columns`` with their scaled values, given two ungrouped statistics per column."""
    fitted_values = {
        (row.feature, row.statistic): row.value for row in statistics.collect()
    }

    def make_lookup(name: str) -> FittedValue:
        return lambda statistic: lit(fitted_values.get((name, statistic))).cast(
            "double"
        )

    return rows.withColumns(
        {name: scale_fn(col(name), make_lookup(name)) for name in columns}
    )


def _scale_value(value: Column, centre: Column, scale: Column) -> Column:
    return (value - centre) / when(scale == 0, 1.0).otherwise(scale)
