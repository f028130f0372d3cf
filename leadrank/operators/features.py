"""Lead feature definitions and input validation for scoring."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from leadrank.functions.values import encode_category
from leadrank.sources.schemas import ATTRIBUTES

# Numeric codes for the category labels used by the source systems.
CATEGORY_CODES = {
    "gender": {"Male": 0, "Female": 1},
    "vehicle_age": {"< 1 Year": 1, "1-2 Year": 2, "> 2 Years": 3},
    "vehicle_damage": {"No": 0, "Yes": 1},
}
# Maps each derived annual premium ratio to its denominator column.
PREMIUM_RATIOS = {"annual_premium_per_age": "age", "premium_per_day": "vintage"}

MINMAX_SCALED = ("age", "vintage")
ROBUST_SCALED = ("annual_premium", *PREMIUM_RATIOS)
TARGET_ENCODED = ("gender", "region_code", "policy_sales_channel")

CONTINUOUS = (*MINMAX_SCALED, *ROBUST_SCALED)
ALL_FEATURES = (*ATTRIBUTES, *PREMIUM_RATIOS)
MODEL_INPUTS = ("policy_sales_channel", "vehicle_damage", "age", *ROBUST_SCALED)
EXCLUDED_FEATURES = tuple(name for name in ALL_FEATURES if name not in MODEL_INPUTS)


def feature(name: str) -> Column:
    """Return a numeric feature computed from a lead's raw columns, or null if undefined."""
    if name in CATEGORY_CODES:
        return encode_category(col(name), CATEGORY_CODES[name])
    if name in PREMIUM_RATIOS:
        return try_divide("annual_premium", PREMIUM_RATIOS[name])
    return col(name)


def add_engineered_features(
    leads: DataFrame, features: Sequence[str] = ALL_FEATURES
) -> DataFrame:
    """Replace the given categorical features with their codes and append the given ratios."""
    return leads.withColumns({name: feature(name) for name in features})


def build_input_error_flags(record: Column | None = None) -> dict[str, Column]:
    """Return a non-null flag for each reason a row, or the ``record`` struct, cannot be scored."""
    get_field = col if record is None else record.getField
    return {
        "bad_age": coalesce(get_field("age"), lit(0)) == 0,
        "bad_vintage": coalesce(get_field("vintage"), lit(0)) == 0,
        "bad_premium": get_field("annual_premium").isNull(),
        "bad_damage": encode_category(
            get_field("vehicle_damage"), CATEGORY_CODES["vehicle_damage"]
        ).isNull(),
    }


def is_scorable(record: Column | None = None) -> Column:
    """Check that all model inputs are defined, in a form that supports predicate pushdown."""
    get_field = col if record is None else record.getField
    return (
        (get_field("age") != 0)
        & (get_field("vintage") != 0)
        & get_field("annual_premium").isNotNull()
        & get_field("vehicle_damage").isin(*CATEGORY_CODES["vehicle_damage"])
    )


def count_unmapped_values(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count and minimum id for each category value that has no code."""
    unmapped = [
        when(feature(name).isNull(), col(name)).alias(name) for name in CATEGORY_CODES
    ]
    return (
        df.unpivot([*by, "id"], unmapped, "attribute", "raw_value")
        .where(col("raw_value").isNotNull())
        .groupBy(*by, "attribute", "raw_value")
        .agg(count("*").alias("row_count"), F.min("id").alias("first_id"))
    )
