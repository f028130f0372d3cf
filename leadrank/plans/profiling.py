"""Jobs that profile the lead table and report on its data quality."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_distinct,
    lit,
    stddev_pop,
    try_divide,
)

from leadrank.operators.drift import compute_feature_drift
from leadrank.operators.encoding import compute_category_rates, encode
from leadrank.operators.features import (
    ALL_FEATURES,
    CONTINUOUS,
    PREMIUM_RATIOS,
    TARGET_ENCODED,
    add_engineered_features,
    feature,
    count_unmapped_values,
)
from leadrank.operators.frames import categorical_columns, unpivot_values, union_sources
from leadrank.operators.joins import Lookup
from leadrank.operators.profile import (
    Statistic,
    count_missing,
    describe,
    profile,
    transpose,
    value_counts,
)
from leadrank.operators.quantiles import QUARTILES, approx_quartiles
from leadrank.operators.sampling import select_ids
from leadrank.plans.inputs import training_leads
from leadrank.sources.folders import stage
from leadrank.sources.tables import read_leads, read_table

SUMMARY_STATISTICS: Mapping[str, Statistic] = {
    "leads": count,
    "mean": avg,
    "std": stddev_pop,
    "min_value": F.min,
    **QUARTILES,
    "max_value": F.max,
}


def profile_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each lead column's type and null count, plus eight statistics for numeric columns."""
    return profile(stage(read_leads(spark, data_dir)))


def categorical_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads per value of each categorical column, complementing the numeric profile."""
    leads = read_leads(spark, data_dir, ["vehicle"])
    return value_counts(leads, categorical_columns(leads))


def preview_transposed(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Preview the leads with the lowest ids, one row per lead and attribute."""
    ids = select_ids(read_table(spark, data_dir, "users"), size)
    return transpose(read_leads(spark, data_dir).where(col("id").isin(ids)))


def sample_leads(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Randomly sample leads without replacement for inspection.

    The ids are sampled first so the filter is pushed down to the scans, ahead of the joins.
    """
    ids = select_ids(read_table(spark, data_dir, "users"), size, seed)
    draw_no = array_position(lit(ids).cast("array<bigint>"), col("id")).cast("int")
    sampled = read_leads(spark, data_dir).where(col("id").isin(ids))
    return sampled.select(draw_no.alias("draw_no"), "*")


def missing_values_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each column's nulls after loading, feature engineering and encoding."""
    leads = read_leads(spark, data_dir)
    rates = Lookup.of(
        compute_category_rates(
            read_leads(spark, data_dir, ["insurance"]), TARGET_ENCODED
        )
    )
    rate_columns = {name: f"{name}_rate" for name in TARGET_ENCODED}
    engineered = {name: feature(name) for name in (*leads.columns, *PREMIUM_RATIOS)}
    columns_by_stage = {
        "loaded": {name: col(name) for name in leads.columns},
        "engineered": engineered,
        "encoded": engineered
        | {name: col(rate) for name, rate in rate_columns.items()},
    }
    return count_missing(encode(leads, rates, rate_columns), columns_by_stage)


def unmapped_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmapped categorical values so they can be fixed before being encoded as null."""
    customers = union_sources(
        leads=read_leads(spark, data_dir, ["vehicle"]),
        prospects=read_table(spark, data_dir, "prospects"),
    )
    return count_unmapped_values(customers, by=["source"])


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the prospects' regions and channels that have no known response rate."""
    attributes = ["region_code", "policy_sales_channel"]
    keys = ["attribute", "category"]
    rates = Lookup.of(
        compute_category_rates(read_leads(spark, data_dir, ["insurance"]), attributes)
    )
    prospects = read_table(spark, data_dir, "prospects")
    return (
        rates.attach(
            unpivot_values(prospects, attributes, keep=["id"], value="category"), keys
        )
        .where(col("answered").isNull())
        .groupBy(*keys)
        .agg(count("*").alias("row_count"), count_distinct("id").alias("customers"))
        .withColumn("row_share", try_divide("row_count", lit(prospects.count())))
    )


def prospect_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature distribution drift between the training leads and the prospects."""
    training = add_engineered_features(training_leads(spark, data_dir, ALL_FEATURES))
    prospects = add_engineered_features(read_table(spark, data_dir, "prospects"))
    categorical_features = [name for name in ALL_FEATURES if name not in CONTINUOUS]
    return compute_feature_drift(training, prospects, CONTINUOUS, categorical_features)


def feature_summary_by_response(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = CONTINUOUS,
    statistics: Mapping[str, Statistic] = SUMMARY_STATISTICS,
) -> DataFrame:
    """Compute summary statistics for each feature, grouped by response."""
    leads = add_engineered_features(
        read_leads(spark, data_dir, ["insurance"]), features
    )
    staged = stage(leads.select("response", *features))
    summary = describe(staged, features, statistics, by=["response"])
    return summary.withColumnRenamed("attribute", "feature")


def feature_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each continuous feature's quartiles in one pass (relative rank error <= 0.0001)."""
    leads = add_engineered_features(
        read_leads(spark, data_dir, ["insurance"]), CONTINUOUS
    )
    return approx_quartiles(leads, CONTINUOUS)
