"""Exploratory analysis jobs: lead distributions, crosstabs, age bands and correlations."""

from pyspark.sql import DataFrame, SparkSession

from leadrank.operators.features import (
    CATEGORY_CODES,
    CONTINUOUS,
    add_engineered_features,
)
from leadrank.operators.frames import unpivot_values, count_table_rows, add_missing_keys
from leadrank.operators.thresholds import area_under_roc, exact_levels
from leadrank.plans import charts
from leadrank.plans.inputs import read_labelled_leads
from leadrank.sources.folders import stage
from leadrank.sources.output import Output
from leadrank.sources.tables import read_leads

ORDERED_FEATURES = (
    *CATEGORY_CODES,
    *CONTINUOUS,
    "previously_insured",
    "driving_license",
)


def explore_leads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the leads once, write each chart's table and return the tables' row counts."""
    leads = stage(read_leads(spark, data_dir))
    return count_table_rows(charts.write_charts(leads, Output.at(spark, output_dir)))


def hypothesis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report statistics for seven hypotheses on interest and premium, without testing them.

    H1: insured customers decline. H2: damage is associated with higher premiums. H3: young
    customers decline. H4: owners of older cars decline. H5: women are more interested. H6: a high
    premium signals interest. H7: past damage signals interest.
    """
    return charts.hypothesis_report(read_leads(spark, data_dir))


def summary_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, sums and means of tenure and premium for each age."""
    return charts.summary_by_age(read_leads(spark, data_dir, ["insurance"]))


def summary_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts, response rate and premium per value of the five categorical attributes."""
    return charts.summary_by_category(read_leads(spark, data_dir))


def crosstab_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the leads for each combination of values in seven pairs of attributes."""
    return charts.crosstab_counts(read_leads(spark, data_dir))


def age_band_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean tenure and premium for each age band."""
    return charts.age_band_means(read_leads(spark, data_dir, ["insurance"]))


def age_band_bootstrap(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for mean tenure and premium by age band."""
    return charts.age_band_bootstrap(read_leads(spark, data_dir, ["insurance"]), seed)


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 25 equal-width bins for every numeric lead column."""
    return charts.numeric_histograms(
        stage(read_leads(spark, data_dir).drop(*CATEGORY_CODES))
    )


def auto_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute premium and age histograms with bin counts based on the Freedman-Diaconis rule."""
    return charts.auto_histograms(
        _materialize_lead_columns(spark, data_dir, "annual_premium", "age")
    )


def premium_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of annual premium."""
    return charts.premium_density(
        _materialize_lead_columns(spark, data_dir, "annual_premium")
    )


def premium_density_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of annual premium for men and for women."""
    leads = _materialize_lead_columns(spark, data_dir, "annual_premium", "gender")
    return charts.premium_density_by_gender(leads)


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between the numeric lead columns."""
    return charts.pearson_matrix(
        stage(read_leads(spark, data_dir).drop(*CATEGORY_CODES))
    )


def kendall_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Kendall rank correlations between gender, vehicle age and vehicle damage."""
    return charts.kendall_matrix(read_leads(spark, data_dir, ["vehicle"]))


def single_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate ROC AUC; below 0.5, higher values mean less interest."""
    leads = add_engineered_features(read_labelled_leads(spark, data_dir))
    scores = unpivot_values(leads, ORDERED_FEATURES, ["response"], "feature", "score")
    auc_df = area_under_roc(exact_levels(scores, ["feature"]), ["feature"])
    return add_missing_keys(auc_df, "feature", ORDERED_FEATURES).fillna(
        0, ["positives", "negatives"]
    )


def _materialize_lead_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize ``columns`` of the users-insurance join for charts that need multiple passes."""
    return stage(read_leads(spark, data_dir, ["insurance"]).select(*columns))
