"""Jobs that engineer, scale and encode features and split the leads for modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadrank.operators.encoding import (
    compute_category_rates,
    encode,
    encode_out_of_fold,
)
from leadrank.operators.feature_state import FeatureState
from leadrank.operators.features import (
    MODEL_INPUTS,
    MINMAX_SCALED,
    ROBUST_SCALED,
    add_engineered_features,
    feature,
)
from leadrank.operators.frames import union_sources
from leadrank.operators.joins import Lookup
from leadrank.operators.sampling import assign_folds, assign_repeated_folds, exact_split
from leadrank.operators.scaling import (
    fit_range,
    fit_robust,
    range_scaled,
    rescale,
    robust_scaled,
)
from leadrank.plans.inputs import (
    read_labelled_leads,
    materialize_modelling_leads,
    load_or_fit_state,
    training_leads,
)
from leadrank.sources.folders import stage
from leadrank.sources.output import Output
from leadrank.sources.schemas import ATTRIBUTES
from leadrank.sources.tables import read_leads, read_table

LABEL_COLUMNS = (
    "id",
    "gender",
    "previously_insured",
    "driving_license",
    "vehicle_damage",
)
RATE_COLUMNS = {
    "gender": "gender_rate",
    "region_code": "region_rate",
    "policy_sales_channel": "channel_rate",
}


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the three string columns and add the premium/age and premium/vintage ratios."""
    return add_engineered_features(read_leads(spark, data_dir))


def flags_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the id and binary columns to strings so they are not treated as numeric features."""
    string_columns = [
        feature(name).cast("string").alias(name) for name in LABEL_COLUMNS
    ]
    return read_leads(spark, data_dir).select(*string_columns)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale age and vintage; prospects use the range fitted on leads, without clipping."""
    leads = stage(
        read_leads(spark, data_dir, ["insurance"]).select("id", *MINMAX_SCALED)
    )
    customers = union_sources(
        leads=leads, prospects=read_table(spark, data_dir, "prospects")
    )
    scaled = rescale(
        customers, MINMAX_SCALED, fit_range(leads, MINMAX_SCALED), range_scaled
    )
    return scaled.select(
        "source", "id", *[col(c).alias(f"{c}_scaled") for c in MINMAX_SCALED]
    )


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale premium and its two ratios by median and IQR, which are robust to outliers."""
    leads = add_engineered_features(
        read_leads(spark, data_dir, ["insurance"]), ROBUST_SCALED
    )
    premiums = stage(leads.select("id", *ROBUST_SCALED))
    return rescale(
        premiums, ROBUST_SCALED, fit_robust(premiums, ROBUST_SCALED), robust_scaled
    )


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each lead's gender, region and channel with that category's mean response."""
    leads = read_leads(spark, data_dir, ["insurance"])
    rates = Lookup.of(compute_category_rates(leads, list(RATE_COLUMNS)))
    encoded = encode(read_table(spark, data_dir, "users"), rates, RATE_COLUMNS)
    return encoded.select("id", *RATE_COLUMNS.values())


def out_of_fold_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode gender, region and channel with out-of-fold rates to avoid target leakage."""
    leads = read_labelled_leads(spark, data_dir, ["insurance"]).select(
        "id", "response", *RATE_COLUMNS
    )
    encoded = encode_out_of_fold(stage(assign_folds(leads)), RATE_COLUMNS)
    return encoded.select("id", "fold", *RATE_COLUMNS.values())


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Randomly hold out exactly 20% of the labelled leads."""
    return exact_split(stage(_read_labels(spark, data_dir)), seed=seed)


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 7
) -> DataFrame:
    """Assign the labelled leads to shuffled folds, stratified by response."""
    return assign_folds(_read_labels(spark, data_dir), folds, seed)


def repeated_stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = 10, repeats: int = 3, seed: int = 1
) -> DataFrame:
    """Assign the labelled leads to repeated stratified folds to reduce variance during tuning."""
    fold_assignments = assign_repeated_folds(
        _read_labels(spark, data_dir), folds, repeats, seed
    )
    return fold_assignments.select("id", "repeat_no", "response", "fold")


def fit_feature_state(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit all scalers and encoders on training leads, save them, and return the reloaded state."""
    store = Output.at(spark, model_dir)
    state = FeatureState.fit(training_leads(spark, data_dir, ATTRIBUTES), store=store)
    return state.table.drop("split")


def prepare_training_set(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute model inputs for training and holdout leads, and save the fitted feature state."""
    leads = materialize_modelling_leads(read_leads(spark, data_dir))
    training = leads.where(~col("holdout"))
    state = FeatureState.fit(training, MODEL_INPUTS, Output.at(spark, model_dir))
    return state.transform(leads).select("id", "holdout", "response", "inputs.*")


def prepare_prospect_features(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute prospects' model inputs from a saved feature state, fitting one if none is given."""
    state = load_or_fit_state(spark, data_dir, model_dir)
    return state.transform(read_table(spark, data_dir, "prospects")).select(
        "id", "inputs.*"
    )


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_labelled_leads(spark, data_dir, ["insurance"]).select("id", "response")
