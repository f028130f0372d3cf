"""Shared job inputs: lead datasets, the fitted feature state and the saved model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadrank.models.scorer import Scorer
from leadrank.models.validation import Splits
from leadrank.operators.feature_state import FeatureState
from leadrank.operators.features import MODEL_INPUTS, is_scorable
from leadrank.operators.sampling import in_holdout
from leadrank.sources.folders import stage
from leadrank.sources.output import Output
from leadrank.sources.schemas import ATTRIBUTES
from leadrank.sources.tables import read_leads

MONTHLY_CALLS = 20_000
CALL_BUDGETS = (MONTHLY_CALLS, 2 * MONTHLY_CALLS)
TARGET_REACH_PERCENT = 80


def read_labelled_leads(
    spark: SparkSession,
    data_dir: str,
    detail_tables: Sequence[str] = ("insurance", "vehicle"),
) -> DataFrame:
    """Return the leads with a non-null response."""
    return read_leads(spark, data_dir, detail_tables).where(col("response").isNotNull())


def materialize_modelling_leads(
    leads: DataFrame, features: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Materialize labelled, scorable leads with a ``holdout`` flag for multi-pass training."""
    required_columns = [
        name for name in ATTRIBUTES if name in (*features, *MODEL_INPUTS, "vintage")
    ]
    valid_leads = leads.where(col("response").isNotNull() & is_scorable())
    return stage(
        valid_leads.select(
            "id", "response", *required_columns, in_holdout().alias("holdout")
        )
    )


def training_leads(
    spark: SparkSession, data_dir: str, features: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Return the raw modelling leads, excluding the holdout set."""
    leads = materialize_modelling_leads(read_leads(spark, data_dir), features)
    return leads.where(~col("holdout")).drop("holdout")


def prepare_holdout_split(spark: SparkSession, data_dir: str) -> Splits:
    """Return the preprocessed training and holdout sets."""
    return Splits.holdout(
        materialize_modelling_leads(read_leads(spark, data_dir)), col("holdout")
    )


def load_or_fit_state(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> FeatureState:
    """Load the feature state from ``model_dir``; if unset, fit one and save it to scratch space."""
    if model_dir is None:
        return FeatureState.fit(training_leads(spark, data_dir), MODEL_INPUTS)
    return FeatureState.load(Output(spark, model_dir))


def load_or_train_scorer(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> Scorer:
    """Load the model from ``model_dir``; if unset, first train one and save it to scratch space."""
    store = Output.at(spark, model_dir)
    if model_dir is None:
        Scorer.train(training_leads(spark, data_dir)).save(store)
    return Scorer.load(store)
