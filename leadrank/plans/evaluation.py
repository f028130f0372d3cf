"""Jobs that rank and evaluate model scores from a completed campaign."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from leadrank.operators import ranking, thresholds
from leadrank.plans.inputs import CALL_BUDGETS, MONTHLY_CALLS, TARGET_REACH_PERCENT
from leadrank.sources.output import Output
from leadrank.sources.tables import read_table

MODEL_KEYS = ("model_name",)
FOLD_KEYS = ("model_name", "fold")
TOP_PERCENTS = (20, 30)
PILOT_CALLS = 1_000
# With a constant score every pair is tied, and AUC counts a tie as 0.5.
NO_SKILL_AUC = 0.5


def rank_scored_leads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank customers per model with cumulative precision and recall, and write ``ranked_leads``."""
    ranked = ranking.rank_by_score(_scores(spark, data_dir), MODEL_KEYS)
    return Output.at(spark, output_dir).write("ranked_leads", ranked)


def top_calls(
    spark: SparkSession, data_dir: str, calls: int = MONTHLY_CALLS
) -> DataFrame:
    """Select each model's top-scoring customers as its call list."""
    return ranking.select_top_customers(_scores(spark, data_dir), calls, MODEL_KEYS)


def metrics_at_k(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = TOP_PERCENTS
) -> DataFrame:
    """Compute each model's precision, recall and F1 in the top k%, for each k in ``percents``."""
    return ranking.compute_top_percent_metrics(
        _scores(spark, data_dir), percents, MODEL_KEYS
    )


def fold_metrics_summary(
    spark: SparkSession, data_dir: str, percent: int = 30
) -> DataFrame:
    """Average each model's precision, recall and F1 in the top ``percent`` across folds."""
    fold_metrics = ranking.compute_top_percent_metrics(
        _scores(spark, data_dir), [percent], FOLD_KEYS
    )
    return ranking.average_fold_metrics(fold_metrics, MODEL_KEYS).drop("leads")


def gain_lift_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full gain and lift curves for the positive and negative classes."""
    return ranking.compute_gain_and_lift(_scores(spark, data_dir), MODEL_KEYS)


def reach_at_capacity(
    spark: SparkSession,
    data_dir: str,
    budgets: Sequence[int] = (PILOT_CALLS, *CALL_BUDGETS),
) -> DataFrame:
    """Compute the share of interested customers that each model reaches per call budget."""
    return ranking.compute_reach_by_budget(
        _scores(spark, data_dir), budgets, MODEL_KEYS
    )


def calls_for_reach(
    spark: SparkSession, data_dir: str, percent: int = TARGET_REACH_PERCENT
) -> DataFrame:
    """Compute the calls each model needs to reach ``percent`` of the interested customers."""
    return ranking.compute_calls_to_reach(_scores(spark, data_dir), percent, MODEL_KEYS)


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve, with a point at every distinct score."""
    levels = thresholds.exact_levels(_scores(spark, data_dir), MODEL_KEYS)
    return thresholds.roc_curve(levels, MODEL_KEYS)


def roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, alongside the no-skill baseline."""
    levels = thresholds.exact_levels(_scores(spark, data_dir), MODEL_KEYS)
    auc_df = thresholds.area_under_roc(levels, MODEL_KEYS)
    return auc_df.withColumn("no_skill_auc", when(col("auc").isNotNull(), NO_SKILL_AUC))


def classification_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy and confusion matrix counts."""
    return thresholds.confusion(_scores(spark, data_dir), MODEL_KEYS)


def score_calibration(spark: SparkSession, data_dir: str, bands: int = 10) -> DataFrame:
    """Check whether each model's scores are calibrated probabilities, as forecasts assume."""
    return thresholds.calibration(_scores(spark, data_dir), bands, MODEL_KEYS)


def roc_area_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC per fold to within 0.0012, in a single pass."""
    levels = thresholds.sketched_levels(_scores(spark, data_dir), FOLD_KEYS)
    return thresholds.area_under_roc(levels, FOLD_KEYS)


def gain_curve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's gain and lift at every percentile, without sorting the leads.

    The error in gain is at most 0.005 plus the share of a single interested customer.
    """
    levels = thresholds.banded_levels(_scores(spark, data_dir), MODEL_KEYS)
    return thresholds.gain_by_percent(levels, MODEL_KEYS)


def call_cutoff_approx(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = TOP_PERCENTS
) -> DataFrame:
    """Estimate each model's top-k% score threshold for each k in ``percents``, without ranking."""
    return thresholds.estimated_cutoffs(_scores(spark, data_dir), percents, MODEL_KEYS)


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_leads")
