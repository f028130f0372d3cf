"""Jobs for scoring prospects, building call lists and planning campaigns.

Jobs load the saved model from ``model_dir``. If it is omitted, they train and save a model first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json

from leadrank.models.scorer import Scorer
from leadrank.operators.encoding import score_by_segment, score_by_segment_out_of_fold
from leadrank.operators.features import is_scorable
from leadrank.operators.frames import create_literal_table, union_by_name
from leadrank.operators.ranking import (
    select_top_customers,
    compute_campaign_metrics,
    forecast_campaign_metrics,
    compute_top_percent_metrics,
)
from leadrank.operators.requests import build_replies
from leadrank.operators.sampling import assign_folds, in_holdout
from leadrank.operators.schedule import SCHEDULE_SCHEMA, generate_monthly_call_lists
from leadrank.plans import steps
from leadrank.plans.inputs import (
    CALL_BUDGETS,
    MONTHLY_CALLS,
    TARGET_REACH_PERCENT,
    read_labelled_leads,
    materialize_modelling_leads,
    load_or_train_scorer,
)
from leadrank.sources.folders import stage
from leadrank.sources.output import JSON_DIALECT, Output
from leadrank.sources.schemas import LEAD
from leadrank.sources.tables import read_leads, read_table

SEGMENT = ("policy_sales_channel", "vehicle_damage")


def score_prospects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write every prospect's record and score to the JSON table ``scored_prospects``."""
    output = Output.at(spark, output_dir)
    scorer = load_or_train_scorer(spark, data_dir, model_dir)
    scored = scorer.score(read_table(spark, data_dir, "prospects"))
    output.write_json("scored_prospects", scored)
    return output.read_json("scored_prospects", scored.schema)


def answer_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Deduplicate logged requests, score their records and write the ``replies`` table."""
    scorer = load_or_train_scorer(spark, data_dir, model_dir)
    requests = read_table(spark, data_dir, "score_requests").select(
        "request_id", "payload"
    )
    replies = build_replies(requests.distinct(), scorer.score)
    return Output.at(spark, output_dir).write("replies", replies)


def replay_holdout_requests(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Test a model's request path before deployment by replaying every holdout lead as JSON.

    Returns each lead's ``batch_score``, the ``reply_score`` parsed from its reply, and whether the
    two match.
    """
    scorer = load_or_train_scorer(spark, data_dir, model_dir)
    holdout = stage(
        scorer.score(read_labelled_leads(spark, data_dir).where(in_holdout()))
    )
    payload = to_json(struct(*LEAD.names), JSON_DIALECT)
    requests = holdout.select(col("id").alias("request_id"), payload.alias("payload"))
    replies = build_replies(requests, scorer.score).selectExpr(
        "request_id AS id",
        "double(get_json_object(reply, '$[0].score')) AS reply_score",
    )
    return holdout.join(replies, "id", "left").selectExpr(
        "id", "score AS batch_score", "reply_score", "score <=> reply_score AS agrees"
    )


def campaign_call_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    calls: int = MONTHLY_CALLS,
) -> DataFrame:
    """Write the final model's top-scoring prospects to ``call_list``."""
    scores = stage(_compute_prospect_scores(spark, data_dir, model_dir))
    return _write_call_list(scores, calls, Output.at(spark, output_dir))


def monthly_call_schedule(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    calls: int = MONTHLY_CALLS,
) -> DataFrame:
    """Schedule calls by month. Prospects become eligible when listed and are called at most once.

    Each month's list is written in call order to ``call_lists/<year>-<month>``.
    """
    output = Output.at(spark, output_dir)
    scores = _compute_prospect_scores(spark, data_dir, model_dir, "listed_at")
    call_lists = [
        output.write(f"call_lists/{month}", call_list.orderBy("call_order"))
        for month, call_list in generate_monthly_call_lists(scores, calls)
    ]
    return union_by_name(
        call_lists or [create_literal_table(spark, [], SCHEDULE_SCHEMA)]
    )


def forecast_campaign(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    budgets: Sequence[int] = CALL_BUDGETS,
    percent: int = TARGET_REACH_PERCENT,
) -> DataFrame:
    """Forecast reach per call budget and the calls needed for ``percent`` reach among prospects.

    ``campaign_plan`` measures this on the holdout, which differs in size from the prospect list.
    """
    scores = _compute_prospect_scores(spark, data_dir, model_dir)
    customers = stage(scores.groupBy("id").agg(F.max("score").alias("score")))
    return forecast_campaign_metrics(customers, budgets, percent)


def campaign_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the final model's holdout reach per call budget and the calls needed for 80% reach.

    Also writes the underlying ``gain_curve``.
    """
    leads = materialize_modelling_leads(read_leads(spark, data_dir))
    store = Output.at(spark, model_dir)
    if model_dir is None:
        scores = stage(steps.publish_model(leads, store))
    else:
        scores = stage(steps.score_holdout(leads, Scorer.load(store)))
    return steps.plan_campaign(scores, Output.at(spark, output_dir))["campaign_plan"]


def segment_call_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calls: int = MONTHLY_CALLS,
) -> DataFrame:
    """Write an explainable ``call_list`` ranked by each segment's historical response rate."""
    prospects = read_table(spark, data_dir, "prospects").select("id", *SEGMENT)
    scored = score_by_segment(prospects, read_labelled_leads(spark, data_dir), SEGMENT)
    return _write_call_list(scored, calls, Output.at(spark, output_dir))


def segment_campaign_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a baseline campaign, scoring holdout leads by their segment's training response rate."""
    leads = stage(
        _read_segmented_leads(spark, data_dir).withColumn("holdout", in_holdout())
    )
    scores = score_by_segment(
        leads.where("holdout"), leads.where("NOT holdout"), SEGMENT
    )
    return compute_campaign_metrics(
        _fill_null_scores(scores), CALL_BUDGETS, TARGET_REACH_PERCENT, (20, 40)
    )


def segment_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the segment response rate, the baseline that a trained model must beat."""
    leads = stage(assign_folds(_read_segmented_leads(spark, data_dir)))
    scores = score_by_segment_out_of_fold(leads, SEGMENT)
    return compute_top_percent_metrics(_fill_null_scores(scores), [30], ["fold"]).drop(
        "k_percent"
    )


def _compute_prospect_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None, *keep: str
) -> DataFrame:
    prospects = read_table(spark, data_dir, "prospects").where(is_scorable())
    return (
        load_or_train_scorer(spark, data_dir, model_dir)
        .score(prospects)
        .select("id", "score", *keep)
    )


def _read_segmented_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_labelled_leads(spark, data_dir).select("id", "response", *SEGMENT)


def _fill_null_scores(scores: DataFrame) -> DataFrame:
    """Fill null scores with 0 so that, with no training data, leads tie rather than get dropped."""
    return scores.fillna({"score": 0.0})


def _write_call_list(scores: DataFrame, calls: int, output: Output) -> DataFrame:
    return output.write(
        "call_list", select_top_customers(scores, calls).orderBy("call_order")
    )
