"""Streaming jobs that process a table's files incrementally.

Each job processes the available files and returns its output table. Rerunning with the same
``output_dir`` resumes where it stopped. Given a trigger interval ``every``, it keeps running.
"""

from pyspark.sql import DataFrame, SparkSession

from leadrank.plans.inputs import MONTHLY_CALLS, load_or_train_scorer, load_or_fit_state
from leadrank.sources.output import Output
from leadrank.sources.tables import read_table, stream_table
from leadrank.streaming.campaign import track_call_lists, track_response_rates
from leadrank.streaming.requests import (
    prepare_requests,
    score_requests,
    track_latest_records,
    track_request_quality,
)


def score_request_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score incoming request records with the saved model."""
    scorer = load_or_train_scorer(spark, data_dir, model_dir)
    requests = stream_table(spark, data_dir, "score_requests")
    return score_requests(
        requests, scorer, Output.at(spark, output_dir), every
    ).result()


def prepare_request_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Transform incoming request records into model inputs using the saved feature state."""
    state = load_or_fit_state(spark, data_dir, model_dir)
    requests = stream_table(spark, data_dir, "score_requests")
    return prepare_requests(
        requests, state, Output.at(spark, output_dir), every
    ).result()


def latest_records_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each customer's latest submitted record for rescoring."""
    requests = stream_table(spark, data_dir, "score_requests")
    return track_latest_records(requests, Output.at(spark, output_dir), every).result()


def request_quality_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track counts of scoring requests, invalid payloads and records per day and caller."""
    requests = stream_table(spark, data_dir, "score_requests")
    return track_request_quality(requests, Output.at(spark, output_dir), every).result()


def call_list_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    calls: int = MONTHLY_CALLS,
) -> DataFrame:
    """Update each model's call list as scores arrive."""
    scores = stream_table(spark, data_dir, "scored_leads")
    return track_call_lists(scores, calls, Output.at(spark, output_dir), every).result()


def target_encoding_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update response rates by gender, region and channel as responses arrive."""
    responses = stream_table(spark, data_dir, "insurance")
    users = read_table(spark, data_dir, "users")
    return track_response_rates(
        responses, users, Output.at(spark, output_dir), every
    ).result()
