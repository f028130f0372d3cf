"""Streaming queries over scoring requests, deduplicated by ``request_id``.

Each function starts its query and returns it as a ``LiveTable``; see ``queries.start``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, size, struct

from leadrank.functions.values import utc_date
from leadrank.models.scorer import Scorer
from leadrank.operators.feature_state import FeatureState
from leadrank.sources.output import Output
from leadrank.sources.payloads import decode_records, parse_payloads
from leadrank.sources.schemas import ATTRIBUTES
from leadrank.streaming.queries import deduplicate_stream
from leadrank.streaming.sinks import LiveTable, append_stream, upsert_stream


def score_requests(
    requests: DataFrame, scorer: Scorer, output: Output, interval: str | None = None
) -> LiveTable:
    """Score each record and append it to the JSON table ``scored_records``."""
    records = decode_records(deduplicate_stream(requests, "request_id")).drop(
        "response"
    )
    return append_stream(
        output, "scored_records", scorer.score(records), "json", interval
    )


def prepare_requests(
    requests: DataFrame,
    state: FeatureState,
    output: Output,
    interval: str | None = None,
) -> LiveTable:
    """Append each record's model inputs to the ``prepared_records`` table."""
    records = decode_records(deduplicate_stream(requests, "request_id"))
    features = state.transform(records).select(
        "request_id", "position", "id", "inputs.*"
    )
    return append_stream(output, "prepared_records", features, "parquet", interval)


def track_latest_records(
    requests: DataFrame, output: Output, interval: str | None = None
) -> LiveTable:
    """Maintain the latest record and the record count per customer in ``latest_records``."""
    order_cols = ("received_at", "request_id", "position")
    latest_record = F.max(struct(*order_cols, *ATTRIBUTES))
    latest_df = (
        decode_records(deduplicate_stream(requests, "request_id"), keep=order_cols[:2])
        .where(col("id").isNotNull())
        .groupBy("id")
        .agg(latest_record.alias("latest"), count("*").alias("times_seen"))
        .select(
            "id",
            *[f"latest.{name}" for name in (*ATTRIBUTES, *order_cols)],
            "times_seen",
        )
    )
    return upsert_stream(output, "latest_records", latest_df, ["id"], interval)


def track_request_quality(
    requests: DataFrame, output: Output, interval: str | None = None
) -> LiveTable:
    """Maintain counts of requests, empty/malformed payloads and records per UTC day and caller."""
    daily_df = (
        parse_payloads(deduplicate_stream(requests, "request_id"), fields=[])
        .groupBy(utc_date(col("received_at")).alias("received_on"), "caller")
        .agg(
            count("*").alias("requests"),
            count_if(col("status") == "empty").alias("empty_requests"),
            count_if(col("status") == "malformed").alias("malformed_requests"),
            F.sum(size("records")).alias("records"),
        )
    )
    return upsert_stream(
        output, "request_quality", daily_df, ["received_on", "caller"], interval
    )
