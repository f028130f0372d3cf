"""Resolve the content of "not modified" WARC revisit records.

A crawler stores no payload for an HTTP 304 response. If the cache validators match, the payload is
taken from the latest earlier full response for the same canonical URL, and its headers are updated
with those that a 304 may refresh (RFC 9111, sections 3.2 and 4.3.4).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    floor,
    isnull,
    least,
    lit,
    lower,
    struct,
    transform,
    unix_seconds,
    upper,
    when,
)

from leadrank.llm.steps import HotKeys, stored_steps
from leadrank.llm.warc import header_value, parse_records
from leadrank.sources.folders import stage

# Freshness and identity headers; none of them describes the stored payload or the connection.
REFRESHED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
PERIOD_SECONDS = 3600
IS_FULL_RESPONSE = "record_type = 'response' AND status = 200 AND NOT truncated"
IS_NOT_MODIFIED = """record_type = 'revisit' AND contains(profile, '/revisit/server-not-modified')
    OR record_type IN ('revisit', 'response') AND status = 304"""


def resolve_revisits(
    records: DataFrame, refreshed_headers: Sequence[str] = REFRESHED_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit among the raw WARC records in the ``record`` column.

    Each row has ``record_id``, ``url``, ``fetched_at``, the matched ``response_id`` and
    ``response_at``, the merged ``headers``, the ``payload``, and an ``outcome``:

    - ``resolved``: the revisit's validators match the response's.
    - ``unvalidated``: the two have no validator in common; the content is still returned.
    - ``mismatch``: a validator differs, so the crawl missed a change. No content is returned.
    - ``orphan``: there is no strictly earlier full response, or the URL or date is missing.

    Ties between responses with the same timestamp go to the highest record id. Duplicate revisits
    are preserved. Null, malformed and unrelated records are ignored; empty input returns no rows.
    """
    with stored_steps(records.sparkSession):
        parsed = stage(parse_records(records))
        responses = parsed.where(IS_FULL_RESPONSE).dropna(subset=["url", "fetched_at"])
        revisits = parsed.where(IS_NOT_MODIFIED).drop("payload")
        hot_keys = HotKeys.find(revisits, "url")
        matches = _as_of_join(revisits, responses)
        with_response_at = stage(
            hot_keys.join(revisits, matches, ["url", "fetched_at"], "left")
        )
    joined = hot_keys.join(
        with_response_at,
        _deduplicate_responses(responses),
        ["url", "response_at"],
        "left",
    )
    has_content = col("outcome").isin("resolved", "unvalidated")
    return joined.withColumn("outcome", _validation_outcome()).select(
        "record_id",
        "url",
        "fetched_at",
        "outcome",
        col("stored.record_id").alias("response_id"),
        "response_at",
        when(has_content, _merged_headers(refreshed_headers)).alias("headers"),
        when(has_content, col("stored.payload")).alias("payload"),
    )


def _as_of_join(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the latest strictly earlier ``response_at`` for each ``url`` and ``fetched_at``.

    Timestamps are deduplicated per URL first. Each URL's history is then partitioned by period,
    carrying forward the latest response from earlier periods, to spread hot URLs across tasks.
    """
    revisit_times = revisits.select("url", "fetched_at").dropna()
    response_times = responses.selectExpr("url", "fetched_at", "fetched_at AS answer")
    timeline = (
        revisit_times.unionByName(response_times, allowMissingColumns=True)
        .groupBy("url", "fetched_at")
        .agg(F.max("answer").alias("answer"))
        .withColumn("period", floor(unix_seconds("fetched_at") / PERIOD_SECONDS))
    )

    def get_previous_response_at(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.max("answer").over(preceding_rows)

    periods = timeline.groupBy("url", "period").agg(F.max("answer").alias("answer"))
    carried_forward = periods.select(
        "url", "period", get_previous_response_at("period", "url").alias("inherited")
    )
    response_at = coalesce(
        get_previous_response_at("fetched_at", "url", "period"), "inherited"
    )
    joined = timeline.join(carried_forward, ["url", "period"])
    return joined.select("url", "fetched_at", response_at.alias("response_at"))


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    stored_response = struct("record_id", "payload_digest", "headers", "payload")
    grouped = responses.groupBy("url", col("fetched_at").alias("response_at"))
    return grouped.agg(F.max(stored_response).alias("stored"))


def _validation_outcome() -> Column:
    """Compare the validators present on both sides; ETag takes precedence over Last-Modified."""

    def get_header_pair(name: str) -> tuple[Column, Column]:
        return header_value("headers", name), header_value("stored.headers", name)

    (etag, stored_etag), (modified, stored_modified) = get_header_pair(
        "etag"
    ), get_header_pair("last-modified")
    etag_matches = (etag == stored_etag) | (etag == concat(lit("W/"), stored_etag))
    validators_match = least(
        coalesce(etag_matches, modified == stored_modified),
        upper("payload_digest") == upper("stored.payload_digest"),
        col("refers_to") == col("stored.record_id"),
    )
    return (
        when(isnull("response_at"), "orphan")
        .when(validators_match.isNull(), "unvalidated")
        .when(validators_match, "resolved")
        .otherwise("mismatch")
    )


def _merged_headers(refreshed_headers: Sequence[str]) -> Column:
    """Merge in the revisit's allowed headers, replacing all stored headers with the same names."""
    allowed_names = [name.lower() for name in refreshed_headers]
    updates = F.filter(
        "headers", lambda header: _header_name(header).isin(allowed_names)
    )
    updated_names = transform(updates, _header_name)
    unchanged = F.filter(
        "stored.headers",
        lambda header: ~array_contains(updated_names, _header_name(header)),
    )
    return concat(unchanged, updates)


def _header_name(header: Column) -> Column:
    return lower(header["name"])
