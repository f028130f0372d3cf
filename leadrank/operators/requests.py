"""Validate logged scoring requests, count their records and build replies."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from leadrank.operators.features import build_input_error_flags, is_scorable
from leadrank.sources.output import JSON_DIALECT
from leadrank.sources.payloads import (
    explode_records,
    parse_payloads,
    extract_typed_fields,
)
from leadrank.sources.schemas import LEAD

REQUIRED_SCORING_FIELDS = ("age", "vintage", "annual_premium", "vehicle_damage")
EMPTY_REPLY = "{}"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each distinct request's status and record counts, with its payload if malformed.

    Requests are deduplicated after counting, so well-formed payloads are never shuffled.
    """

    def cast_record(record: Column) -> Column:
        return struct(*extract_typed_fields(record, REQUIRED_SCORING_FIELDS))

    def count_records(condition: Callable[[Column], Column]) -> Column:
        return size(F.filter("records", condition)).cast("bigint")

    def count_errors(name: str) -> Column:
        return count_records(
            lambda record: build_input_error_flags(record)[name]
        ).alias(name)

    return (
        parse_payloads(requests, REQUIRED_SCORING_FIELDS)
        .withColumn("records", transform("records", cast_record))
        .select(
            "request_id",
            "status",
            size("records").cast("bigint").alias("records"),
            count_records(lambda record: is_scorable(record)).alias("scorable"),
            *map(count_errors, build_input_error_flags()),
            when(col("status") == "malformed", col("payload")).alias("payload"),
        )
        .distinct()
    )


def build_replies(
    requests: DataFrame, score_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each request's status and a JSON ``reply`` with its scored records in input order.

    Each reply collects the records of a single payload, so the payload size bounds the reply size.
    """
    records = score_fn(
        explode_records(parse_payloads(requests), ["request_id", "status"])
    )
    json_text = to_json(struct(*LEAD.names, "score"), JSON_DIALECT)
    ordered = sort_array(collect_list(struct("position", json_text.alias("text"))))[
        "text"
    ]
    json_array = concat(lit("["), array_join(ordered, ","), lit("]"))
    status = col("status")
    return records.groupBy("request_id", "status").agg(
        count("position").alias("records"),
        when(status == "ok", json_array)
        .when(status == "empty", EMPTY_REPLY)
        .alias("reply"),
    )
