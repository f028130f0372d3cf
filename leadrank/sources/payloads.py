"""Decode the JSON payload of a scoring request into lead records.

A payload is ``ok`` if it is one non-empty object or an array holding only objects, ``empty`` if it
is null, blank, ``null``, ``{}`` or ``[]``, and ``malformed`` otherwise. Fields are parsed as
variants, which preserve their JSON type: a field with the wrong type becomes null instead of being
coerced or invalidating the whole record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    forall,
    from_json,
    get,
    lit,
    posexplode_outer,
    regexp_replace,
    schema_of_variant,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from leadrank.sources.schemas import LEAD

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_EMPTY_PAYLOAD_PATTERN = rf"\A{_WHITESPACE_PATTERN}(?:null|\{{{_WHITESPACE_PATTERN}\}}|\[{_WHITESPACE_PATTERN}\])?{_WHITESPACE_PATTERN}\z"
_OBJECT_START_PATTERN = rf"\A{_WHITESPACE_PATTERN}\{{"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_END_SENTINEL = "end_of_payload"


def parse_payloads(
    requests: DataFrame, fields: Sequence[str] = tuple(LEAD.names)
) -> DataFrame:
    """Add ``status`` and ``records``, an array of variant structs that is empty unless ``ok``.

    Duplicate JSON keys resolve to the last value. Variants only allow them through a session
    config, which ``build_session`` enables; it is also set here to support other sessions.
    """
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    payload = col("payload")
    parsed_df = requests.withColumn("parsed", _parse_payload(payload, fields))
    status = (
        when(payload.isNull() | payload.rlike(_EMPTY_PAYLOAD_PATTERN), "empty")
        .when(col("parsed").isNotNull() & ~_has_unquoted_infinity(payload), "ok")
        .otherwise("malformed")
    )
    records = when(col("status") == "ok", col("parsed")).otherwise(array())
    return (
        parsed_df.withColumn("status", status)
        .withColumn("records", records)
        .drop("parsed")
    )


def decode_records(
    requests: DataFrame, keep: Sequence[str] = ("request_id",)
) -> DataFrame:
    """Return one row per record: the ``keep`` columns, its 1-based ``position`` and its fields."""
    records = explode_records(parse_payloads(requests), keep)
    return records.where(col("position").isNotNull())


def explode_records(parsed_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode records into rows; a request without records yields one row with a null position."""
    exploded_df = parsed_df.select(
        *keep, posexplode_outer("records").alias("index", "record")
    )
    position = (col("index") + 1).alias("position")
    return exploded_df.select(
        *keep, position, *extract_typed_fields(col("record"), LEAD.names)
    )


def extract_typed_fields(record: Column, fields: Sequence[str]) -> list[Column]:
    """Return the given fields of a parsed record, cast to their types in the lead schema."""
    return [
        _cast_variant(record[name], LEAD[name].dataType).alias(name) for name in fields
    ]


def _parse_payload(payload: Column, fields: Sequence[str]) -> Column:
    """Parse a payload into an array of variant structs, or null if any part of it is malformed.

    ``from_json`` ignores trailing content after the first value. To detect it, a sentinel is
    appended to the payload; the parser only reaches the sentinel if there is no such content.
    """
    record_schema = StructType([StructField(name, VariantType()) for name in fields])
    schema = ArrayType(ArrayType(record_schema.add(_END_SENTINEL, StringType())))
    is_object = payload.rlike(_OBJECT_START_PATTERN)
    sentinel = xxhash64(payload).cast("string")
    body = when(is_object, concat(lit("["), payload, lit("]"))).otherwise(payload)
    wrapped = concat(
        lit("["), body, lit(f',[{{"{_END_SENTINEL}":"'), sentinel, lit('"}]]')
    )

    def validate_records(parts: Column) -> Column:
        records = get(parts, 0)
        is_complete = get(get(parts, 1), 0)[_END_SENTINEL] == sentinel
        all_objects = forall(records, lambda item: item.isNotNull())
        return when(
            is_complete & all_objects & (~is_object | (size(records) == 1)), records
        )

    parts = from_json(wrapped, schema, {"allowSingleQuotes": "false"})
    return transform(array(parts), validate_records)[0]


def _has_unquoted_infinity(payload: Column) -> Column:
    """Detect unquoted Infinity and INF, which the parser option that allows NaN also accepts."""
    return payload.rlike("INF|Infinity") & regexp_replace(
        payload, _STRING_PATTERN, ""
    ).contains("I")


def _cast_variant(value: Column, data_type: DataType) -> Column:
    json_type = schema_of_variant(value)
    if data_type == StringType():
        return when(json_type == "STRING", value.try_cast("string"))
    is_number = ~json_type.isin("STRING", "BOOLEAN")
    as_double = value.try_cast("double")
    if data_type == DoubleType():
        return when(is_number & (F.abs(as_double) < float("inf")), as_double)
    as_long = value.try_cast("bigint")
    is_integer = (
        is_number
        & (as_long == as_double)
        & (as_long == value.try_cast("decimal(38,18)"))
    )
    return when((json_type == "BIGINT") | is_integer, as_long)
