"""Schemas for all job inputs."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

COLUMN_TYPES = {
    "id": LongType(),
    "gender": StringType(),
    "age": LongType(),
    "region_code": DoubleType(),
    "policy_sales_channel": DoubleType(),
    "previously_insured": LongType(),
    "annual_premium": DoubleType(),
    "vintage": LongType(),
    "response": LongType(),
    "driving_license": LongType(),
    "vehicle_age": StringType(),
    "vehicle_damage": StringType(),
    "listed_at": TimestampType(),
    "file_name": StringType(),
    "line_no": LongType(),
    "raw_line": StringType(),
    "request_id": LongType(),
    "received_at": TimestampType(),
    "caller": StringType(),
    "payload": StringType(),
    "model_name": StringType(),
    "fold": IntegerType(),
    "score": DoubleType(),
}


def _build_schema(*names: str) -> StructType:
    return StructType([StructField(name, COLUMN_TYPES[name]) for name in names])


USERS = _build_schema("id", "gender", "age", "region_code", "policy_sales_channel")
INSURANCE = _build_schema(
    "id", "previously_insured", "annual_premium", "vintage", "response"
)
VEHICLE = _build_schema("id", "driving_license", "vehicle_age", "vehicle_damage")

LEAD = _build_schema(*USERS.names, *INSURANCE.names[1:], *VEHICLE.names[1:])
ATTRIBUTES = tuple(name for name in LEAD.names if name not in ("id", "response"))

TABLE_SCHEMAS = {
    "users": USERS,
    "insurance": INSURANCE,
    "vehicle": VEHICLE,
    "prospects": _build_schema("id", *ATTRIBUTES, "listed_at"),
    "lead_lines": _build_schema("file_name", "line_no", "raw_line"),
    "score_requests": _build_schema("request_id", "received_at", "caller", "payload"),
    "scored_leads": _build_schema("id", "model_name", "fold", "score", "response"),
}
