"""Parse and audit the lines of raw CSV lead snapshots.

A snapshot is a dump of the three joined source tables, so it has three id columns. Spark's CSV
parser silently repairs broken quoting, so lines are validated before they are parsed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    from_csv,
    lit,
    nullif,
    regexp_extract,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from leadrank.operators.joins import Lookup
from leadrank.operators.ordering import add_running_totals
from leadrank.sources.folders import stage
from leadrank.sources.output import CSV_QUOTING
from leadrank.sources.schemas import INSURANCE, LEAD, USERS, VEHICLE

FIELDS = (
    *USERS.names,
    "insurance_id",
    *INSURANCE.names[1:],
    "vehicle_id",
    *VEHICLE.names[1:],
)
LINE_SCHEMA = StructType([StructField(name, StringType()) for name in FIELDS])

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_WELL_FORMED_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_COMPLETE_LINE_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(FIELDS) - 1}}}\z"
)
_DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
_INTEGER_PATTERN = r"\A(-?[0-9]+)(?:\.0+)?\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_name``, ``line_no`` and ``raw_line``; a file may span many tasks.

    Row ids are consecutive within a task, so line numbers only need one offset per file block.
    """
    lines = stage(
        spark.read.text(path).selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS serial",
            "value AS raw_line",
        )
    )
    keys = ["file_name", "block"]
    blocks = lines.groupBy(*keys).agg(
        count("*").alias("lines"), F.min("serial").alias("first")
    )
    offsets = Lookup.of(add_running_totals(blocks, ["file_name"], ["block"], ["lines"]))
    line_no = "lines_before + serial - first + 1 AS line_no"
    return offsets.attach(lines, keys).selectExpr("file_name", line_no, "raw_line")


def parse_lead_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed lead columns, skipping headers and empty lines.

    Returns ``file_name``, ``line_no``, the lead columns, ``raw_line`` and ``reason``. The last two
    are null for a valid line; for a rejected line, ``reason`` is the first validation error.
    """
    parsed_df = _with_fields(
        lines.where((col("line_no") != 1) & (col("raw_line") != ""))
    )
    typed_df = parsed_df.withColumns({field.name: _cast_field(field) for field in LEAD})
    format_error = when(
        col("raw_line").rlike(_WELL_FORMED_LINE_PATTERN), "wrong field count"
    )
    reason = coalesce(
        when(col("fields").isNull(), format_error.otherwise("broken quoting")),
        when(col("fields.id").isNull(), "missing id"),
        *[
            when(
                col(f"fields.{name}").isNotNull() & col(name).isNull(),
                f"invalid {name}",
            )
            for name in LEAD.names
        ],
    )
    return typed_df.withColumn("reason", reason).select(
        "file_name",
        "line_no",
        *LEAD.names,
        when(col("reason").isNotNull(), col("raw_line")).alias("raw_line"),
        "reason",
    )


def audit_lead_lines(lines: DataFrame) -> DataFrame:
    """Count empty, complete and malformed lines, missing ids and distinct ids per file."""
    is_data = col("line_no") != 1
    is_empty = col("raw_line") == ""
    is_parsed = is_data & col("fields").isNotNull()
    return (
        _with_fields(lines)
        .groupBy("file_name")
        .agg(
            count_if(is_data).alias("data_lines"),
            count_if(is_data & is_empty).alias("empty_lines"),
            count_if(is_parsed).alias("full_lines"),
            count_if(is_data & ~is_empty & ~is_parsed).alias("misshapen_lines"),
            count_if(is_parsed & col("fields.id").isNull()).alias("without_id"),
            count_if(is_parsed & col("fields.insurance_id").isNull()).alias(
                "without_insurance"
            ),
            count_if(is_parsed & col("fields.vehicle_id").isNull()).alias(
                "without_vehicle"
            ),
            count_distinct(when(is_parsed, col("fields.id"))).alias("distinct_ids"),
        )
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add a ``fields`` struct of unquoted strings, which is null for malformed lines."""
    line = col("raw_line")
    fields = from_csv(line, lit(LINE_SCHEMA.toDDL()), CSV_QUOTING)
    return lines.withColumn("fields", when(line.rlike(_COMPLETE_LINE_PATTERN), fields))


def _cast_field(field: StructField) -> Column:
    text = col(f"fields.{field.name}")
    if field.dataType == LongType():
        return nullif(regexp_extract(text, _INTEGER_PATTERN, 1), lit("")).try_cast(
            "bigint"
        )
    if field.dataType == DoubleType():
        return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return text
