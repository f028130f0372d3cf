"""Readers for the Parquet input tables, each stored as ``<name>.parquet`` (a file or a folder)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leadrank.operators.frames import repartition_small_scan, replace_nan_with_null
from leadrank.operators.joins import join_lead_details
from leadrank.sources.schemas import TABLE_SCHEMAS

MAX_BYTES_PER_BATCH = 256 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, replacing NaN with null."""
    return replace_nan_with_null(
        spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's files in size-limited micro-batches, replacing NaN with null."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    # The file source requires a plain path to be a folder; a glob also matches a single file.
    return replace_nan_with_null(reader.parquet(f"{data_dir}/{{{name}}}.parquet"))


def read_leads(
    spark: SparkSession,
    data_dir: str,
    detail_tables: Sequence[str] = ("insurance", "vehicle"),
) -> DataFrame:
    """Read the users table and join it to the given detail tables.

    Pass only the tables you need: Spark cannot tell that ids are unique, so it never eliminates
    an unused join.
    """
    users = repartition_small_scan(read_table(spark, data_dir, "users"), "id")
    return join_lead_details(
        users, *[read_table(spark, data_dir, name) for name in detail_tables]
    )
