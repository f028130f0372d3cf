"""DataFrame utilities shared by the operators."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, inline, lit
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructType,
)

from leadrank.functions.values import nested_literal, nan_to_null


def numeric_columns(rows: DataFrame) -> list[str]:
    return _columns_of_type(rows, NumericType)


def categorical_columns(rows: DataFrame) -> list[str]:
    """Return the string and boolean column names; dates are neither categorical nor numeric."""
    return _columns_of_type(rows, StringType, BooleanType)


def replace_nan_with_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = _columns_of_type(rows, DoubleType, FloatType)
    return rows.withColumns({name: nan_to_null(col(name)) for name in float_cols})


def unpivot_values(
    rows: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    name: str = "attribute",
    value: str = "value",
) -> DataFrame:
    """Unpivot ``columns`` as doubles and drop nulls, so all can be processed in a single pass."""
    double_cols = [col(column).cast("double").alias(column) for column in columns]
    return rows.unpivot(list(keep), double_cols, name, value).where(
        col(value).isNotNull()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_sources(**sources: DataFrame) -> DataFrame:
    """Union DataFrames, tagging each with its name in a leading ``source`` column."""
    return union_by_name(
        df.select(lit(name).alias("source"), "*") for name, df in sources.items()
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, including empty tables."""
    names_df = union_by_name(
        df.select(lit(name).alias("table_name")) for name, df in tables.items()
    )
    counts_df = names_df.groupBy("table_name").agg(count("*").alias("row_count"))
    return add_missing_keys(counts_df, "table_name", list(tables)).fillna(0)


def repartition_small_scan(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores; larger scans are not shuffled.

    Hash partitioning on ``unique_key`` is cheaper than round-robin, which has to sort first.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *unique_key)
        if df.rdd.getNumPartitions() < num_cores
        else df
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from Python rows without starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.range(0, 1, 1, 1).select(
        inline(nested_literal(records, ArrayType(schema)))
    )


def materialize_as_literal(df: DataFrame) -> DataFrame:
    """Collect a DataFrame that is known to be tiny and recreate it as an in-memory literal."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def add_missing_keys(
    rows: DataFrame, key_col: str, expected_keys: Sequence[str]
) -> DataFrame:
    """Pad a small report with a row of nulls for each expected key missing from ``key_col``."""
    expected_df = create_literal_table(
        rows.sparkSession, zip(expected_keys), f"{key_col} string"
    )
    return expected_df.join(rows, key_col, "left")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors within a ``with`` block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _columns_of_type(rows: DataFrame, *types: type) -> list[str]:
    return [field.name for field in rows.schema if isinstance(field.dataType, types)]
