"""Helpers for writing small test datasets and comparing results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadrank.plans.inputs_sql import LEADS
from leadrank.sources.schemas import TABLE_SCHEMAS

JOINED_LEADS = f"WITH {LEADS} SELECT * FROM leads"


def create_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(spark, rows, schema_ddl):
    return spark.createDataFrame(
        create_arrow_table(rows, StructType.fromDDL(schema_ddl))
    )


def write_tables(data_dir, **tables):
    """Append one Parquet file to each named table in `data_dir`, from tuples or an Arrow table."""
    for name, rows in tables.items():
        table = (
            rows
            if isinstance(rows, pa.Table)
            else create_arrow_table(rows, TABLE_SCHEMAS[name])
        )
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(data_dir)


def read_arrow_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet")


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that a DataFrame matches an Arrow table, ignoring row order and float rounding."""
    actual = actual.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_to_sorted_rows(actual), _to_sorted_rows(expected)):
        assert all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def auc(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = np.asarray(labels) == 1
    num_pos = is_positive.sum()
    num_neg = (~is_positive).sum()
    return (ranks[is_positive].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def create_prepared_df(spark, inputs, responses, split=0, ids=None):
    """Build a model input DataFrame from a feature matrix with one row per lead."""
    feature_names = [f"x{index}" for index in range(inputs.shape[1])]
    columns = {
        "split": np.broadcast_to(split, len(inputs)).astype("int32"),
        "id": np.arange(len(inputs)) if ids is None else ids,
        "response": np.asarray(responses, "int64"),
        **dict(zip(feature_names, inputs.T.astype(float))),
    }
    df = spark.createDataFrame(pa.table(columns))
    return df.select("split", "id", "response", struct(*feature_names).alias("inputs"))


def _to_sorted_rows(table):
    def sort_key(row):
        exact = [
            (value is None, value)
            for value, is_float in zip(row, float_mask)
            if not is_float
        ]
        rounded = [
            (value is None, value and round(value, 6))
            for value, is_float in zip(row, float_mask)
            if is_float
        ]
        return exact + rounded

    float_mask = [pa.types.is_floating(column.type) for column in table.columns]
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-7, abs_tol=1e-11)
    return type(got) is type(wanted) and got == wanted
