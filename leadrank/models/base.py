"""Classifier protocols and helpers for accessing input features.

Prepared DataFrames have the columns ``split``, ``id``, ``response`` and ``inputs``, a struct of
double-valued features.
"""

from collections.abc import Mapping
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, struct


class Model(Protocol):
    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``score`` using the model for each row's ``split``; null if any feature is null."""


class Learner(Protocol):
    def fit(self, training: DataFrame) -> Model:
        """Fit one model per ``split``. The training data must have no null features."""


def input_names(df: DataFrame) -> list[str]:
    return df.schema["inputs"].dataType.names


def has_all_inputs(df: DataFrame) -> Column:
    all_not_null = lit(True)
    for name in input_names(df):
        all_not_null &= col("inputs")[name].isNotNull()
    return all_not_null


def input_means(df: DataFrame) -> dict[str, float]:
    """Return each feature's mean, rounded so that the result does not depend on row order."""
    names = input_names(df)
    means = df.select("inputs.*").agg(*map(avg, names)).first()
    return {name: round(mean or 0.0, 9) for name, mean in zip(names, means)}


def impute_inputs(means: Mapping[str, float]) -> Column:
    """Return ``inputs`` with nulls replaced by the corresponding feature mean."""
    imputed = [
        coalesce(col("inputs")[name], lit(means[name])).alias(name) for name in means
    ]
    return struct(*imputed)


def input_matrix(inputs: pa.StructArray | pa.ChunkedArray) -> np.ndarray:
    """Convert Arrow ``inputs`` to a matrix of shape (features, leads)."""
    return np.stack(
        [values.to_numpy(zero_copy_only=False) for values in inputs.flatten()]
    )


def positions_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct integer in ``values`` to its indices, in ascending order."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))


def take_last_axis(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Select in-range ``indices`` along the last axis; wrap mode has the cheapest bounds check."""
    return values.take(indices, axis=-1, mode="wrap")


def list_array(lengths: np.ndarray, items: pa.Array | np.ndarray) -> pa.ListArray:
    """Split ``items`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), items
    )
