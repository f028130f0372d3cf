"""Tests for descriptive statistics on constant, sparse and all-null columns, and vs. brute force."""

import numpy as np
import pytest
from leadrank.operators.frames import categorical_columns, numeric_columns
from leadrank.operators.quantiles import approx_quartiles
from leadrank.operators.scaling import (
    fit_range,
    fit_robust,
    range_scaled,
    rescale,
    robust_scaled,
)
from leadrank.sources.tables import read_table
from tests.support import create_df, collect_tuples


@pytest.fixture(scope="module")
def flat(spark):
    """Return nine rows in four partitions with constant, increasing, sparse and all-null columns."""
    rows = [(0.1, n, n if n < 2 else None, None) for n in range(9)]
    return create_df(
        spark, rows, "same double, rising long, few long, empty double"
    ).repartition(4)


def test_dates_are_neither_numeric_nor_categorical(spark, awkward_data):
    prospects_df = read_table(spark, awkward_data, "prospects")
    classified_columns = {
        *numeric_columns(prospects_df),
        *categorical_columns(prospects_df),
    }
    assert set(prospects_df.columns) - classified_columns == {"listed_at"}


@pytest.mark.parametrize(
    ("fit", "scaled"), [(fit_range, range_scaled), (fit_robust, robust_scaled)]
)
def test_constant_column_scales_to_zero_and_all_null_column_stays_null(
    flat, fit, scaled
):
    columns = ["same", "empty"]
    rescaled_df = rescale(flat, columns, fit(flat, columns), scaled)
    assert set(collect_tuples(rescaled_df.select(*columns))) == {(0, None)}


def test_approx_quartiles_returns_rows_for_all_null_column(flat):
    quartiles_df = approx_quartiles(flat, ["empty"])
    assert collect_tuples(quartiles_df) == [
        ("empty", quartile, 0, None) for quartile in (1, 2, 3)
    ]
