"""Column expressions for cleaning, encoding and binning values."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    date_from_unix_date,
    expm1,
    from_json,
    isnan,
    lit,
    log1p,
    pmod,
    signum,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType

MICROS_PER_DAY = 86_400_000_000
STEPS_PER_LOG_UNIT = 128
LINEAR_THRESHOLD = 1e-3


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that missing values have a single representation."""
    return when(~isnan(value), value)


def encode_category(category: Column, codes: Mapping[str, int]) -> Column:
    """Map a category to its integer code by exact match; unknown categories become null."""
    matches = [when(category == label, code) for label, code in codes.items()]
    return coalesce(*matches).cast("bigint")


def bin_lower_edge(value: Column, low: int, high: int, width: Column) -> Column:
    """Return the lower edge of the right-closed bin of ``value``, or null outside (low, high]."""
    lower_edge = low + (ceil((value - low) / width) - 1) * width
    return when((value > low) & (value <= high), lower_edge).cast("int")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    midnight = micros - pmod(micros, lit(MICROS_PER_DAY))
    return date_from_unix_date(F.round(midnight / MICROS_PER_DAY).cast("int"))


def nested_literal(value: object, data_type: str | DataType) -> Column:
    """Convert nested Python lists and dicts to a single literal.

    Catalyst constant-folds the JSON parsing, whereas ``lit`` builds one expression per element.
    """
    return from_json(lit(json.dumps(value)), data_type)


def log_bin(value: Column) -> Column:
    """Return the bin index of ``value`` on a signed log scale with bins under 1% wide.

    The binning is monotonic and needs no pass over the data; 182,000 bins cover all doubles.
    """
    return ceil(
        signum(value) * log1p(F.abs(value) / LINEAR_THRESHOLD) * STEPS_PER_LOG_UNIT
    )


def log_bin_upper_edge(bin_index: Column) -> Column:
    """Return the upper edge of a bin produced by ``log_bin``."""
    return (
        signum(bin_index)
        * expm1(F.abs(bin_index) / STEPS_PER_LOG_UNIT)
        * LINEAR_THRESHOLD
    )
