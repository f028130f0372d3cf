"""Deterministic pseudo-random values from row keys, stable across retries and repartitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring

HASH_RANGE = 1 << 32


def seeded_hash(seed: int | str | Column, key: Column) -> Column:
    """Return the first eight hex digits of MD5('<seed>:<key>') as an integer below ``HASH_RANGE``.

    Every SQL engine has MD5, so analysts can reproduce a split outside Spark.
    """
    seeded_key = concat(lit(seed).cast("string"), lit(":"), key.cast("string"))
    return conv(substring(md5(seeded_key), 1, 8), 16, 10).cast("bigint")
