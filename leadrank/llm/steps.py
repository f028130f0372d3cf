"""Helpers for materializing intermediate results and salting skewed joins."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from leadrank.session import overridden, get_shuffle_partitions
from leadrank.sources.folders import Stager, temporary_tables

FEWEST_ROWS_PER_TASK = 200
MAX_ROWS_PER_TASK = 100_000
MAX_HOT_KEYS = 10_000

STEP_SETTINGS = {
    # Each step is materialized, so its shuffle files can be deleted as soon as it finishes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Stager]:
    """Yield a function that materializes a DataFrame in shared scratch space until the block exits.

    This truncates the lineage, so losing an executor only recomputes part of the current step.
    """
    with overridden(spark, STEP_SETTINGS), temporary_tables(spark) as store:
        yield store


def stager_for_row_count(rows: int, store: Stager) -> Stager:
    """Wrap ``store`` to coalesce based on the estimated row count, avoiding many small files."""

    def coalesce_and_store(df: DataFrame) -> DataFrame:
        cores = df.sparkSession.sparkContext.defaultParallelism
        return store(df.coalesce(max(math.ceil(rows / MAX_ROWS_PER_TASK), 2 * cores)))

    return coalesce_and_store


def hot_key_threshold(spark: SparkSession, total: int) -> float:
    """Return the row count above which a key is considered hot in a table of ``total`` rows."""
    return min(
        max(total / get_shuffle_partitions(spark), FEWEST_ROWS_PER_TASK),
        MAX_ROWS_PER_TASK,
    )


@dataclass(frozen=True)
class HotKeys:
    """Join keys with too many rows for one task, limited to the ``MAX_HOT_KEYS`` most frequent.

    ``by_salts`` maps each salt count, a power of two, to the hashes of the keys that use it.
    """

    by_salts: Mapping[int, Sequence[int]] = field(default_factory=dict)

    @classmethod
    def find(cls, rows: DataFrame, key: str) -> "HotKeys":
        """Detect hot keys in ``rows``, which should be materialized or cheap to recompute."""
        return cls.among(rows.groupBy(key).count(), key, col("count"), rows.count())

    @classmethod
    def among(cls, counts: DataFrame, key: str, rows: Column, total: int) -> "HotKeys":
        """Detect hot keys from precomputed counts: ``rows`` per key, out of ``total`` rows."""
        if total <= FEWEST_ROWS_PER_TASK:
            return cls()
        num_salts = ceil(rows / hot_key_threshold(counts.sparkSession, total)).alias(
            "_salts"
        )
        hot_keys = counts.select(xxhash64(key).alias("_key"), num_salts).where(
            "_salts > 1"
        )
        top_keys = (
            hot_keys.orderBy(desc("_salts"), "_key").limit(MAX_HOT_KEYS).toArrow()
        )
        by_salts = {}
        for row in top_keys.to_pylist():
            by_salts.setdefault(1 << (row["_salts"] - 1).bit_length(), []).append(
                row["_key"]
            )
        return cls(by_salts)

    def join(
        self, rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Run a salted join on ``keys``. The first key must be the one used to detect hot keys.

        For each hot key, ``rows`` is salted and ``table`` is replicated once per salt. The salt
        also depends on the partition id, so even identical rows are spread across tasks.
        """
        if not self.by_salts:
            return rows.join(table, list(keys), how)
        cases = [
            f"WHEN xxhash64(`{keys[0]}`) IN ({', '.join(map(str, hashes))}) THEN {num_salts}L"
            for num_salts, hashes in self.by_salts.items()
        ]
        num_salts_col = expr(f"CASE {' '.join(cases)} ELSE 1L END")
        row_hash = xxhash64(spark_partition_id(), *rows.columns)
        left = rows.withColumn("_salt", pmod(row_hash, num_salts_col))
        right = table.withColumn("_salt", explode(sequence(lit(0), num_salts_col - 1)))
        return left.join(right, [*keys, "_salt"], how).drop("_salt")
