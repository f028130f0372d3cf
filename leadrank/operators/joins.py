"""Customer detail joins and skew-aware joins to computed lookup tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    desc,
    expr,
    octet_length,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from leadrank.operators.frames import materialize_as_literal
from leadrank.sources.folders import get_folder_size, new_scratch_path

MAX_LITERAL_TABLE_BYTES = 1 << 20
MAX_BROADCAST_BYTES = 32 << 20
MAX_FREQUENT_KEYS = 1024
MAX_HOT_KEY_BYTES = 32 << 10


def join_lead_details(users: DataFrame, *detail_dfs: DataFrame) -> DataFrame:
    """Left-join detail tables to users on ``id``; all joins reuse the same partitioning."""
    leads = users
    for detail_df in detail_dfs:
        leads = leads.join(detail_df, "id", "left")
    return leads


@dataclass(frozen=True)
class Lookup:
    """A materialized table with one row per key; its size on disk determines the join strategy."""

    table: DataFrame
    stored_bytes: int

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Materialize ``table`` as Parquet in the scratch folder."""
        path = new_scratch_path(table.sparkSession)
        table.write.parquet(path)
        return cls.load(table.sparkSession, path, table.schema)

    @classmethod
    def load(cls, spark: SparkSession, path: str, schema: StructType | str) -> "Lookup":
        return cls(
            spark.read.schema(schema).parquet(path), get_folder_size(spark, path)
        )

    def detached(self) -> "Lookup":
        """Return a copy independent of the source files: in memory if tiny, else in scratch."""
        if self.stored_bytes <= MAX_LITERAL_TABLE_BYTES:
            return replace(self, table=materialize_as_literal(self.table))
        return Lookup.of(self.table)

    def narrow(self, transform: Callable[[DataFrame], DataFrame]) -> "Lookup":
        """Return a copy with ``transform`` applied; it may filter and rename but not add rows."""
        return replace(self, table=transform(self.table))

    def attach(
        self, rows: DataFrame, keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join the lookup's non-key columns to ``rows`` using null-safe equality on ``keys``.

        A small lookup is broadcast in full. For a large one, only the entries for the hot keys in
        ``rows`` are broadcast, so those rows are never shuffled. Streams skip this skew handling
        because their key frequencies cannot be counted.
        """
        if self.stored_bytes <= MAX_BROADCAST_BYTES:
            return _join_on_keys(rows, broadcast(self.table), keys, how)
        if rows.isStreaming:
            return _join_on_keys(rows, self.table, keys, how)
        cast_keys = [col(key).cast(self.table.schema[key].dataType) for key in keys]
        is_hot = _is_hot_key(rows, cast_keys)
        hot_lookup_df = broadcast(self.table.where(is_hot))
        hot_joined_df = _join_on_keys(rows.where(is_hot), hot_lookup_df, keys, how)
        return hot_joined_df.union(
            _join_on_keys(rows.where(~is_hot), self.table, keys, how)
        )


def _is_hot_key(rows: DataFrame, keys: Sequence[Column]) -> Column:
    """Return a predicate for the most frequent keys in ``rows``, capped in number and byte size."""
    key_bytes = octet_length(concat_ws("", *[key.cast("string") for key in keys]))
    key_hash = when(key_bytes <= MAX_HOT_KEY_BYTES, xxhash64(*keys))
    key_counts = (
        rows.groupBy(key_hash.alias("digest")).count().dropna().where("count > 1")
    )
    hot_keys = (
        key_counts.orderBy(desc("count"), "digest").limit(MAX_FREQUENT_KEYS).toArrow()
    )
    return key_hash.isin(hot_keys["digest"].to_pylist()).eqNullSafe(True)


def _join_on_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    # Null-safe equality doubles the width of the join key, so use it only for nullable columns.
    join_conditions = [
        expr(f"`{key}` {'<=>' if rows.schema[key].nullable else '='} `{alias}`")
        for key, alias in aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )
