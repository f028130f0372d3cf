"""Skew-aware exact deduplication that avoids shuffling large duplicate groups.

Misra-Gries summaries find the frequent digests. Their groups are counted exactly, and their
canonical rows are broadcast, so those duplicates are resolved map-side. Every other digest has at
most ``rows / (num_counters + 1)`` rows and is deduplicated with a regular shuffle.

Texts are compared ignoring ASCII whitespace, with null treated as empty. The row with the most code
points is kept, with ties broken by smallest ``doc_id``, nulls last. Identical rows are counted
separately, and only one of them is kept. Empty input gives empty output.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    unhex,
)

from leadrank.operators.frames import materialize_as_literal
from leadrank.session import get_shuffle_partitions
from leadrank.sources.folders import stage

WHITE_SPACE = " \t\n\v\f\r"
MIN_COUNTERS = 1024


def mark_exact_duplicates(
    docs: DataFrame, num_counters: int | None = None
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for every row.

    ``num_counters`` limits the size of the summaries and the broadcast. The default ensures that
    no shuffled group is larger than an average partition.
    """
    # The row id distinguishes identical rows; materializing it keeps it stable in later passes.
    rank = _rank().withField("row_no", monotonically_increasing_id())
    hashed = stage(docs.select(_digest(), rank.alias("rank")))
    heavy_hitters = broadcast(find_heavy_hitters(hashed, num_counters))
    window = Window.partitionBy("digest")
    infrequent = hashed.join(heavy_hitters, "digest", "anti").withColumns(
        {"winner": F.min("rank").over(window), "group_size": count("*").over(window)}
    )
    return infrequent.unionByName(hashed.join(heavy_hitters, "digest")).select(
        "rank.doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("rank.row_no") == col("winner.row_no")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, num_counters: int | None = None
) -> DataFrame:
    """Return the deduplicated documents with all their columns."""
    hashed = docs.select(struct("*").alias("row"), _digest(), _rank().alias("rank"))
    heavy_hitters = find_heavy_hitters(stage(hashed.drop("row")), num_counters)
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("rank"))
    return (
        hashed.join(broadcast(heavy_hitters), "digest", "left")
        .where(col("winner").isNull() | (col("winner") == col("rank")))
        .withColumn("place", row_number)
        .where("place = 1")
        .select("row.*")
    )


def find_heavy_hitters(df: DataFrame, num_counters: int | None = None) -> DataFrame:
    """Return the exact ``winner`` and ``group_size`` of at most ``num_counters`` digests.

    Every duplicated digest with more than ``1 / (num_counters + 1)`` of the rows is included:
    merging summaries and keeping the top counters preserves that guarantee (Agarwal et al., 2012).
    """
    num_counters = num_counters or max(
        MIN_COUNTERS, get_shuffle_partitions(df.sparkSession)
    )
    candidates = (
        df.select("digest")
        .mapInArrow(
            lambda batches: misra_gries(batches, num_counters),
            "digest binary, seen long",
        )
        .groupBy("digest")
        .agg(F.sum("seen").alias("seen"))
        .orderBy(desc("seen"), "digest")
        .limit(num_counters)
    )
    verified = (
        df.join(broadcast(candidates), "digest", "semi")
        .groupBy("digest")
        .agg(F.min("rank").alias("winner"), count("*").alias("group_size"))
    )
    return materialize_as_literal(verified.where("group_size > 1"))


def misra_gries(
    batches: Iterable[pa.RecordBatch], num_counters: int
) -> Iterator[pa.RecordBatch]:
    """Summarise a stream as at most ``num_counters`` digests with lower bounds on their counts."""
    summary = pa.table(
        {"digest": pa.array([], pa.binary()), "seen": pa.array([], pa.int64())}
    )
    for batch in batches:
        incoming = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], schema=summary.schema
        )
        groups = pa.concat_tables([summary, incoming]).group_by(
            "digest", use_threads=False
        )
        merged = groups.aggregate([("seen", "sum")])
        counts = merged["seen_sum"].to_numpy()
        if len(counts) > num_counters:
            counts = counts - np.partition(counts, -num_counters - 1)[-num_counters - 1]
        summary = pa.table([merged["digest"], counts], schema=summary.schema).filter(
            counts > 0
        )
    yield from summary.to_batches()


def _digest() -> Column:
    text = coalesce("text", lit(""))
    for character in WHITE_SPACE:
        text = replace(text, lit(character))
    return unhex(sha2(text, 256)).alias("digest")


def _rank() -> Column:
    """Return the sort key within a duplicate group; the row with the smallest key is kept."""
    return struct(
        (-coalesce(length("text"), lit(0))).alias("shortness"),
        col("doc_id").isNull().alias("nameless"),
        col("doc_id"),
    )
