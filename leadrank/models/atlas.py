"""Partition any number of training leads into bounded-size regions with hierarchical k-d trees.

A small top-level tree is shipped with every task. Oversized regions are split recursively by
subtrees, which are built on the executors and stored in a table. A region id encodes its path
through the hierarchy, with one digit for the leaf at each level.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from leadrank.models.base import input_matrix
from leadrank.models.regions import Regions
from leadrank.sources.folders import stage

REGIONS_PER_TREE = 1024
SAMPLES_PER_REGION = 64
# A tree has fewer nodes than twice its sample size, so a leaf index fits in one digit of this base.
REGION_ID_BASE = 8 * REGIONS_PER_TREE * SAMPLES_PER_REGION + 1
TREE_FIELDS = (
    "level int, region bigint, axis array<bigint>, cut array<double>, left array<bigint>,"
    " low array<double>, high array<double>"
)


@dataclass(frozen=True)
class Atlas:
    """Spatial index made of the ``top`` k-d tree and one DataFrame of subtrees per lower level.

    Routed rows have the columns ``inputs``, ``limit``, ``region`` and ``distance``.
    """

    top: Regions
    levels: tuple[DataFrame, ...] = ()

    @classmethod
    def around(cls, points: DataFrame, count: int, num_regions: int) -> "Atlas":
        """Build the top-level tree from a bounded sample; its splits only affect load balancing."""
        fraction = min(
            min(num_regions, REGIONS_PER_TREE) * SAMPLES_PER_REGION / max(count, 1), 1.0
        )
        sample = points.where(_uniform_hash(0) < fraction).select("inputs").toArrow()
        return cls(_build_tree(sample))

    @classmethod
    def from_table(cls, trees: DataFrame) -> "Atlas":
        depth = trees.agg(F.max("level")).first()[0]
        top, *levels = [
            trees.where(col("level") == level) for level in range(depth + 1)
        ]
        return cls(_deserialize_tree(top.toArrow()), tuple(levels))

    def to_table(self, spark: SparkSession) -> DataFrame:
        trees = spark.createDataFrame(_serialize_tree(self.top, 0, 0))
        for level in self.levels:
            trees = trees.unionByName(level)
        return trees

    def subdivided(self, points: DataFrame, oversized: DataFrame) -> "Atlas":
        """Return a new index with an extra level that splits each oversized region with a subtree.

        ``oversized`` has each region's row count (``points``) and target leaf count (``parts``).
        """
        level = len(self.levels) + 1
        sample_size = least("parts", lit(REGIONS_PER_TREE)) * SAMPLES_PER_REGION
        fractions = oversized.select(
            "region", (sample_size / col("points")).alias("share")
        )
        prefiltered = points.where(
            _uniform_hash(level) < fractions.agg(F.max("share")).first()[0]
        )
        sample = prefiltered.join(fractions, "region").where(
            _uniform_hash(level) < col("share")
        )

        def build(rows: pa.Table) -> pa.Table:
            return _serialize_tree(_build_tree(rows), level, rows["region"][0].as_py())

        trees = (
            sample.select("region", "inputs")
            .groupBy("region")
            .applyInArrow(build, TREE_FIELDS)
        )
        return Atlas(self.top, (*self.levels, stage(trees)))

    def route(self, df: DataFrame, limit: Column | None = None) -> DataFrame:
        """Assign each row to its containing ``region``.

        If ``limit`` is set, replicate the row to every region within that distance instead.
        """
        top = self.top

        def route_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _descend(top, pa.table(batch)).to_batches()

        df = df.withColumns(
            {
                "limit": lit(math.nan) if limit is None else limit,
                "region": lit(0).cast("bigint"),
                "distance": lit(0.0),
            }
        )
        df = df.mapInArrow(route_batches, df.schema)
        for trees in self.levels:
            df = _route_one_level(df, trees)
        return df


def _uniform_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64("split", "id", lit(seed)), 11) / 2.0**53


def _build_tree(sample: pa.Table) -> Regions:
    return Regions.around(input_matrix(sample["inputs"]).T, SAMPLES_PER_REGION * 3 // 2)


def _route_one_level(df: DataFrame, trees: DataFrame) -> DataFrame:
    """Route rows through one level of subtrees, grouped by region and input partition."""
    staged_df = stage(df.withColumn("part", spark_partition_id()))
    keys = ["region", "part"]
    schema = staged_df.drop("part").schema

    def route_group(tree: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.drop_columns("part").cast(to_arrow_schema(schema))
        return (
            _descend(_deserialize_tree(tree), rows) if len(tree) and len(rows) else rows
        )

    replicas = staged_df.select(keys).distinct().join(trees, "region")
    cogrouped = stage(replicas).groupBy(keys).cogroup(staged_df.groupBy(keys))
    return cogrouped.applyInArrow(route_group, schema)


def _descend(tree: Regions, rows: pa.Table) -> pa.Table:
    points = input_matrix(rows["inputs"]).T
    limits = rows["limit"].to_numpy()
    if np.isnan(limits).all():
        leaves, distances = tree.home(points), 0.0
    else:
        row_indices, leaves, distances = tree.within(points, limits)
        rows = rows.take(row_indices)
    updates = {
        "region": rows["region"].to_numpy() * REGION_ID_BASE + leaves + 1,
        "distance": np.maximum(rows["distance"].to_numpy(), distances),
    }
    return pa.table({name: updates.get(name, rows[name]) for name in rows.column_names})


def _serialize_tree(tree: Regions, level: int, region: int) -> pa.Table:
    arrays = {name: [values.ravel()] for name, values in vars(tree).items()}
    return pa.table(
        {"level": pa.array([level], pa.int32()), "region": [region], **arrays}
    )


def _deserialize_tree(row: pa.Table) -> Regions:
    arrays = [row[name][0].values.to_numpy() for name in Regions.__annotations__]
    axis, threshold, left, low, high = arrays
    return Regions(
        axis, threshold, left, low.reshape(len(axis), -1), high.reshape(len(axis), -1)
    )
