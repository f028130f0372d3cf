"""Nearest-neighbour scoring as a spatial join.

The feature space is partitioned into regions with roughly equal numbers of training leads. Each
query first searches its home region. The farthest neighbour found there sets the search radius, and
the query is then routed only to other regions within it. ``Atlas`` keeps the regions bounded.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from leadrank.models.atlas import REGION_ID_BASE, TREE_FIELDS, Atlas
from leadrank.models.base import has_all_inputs, input_matrix, input_names, list_array
from leadrank.models.regions import find_nearest_neighbours
from leadrank.models.workers import tune_worker
from leadrank.operators.frames import union_by_name
from leadrank.operators.joins import Lookup
from leadrank.sources.folders import stage
from leadrank.sources.output import Output

REGION_KEY = ["split", "region"]
NEAREST_FIELD = "nearest array<struct<distance: double, id: bigint, response: bigint>>"
# Counts rows across all splits. The sketch can track every region of one tree, so it is exact.
MAX_REGION_ROWS_EXPR = (
    f"coalesce(get(approx_top_k(region, 1, {REGION_ID_BASE}), 0).count, 0) AS rows"
)
MIN_POINTS_TO_SPLIT = 40
POINTS_TABLE = "neighbour_points"
REGIONS_TABLE = "neighbour_regions"


@dataclass(frozen=True)
class NearestNeighbours:
    """Scores a lead by the mean response of its k nearest training leads (Euclidean distance).

    Ties are broken by lowest id. ``min_recall`` is the fraction of all returned neighbours that
    must be guaranteed exact; below 1, the cross-region search is skipped where that target allows.
    ``region_rows`` is the target region size; regions larger than ``block_rows`` are subdivided.
    """

    neighbours: int = 7
    min_recall: float = 1.0
    region_rows: int = 40_000
    block_rows: int = 1_000_000

    def fit(self, training: DataFrame) -> "NeighbourModel":
        training = training.select("split", "id", "response", "inputs")
        split_sizes = [
            row["count"] for row in training.groupBy("split").count().collect()
        ]
        max_rows = max(split_sizes, default=0)
        num_regions = math.ceil(max_rows / self.region_rows)
        atlas = Atlas.around(training, sum(split_sizes), num_regions)
        observation = Observation()
        points = stage(
            _assign_regions(training, atlas).observe(
                observation, expr(MAX_REGION_ROWS_EXPR)
            )
        )
        if (
            min(max_rows, observation.get["rows"]) <= self.block_rows
            or self._crowded(points).isEmpty()
        ):
            return NeighbourModel(self, atlas, points)
        training = stage(self._without_spare_copies(training))
        atlas = Atlas.around(training, training.count(), num_regions)
        while not (
            oversized := self._crowded(
                points := stage(_assign_regions(training, atlas))
            )
        ).isEmpty():
            atlas = atlas.subdivided(points, oversized)
        return NeighbourModel(self, atlas, points)

    def load(self, store: Output) -> "NeighbourModel":
        atlas = Atlas.from_table(stage(store.read(REGIONS_TABLE, TREE_FIELDS)))
        points = stage(store.spark.read.parquet(store.path(POINTS_TABLE)))
        return NeighbourModel(self, atlas, points)

    def _crowded(self, points: DataFrame) -> DataFrame:
        oversized = (
            points.groupBy(REGION_KEY)
            .count()
            .groupBy("region")
            .agg(F.sum("count").alias("points"), F.max("count").alias("most"))
            .where(
                col("most")
                > max(self.block_rows, MIN_POINTS_TO_SPLIT * self.neighbours)
            )
        )
        num_subregions = ceil(col("most") / min(self.region_rows, self.block_rows / 4))
        return stage(oversized.withColumn("parts", num_subregions))

    def _without_spare_copies(self, training: DataFrame) -> DataFrame:
        """Keep the k lowest ids per split and feature vector; the rest can never be neighbours.

        Subdividing cannot separate duplicate points. Spark also applies this limit pre-shuffle.
        """
        input_cols = [col("inputs")[name] for name in reversed(input_names(training))]
        duplicate_rank = row_number().over(
            Window.partitionBy(*input_cols, "split").orderBy("id")
        )
        ranked = training.withColumn("copy_no", duplicate_rank)
        return ranked.where(col("copy_no") <= self.neighbours).drop("copy_no")


@dataclass(frozen=True)
class NeighbourModel:
    settings: NearestNeighbours
    atlas: Atlas
    points: DataFrame

    def save(self, store: Output) -> None:
        store.write(POINTS_TABLE, self.points)
        store.write(REGIONS_TABLE, self.atlas.to_table(store.spark))

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``neighbour_ids``, nearest first, and ``score``."""
        output_cols = {
            "neighbour_ids": col("nearest.id"),
            "score": mean_response(col("nearest")),
        }
        return self.neighbours_of(rows).withColumns(output_cols).drop("nearest")

    def neighbours_of(self, rows: DataFrame) -> DataFrame:
        """Add the sorted ``nearest`` array. Queries carry their full row, so ids may repeat."""
        payload = struct([name for name in rows.columns if name != "inputs"]).alias(
            "row"
        )
        query_id = monotonically_increasing_id().alias("no")
        indexed = rows.select("split", "inputs", payload, query_id)
        queries = stage(self.atlas.route(indexed))
        is_complete = has_all_inputs(rows)
        kth_distance = get("nearest", self.settings.neighbours - 1)["distance"]
        unbounded_queries = queries.where(is_complete).withColumn(
            "limit", lit(math.inf)
        )
        home_results = stage(
            self._search(unbounded_queries, [*REGION_KEY, "inputs", "row", "no"])
        )
        max_distance = coalesce(kth_distance, lit(math.inf))
        bounded_queries = home_results.withColumnRenamed("region", "home").withColumn(
            "limit", max_distance
        )
        if self.settings.min_recall >= 1:
            bounded_queries = bounded_queries.drop("nearest")
        routed = self.atlas.route(bounded_queries.drop("row"), col("limit"))
        results, observation = home_results, Observation()
        probes = stage(
            routed.where("region != home").observe(
                observation, count("*").alias("visits")
            )
        )
        if (
            observation.get["visits"]
            and (probes := self._needed(probes, home_results)) is not None
        ):
            results = self._closest(home_results, self._search(probes, ["no"]))
        unpacked = union_by_name([results, queries.where(~is_complete)]).select(
            "row.*", "inputs", "nearest"
        )
        return unpacked.select(*rows.columns, "nearest")

    def _needed(self, probes: DataFrame, home_results: DataFrame) -> DataFrame | None:
        """Return the cross-region probes needed to guarantee ``min_recall``, if any.

        Queries with the most unverified neighbours take priority. A neighbour is verified if it is
        no farther away than every other region.
        """
        k = self.settings.neighbours
        if self.settings.min_recall >= 1:
            return probes
        verified = size(
            F.filter("nearest.distance", lambda distance: distance <= col("distance"))
        )
        # Queries with fewer than k neighbours must be probed regardless of the recall target.
        unverified = when(size("nearest") < k, math.inf).otherwise(k - verified)
        by_query = probes.groupBy("no").agg(F.max(unverified).alias("doubts"))
        error_budget = (1 - self.settings.min_recall) * k * home_results.count()
        for num_unverified, num_queries in sorted(
            by_query.groupBy("doubts").count().collect()
        ):
            error_budget -= num_unverified * num_queries
            if error_budget < 0:
                return probes.join(
                    by_query.where(col("doubts") >= num_unverified), "no", "semi"
                )
        return None

    def _search(self, probes: DataFrame, keep_cols: list[str]) -> DataFrame:
        """Search each probe's region, salting heavily queried regions across several tasks."""
        k = self.settings.neighbours
        schema = probes.select(keep_cols).schema

        def search_group(queries: pa.Table, points: pa.Table) -> pa.Table:
            neighbours = _search_block(queries, points.sort_by("id"), k)
            # Timestamps arrive in the session time zone and must be returned in UTC.
            return (
                queries.select(keep_cols)
                .cast(to_arrow_schema(schema))
                .append_column("nearest", neighbours)
            )

        num_blocks = ceil(count("*") / self.settings.region_rows).alias("blocks")
        by_region = probes.groupBy(REGION_KEY).agg(num_blocks)
        observation = Observation()
        block_counts = Lookup.of(
            by_region.observe(observation, F.sum("blocks").alias("tasks"))
        )
        num_tasks = observation.get["tasks"] or 1

        def group_by_block(rows: DataFrame, block_expr: str) -> GroupedData:
            salted = block_counts.attach(rows, REGION_KEY, "inner").withColumn(
                "block", expr(block_expr)
            )
            # Use twice as many partitions as blocks so that few blocks hash to the same partition.
            partitioned = salted.drop("blocks").repartition(
                2 * num_tasks, *REGION_KEY, "block"
            )
            return partitioned.groupBy(*REGION_KEY, "block")

        query_cols = dict.fromkeys([*REGION_KEY, "inputs", "limit", *keep_cols])
        grouped_queries = group_by_block(
            probes.select(*query_cols), "pmod(xxhash64(no), blocks)"
        )
        cogrouped = grouped_queries.cogroup(
            group_by_block(self.points, "explode(sequence(0, blocks - 1))")
        )
        return cogrouped.applyInArrow(
            search_group, f"{schema.toDDL()}, {NEAREST_FIELD}"
        )

    def _closest(self, home_results: DataFrame, probe_results: DataFrame) -> DataFrame:
        """Merge each query's home-region and cross-region neighbours, keeping the k nearest."""
        extra_neighbours = flatten(collect_list("nearest")).alias("more")
        candidates = (
            probe_results.where(size("nearest") > 0).groupBy("no").agg(extra_neighbours)
        )
        merged = F.slice(
            sort_array(concat("nearest", "more")), 1, self.settings.neighbours
        )
        joined = home_results.join(candidates.hint("merge"), "no", "left")
        return joined.withColumn("nearest", coalesce(merged, "nearest")).drop("more")


def mean_response(neighbours: Column) -> Column:
    positives = aggregate(
        neighbours["response"], lit(0.0), lambda acc, response: acc + response
    )
    return try_divide(positives, size(neighbours))


def _assign_regions(training: DataFrame, atlas: Atlas) -> DataFrame:
    return atlas.route(training).drop("limit", "distance")


def _search_block(queries: pa.Table, points: pa.Table, k: int) -> pa.ListArray:
    tune_worker()
    distances, indices = np.zeros((queries.num_rows, 0)), np.zeros(
        (queries.num_rows, 0), int
    )
    if queries.num_rows and points.num_rows:
        point_matrix = input_matrix(points["inputs"]).T
        query_matrix = input_matrix(queries["inputs"]).T
        distances, indices = find_nearest_neighbours(
            point_matrix, query_matrix, queries["limit"].to_numpy(), k
        )
    is_valid = indices < points.num_rows
    ids, responses = (
        points[name].to_numpy()[indices[is_valid]] for name in ("id", "response")
    )
    neighbours = _to_struct_array(
        distance=distances[is_valid], id=ids, response=responses
    )
    return list_array(is_valid.sum(axis=1), neighbours)


def _to_struct_array(**fields: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
