"""Exact top-k search by inner product, with one ball tree per shard.

Each query searches the shards in rounds of increasing size. Results are merged after each round,
and the query's kth best score becomes the pruning threshold for the next. Each task processes one
shard and one block of queries, both of bounded size.
"""

import math
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from leadrank.llm.ball_tree import INT64_MAX, NO_SCORE, BallTree, TopKMatches
from leadrank.llm.batches import offsets_to_parent_indices, unnest
from leadrank.llm.steps import stored_steps
from leadrank.sources.folders import stage

VALUES_PER_SHARD = 1 << 19
WAVE_GROWTH = 8

TREE_FIELDS = (
    "shard long, ids array<long>, points array<long>, starts array<long>, stops array<long>,"
    " centres array<double>, radii array<double>"
)
MATCH_FIELDS = "query_id long, vec_id long, score long"


def quantise(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component x; non-finite components become null."""

    def quantise_component(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < math.inf, floor(scale * value))

    return transform(vector, quantise_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    values_per_shard: int = VALUES_PER_SHARD,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top k candidates.

    Both inputs need ``vec_id`` and an integer ``vector``. Self-matches (same id) are excluded, and
    ties go to the smaller id. Rows with a null id, vector or component are dropped. Rows are
    deduplicated by id, keeping the smallest vector. Short vectors are zero-padded, and scores that
    overflow 64 bits saturate. If either input is empty, the result is empty.
    """
    spark = candidates.sparkSession
    with stored_steps(spark) as store:
        queries = store(_clean_vectors(queries).withColumnRenamed("vec_id", "query_id"))
        candidates = store(_clean_vectors(candidates))
        num_candidates, dim = candidates.agg(count("*"), F.max(size("vector"))).first()
        dim, num_queries = dim or 1, queries.count()
        num_shards = (
            math.ceil(num_candidates * dim / values_per_shard) if num_queries else 0
        )
        top_k = spark.createDataFrame([], f"{MATCH_FIELDS}, rank int").limit(0)
        trees = (
            store(_build_shard_trees(candidates, num_shards, dim))
            if num_shards
            else None
        )
        visited = 0
        while visited < num_shards:
            steps = range(visited, min(max(visited * WAVE_GROWTH, 1), num_shards))
            blocks = math.ceil(
                num_queries * len(steps) / num_shards * (dim + k) / values_per_shard
            )
            hits = _search(
                trees, _route_queries(queries, top_k, steps, num_shards), blocks, dim, k
            )
            top_k, visited = (
                store(_keep_top_k(top_k.drop("rank").unionByName(hits), k)),
                steps.stop,
            )
        return stage(top_k.select("query_id", "rank", "vec_id", "score"))


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.where(col("vec_id").isNotNull() & forall("vector", isnotnull))
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(col("vector").cast("array<long>")).alias("vector"))
    )


def _build_shard_trees(candidates: DataFrame, num_shards: int, dim: int) -> DataFrame:
    """Hash-partition the candidates and return one serialized ball tree per shard."""

    def build(rows: pa.Table) -> pa.Table:
        tree = BallTree.build(
            rows["vec_id"].to_numpy(), _to_matrix(rows["vector"], dim)
        )
        fields = {name: [values.ravel()] for name, values in asdict(tree).items()}
        return pa.table({"shard": rows["shard"][:1], **fields})

    df = candidates.withColumn("shard", pmod(xxhash64("vec_id"), lit(num_shards)))
    return (
        df.repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(build, TREE_FIELDS)
    )


def _route_queries(
    queries: DataFrame, top_k: DataFrame, steps: range, num_shards: int
) -> DataFrame:
    """Replicate each query, with its current kth best match, to the shards it searches next.

    ``steps`` are offsets from the query's starting shard, which is chosen by hashing its id.
    """
    kth = top_k.groupBy("query_id").agg(
        F.max(struct("rank", "score", "vec_id")).alias("last")
    )
    step_col = explode(sequence(lit(steps.start), lit(steps.stop - 1)))
    shard = pmod(F.hash("query_id").cast("long") + col("step"), lit(num_shards))
    with_steps = queries.join(kth, "query_id", "left").withColumn("step", step_col)
    return with_steps.select("query_id", "vector", "last.*", shard.alias("shard"))


def _search(
    trees: DataFrame, queries: DataFrame, num_blocks: int, dim: int, k: int
) -> DataFrame:
    def search_shard(tree_row: pa.Table, block: pa.Table) -> pa.Table:
        if not len(tree_row) or not len(block):
            return pa.table(
                dict.fromkeys(["query_id", "vec_id", "score"], np.zeros(0, np.int64))
            )
        fields = {
            name: tree_row[name][0].values.to_numpy()
            for name in BallTree.__annotations__
        }
        fields |= {
            name: fields[name].reshape(-1, dim) for name in ("points", "centres")
        }
        query_ids = block["query_id"].to_numpy()
        scores = block["score"].to_numpy()[:, None]
        ids = block["vec_id"].to_numpy()[:, None]
        top_k = TopKMatches(scores.repeat(k, axis=1), ids.repeat(k, axis=1))
        BallTree(**fields).search(query_ids, _to_matrix(block["vector"], dim), top_k)
        is_new = (top_k.scores != scores) | (top_k.ids != ids)
        hit_query_ids = query_ids.repeat(is_new.sum(axis=1))
        return pa.table(
            {
                "query_id": hit_query_ids,
                "vec_id": top_k.ids[is_new],
                "score": top_k.scores[is_new],
            }
        )

    has_k_matches = col("rank") == k
    queries = queries.withColumns(
        {
            "block": pmod(xxhash64("query_id"), lit(num_blocks)).cast("int"),
            "score": when(has_k_matches, col("score")).otherwise(NO_SCORE),
            "vec_id": when(has_k_matches, col("vec_id")).otherwise(INT64_MAX),
        }
    )
    replicas = trees.withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))
    cogrouped = replicas.groupBy("shard", "block").cogroup(
        queries.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(search_shard, MATCH_FIELDS)


def _keep_top_k(matches: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return matches.withColumn("rank", row_number().over(window)).where(col("rank") <= k)


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating them to ``dim`` columns.

    Truncation is safe because the extra components would only be multiplied by zero.
    """
    values, offsets = unnest(vectors.combine_chunks())
    rows = offsets_to_parent_indices(offsets)
    columns = np.arange(len(values)) - offsets[rows]
    in_bounds = columns < dim
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix
