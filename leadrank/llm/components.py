"""Clustering of similar items without all-pairs comparison, using only DataFrame operations."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from leadrank.llm.steps import (
    MAX_HOT_KEYS,
    HotKeys,
    hot_key_threshold,
    stager_for_row_count,
)
from leadrank.sources.folders import Stager

NODE_AGGREGATES = (
    "count(*) AS links",
    "count_if(other < node) AS parents",
    "min(other) AS lowest",
)
# Before the first pivot round most pairs need verification; afterwards most fail the prefilter.
INITIAL_PAIRS_PER_MEMBER = 8
LATER_PAIRS_PER_MEMBER = 256
MIN_SAVING_RATIO = 0.1
# Keeps a large bucket with no matches from masking the pairs that pivots still save elsewhere.
BREAK_EVEN_PAIRS_PER_MEMBER = 32
# When estimating task load, this many prefilter checks inside a join count as one row.
PAIRS_PER_ROW = 1000


@dataclass(frozen=True)
class SketchFilter:
    """A more selective filter for the pairwise round, with sketches too large to add to all nodes.

    ``sketches`` computes a ``sketch`` per ``node``; ``may_link`` reads it from ``traits``.
    """

    sketches: Callable[[DataFrame], DataFrame]
    may_link: Callable[[Column, Column], Column]


def connected_components(pairs: DataFrame, materialize: Stager) -> DataFrame:
    """Return ``node`` and ``component``, the smallest node reachable over edges ``a`` - ``b``.

    The root of each component is omitted. Large-star and small-star steps alternate until only
    stars are left, which takes a logarithmic number of rounds (Kiveris et al., 2014).
    """
    oriented = pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    edges = materialize(oriented.where("node != parent"))
    num_edges = edges.count()
    threshold = max(
        hot_key_threshold(edges.sparkSession, num_edges), 2 * num_edges / MAX_HOT_KEYS
    )
    salt_counts = f"ceil(links / {threshold}D) AS parts, ceil(parents / {threshold}D) AS upper_parts"
    while num_edges:
        nodes = (
            _symmetrize_edges(edges).groupBy("node").agg(*map(expr, NODE_AGGREGATES))
        )
        summary = nodes.selectExpr(
            "count_if(parents > 0 AND links > 1) AS unsettled",
            f"collect_list(if(links > {threshold}D, struct(node, lowest, {salt_counts}), NULL)) AS hubs",
        ).toArrow()
        if not summary["unsettled"][0].as_py():
            break
        hubs = edges.sparkSession.createDataFrame(summary).select(inline("hubs"))
        edges = materialize(_small_star(_large_star(edges, hubs), hubs))
    return edges.withColumnRenamed("parent", "component")


def link_buckets(
    members: DataFrame,
    prefilter: Callable[[Column, Column], Column],
    verify: Callable[[DataFrame], DataFrame],
    materialize: Stager,
    sketch_filter: SketchFilter | None = None,
) -> DataFrame:
    """Return the ``connected_components`` of all verified pairs of nodes that share a bucket.

    ``members`` is a materialized table of ``bucket``, ``node``, ``weight`` and ``traits``.
    ``prefilter`` is a cheap predicate on two nodes' traits, and ``verify`` filters candidate pairs
    ``a``, ``b`` down to true matches.

    Each bucket's members are first compared with a single high-``weight`` pivot, which connects a
    cluster of near-duplicates with one comparison per member. Pivot rounds repeat while they
    eliminate enough pairs. Finally, each node outside a bucket's largest component is compared
    with all members of other components. Only edges between already connected nodes are skipped.
    """
    empty_pairs = members.select(col("node").alias("a"), col("node").alias("b")).limit(
        0
    )
    components = empty_pairs.toDF("node", "component")
    checked_pairs = empty_pairs
    prev_num_pairs = math.inf
    labelled = members.withColumn("component", col("node"))
    num_rows = members.count()
    materialize = stager_for_row_count(num_rows, materialize)
    threshold = hot_key_threshold(members.sparkSession, num_rows)
    load = expr(
        f"greatest(members, least(meetings / {PAIRS_PER_ROW}, members * {threshold}D))"
    )
    pair_budget = INITIAL_PAIRS_PER_MEMBER
    while True:
        buckets = materialize(_multi_component_buckets(labelled))
        num_pairs, num_members, max_load = buckets.agg(
            F.sum("meetings"), F.sum("members"), F.max(load)
        ).first()
        if not num_pairs:
            return components
        hot = (
            HotKeys.among(buckets, "bucket", load, num_rows)
            if max_load > threshold
            else HotKeys()
        )
        min_saving = min(
            MIN_SAVING_RATIO * prev_num_pairs, BREAK_EVEN_PAIRS_PER_MEMBER * num_members
        )
        is_last = (
            prev_num_pairs - num_pairs < min_saving
            or num_pairs <= pair_budget * num_members
        )
        if is_last and sketch_filter:
            candidates = _pair_with_sketch_filter(
                labelled, buckets, hot, sketch_filter, materialize
            )
        else:
            candidates = (_pair_across_components if is_last else _pair_with_pivots)(
                labelled, buckets, hot
            )
        pairs = materialize(
            candidates.where(prefilter(col("traits"), col("other.traits")))
            .selectExpr(
                "greatest(node, other.node) AS a", "least(node, other.node) AS b"
            )
            .distinct()
            .join(checked_pairs, ["a", "b"], "anti")
        )
        components = connected_components(verify(pairs).union(components), materialize)
        if is_last:
            return components
        checked_pairs = checked_pairs.union(pairs)
        prev_num_pairs = num_pairs
        pair_budget = LATER_PAIRS_PER_MEMBER
        joined = members.join(components, "node", "left")
        labelled = materialize(
            joined.withColumn("component", coalesce("component", "node"))
        )


def join_pair_nodes(
    pairs: DataFrame, nodes: DataFrame, shared: Sequence[str] = ()
) -> DataFrame:
    """Join the columns of ``nodes`` onto materialized pairs, prefixed ``a_`` and ``b_``.

    ``shared`` lists extra join keys on which both endpoints must match; a node may have one row
    per value of those keys.
    """

    def prefix_columns(side: str) -> DataFrame:
        prefixed = {
            column: f"{side}_{column}"
            for column in nodes.columns
            if column not in shared
        }
        return nodes.withColumnsRenamed(prefixed | {"node": side})

    hot = HotKeys.find(pairs.select(explode(array("a", "b")).alias("node")), "node")
    return hot.join(
        hot.join(pairs, prefix_columns("a"), ["a"]), prefix_columns("b"), ["b", *shared]
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, parent, parent, node) AS (node, other)")


def _with_min_neighbour(
    edges: DataFrame, hubs: DataFrame, salt_count_col: str
) -> DataFrame:
    """Add each node's minimum neighbour as ``nearest``; hubs are salted and get one per salt."""
    salt_count = greatest(salt_count_col, lit(1))
    salt = pmod(xxhash64("other", spark_partition_id()), salt_count)
    salted = edges.join(broadcast(hubs), "node", "left").withColumn("part", salt)
    return salted.withColumn(
        "nearest", F.min("other").over(Window.partitionBy("node", "part"))
    )


def _large_star(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    children = _with_min_neighbour(_symmetrize_edges(edges), hubs, "parts").where(
        "other > node"
    )
    return children.selectExpr("other AS node", "least(node, nearest, lowest) AS other")


def _small_star(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    parents = _with_min_neighbour(edges, hubs, "upper_parts")
    rewired = parents.selectExpr(
        "if(other = nearest, node, other) AS node", "nearest AS parent"
    )
    return rewired.distinct()


def _multi_component_buckets(labelled: DataFrame) -> DataFrame:
    """Summarise buckets with multiple components, picking a pivot from a smallest component."""
    candidate = struct("weight", "node", "component", "traits")
    component_stats = labelled.groupBy("bucket", "component").agg(
        count("*").alias("size"), F.max(candidate).alias("best")
    )
    return (
        component_stats.groupBy("bucket")
        .agg(
            F.sum("size").alias("members"),
            expr("double(sum(size) - max(size)) * sum(size) AS meetings"),
            expr("max_by(component, struct(size, component)) AS largest"),
            expr("max_by(best, struct(-size, best)) AS pivot"),
        )
        .where("meetings > 0")
    )


def _pair_with_pivots(
    labelled: DataFrame, buckets: DataFrame, hot: HotKeys
) -> DataFrame:
    pivots = buckets.select("bucket", col("pivot").alias("other"))
    return hot.join(labelled, pivots, ["bucket"]).where("component != other.component")


def _pair_across_components(
    labelled: DataFrame, buckets: DataFrame, hot: HotKeys
) -> DataFrame:
    members = hot.join(labelled, buckets.select("bucket", "largest"), ["bucket"])
    outside_largest = members.where("component != largest").select(
        "bucket", struct("node", "component", "traits", "largest").alias("other")
    )
    candidates = hot.join(labelled, outside_largest, ["bucket"])
    return candidates.where("component = other.largest OR component < other.component")


def _pair_with_sketch_filter(
    labelled: DataFrame,
    buckets: DataFrame,
    hot: HotKeys,
    sketch_filter: SketchFilter,
    materialize: Stager,
) -> DataFrame:
    members = materialize(hot.join(labelled, buckets.select("bucket"), ["bucket"]))
    sketches = sketch_filter.sketches(members.select("node").distinct())
    joined = members.join(sketches.hint("merge"), "node")
    traits = col("traits").withField("sketch", col("sketch"))
    candidates = _pair_across_components(
        materialize(joined.withColumn("traits", traits).drop("sketch")), buckets, hot
    )
    return candidates.where(sketch_filter.may_link(col("traits"), col("other.traits")))
