"""Feature binning (one byte per feature) and histogram aggregation for tree training.

Leads with identical bins and response are indistinguishable to a tree, so they are deduplicated
into one "cell" with a count. Cells are hashed into buckets (``pile``) and packed into blocks. Each
block belongs to one fit and holds bins, responses, counts and current log-odds.

A pass sums two statistics per lead, grouped by (fit, leaf, feature, bin), so its output scales
with the total number of bins rather than the row count. Only the lower-weight leaf of each sibling
pair is aggregated; the other's histogram is derived by subtraction from the parent's. Cells are
sorted so that most features are constant over long runs, each of which is added in a single step.

A fit needs one pass per level of every tree. Blocks are therefore kept in a cached RDD, where each
pass is one short job with no query planning overhead.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    explode,
    expr,
    lit,
    posexplode,
    sort_array,
    when,
)

from leadrank.functions.values import log_bin, log_bin_upper_edge
from leadrank.models.base import (
    input_matrix,
    input_names,
    take_last_axis,
    positions_by_value,
)
from leadrank.models.workers import tune_worker
from leadrank.operators.ordering import add_running_totals
from leadrank.sources.folders import temporary_tables

CANDIDATE_EDGES = 255
LEADS_PER_BLOCK = 1 << 15
LEADS_PER_BATCH = 1 << 17
BLOCKS_PER_TASK = 256
# Each task sends a histogram on every pass; fewer blocks than this do not justify the overhead.
MIN_BLOCKS_PER_TASK = 16
BLOCKS_PER_SORT = 64
# Below this average run length, aggregating by run is no faster than aggregating by cell.
MIN_RUN_LENGTH = 5
# If there are enough fits to use every core, a fit of up to this many blocks runs in one task.
BLOCKS_PER_UNDIVIDED_FIT = 64
# Maximum histograms a process receives per fit and pass; beyond this, executors tree-reduce them.
HISTOGRAMS_AT_ONCE = 32
# Each cached RDD derives from the previous one. After this many, rebuild from the stored blocks.
CACHES_PER_CHAIN = 5
# Terms are quantised to multiples of this, so sums are exact in any order and fits reproducible.
TERM_UNIT = 2.0**-24

BLOCK_FIELDS = (
    "task int, fit int, bins binary, responses binary, counts binary, log_odds binary"
)
BLOCK_CONTENTS = ("bins", "responses", "counts", "log_odds")

Edges = Sequence[np.ndarray]
# Bins (one row per feature), responses, counts and log-odds.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
# Bins, and each cell's two terms packed into a complex number so that one operation sums both.
WeightedBlock = tuple[np.ndarray, np.ndarray]
# A condition (feature, threshold) tests bin > threshold; a tree is conditions plus leaf values.
SplitConditions = Sequence[tuple[int, int]]
BinnedTree = tuple[SplitConditions, np.ndarray]
# Maps log-odds and responses to the two per-lead statistics to aggregate.
Terms = Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]]
# Terms function, pending trees, the current tree's conditions, and a mask of leaves to aggregate.
HistogramRequest = tuple[Terms, Sequence[BinnedTree], SplitConditions, np.ndarray]
# Computes a leaf's gain from its two aggregated statistics.
GainFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]
Split = tuple[tuple[int, int], np.ndarray]


def candidate_edges(training: DataFrame) -> dict[int, list[np.ndarray]]:
    """Return up to ``CANDIDATE_EDGES`` roughly equal-frequency bin edges per split and feature.

    Edges come from a log-scale histogram of all leads which, unlike a sample or a quantile sketch,
    does not depend on partitioning.
    """
    names = input_names(training)
    keys = ["split", "input"]
    histogram_df = (
        training.select("split", posexplode(array("inputs.*")).alias("input", "value"))
        .groupBy(*keys, log_bin(col("value")).alias("step"))
        .agg(F.count("*").alias("leads"))
    )
    start_quantile = expr(f"leads_before * {CANDIDATE_EDGES} div leads_total")
    end_quantile = expr(f"(leads_before + leads) * {CANDIDATE_EDGES} div leads_total")
    is_edge = ((end_quantile > start_quantile) | (col("leads_before") == 0)) & (
        end_quantile < CANDIDATE_EDGES
    )
    edge = log_bin_upper_edge(col("step"))
    edges_df = (
        add_running_totals(histogram_df, keys, ["step"], ["leads"])
        .groupBy(*keys)
        .agg(sort_array(collect_list(when(is_edge, edge))).alias("edges"))
    )
    edges = {(row.split, row.input): np.array(row.edges) for row in edges_df.collect()}
    splits = sorted({split for split, _ in edges})
    return {
        split: [edges[split, index] for index in range(len(names))] for split in splits
    }


class BinnedLeads(ExitStack):
    """Binned training blocks for several fits, each given as (split, bin edges per feature).

    ``inputs`` optionally lists, per fit, the feature indices that its edges correspond to.

    Blocks are written to shared scratch space so that they can be reloaded after executor loss,
    and are released on context exit. ``is_divided`` is true if a fit spans multiple tasks.
    """

    def __init__(
        self,
        training: DataFrame,
        fits: Sequence[tuple[int, Edges]],
        inputs: Sequence[Sequence[int]] | None = None,
    ) -> None:
        super().__init__()
        self._spark = training.sparkSession
        self._bounds = [bin_bounds(edges) for _, edges in fits]
        self._outdated: list[RDD] = []
        fits_by_binning, inputs = {}, inputs or [range(len(edges)) for _, edges in fits]
        for fit, (split, edges) in enumerate(fits):
            binning_key = (
                split,
                *inputs[fit],
                *[feature_edges.tobytes() for feature_edges in edges],
            )
            fits_by_binning.setdefault(binning_key, []).append(fit)
        fit_groups = {group[0]: group for group in fits_by_binning.values()}
        cores = self._spark.sparkContext.defaultParallelism
        single_task_limit = 1 if len(fits) < cores else BLOCKS_PER_UNDIVIDED_FIT
        max_split_blocks = _max_blocks_per_key(training, "split", F.count("*"))
        sort_tasks = cores * math.ceil(max_split_blocks / BLOCKS_PER_SORT / cores)
        num_buckets = (
            min(max_split_blocks, sort_tasks)
            if max_split_blocks > single_task_limit
            else 1
        )
        cells_df = _partition_cells(
            training,
            {fit: (*fits[fit], inputs[fit]) for fit in fit_groups},
            num_buckets,
        )
        stored_df = self._store(
            _build_initial_blocks(cells_df, fit_groups, num_buckets)
        )
        max_fit_blocks = _max_blocks_per_key(stored_df, "fit", F.sum("cells"))
        self.is_divided = max_fit_blocks > single_task_limit
        total_blocks = max_fit_blocks * len(fits)
        task_waves = math.ceil(total_blocks / BLOCKS_PER_TASK / cores)
        max_tasks = max(math.ceil(max_fit_blocks / MIN_BLOCKS_PER_TASK), 2) * len(fits)
        self._tasks = (
            min(max_tasks, task_waves * cores) if self.is_divided else len(fits)
        )
        task_expr = f"int((fit * {num_buckets}L + pile) * {self._tasks} div {num_buckets * len(fits)}) AS task"
        self._start_from(stored_df.selectExpr(task_expr, "fit", *BLOCK_CONTENTS))

    def histograms(
        self, wanted: Mapping[int, HistogramRequest]
    ) -> dict[int, np.ndarray]:
        """Run one pass and return each requested fit's ``histogram`` over all of its blocks."""
        histograms_rdd = self._blocks.mapPartitions(
            partial(_task_histograms, wanted, self._bounds)
        )
        depth = math.ceil(math.log(self._tasks, HISTOGRAMS_AT_ONCE))
        results = (
            [histograms_rdd.treeReduce(_merge_histograms, depth)]
            if depth > 1
            else histograms_rdd.collect()
        )
        while self._outdated:
            self._outdated.pop().unpersist()
        return _totals(results)

    def each_fit(
        self, train_fn: Callable[[int, list[Block]], object]
    ) -> dict[int, object]:
        """Run ``train_fn`` on each single-task fit in its own partition and collect the results."""
        block_size = LEADS_PER_BLOCK

        def train_partition(rows: Iterable[tuple]) -> list[tuple[int, object]]:
            tune_worker()
            return [
                (fit, train_fn(fit, _compact_blocks(blocks, block_size)))
                for fit, blocks in _group_blocks_by_fit(rows)
            ]

        return self._blocks.mapPartitions(train_partition).collectAsMap()

    def absorb(
        self, trees: Mapping[int, Sequence[BinnedTree]], checkpoint: bool
    ) -> None:
        """Add the trees' predictions to the log-odds and drop fits that are not in ``trees``.

        With ``checkpoint``, rewrite the stored blocks; otherwise the next pass only recaches them.
        """
        blocks = _update_log_odds(self._blocks, trees)
        if checkpoint:
            self._start_from(
                self._store(self._spark.createDataFrame(blocks, BLOCK_FIELDS))
            )
            return
        self._unsaved = {
            fit: [*self._unsaved.get(fit, []), *new_trees]
            for fit, new_trees in trees.items()
        }
        self._renewals += 1
        if self._renewals % CACHES_PER_CHAIN == 0:
            blocks = _update_log_odds(self._saved, self._unsaved)
        self._outdated.append(self._blocks)
        self._cache(blocks)

    def _store(self, blocks_df: DataFrame) -> DataFrame:
        with ExitStack() as stack:
            stored_df = stack.enter_context(temporary_tables(self._spark))(blocks_df)
            self.close()
            self.push(stack.pop_all())
        return stored_df

    def _start_from(self, stored_df: DataFrame) -> None:
        partitioned_df = stored_df.repartitionById(
            self._tasks, "task"
        ).sortWithinPartitions("fit")
        self._saved, self._unsaved, self._renewals = partitioned_df.rdd, {}, 0
        self._cache(self._saved.map(tuple))

    def _cache(self, blocks: RDD) -> None:
        self._blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self.callback(blocks.unpersist)


def bin_bounds(edges: Edges) -> np.ndarray:
    """Return each feature's start offset in a histogram, followed by the total bin count."""
    return np.cumsum([0, *[len(feature_edges) + 1 for feature_edges in edges]])


def apply_trees(block: Block, trees: Sequence[BinnedTree]) -> Block:
    bins, *rest, log_odds = block
    for conditions, leaf_values in trees:
        delta = take_last_axis(leaf_values, _assign_leaves(bins, conditions))
        log_odds = np.add(log_odds, delta, out=delta)
    return bins, *rest, log_odds


def weight_block(block: Block, terms_fn: Terms) -> WeightedBlock:
    bins, responses, counts, log_odds = block
    stats = np.empty(len(counts), complex)
    scaled_counts = counts * TERM_UNIT
    for term, component in zip(terms_fn(log_odds, responses), (stats.real, stats.imag)):
        scaled = term * (1 / TERM_UNIT)
        np.multiply(np.rint(scaled, out=scaled), scaled_counts, out=component)
    return bins, stats


def histogram(
    blocks: Iterable[Block], request: HistogramRequest, bounds: np.ndarray
) -> np.ndarray:
    """Return the histogram of the selected leaves, of shape (2, parent nodes, total bins)."""
    terms_fn, trees, conditions, leaf_mask = request
    selected = _visited_cells(blocks, conditions, leaf_mask)
    cells = (
        (leaves, weight_block(apply_trees(block, trees), terms_fn))
        for leaves, block in selected
    )
    return _accumulate_histogram(cells, len(leaf_mask), bounds)


def weighted_histogram(
    blocks: Iterable[WeightedBlock],
    conditions: SplitConditions,
    leaf_mask: np.ndarray,
    bounds: np.ndarray,
) -> np.ndarray:
    """Return the ``histogram`` using precomputed terms, which all levels of a tree can reuse."""
    return _accumulate_histogram(
        _visited_cells(blocks, conditions, leaf_mask), len(leaf_mask), bounds
    )


def cumulative_sums(sums: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a histogram's cumulative sums over each feature's bins."""
    per_feature = [
        sums[..., start:stop].cumsum(axis=-1) for start, stop in pairwise(bounds)
    ]
    return np.concatenate(per_feature, axis=-1)


def best_split(
    left_sums: np.ndarray, gain_fn: GainFunction, bounds: np.ndarray
) -> Split:
    """Return the best condition and its child sums, given the ``cumulative_sums`` of all leaves."""
    right_sums = left_sums[..., -1:] - left_sums
    best_bin = int((gain_fn(*left_sums) + gain_fn(*right_sums)).sum(axis=0).argmax())
    feature = int(np.searchsorted(bounds, best_bin, side="right")) - 1
    sums = np.stack(
        [left_sums[..., best_bin], right_sums[..., best_bin]], axis=-1
    ).reshape(2, -1)
    return (feature, best_bin - int(bounds[feature])), sums


def _max_blocks_per_key(rows: DataFrame, key: str, size: Column) -> int:
    """Return the number of blocks needed for the largest ``key`` group, measured by ``size``."""
    max_size = rows.groupBy(key).agg(size.alias("size")).agg(F.max("size")).first()[0]
    return math.ceil(max_size / LEADS_PER_BLOCK)


def _partition_cells(
    training: DataFrame,
    fits: Mapping[int, tuple[int, Edges, Sequence[int]]],
    piles: int,
) -> DataFrame:
    """Bin each fit's leads into cells and hash-partition them into ``piles`` buckets.

    A cell has one byte per feature and one for the response. Each output row holds many ``cells``
    with their ``counts``. Identical cells in different rows get the same ``pile``.
    """
    batch_size = LEADS_PER_BATCH

    def bin_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tune_worker()
        for leads in _coalesce_batches(batches, batch_size):
            inputs, responses = (
                input_matrix(leads["inputs"]),
                leads["response"].to_numpy(),
            )
            indices_by_split = positions_by_value(leads["split"].to_numpy())
            for fit, (split, edges, features) in fits.items():
                if (indices := indices_by_split.get(split)) is not None:
                    bins = map(
                        np.searchsorted,
                        edges,
                        [inputs[feature].take(indices) for feature in features],
                    )
                    yield _count_and_bucket_cells(
                        fit, np.array([*bins, responses[indices]], np.uint8), piles
                    )

    leads_df = training.select("split", "response", "inputs")
    return leads_df.mapInArrow(
        bin_partition, "fit int, pile bigint, cells binary, counts binary"
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= size:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _count_and_bucket_cells(fit: int, leads: np.ndarray, piles: int) -> pa.RecordBatch:
    """Pre-aggregate identical columns of ``leads`` to avoid skew, then hash them into buckets."""
    width, num_leads = leads.shape
    rows = pa.Array.from_buffers(
        pa.binary(width), num_leads, [None, pa.py_buffer(leads.T.tobytes())]
    )
    distinct, counts = rows.value_counts().flatten()
    cells = np.frombuffer(
        distinct.buffers()[1], np.uint8, len(distinct) * width
    ).reshape(-1, width)
    counts = counts.to_numpy().astype(np.uint32)
    buckets = positions_by_value(((cells @ _hash_factors(width)) >> 32) % piles)
    return pa.record_batch(
        {
            "fit": np.full(len(buckets), fit, np.int32),
            "pile": list(buckets),
            "cells": [
                cells.take(indices, axis=0).tobytes() for indices in buckets.values()
            ],
            "counts": [counts.take(indices).tobytes() for indices in buckets.values()],
        }
    )


def _build_initial_blocks(
    cells: DataFrame, fit_groups: Mapping[int, Sequence[int]], piles: int
) -> DataFrame:
    """Sort each bucket's cells into blocks and replicate them for every fit in the same group."""
    block_size = LEADS_PER_BLOCK

    def pack_bucket(key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
        matrix, counts = _sorted_cells(bucket)
        blocks = [
            {
                "cells": len(indices),
                "bins": matrix[:-1].take(indices, axis=1).tobytes(),
                "responses": matrix[-1, indices].tobytes(),
                "counts": counts[indices]
                .astype(np.min_scalar_type(counts[indices].max()))
                .tobytes(),
                "log_odds": np.zeros(len(indices)).tobytes(),
            }
            for indices in np.array_split(
                np.arange(len(counts)), math.ceil(len(counts) / block_size)
            )
        ]
        first_fit, bucket_id, _ = (value.as_py() for value in key)
        fits = np.int32(fit_groups[first_fit])
        return pa.Table.from_pylist(
            [{"pile": bucket_id, "fits": fits, **block} for block in blocks]
        )

    binary_fields = [f"{name} binary" for name in BLOCK_CONTENTS]
    schema = ", ".join(
        ["pile bigint", "fits array<int>", "cells bigint", *binary_fields]
    )
    group_index = array_position(lit(list(fit_groups)), col("fit")) - 1
    keyed_df = cells.withColumn(
        "place", (group_index * piles + col("pile")).cast("int")
    )
    partitioned_df = keyed_df.repartitionById(piles * len(fit_groups), "place")
    blocks_df = partitioned_df.groupBy("fit", "pile", "place").applyInArrow(
        pack_bucket, schema
    )
    return blocks_df.withColumn("fit", explode("fits")).drop("fits")


def _sorted_cells(pile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a bucket's sorted, deduplicated cells as matrix columns, along with their counts."""
    cells, counts = (b"".join(pile[name].to_pylist()) for name in ("cells", "counts"))
    counts = np.frombuffer(counts, np.uint32)
    matrix = np.frombuffer(cells, np.uint8).reshape(len(counts), -1).T.copy()
    order = np.lexsort(matrix[[-1, *_run_order(matrix[:-1, :LEADS_PER_BATCH])]])
    matrix = matrix.take(order, axis=1)
    starts = np.flatnonzero(
        np.append(True, (matrix[:, 1:] != matrix[:, :-1]).any(axis=0))
    )
    return matrix.take(starts, axis=1), np.add.reduceat(
        counts[order], starts, dtype=np.int64
    )


def _run_order(bins: np.ndarray) -> list[int]:
    """Order features as sort keys that produce long runs, least significant key first.

    Greedily pick the feature whose removal leaves the fewest distinct cells. A sample of cells is
    sufficient, since the order does not affect any sum.
    """
    factors = _hash_factors(len(bins))
    hashes, remaining, sort_keys = factors @ bins, list(range(len(bins))), []

    def count_runs_without(feature: int) -> int:
        return np.count_nonzero(
            np.diff(np.sort(hashes - bins[feature] * factors[feature]))
        )

    while remaining:
        feature = min(remaining, key=count_runs_without)
        remaining.remove(feature)
        sort_keys.append(feature)
        hashes -= bins[feature] * factors[feature]
    return sort_keys


def _hash_factors(count: int) -> np.ndarray:
    return np.random.default_rng(0).integers(1, 2**64, count, np.uint64)


def _update_log_odds(blocks: RDD, trees: Mapping[int, Sequence[BinnedTree]]) -> RDD:
    def update_row(row: tuple) -> tuple:
        tune_worker()
        return (
            *row[:-1],
            apply_trees(_deserialize_block(*row[2:]), trees[row[1]])[-1].tobytes(),
        )

    return blocks.filter(lambda row: row[1] in trees).map(update_row)


def _task_histograms(
    wanted: Mapping[int, HistogramRequest],
    bounds: Sequence[np.ndarray],
    rows: Iterable[tuple],
) -> Iterator[dict[int, tuple]]:
    """Yield each requested fit's compressed ``histogram``, streaming one block at a time."""
    tune_worker()
    yield {
        fit: _compress_histogram(histogram(blocks, wanted[fit], bounds[fit]))
        for fit, blocks in _group_blocks_by_fit(rows)
        if fit in wanted
    }


def _totals(of_tasks: Iterable[Mapping[int, tuple]]) -> dict[int, np.ndarray]:
    sums = {}
    for task_histograms in of_tasks:
        for fit, compressed in task_histograms.items():
            sums[fit] = sums.get(fit, 0) + _decompress_histogram(compressed)
    return sums


def _merge_histograms(*of_tasks: Mapping[int, tuple]) -> dict[int, tuple]:
    return {fit: _compress_histogram(sums) for fit, sums in _totals(of_tasks).items()}


def _visited_cells(
    blocks: Iterable[Block | WeightedBlock],
    conditions: SplitConditions,
    leaf_mask: np.ndarray,
) -> Iterator[tuple[np.ndarray, Block | WeightedBlock]]:
    """Filter each block to the cells in the selected leaves and yield (leaf indices, block)."""
    for block in blocks:
        leaves = _assign_leaves(block[0], conditions)
        if conditions and len(
            indices := np.flatnonzero(_in_visited_leaves(leaf_mask, leaves))
        ) < len(leaves):
            leaves, *block = (
                take_last_axis(values, indices) for values in (leaves, *block)
            )
        if len(leaves):
            yield leaves, block


def _in_visited_leaves(leaf_mask: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """Return a mask of cells in selected leaves; a small bitmask is faster than an array lookup."""
    if len(leaf_mask) > 32:
        return take_last_axis(leaf_mask, leaves)
    bitmask = sum(1 << leaf for leaf in np.flatnonzero(leaf_mask).tolist())
    return (
        (np.min_scalar_type(bitmask).type(bitmask) >> leaves).astype(np.uint8) & 1
    ).view(bool)


def _accumulate_histogram(
    cells: Iterable[tuple[np.ndarray, WeightedBlock]],
    leaf_count: int,
    bounds: np.ndarray,
) -> np.ndarray:
    num_bins = np.diff(bounds)
    features = np.flatnonzero(num_bins > 1).tolist() or [0]
    sums = np.zeros(max(leaf_count // 2, 1) * bounds[-1], complex)
    stride = np.min_scalar_type(len(sums)).type(bounds[-1])
    for leaves, (bins, stats) in cells:
        parent_offsets = (leaves // 2).astype(stride.dtype) * stride
        long_run_features = []
        is_run_start = np.append(True, leaves[1:] != leaves[:-1])
        for feature in features:
            changes = bins[feature, 1:] != bins[feature, :-1]
            if np.count_nonzero(changes) * MIN_RUN_LENGTH < len(changes):
                is_run_start[1:] |= changes
                long_run_features.append(feature)
            else:
                np.add.at(
                    sums[bounds[feature] :],
                    (parent_offsets + bins[feature]).astype(np.intp),
                    stats,
                )
        if long_run_features:
            starts = np.flatnonzero(is_run_start)
            run_sums = np.add.reduceat(stats, starts)
            parent_offsets = parent_offsets.take(starts).astype(np.intp)
            for feature in long_run_features:
                np.add.at(
                    sums[bounds[feature] :],
                    parent_offsets + bins[feature].take(starts),
                    run_sums,
                )
    sums = sums.reshape(-1, bounds[-1])
    totals = sums[:, bounds[features[0]] : bounds[features[0] + 1]].sum(
        axis=1, keepdims=True
    )
    sums[:, bounds[:-1][num_bins == 1]] = totals
    return np.stack([sums.real, sums.imag])


def _group_blocks_by_fit(
    rows: Iterable[tuple],
) -> Iterator[tuple[int, Iterator[Block]]]:
    """Group a partition's rows by fit and deserialize them lazily. Rows must be sorted by fit."""
    for fit, fit_rows in groupby(rows, lambda row: row[1]):
        yield fit, (_deserialize_block(*row[2:]) for row in fit_rows)


def _compact_blocks(blocks: Iterable[Block], size: int) -> list[Block]:
    """Repack the cells into as few blocks as possible, with at most ``size`` cells each."""
    merged = [np.concatenate(values, axis=-1) for values in zip(*blocks)]
    num_blocks = math.ceil(len(merged[-1]) / size)
    chunks = (
        map(np.ascontiguousarray, np.array_split(values, num_blocks, -1))
        for values in merged
    )
    return list(zip(*chunks))


def _deserialize_block(
    bins: bytes, responses: bytes, counts: bytes, log_odds: bytes
) -> Block:
    return (
        np.frombuffer(bins, np.uint8).reshape(-1, len(responses)),
        np.frombuffer(responses, np.uint8),
        np.frombuffer(counts, f"u{len(counts) // len(responses)}"),
        np.frombuffer(log_odds),
    )


def _assign_leaves(bins: np.ndarray, conditions: SplitConditions) -> np.ndarray:
    leaves = np.zeros(bins.shape[1], np.min_scalar_type((1 << len(conditions)) - 1))
    for feature, threshold_bin in conditions:
        leaves += leaves
        leaves += (bins[feature] > threshold_bin).view(np.uint8)
    return leaves


def _compress_histogram(sums: np.ndarray) -> tuple[tuple[int, ...], bytes, bytes]:
    """Compress a histogram losslessly, exploiting sparsity and bytes shared by nonzero sums."""
    nonzero_mask = sums != 0
    byte_planes = sums[nonzero_mask].view(np.uint8).reshape(-1, 8).T.tobytes()
    return (
        sums.shape,
        np.packbits(nonzero_mask).tobytes(),
        pa.compress(byte_planes, "zstd", asbytes=True),
    )


def _decompress_histogram(packed: tuple[tuple[int, ...], bytes, bytes]) -> np.ndarray:
    shape, nonzero_mask, byte_planes = packed
    indices = np.flatnonzero(
        np.unpackbits(np.frombuffer(nonzero_mask, np.uint8)).view(bool)
    )
    values = np.frombuffer(
        pa.decompress(byte_planes, 8 * len(indices), "zstd", asbytes=True), np.uint8
    )
    sums = np.zeros(shape)
    sums.put(indices, np.frombuffer(values.reshape(8, -1).T.tobytes()))
    return sums
