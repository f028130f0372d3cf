"""Exact Jaccard self-join on word n-grams using vertical partitioning (Rong et al., 2017).

Shingles (word n-grams) are range-partitioned into fragments by their 64-bit hash. All sets use
the same range boundaries, so each fragment can compute overlaps independently:

1. Count the shingles exclusive to each set per fragment. The totals prune most sets.
2. Generate candidate pairs from the remaining sets' rarest shingles (prefix and position filters).
3. Compute each candidate pair's overlap per fragment, and check the sum against the threshold.

Identical sets are deduplicated, and pairs that are already connected are not compared.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    row_number,
    size,
    struct,
    xxhash64,
)

from leadrank.llm.batches import (
    Words,
    distinct_per_list,
    hash_strings,
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_batches,
    unnest,
    sanitize_text,
)
from leadrank.llm.components import link_buckets, join_pair_nodes
from leadrank.llm.steps import HotKeys, stager_for_row_count, stored_steps
from leadrank.sources.folders import Stager, stage

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SHINGLES_PER_FRAGMENT = 2_500_000
MIN_FRAGMENT_BITS = 6
# Candidates are verified in fewer, wider fragments because each fragment adds a row per pair.
PAIR_FRAGMENT_BITS = 2
POSTINGS_PER_ROW = 8


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    Each text is ASCII-lowercased, split on ASCII whitespace and converted to a set of shingles of
    ``words`` words; a shorter text yields one shingle. Two sets match if their Jaccard similarity
    is at least ``percent`` percent. ``component_id`` is the smallest ``doc_id`` in the connected
    component.

    Null texts and texts without words have an empty set and never match. Rows with a null id are
    matched normally, and duplicate rows are preserved. Empty input returns no rows.
    """
    return _components(docs, words, percent).drop("text_hash")


def drop_similar_documents(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Drop near-duplicates, keeping the full rows with the smallest ``doc_id`` per component."""
    canonical_docs = _components(docs, words, percent).where("doc_id <=> component_id")
    keys = canonical_docs.select(struct("doc_id", "text_hash").alias("key"))
    rows = docs.select(struct("*").alias("row"), struct(*_row_key()).alias("key"))
    return rows.join(keys, "key", "semi").select("row.*")


def shingle_sets(
    texts: pa.Array, words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts' sorted sets of shingle hashes, their offsets, and a hash of each set."""
    tokens = Words.of(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    hashes = hash_strings(tokens.vocabulary)[tokens.codes]
    lengths = np.diff(tokens.offsets)
    # Zero-pad each text so that shingles do not cross document boundaries.
    padded = np.insert(hashes, tokens.offsets[1:].repeat(words), 0)
    rolling_hashes = np.zeros(len(padded) - words + 1, np.uint64)
    for step in range(words):
        rolling_hashes *= HASH_MULTIPLIER
        rolling_hashes ^= rolling_hashes >> 29
        rolling_hashes += padded[step : step + len(rolling_hashes)]
    counts = np.where(lengths > 0, (lengths - words + 1).clip(1), 0)
    offsets = lengths_to_offsets(counts)
    shifts = tokens.offsets[:-1] + words * np.arange(len(texts)) - offsets[:-1]
    starts = np.arange(offsets[-1]) + shifts.repeat(counts)
    shingles, offsets = distinct_per_list(rolling_hashes[starts], offsets)
    nodes = [
        xxhash.xxh3_64_intdigest(shingles[start:stop])
        for start, stop in pairwise(offsets)
    ]
    return shingles, offsets, np.array(nodes, np.uint64).view(np.int64)


def _row_key() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def _components(docs: DataFrame, words: int, percent: int) -> DataFrame:
    if words < 1 or not 0 < percent <= 100:
        raise ValueError("words must be positive, and percent within 1 to 100")
    texts = docs.select(*_row_key(), sanitize_text().alias("text"))
    with stored_steps(docs.sparkSession) as store:
        rows = store(_summarise_shingle_sets(texts, words))
        first_doc = F.min(struct(isnull("doc_id"), "doc_id", "text_hash")).alias(
            "first"
        )
        sets = store(
            rows.groupBy("node", "size").agg(first_doc, count("*").alias("copies"))
        )
        row_count, shingle_count = (
            sets.agg(F.sum("copies"), F.sum("size")).fillna(0).first()
        )
        store_sets = stager_for_row_count(row_count, store)
        joined = sets.join(
            _count_exclusive_shingles(texts, words, shingle_count), "node", "left"
        )
        can_meet_threshold = (
            f"size > 0 AND 100 * (size - nvl(private, 0)) >= {percent} * size"
        )
        candidates = store_sets(joined.where(can_meet_threshold))
        posting_count = candidates.agg(F.sum("size")).first()[0] or 0
        store_postings = stager_for_row_count(posting_count // POSTINGS_PER_ROW, store)
        segments = store_postings(_shingles_by_fragment(texts, candidates, words))
        prefix_index = store_postings(
            _build_prefix_index(segments, posting_count, percent, store_postings)
        )
        verify = partial(_filter_by_overlap, segments=segments, percent=percent)
        components = link_buckets(prefix_index, _passes_size_filter, verify, store)
        return stager_for_row_count(row_count, stage)(
            _assign_component_ids(rows, row_count, sets, components, store_sets)
        )


def _summarise_shingle_sets(texts: DataFrame, words: int) -> DataFrame:
    """Replace each text with its shingle set's hash (``node``) and ``size``."""

    def summarise_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            _, offsets, nodes = shingle_sets(batch["text"], words)
            summary = batch.drop_columns("text").append_column("node", nodes)
            yield summary.append_column("size", np.diff(offsets).astype(np.int64))

    return texts.mapInArrow(
        summarise_batches, "doc_id long, text_hash long, node long, size long"
    )


def _count_exclusive_shingles(
    texts: DataFrame, words: int, shingle_count: int
) -> DataFrame:
    """Return a lower bound (``private``) on the number of shingles exclusive to each ``node``.

    Each fragment compares only the 32 hash bits after the fragment id. Collisions can only lower
    a count, which is safe. Each batch emits a shingle only for its minimum and maximum node, so
    passages shared by many documents do not cause partition skew.
    """
    fragment_bits = max(
        MIN_FRAGMENT_BITS, (shingle_count // SHINGLES_PER_FRAGMENT).bit_length()
    )

    def partition_shingles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, offsets, nodes = shingle_sets(batch["text"], words)
            keys, min_nodes, max_nodes = _min_max_by_key(
                shingles >> 32 - fragment_bits,
                nodes[offsets_to_parent_indices(offsets)],
            )
            emit_mask = np.column_stack(
                [np.ones(len(keys), bool), min_nodes != max_nodes]
            )
            keys = keys.repeat(emit_mask.sum(axis=1))
            key_nodes = np.column_stack([min_nodes, max_nodes])[emit_mask]
            bounds = _run_bounds(keys >> 32)
            yield pa.record_batch(
                {
                    "fragment": (keys[bounds[:-1]] >> 32).astype(np.int32),
                    "keys": pa.ListArray.from_arrays(bounds, keys.astype(np.int32)),
                    "holders": pa.ListArray.from_arrays(bounds, key_nodes),
                }
            )

    def count_exclusive(fragment: pa.Table) -> pa.Table:
        keys, key_nodes = (
            unnest(fragment[name].combine_chunks())[0] for name in ("keys", "holders")
        )
        _, min_nodes, max_nodes = _min_max_by_key(keys, key_nodes)
        nodes, exclusive_counts = np.unique(
            min_nodes[min_nodes == max_nodes], return_counts=True
        )
        return pa.table({"node": nodes, "private": exclusive_counts})

    return (
        texts.select("text")
        .mapInArrow(
            partition_shingles, "fragment int, keys array<int>, holders array<long>"
        )
        .repartitionById(1 << fragment_bits, "fragment")
        .groupBy("fragment")
        .applyInArrow(count_exclusive, "node long, private long")
        .groupBy("node")
        .agg(F.sum("private").alias("private"))
    )


def _min_max_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys with the minimum and maximum value for each."""
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    starts = _run_bounds(keys)[:-1]
    return (
        keys[starts],
        np.minimum.reduceat(values, starts),
        np.maximum.reduceat(values, starts),
    )


def _run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _shingles_by_fragment(texts: DataFrame, sets: DataFrame, words: int) -> DataFrame:
    """Return each set's ``shingles`` per ``fragment``, recomputed from its first document."""

    def split_into_fragments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, offsets, nodes = shingle_sets(batch["text"], words)
            doc_indices = offsets_to_parent_indices(offsets)
            fragments = shingles >> 64 - PAIR_FRAGMENT_BITS
            bounds = _run_bounds(
                doc_indices << PAIR_FRAGMENT_BITS | fragments.view(np.int64)
            )
            yield pa.record_batch(
                {
                    "node": nodes[doc_indices[bounds[:-1]]],
                    "size": np.diff(offsets).astype(np.int64)[doc_indices[bounds[:-1]]],
                    "fragment": fragments[bounds[:-1]].astype(np.int32),
                    "shingles": pa.ListArray.from_arrays(
                        bounds, shingles.view(np.int64)
                    ),
                }
            )

    first_doc_keys = sets.select(struct("first.doc_id", "first.text_hash").alias("key"))
    return (
        texts.select(struct("doc_id", "text_hash").alias("key"), "text")
        .join(first_doc_keys.hint("shuffle_hash"), "key", "semi")
        .dropDuplicates(["key"])
        .mapInArrow(
            split_into_fragments,
            "node long, size long, fragment int, shingles array<long>",
        )
    )


def _build_prefix_index(
    segments: DataFrame, posting_count: int, percent: int, store: Stager
) -> DataFrame:
    """Index each set by every shingle that could be the rarest one it shares with a match.

    ``rest`` counts that shingle and the set's more frequent ones. It is an upper bound on the
    overlap, so a matching set has at most ``reach`` shingles (Xiao et al., 2008).
    """
    postings = segments.select(explode("shingles").alias("bucket"), "node", "size")
    bucket_aggs = [count("*").alias("holders"), F.min("size").alias("smallest")]
    shared = store(postings.groupBy("bucket").agg(*bucket_aggs).where("holders > 1"))
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "bucket")
    return (
        HotKeys.among(shared, "bucket", col("holders"), posting_count)
        .join(postings, shared.hint("shuffle_hash"), ["bucket"])
        .withColumn("rest", row_number().over(frequency_window).cast("long"))
        .withColumn("reach", expr(f"rest * {100 + percent} div {percent} - size"))
        .where(f"100 * rest >= {percent} * size AND reach >= smallest")
        .selectExpr(
            "bucket", "node", "reach / size AS weight", "struct(size, reach) AS traits"
        )
    )


def _passes_size_filter(one: Column, other: Column) -> Column:
    return (one["size"] <= other["reach"]) & (other["size"] <= one["reach"])


def _filter_by_overlap(
    pairs: DataFrame, segments: DataFrame, percent: int
) -> DataFrame:
    """Keep the pairs whose overlap, summed across fragments, meets the Jaccard threshold."""
    return (
        join_pair_nodes(pairs, segments, shared=["fragment"])
        .groupBy("a", "b", (col("a_size") + col("b_size")).alias("sizes"))
        .agg(F.sum(size(array_intersect("a_shingles", "b_shingles"))).alias("overlap"))
        .where(f"100 * overlap >= {percent} * (sizes - overlap)")
        .select("a", "b")
    )


def _assign_component_ids(
    rows: DataFrame,
    row_count: int,
    sets: DataFrame,
    components: DataFrame,
    store: Stager,
) -> DataFrame:
    """Set each row's ``component_id`` to the smallest ``doc_id`` in its component."""
    joined = sets.where("size > 0").join(components, "node", "left")
    membership = store(
        joined.selectExpr("node", "nvl(component, node) AS component", "first.doc_id")
    )
    min_doc_ids = membership.groupBy("component").agg(F.min("doc_id").alias("name"))
    labelled = HotKeys.find(components, "component").join(
        membership, min_doc_ids, ["component"]
    )
    return (
        HotKeys.among(sets, "node", col("copies"), row_count)
        .join(rows, labelled.select("node", "name"), ["node"], "left")
        .selectExpr(
            "doc_id", "text_hash", "size n_shingles", "nvl(name, doc_id) component_id"
        )
    )
