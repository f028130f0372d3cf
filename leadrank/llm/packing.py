"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Documents are split into chunks no longer than the context window. Chunks of equal length are
interchangeable, so packing is planned from a length histogram with at most ``window`` entries,
regardless of corpus size. Spark then ranks the chunks of each length and joins them to their slots.

Token ids are stored as binary strings of little-endian unsigned 32-bit integers.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    inline,
    least,
    lit,
    pmod,
    repeat,
    row_number,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from leadrank.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_batches,
    bytes_to_strings,
    unnest,
    sanitize_text,
)
from leadrank.llm.tokens import TextEncoder
from leadrank.session import get_shuffle_partitions
from leadrank.sources.folders import stage

ID_BYTES = 4
PIECE_FIELDS = "doc_id long, start long, length long, doc_tokens long, ids binary"
SLOT_FIELDS = ("length", "first_rank", "pieces", "per_sequence", "base", "stride")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 2048,
    end_id: int = 1,
    max_slack: int = 8,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and assign every token to exactly one sequence.

    Returns one row per chunk: ``doc_id``, ``start`` in its document, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` and ``ids``. Sequences are numbered from 0 and have no gaps. Chunks
    that cannot fill a window to within ``max_slack`` tokens are concatenated instead, and split
    again at window boundaries.

    Null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates and
    rows with a null ``doc_id``. Empty input returns no rows.
    """
    chunks = stage(_cut(docs, Path(tokenizer_path).read_text("utf-8"), window, end_id))
    histogram = dict(chunks.groupBy("length").count().collect())
    slots = docs.sparkSession.createDataFrame(_slots(histogram, window, max_slack))
    position_sql = (
        "base + turn div per_sequence * stride + turn % per_sequence * length"
    )
    positioned_chunks = (
        _rank_within_length(chunks)
        .join(F.broadcast(slots), "length")
        .withColumn("turn", col("rank") - col("first_rank"))
        .where("turn >= 0 AND turn < pieces")
        .withColumn("position", expr(position_sql))
    )
    return _split_at_window_boundaries(positioned_chunks, window)


def assemble_sequences(
    chunks: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Merge packed chunks into ``sequence_id``, ``doc_ids``, ``offsets``, ``tokens`` and ``ids``.

    Each sequence is padded to ``window`` unless its token count is a power of two.
    """
    tokens = col("tokens")
    pad_length = when(bit_count(tokens) == 1, 0).otherwise(window - tokens).cast("int")
    padding = unhex(repeat(lit(pad_id.to_bytes(ID_BYTES, "little").hex()), pad_length))
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        chunks.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("tokens"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            tokens,
            concat(expr("reduce(parts.ids, X'', (a, b) -> a || b)"), padding).alias(
                "ids"
            ),
        )
    )


def plan_windows(
    histogram: Mapping[int, int], window: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (multisets of chunk lengths) with the number of windows using each.

    Each pattern starts with the longest remaining chunk and repeats until too few chunks of one of
    its lengths remain, so the cost depends on ``window`` rather than the number of chunks.
    """
    remaining = np.zeros(window + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        longest = int(np.flatnonzero(remaining)[-1])
        remaining[longest] -= 1
        pattern = solve_subset_sum(remaining, window - longest) + Counter([longest])
        remaining[longest] += 1
        repeats = min(
            int(remaining[length]) // count for length, count in pattern.items()
        )
        remaining[list(pattern)] -= repeats * np.array(list(pattern.values()))
        yield pattern, repeats


def solve_subset_sum(available: np.ndarray, capacity: int) -> Counter:
    """Return the chunk counts per length that best fill ``capacity`` without exceeding it.

    Bit s of ``reachable`` is set if some subset sums to s. Equal lengths are added in groups of 1,
    2, 4 and so on (binary splitting), longest first to save short chunks for filling later gaps.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in np.flatnonzero(available[: capacity + 1])[::-1].tolist():
        remaining = min(int(available[length]), capacity // length)
        group_size = 1
        while remaining:
            count = min(group_size, remaining)
            history.append((length, count, reachable))
            reachable |= (reachable << length * count) & capacity_mask
            remaining = remaining - count
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, count, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += count
            total -= length * count
    return selected


def _cut(
    docs: DataFrame, tokenizer_definition: str, window: int, end_id: int
) -> DataFrame:
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_definition}
    )

    def tokenize_and_chunk(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Cache the encoder in the broadcast value, which each worker reuses across tasks.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TextEncoder(broadcast.value["definition"])
        encoder = broadcast.value["encoder"]
        for batch in split_batches(batches):
            ids, offsets = unnest(encoder.encode(batch["text"]))
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            token_counts = np.diff(offsets).astype(np.int64) + 1
            chunk_offsets = lengths_to_offsets(-(-token_counts // window))
            doc_indices = offsets_to_parent_indices(chunk_offsets)
            starts = (np.arange(len(doc_indices)) - chunk_offsets[doc_indices]) * window
            lengths = np.minimum(token_counts[doc_indices] - starts, window)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": token_counts[doc_indices],
                    "ids": bytes_to_strings(
                        ids, ID_BYTES * lengths_to_offsets(lengths), pa.binary()
                    ),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(tokenize_and_chunk, PIECE_FIELDS)


def _slots(histogram: Mapping[int, int], window: int, max_slack: int) -> pa.Table:
    """Build a lookup table from chunk length and rank range to global token positions."""

    def get_stride(pattern: Counter) -> int:
        token_count = sum(pattern.elements())
        return window if window - token_count <= max_slack else token_count

    rows, ranks, position = [], Counter(), 0
    for pattern, repeats in sorted(
        plan_windows(histogram, window), key=lambda p: -get_stride(p[0])
    ):
        base, stride = position, get_stride(pattern)
        for length, count in sorted(pattern.items(), reverse=True):
            rows.append((length, ranks[length], count * repeats, count, base, stride))
            ranks[length] += count * repeats
            base += count * length
        position += repeats * stride
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(SLOT_FIELDS)).T), SLOT_FIELDS
    )


def _rank_within_length(chunks: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each chunk length, sharding every length to avoid skew."""
    keys = ["length", "shard"]
    shard_count = get_shuffle_partitions(chunks.sparkSession)
    sharded = chunks.withColumn(
        "shard", pmod(xxhash64("doc_id", "start"), lit(shard_count))
    )
    shard_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    offsets = sharded.groupBy(keys).count().select(*keys, shard_offset.alias("earlier"))
    rank_in_shard = row_number().over(
        Window.partitionBy(keys).orderBy("doc_id", "start", "ids")
    )
    joined = sharded.join(offsets.hint("shuffle_hash"), keys)
    return joined.withColumn("rank", col("earlier") + rank_in_shard - 1)


def _split_at_window_boundaries(chunks: DataFrame, window: int) -> DataFrame:
    head_length = least("length", window - col("position") % window)
    head = struct(lit(0).cast("long").alias("skip"), head_length.alias("size"))
    tail = struct(
        head_length.alias("skip"), (col("length") - head_length).alias("size")
    )
    parts = chunks.select("*", inline(array(head, tail))).where("size > 0")
    return parts.selectExpr(
        "doc_id",
        "start + skip AS start",
        "size AS length",
        "doc_tokens",
        f"(position + skip) div {window} AS sequence_id",
        f"(position + skip) % {window} AS offset",
        f"substring(ids, {ID_BYTES} * skip + 1, {ID_BYTES} * size) AS ids",
    )
