"""Lattice-based segmentation of words into subword pieces, implemented in pure Spark SQL.

Every substring up to the maximum piece length is joined to the piece table. The matches are the
edges of the word's lattice, and Viterbi decoding folds over them in order of end position.

A unigram model selects the path with the highest total score. BPE scores only rank merges, so BPE
paths are scored by their transitions instead: one piece may follow another unless a merge across
their boundary would have been applied first. Exactly one path has no invalid transition, and it
matches the output of standard pairwise merging.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    exists,
    expr,
    get,
    isnull,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from leadrank.llm.piece_model import PieceModel

WORD_BYTES_PER_PARTITION = 25_000
PARTITIONS_PER_TASK = 16
# Partitions are sized so that their lattices fit in memory, which avoids sorting the edges twice.
LATTICE_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536"
}


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``ids``, packed as ``id_type`` bytes, to materialized ``word_no`` and ``word`` rows."""
    total_bytes = words.agg(F.sum(octet_length("word"))).first()[0] or 0
    parallelism = words.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(total_bytes / WORD_BYTES_PER_PARTITION), parallelism)
    repartitioned = words.repartition(num_partitions, "word_no")
    edges = sort_array(collect_list("edge")).alias("edges")
    paths = (
        _build_lattice_edges(repartitioned, model)
        .groupBy("word_no")
        .agg(edges)
        .withColumn("spans", transform("edges", _span))
        .select("word_no", _best_path(model).alias("ids"))
    )
    segmented = repartitioned.hint("shuffle_hash").join(paths, "word_no")
    return segmented.coalesce(
        max(num_partitions // PARTITIONS_PER_TASK, 4 * parallelism)
    )


def _build_lattice_edges(words: DataFrame, model: PieceModel) -> DataFrame:
    """Join substrings to pieces, keeping out-of-vocabulary characters as ``unknown``."""
    pieces = words.sparkSession.createDataFrame(model.pieces).withColumns(
        {name: col(name).cast("array<float>") for name in ("head", "tail")}
    )
    score = coalesce("score", lit(model.unknown_score)).cast("float").alias("score")
    unknown = when(isnull("ids"), col("piece")).alias("unknown")
    edge = struct("stop", "start", score, "ids", "head", "tail", unknown)
    return (
        words.selectExpr("word_no", "split(word, '') AS letters")
        .selectExpr("word_no", "letters", "explode(sequence(1, size(letters))) AS stop")
        .withColumn("reach", least("stop", lit(model.longest_piece)))
        .withColumn(
            "recent", expr("concat_ws('', slice(letters, stop - reach + 1, reach))")
        )
        .selectExpr(
            "word_no", "stop", "recent", "explode(sequence(reach, 1, -1)) AS size"
        )
        .selectExpr(
            "word_no",
            "stop",
            "stop - size AS start",
            "substring(recent, -size) AS piece",
        )
        .join(broadcast(pieces), "piece", "left")
        .where("ids IS NOT NULL OR stop - start = 1")
        .select("word_no", edge.alias("edge"))
    )


def _span(edge: Column, number: Column) -> Column:
    """Return a struct of the edge's index and the fields that the Viterbi fold reads most often."""
    fields = [edge[name].alias(name) for name in ("start", "stop", "score")]
    return struct(number.alias("number"), *fields)


def _best_path(model: PieceModel) -> Column:
    """Run Viterbi decoding over ``spans`` and return the token ids of the best complete path.

    The state holds the best path to each of the last few positions, most recent first: its last
    edge, its ids and, for a unigram model, its total score.
    """

    def viterbi_step(state: Column, span: Column) -> Column:
        is_new_stop = state.stop < span.stop
        lookback = state.stop - span.start
        ids = concat(get(state.ids, lookback), _ids(get("edges", span.number), model))
        candidate = {"last_edges": span.number, "ids": ids}
        if model.merges_pairs:
            # Some piece must end here, so the last candidate, a single character, needs no check.
            skip_check = (span.stop - span.start == 1) | (span.start == 0)
            is_best = is_new_stop & (
                skip_check | _may_follow(get(state.last_edges, lookback), span)
            )
        else:
            candidate["totals"] = get(state.totals, lookback) + span.score
            is_best = is_new_stop | (candidate["totals"] > state.totals[0])

        def update_field(name: str) -> Column:
            trimmed = F.slice(
                state[name], when(is_new_stop, 1).otherwise(2), model.longest_piece
            )
            history = when(
                is_new_stop & (span.stop <= model.longest_piece), state[name]
            )
            return array_prepend(history.otherwise(trimmed), candidate[name]).alias(
                name
            )

        next_state = struct(span.stop.alias("stop"), *map(update_field, candidate))
        return when(is_best, next_state).otherwise(state)

    totals_sql = "" if model.merges_pairs else ", array(0D) AS totals"
    initial_state = expr(
        f"struct(0 AS stop, array(0) AS last_edges, array(X'') AS ids{totals_sql})"
    )
    return aggregate("spans", initial_state, viterbi_step, lambda state: state.ids[0])


def _may_follow(left_index: Column, right: Column) -> Column:
    """Check that BPE would not merge across the boundary of edge ``left_index`` and ``right``.

    A competing piece forms if its merge is applied before other merges consume its parts. Such
    pieces sort between the two edges. Ties go to the leftmost merge. A piece that starts before
    the left edge has no ``tail`` score to compare against.
    """
    tail = get("edges", left_index)["tail"]
    head = get("edges", right.number)["head"]
    has_competing_merge = exists(
        F.slice("spans", left_index + 2, right.number - left_index - 1),
        lambda span: (
            (span.stop > right.start)
            & (span.start < right.start)
            & (span.score > get(tail, right.start - span.start - 1)).eqNullSafe(True)
            & (span.score >= get(head, span.stop - right.start - 1))
        ),
    )
    return ~has_competing_merge


def _ids(edge: Column, model: PieceModel) -> Column:
    """Return a piece's token id, or the byte-fallback ids of an unknown character."""
    byte_id_table = lit(model.byte_ids.tobytes())
    id_width = model.byte_ids.itemsize

    def append_byte_id(ids: Column, hex_byte: Column) -> Column:
        value = conv(hex_byte, 16, 10).cast("int")
        return concat(ids, substring(byte_id_table, id_width * value + 1, id_width))

    hex_bytes = regexp_extract_all(F.hex(edge.unknown), lit(".."), 0)
    return coalesce(edge.ids, aggregate(hex_bytes, lit(b""), append_byte_id))
