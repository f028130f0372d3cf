"""Corpus-wide deduplication of exact and near-duplicate lines, using only Spark SQL.

Each line is normalised to its lowercased words. Two lines match if their edit similarity meets a
threshold. An edit affects only the n-grams that overlap it, so similar lines must share a minimum
number of n-grams, and an equi-join on each line's rarest n-grams has no false negatives (Xiao et
al., 2008). The first occurrence in each connected component is kept.
"""

import math
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    decode,
    desc,
    explode,
    expr,
    first,
    floor,
    get,
    greatest,
    instr,
    isnull,
    lead,
    least,
    length,
    levenshtein,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from leadrank.llm.components import SketchFilter, link_buckets, join_pair_nodes
from leadrank.llm.steps import HotKeys, stager_for_row_count, stored_steps
from leadrank.sources.folders import Stager, stage

# Letters, digits and combining marks.
WORD = r"[\p{LD}\p{M}]+"
MAX_NGRAM_SIZE = 4
# Count n-grams in multiple passes on large inputs to limit peak disk usage.
GRAMS_PER_PASS = 20_000_000
MAX_PASSES = 4
NGRAMS_PER_ROW = 8
SKETCH_LONGS = 8
LONG_LINE_WORDS = 1000
MIN_ANCHOR_LENGTH = 2
# Words are encoded as code points outside the Basic Multilingual Plane.
FIRST_SYMBOL, SYMBOLS = 0x10000, 0x100000


def remove_repeated_lines(docs: DataFrame, *, percent: int = 80) -> DataFrame:
    """Return ``document`` (each row as a struct with deduplicated ``text``) and ``removed_lines``.

    Text is split on line feeds. Two lines match if their word-level edit distance is at most
    ``100 - percent`` percent of the longer line's length. Each component keeps its first
    occurrence, ordered by ``doc_id`` (nulls last) and then line number.

    Lines without letters or digits are always kept, and null text stays null. Rows with the same id
    and text count as one document and get the same output. Empty input returns no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be within 1 to 100")
    rows = docs.select(struct("*").alias("document"), _document_key().alias("owner"))
    with stored_steps(docs.sparkSession) as store:
        lines = distinct_lines(docs, store)
        line_count, word_count = (
            lines.agg(count("*"), F.sum("length")).fillna(0).first()
        )
        ngram_size = _ngram_size(percent)
        ngram_count = word_count + (ngram_size - 1) * line_count
        store_ngrams = stager_for_row_count(ngram_count // NGRAMS_PER_ROW, store)
        with stored_steps(docs.sparkSession) as store_temp:
            shared = _find_shared_ngrams(lines, ngram_size, ngram_count, store_temp)
            store_prefixes = stager_for_row_count(
                ngram_count // NGRAMS_PER_ROW, store_temp
            )
            prefix_index = store_prefixes(_build_prefix_index(shared, lines, percent))
            pruned_index = store_ngrams(
                _drop_redundant_buckets(prefix_index, store_prefixes)
            )
        candidates = lines.join(
            pruned_index.select("node").distinct().hint("shuffle_hash"), "node", "semi"
        )
        texts = stager_for_row_count(line_count, store)(
            candidates.select("node", _encode_words_as_chars("words").alias("text"))
        )
        components = link_buckets(
            pruned_index,
            partial(_is_candidate_pair, percent=percent),
            partial(_similar, texts=texts, percent=percent),
            store,
            SketchFilter(
                partial(_build_sketches, lines=lines),
                partial(_must_compare, percent=percent),
            ),
        )
        retained_lines = stager_for_row_count(line_count, stage)(
            _first_occurrences(lines, components)
        )
    return _rebuild_documents(
        rows.join(retained_lines.hint("shuffle_hash"), "owner", "left")
    )


def distinct_lines(docs: DataFrame, store: Stager = stage) -> DataFrame:
    """Materialise one row per normalised line with its hash (``node``), ``copies`` and ``first``.

    ``words`` holds the word hashes and ``length`` their count. Each hash flips a bit of ``parity``.
    """
    lines = docs.select(_document_key().alias("owner"), posexplode(split("text", "\n")))
    tokenized = lines.select(
        "owner", col("pos").alias("line_no"), _words("col").alias("words")
    )
    hashed = tokenized.selectExpr(
        "xxhash64(words) AS node",
        "transform(words, word -> hash(word)) AS words",
        "struct(owner, line_no) AS place",
    )
    distinct = hashed.groupBy("node").agg(
        first("words").alias("words"),
        count("*").alias("copies"),
        F.min("place").alias("first"),
    )
    parity = (
        "reduce(words, 0L, (bits, word) -> bits ^ shiftleft(1L, word & 63)) AS parity"
    )
    return store(
        distinct.selectExpr("*", "size(words) AS length", parity).where("length > 0")
    )


def _document_key() -> Column:
    """Build a sortable document key that handles null and duplicate ids."""
    is_null_id = isnull("doc_id").alias("nameless")
    return struct(is_null_id, "doc_id", xxhash64("text").alias("text_hash"))


def _words(line: Column | str) -> Column:
    return regexp_extract_all(lower(line), lit(WORD), 0)


def _ngram_size(percent: int) -> int:
    """Return an n-gram size small enough that the allowed edits cannot affect every n-gram."""
    return min(MAX_NGRAM_SIZE, 99 // max(100 - percent, 1))


def _find_shared_ngrams(
    lines: DataFrame, size: int, ngram_count: int, store: Stager
) -> DataFrame:
    """Return occurrences of repeated n-grams: hash (``bucket``), frequency (``uses``) and ``node``.

    Lines are padded at both ends, so each has ``length + size - 1`` n-grams.
    """
    ngram_sql = ", ".join(f"nvl(get(words, start + {step}), 0)" for step in range(size))
    starts = lines.selectExpr(
        "*", f"explode(sequence({1 - size}, length - 1)) AS start"
    )
    ngrams = starts.selectExpr(f"xxhash64({ngram_sql}) AS bucket", "node")
    pass_count = min(ngram_count // GRAMS_PER_PASS + 1, MAX_PASSES)
    ngrams_per_pass = math.ceil(ngram_count / pass_count)
    store = stager_for_row_count(ngrams_per_pass // NGRAMS_PER_ROW, store)

    def find_shared_in_pass(pass_index: int) -> DataFrame:
        shard = ngrams.where(pmod("bucket", lit(pass_count)) == pass_index)
        shared = store(
            shard.groupBy("bucket").agg(count("*").alias("uses")).where("uses > 1")
        )
        hot_keys = HotKeys.among(shared, "bucket", col("uses"), ngrams_per_pass)
        return store(hot_keys.join(shard, shared.hint("shuffle_hash"), ["bucket"]))

    return reduce(DataFrame.union, map(find_shared_in_pass, range(pass_count)))


def _build_prefix_index(shared: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """Index each line by every n-gram that could be the rarest one it shares with a match.

    ``rest`` counts the occurrences of that n-gram and more frequent ones, which bounds the overlap.
    ``rarer`` is the line's next bucket, or the line's own ``node`` for its last bucket.
    """
    ngram_size = _ngram_size(percent)
    frequency_window = Window.partitionBy("node").orderBy(desc("uses"), "bucket")
    line_stats = lines.select("node", col("copies").alias("weight"), "length", "parity")
    return (
        shared.join(line_stats.hint("shuffle_hash"), "node")
        .withColumn("rest", row_number().over(frequency_window))
        .withColumn("rarer", coalesce(lead("bucket").over(frequency_window), "node"))
        .where(
            f"100L * (rest - {ngram_size - 1}) >= {100 - ngram_size * (100 - percent)}L * length"
        )
        .where("rarer != bucket")
        .selectExpr(
            "bucket", "node", "weight", "struct(length, parity, rest, rarer) AS traits"
        )
    )


def _drop_redundant_buckets(prefix_index: DataFrame, store: Stager) -> DataFrame:
    """Drop buckets whose members all share the same next (rarer) bucket."""
    bucket_stats = prefix_index.groupBy("bucket").agg(
        count("*").alias("size"),
        expr("min(traits.rarer) < max(traits.rarer) AS is_needed"),
    )
    required_buckets = store(bucket_stats.where("is_needed"))
    hot_keys = HotKeys.among(
        required_buckets, "bucket", col("size"), prefix_index.count()
    )
    return hot_keys.join(
        prefix_index, required_buckets.select("bucket").hint("shuffle_hash"), ["bucket"]
    )


def _is_candidate_pair(one: Column, other: Column, percent: int) -> Column:
    """Apply length, parity and n-gram count filters, each a lower bound on the edit distance."""
    (max_length, length_diff, max_edits), ngram_size = _edit_distance_bounds(
        one, other, percent
    ), _ngram_size(percent)
    return (
        (length_diff <= max_edits)
        & (
            bit_count(one["parity"].bitwiseXOR(other["parity"]))
            <= 2 * max_edits - length_diff
        )
        & (
            max_length + ngram_size - 1 - least(one["rest"], other["rest"])
            <= ngram_size * max_edits
        )
    )


def _edit_distance_bounds(
    one: Column, other: Column, percent: int
) -> tuple[Column, Column, Column]:
    """Return the longer line's length, the length difference, and the maximum edits allowed."""
    lengths = one["length"].cast("long"), other["length"].cast("long")
    max_length = greatest(*lengths)
    return (
        max_length,
        max_length - least(*lengths),
        floor(max_length * (100 - percent) / 100),
    )


def _build_sketches(nodes: DataFrame, lines: DataFrame) -> DataFrame:
    """Build a wide parity sketch per line, hashing each occurrence of a word to a bit to flip."""
    selected_lines = lines.join(nodes.hint("shuffle_hash"), "node", "semi")
    counts = (
        selected_lines.select("node", explode("words").alias("word"))
        .groupBy("node", "word")
        .count()
    )
    occurrences = counts.selectExpr(
        "node", "word", "explode(sequence(1, count)) AS use_no"
    )
    bits = occurrences.selectExpr(
        "node", f"pmod(hash(word, use_no), {64 * SKETCH_LONGS}) AS bit"
    )
    parts = [
        expr(
            f"bit_xor(if(bit >> 6 = {part}, shiftleft(1L, bit & 63), 0)) AS part{part}"
        )
        for part in range(SKETCH_LONGS)
    ]
    return bits.groupBy("node").agg(struct(parts).alias("sketch"))


def _must_compare(one: Column, other: Column, percent: int) -> Column:
    """Filter out pairs that share their next (rarer) bucket or differ in too many words.

    A substitution flips at most two bits of a sketch, and an insertion or deletion flips one.
    """
    _, length_diff, max_edits = _edit_distance_bounds(one, other, percent)
    parts = [f"part{part}" for part in range(SKETCH_LONGS)]
    hamming_distance = sum(
        bit_count(one["sketch"][n].bitwiseXOR(other["sketch"][n])) for n in parts
    )
    return (
        (one["rarer"] != other["rarer"])
        & (length_diff <= max_edits)
        & (hamming_distance <= 2 * max_edits - length_diff)
    )


def _encode_words_as_chars(words: Column | str) -> Column:
    """Encode each word hash as one character, so Levenshtein distance counts word-level edits."""

    def to_hex_code_point(word: Column) -> Column:
        return lpad(F.hex(FIRST_SYMBOL + pmod(word, lit(SYMBOLS))), 8, "0")

    return decode(unhex(concat_ws("", transform(words, to_hex_code_point))), "UTF-32")


def _similar(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs within the allowed edit distance.

    The anchored edit distance is an upper bound on the exact distance and much cheaper to compute,
    which lets long, similar lines skip the quadratic comparison.
    """
    max_edits = (
        f"int(greatest(length(a_text), length(b_text)) * {100 - percent}L div 100)"
    )
    anchored_match = _anchored_edit_distance(col("a_text"), col("b_text")) <= expr(
        max_edits
    )
    levenshtein_match = expr(f"levenshtein(a_text, b_text, {max_edits}) >= 0")
    is_similar = (
        (length("a_text") > LONG_LINE_WORDS) & anchored_match
    ) | levenshtein_match
    return join_pair_nodes(pairs, texts).where(is_similar).select("a", "b")


def _anchored_edit_distance(one: Column, other: Column) -> Column:
    """Match chunks of ``one`` in ``other`` in order, and sum the edit distances of the gaps."""

    def make_state(
        size: Column, left_pos: Column, right_pos: Column, edits: Column
    ) -> Column:
        fields = {"size": size, "done": left_pos, "matched": right_pos, "steps": edits}
        return struct([value.alias(name) for name, value in fields.items()])

    def match_anchor(state: Column, start: Column) -> Column:
        def update_state(match_pos: Column) -> Column:
            left_gap = substr(one, state.done + 1, start - state.done)
            right_gap = substr(other, state.matched + 1, match_pos - 1)
            is_contiguous = (match_pos == 1) & (start == state.done)
            edits = state.steps + when(is_contiguous, 0).otherwise(
                levenshtein(left_gap, right_gap)
            )
            ends = start + state.size, state.matched + match_pos - 1 + state.size
            return when(match_pos > 0, make_state(state.size, *ends, edits)).otherwise(
                state
            )

        match_pos = instr(
            substr(other, state.matched + 1), substr(one, start + 1, state.size)
        )
        return transform(array(match_pos), update_state)[0]

    def add_suffix_distance(state: Column) -> Column:
        suffixes = substr(one, state.done + 1), substr(other, state.matched + 1)
        return state.steps + levenshtein(*suffixes)

    anchor_size = (MIN_ANCHOR_LENGTH + sqrt(length(one)) / 4).cast("int")
    starts = sequence(lit(0), length(one) - 1, anchor_size)
    return F.reduce(
        starts,
        make_state(anchor_size, lit(0), lit(0), lit(0)),
        match_anchor,
        add_suffix_distance,
    )


def _first_occurrences(lines: DataFrame, components: DataFrame) -> DataFrame:
    """Return, per document (``owner``), the line numbers that occur first in their component."""
    roots = components.selectExpr("component AS node", "component").distinct()
    joined = lines.join(components.union(roots).hint("shuffle_hash"), "node", "left")
    first_per_component = (
        joined.dropna(subset="component")
        .groupBy("component")
        .agg(expr("min(first) first"))
    )
    return (
        joined.where("component IS NULL")
        .select("first")
        .union(first_per_component.select("first"))
        .groupBy(col("first.owner").alias("owner"))
        .agg(collect_list("first.line_no").alias("firsts"))
    )


def _rebuild_documents(rows: DataFrame) -> DataFrame:
    lines = col("lines")
    non_word_indices = array_compact(
        transform(lines, lambda line, i: when(~line.rlike(WORD), i))
    )
    retained_indices = sort_array(concat(coalesce("firsts", array()), non_word_indices))
    text = array_join(transform("staying", lambda i: get(lines, i)), "\n")
    return (
        rows.withColumn("lines", split("document.text", "\n"))
        .withColumn("staying", retained_indices)
        .select(
            col("document").withField("text", text).alias("document"),
            zeroifnull(array_size(lines) - array_size("staying")).alias(
                "removed_lines"
            ),
        )
    )
