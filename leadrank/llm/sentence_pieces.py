"""Encode and decode a corpus with a SentencePiece model.

Each distinct word is segmented once, by ``piece_lattice``. The most frequent words are broadcast,
up to a size limit, which also removes the hot keys from the join used for the remaining words.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    lit,
    log2,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from leadrank.llm.batches import (
    Words,
    strings_to_bytes,
    hash_strings,
    offsets_to_parent_indices,
    find_sorted_indices,
    split_batches,
    sanitize_text,
)
from leadrank.llm.piece_lattice import LATTICE_SETTINGS, segment_words
from leadrank.llm.piece_model import PieceModel, PieceCodec
from leadrank.llm.steps import stored_steps
from leadrank.session import overridden
from leadrank.sources.folders import stage

MAX_COMMON_BYTES = 16 << 20
BYTES_PER_ENTRY = 16


@dataclass(frozen=True)
class CommonWords:
    """Broadcast lookup table of frequent words: (hashes, words, token ids), sorted by hash."""

    entries: Broadcast

    @classmethod
    def of(cls, lexicon: DataFrame, max_bytes: int) -> "CommonWords":
        """Bucket words by frequency and broadcast the top buckets that fit in ``max_bytes``."""
        bucket = floor(8 * log2("uses")).alias("band")
        size = F.sum(octet_length("word") + octet_length("ids") + BYTES_PER_ENTRY)
        buckets = sorted(lexicon.groupBy(bucket).agg(size).collect(), reverse=True)
        num_selected = (np.cumsum([size for _, size in buckets]) <= max_bytes).sum()
        is_common = (
            bucket >= buckets[num_selected - 1].band if num_selected else lit(False)
        )
        table = lexicon.where(is_common).select("word", "ids").toArrow()
        words, ids = (column.combine_chunks() for column in table.columns)
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        entries = hashes[order], words.take(order), ids.take(order)
        return cls(lexicon.sparkSession.sparkContext.broadcast(entries))

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, or null if it is not in the lookup table."""
        hashes, vocabulary, ids = self.entries.value
        indices = find_sorted_indices(hashes, hash_strings(words))
        indices = pa.array(indices, mask=indices < 0)
        return ids.take(
            pc.if_else(pc.equal(vocabulary.take(indices), words), indices, None)
        )


def encode_pieces(
    docs: DataFrame, model: PieceModel, max_common_bytes: int = MAX_COMMON_BYTES
) -> DataFrame:
    """Tokenize each row with ``model`` and return ``doc_id``, ``ids`` and ``lossless``.

    ``lossless`` is true if the ids decode back to the text, which fails only if the text contains
    the model's whitespace marker, U+2581. Null or empty text produces no ids. Duplicate rows and
    rows with a null id are encoded normally, and empty input returns no rows.
    """
    spark, codec = docs.sparkSession, model.spelling
    key = struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("hash")
    )
    texts = docs.select(key.alias("key"), sanitize_text().alias("text"))
    with stored_steps(spark) as store:
        word_counts = store(_word_counts(texts, codec))
        with overridden(spark, LATTICE_SETTINGS):
            lexicon = store(segment_words(word_counts, model))
        common = CommonWords.of(lexicon, max_common_bytes)
        sorted_matches = sort_array(collect_list(struct("position", "ids")))
        # Duplicate rows emit the same words, so deduplicate by position.
        deduped = expr(
            "filter(found, (at, n) -> NOT at.position <=> get(found, n - 1).position)"
        )
        rare_df = stage(
            _rare_words(texts, codec, common)
            .join(lexicon, "word")
            .groupBy("key")
            .agg(sorted_matches.alias("found"))
            .select("key", deduped["ids"].alias("rare_ids"))
        )
    return _assemble_token_ids(
        texts.join(rare_df.hint("shuffle_hash"), "key", "left"), codec, common
    )


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text.

    Null arrays, null ids and out-of-range ids produce no text; invalid UTF-8 becomes U+FFFD.
    """
    codec = model.spelling

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return codec.decode(id_lists)

    return make_valid_utf8(decode_ids(coalesce(ids, array())).cast("string"))


def _word_counts(texts: DataFrame, codec: PieceCodec) -> DataFrame:
    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = codec.words(batch["text"])
            yield pa.record_batch(
                {"word": words.vocabulary, "uses": np.bincount(words.codes)}
            )

    return (
        texts.select("text")
        .mapInArrow(count_words, "word string, uses long")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .withColumn("word_no", monotonically_increasing_id())
    )


def _rare_words(texts: DataFrame, codec: PieceCodec, common: CommonWords) -> DataFrame:
    def extract_rare_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = codec.words(batch["text"])
            rare_indices = _rare_positions(words, common.ids_of(words.vocabulary))
            row_indices = offsets_to_parent_indices(words.offsets)[rare_indices]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_indices),
                    "position": rare_indices - words.offsets[row_indices],
                    "word": words.vocabulary.take(words.codes[rare_indices]),
                }
            )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        extract_rare_words, f"key {key_type}, position long, word string"
    )


def _rare_positions(words: Words, common_ids: pa.Array) -> np.ndarray:
    return np.flatnonzero(
        common_ids.is_null().to_numpy(zero_copy_only=False)[words.codes]
    )


def _assemble_token_ids(
    texts: DataFrame, codec: PieceCodec, common: CommonWords
) -> DataFrame:
    """Merge each text's common-word token ids with its ``rare_ids``, in word order."""

    def assemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = codec.words(batch["text"])
            common_ids = common.ids_of(words.vocabulary)
            codes = words.codes.copy()
            rare_indices = _rare_positions(words, common_ids)
            codes[rare_indices] = len(common_ids) + np.arange(len(rare_indices))
            ids_by_code = pa.concat_arrays([common_ids, batch["rare_ids"].flatten()])
            data, byte_offsets = strings_to_bytes(ids_by_code.take(codes))
            values = data.view(codec.id_type)
            offsets = byte_offsets[words.offsets] // values.itemsize
            ids = pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            lossless = pc.equal(codec.decode(ids), batch["text"].cast(pa.binary()))
            doc_ids = batch["key"].field("doc_id")
            yield pa.record_batch({"doc_id": doc_ids, "ids": ids, "lossless": lossless})

    return texts.mapInArrow(assemble, "doc_id long, ids array<int>, lossless boolean")
