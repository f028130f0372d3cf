"""Queries that run corpus operators on the full tables in a data directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    concat_ws,
    crc32,
    lower,
    sha2,
    size,
    transform,
)

from leadrank.llm.exact_dedup import mark_exact_duplicates
from leadrank.llm.jaccard_join import similar_documents
from leadrank.llm.language_id import LanguageModel
from leadrank.llm.line_dedup import remove_repeated_lines
from leadrank.llm.packing import pack_documents
from leadrank.llm.piece_model import PieceModel
from leadrank.llm.pii import PiiModel
from leadrank.llm.pii_patterns import PATTERNS
from leadrank.llm.sentence_pieces import encode_pieces
from leadrank.llm.tables import read_corpus_table
from leadrank.llm.tokens import tokenizer_file
from leadrank.llm.top_k_search import quantise, top_inner_products
from leadrank.llm.toxicity import ToxicityModel

PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.7


def best_matching_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product matches for every twentieth embedding, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 64).alias("vector"))
    return top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the document to keep in each group."""
    marked = mark_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return marked.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out the labels of a third of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    prior = labels.agg(avg("toxic")).first()[0] or 0.0
    model = ToxicityModel.fit(docs, labels.where("toxic = 1"), prior)
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = LanguageModel.fit(docs.where(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), model.identify().alias("found")
    )
    return predictions.select(
        "doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each chunk with its checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks = pack_documents(docs, tokenizer_file(PACKING_TOKENIZER))
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a hash of its pattern matches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    detections = docs.select("doc_id", PiiModel.fit(docs).find().alias("found"))
    pattern_matches = F.filter("found", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_matches, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return detections.select(
        "doc_id",
        *[count_matches(kind).alias(f"n_{kind}") for kind in PATTERNS],
        sha2(_format_spans(pattern_matches), 256).alias("base_sha256"),
        _format_spans(col("found")).alias("spans"),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines removed."""
    deduplicated = remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select("document.doc_id", "document.text", "removed_lines")


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with a SentencePiece model and report whether it round-trips."""
    model = PieceModel.load(tokenizer_file(PIECE_MODEL))
    return encode_pieces(read_corpus_table(spark, data_dir, "documents"), model)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with at least 85% Jaccard similarity on 4-word shingles."""
    return similar_documents(
        read_corpus_table(spark, data_dir, "documents"), words=4, percent=85
    )


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
