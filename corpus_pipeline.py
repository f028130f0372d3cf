"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, data_dir)``. All but the last preserve the schema of ``docs`` and
keep ``n_chars`` in sync with the text. Other columns pass through unchanged, and empty input gives
empty output. See the operators' docstrings for how nulls, ties and duplicate rows are handled.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from leadrank.llm.jaccard_join import drop_similar_documents
from leadrank.llm.language_id import LanguageModel
from leadrank.llm.line_dedup import remove_repeated_lines
from leadrank.llm.packing import assemble_sequences, pack_documents
from leadrank.llm.pii import PiiModel
from leadrank.llm.queries import PACKING_TOKENIZER
from leadrank.llm.tables import read_corpus_table
from leadrank.llm.tokens import tokenizer_file
from leadrank.session import build_session
from leadrank.sources.folders import stage, temporary_tables

MIN_LANGUAGE_SHARE = 0.5


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or are not at least half in one language.

    The model is trained on the ``lang`` column. Without any labels, all texts with letters pass.
    """
    model = LanguageModel.fit(docs)
    if not model.is_trained:
        return docs.where(col("text").rlike(r"\p{L}"))
    return docs.where(model.identify()["score"] >= MIN_LANGUAGE_SHARE)


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate similar lines and drop documents that become blank as a result."""
    cleaned = remove_repeated_lines(docs)
    has_content = (col("removed_lines") == 0) | col("document.text").rlike(r"\S")
    return _update_char_count(cleaned.where(has_content).select("document.*"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first of each group of documents that share 80% of their five-word shingles."""
    return drop_similar_documents(docs, words=5, percent=80)


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII and credentials with their entity type, without dropping any rows."""
    return _update_char_count(docs.withColumn("text", PiiModel.fit(docs).redact()))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return all document chunks with their ids and positions in 2,048-token sequences."""
    return pack_documents(docs, tokenizer_file(PACKING_TOKENIZER))


STAGES = [
    ("language_id", keep_clear_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_corpus_table(spark, data_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with temporary_tables(spark) as materialize:
        for _, clean in cleaning_stages:
            docs = materialize(clean(spark, docs, data_dir))
        return stage(final_stage(spark, docs, data_dir))


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    options = parser.parse_args()
    chunks = run(build_session("corpus pipeline"), options.data_dir)
    assemble_sequences(chunks).write.parquet(options.output)


if __name__ == "__main__":
    main()
