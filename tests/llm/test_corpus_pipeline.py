from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

import corpus_pipeline
from leadrank.llm.queries import PACKING_TOKENIZER
from leadrank.llm.tokens import tokenizer_file
from leadrank.sources.folders import stage
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, replace_random_words
from tests.support import read_arrow_table, write_tables


def test_packed_token_ids_reflect_all_cleaning_stages(spark, small_data, tmp_path):
    docs = read_arrow_table(small_data, "documents")
    english_text = max(
        (doc["text"] for doc in docs.to_pylist() if doc["lang"] == "en"), key=len
    )
    words = [word for word in english_text.split()[::-1] if word.isalpha()]
    first, second, third = (
        " ".join(words[start : start + 150]) for start in (0, 150, 300)
    )
    # The email address is synthetic test data.
    cases = {
        1001: (first, first),
        1002: (f"{first.upper()}!\n{second}", second),
        1003: (f"{' '.join(words[:75])}\n{' '.join(words[75:149])}", None),
        1004: (f"{third} jo@example.org", f"{third} <EMAIL>"),
        1005: ("404 ?!", None),
        1006: (first, None),
    }
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "en"}
        for doc_id, (text, _) in cases.items()
    ]
    corpus = pa.concat_tables([docs, pa.Table.from_pylist(rows, docs.schema)])
    segments = corpus_pipeline.run(spark, write_tables(tmp_path, documents=corpus))
    ids_by_doc = defaultdict(list)
    for segment in segments.orderBy("start").collect():
        ids_by_doc[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
    decode = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER)).decode
    texts = {doc_id: decode(token_ids[:-1]) for doc_id, token_ids in ids_by_doc.items()}
    assert [texts.get(doc_id) for doc_id in cases] == [
        expected for _, expected in cases.values()
    ]
    assert len(texts) > 0.85 * len(docs)


def test_near_duplicate_with_edits_in_multiple_lines_is_not_packed(
    spark, small_data, tmp_path
):
    docs = read_arrow_table(small_data, "documents")
    english_text = max(
        (doc["text"] for doc in docs.to_pylist() if doc["lang"] == "en"), key=len
    )
    words = [word for word in english_text.split()[::-1] if word.isalpha()]
    original = [words[start : start + 15] for start in range(0, 450, 15)]
    # The replacement words are synthetic test data.
    edited = [
        replace_random_words(line, 1 + i % 2, i) if i < 5 else line
        for i, line in enumerate(original)
    ]
    rows = [
        {"doc_id": doc_id, "text": "\n".join(map(" ".join, lines)), "lang": "en"}
        for doc_id, lines in {1001: original, 1002: edited}.items()
    ]
    corpus = pa.concat_tables([docs, pa.Table.from_pylist(rows, docs.schema)])
    segments = corpus_pipeline.run(spark, write_tables(tmp_path, documents=corpus))
    assert {segment.doc_id for segment in segments.collect()} & {1001, 1002} == {1001}


def test_stages_preserve_schema_for_edge_case_rows_with_null_language(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "string(NULL) lang", "bigint(NULL) n_chars"
    )
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for _, clean in cleaning_stages:
        input_dtypes, docs = docs.dtypes, stage(clean(spark, docs, ""))
        assert docs.dtypes == input_dtypes
    assert all(doc.n_chars == len(doc.text) for doc in docs.collect())
    assert {segment.doc_id for segment in pack(spark, docs, "").collect()} == {
        905,
        906,
        -907,
        None,
    }
