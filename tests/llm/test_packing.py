import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leadrank.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_documents,
    plan_windows,
)
from leadrank.llm.queries import PACKING_TOKENIZER, packed_pieces
from leadrank.llm.tokens import TextEncoder, tokenizer_file
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, random_words
from tests.support import read_arrow_table

EDGE_CASE_TEXT = st.lists(
    st.sampled_from([*" \n\t\r\x1c\x85\xa0 　aé漢🙂7.", "'s", "word", "<|endoftext|>"])
).map("".join)


def load_reference_tokenizer(name=PACKING_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def check_sequence_lengths(pieces, max_length):
    """Check that sequences are numbered from 0 and have no gaps, and return their lengths."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= max_length
    )
    return list(lengths.values())


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr("leadrank.llm.tokens.MAX_REMEMBERED_BYTES", 2000)
    encoder = TextEncoder(Path(tokenizer_file(name)).read_text())
    encode = load_reference_tokenizer(name)

    @settings(deadline=None, database=None, max_examples=300)
    @given(st.lists(EDGE_CASE_TEXT | st.text()))
    def assert_encodings_match(texts):
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
            map(encode, texts)
        )

    assert_encodings_match()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), max_size=30), st.integers(0, 40))
def test_subset_sum_is_optimal_and_plan_covers_all_pieces(lengths, capacity):
    reachable_sums = {0}
    for length in lengths:
        reachable_sums |= {
            total + length for total in reachable_sums if total + length <= capacity
        }
    subset = solve_subset_sum(
        np.bincount(np.array(lengths, int), minlength=41), capacity
    )
    assert sum(subset.elements()) == max(reachable_sums) and subset <= Counter(lengths)
    plan = list(plan_windows(Counter(lengths), 40))
    assert sorted(
        n for pattern, repeats in plan for n in [*pattern.elements()] * repeats
    ) == sorted(lengths)
    assert all(sum(pattern.elements()) <= 40 for pattern, _ in plan)


def test_token_ids_round_trip_for_long_documents_and_edge_cases(spark):
    rows = [(size, " ".join(random_words(size, size))) for size in [*range(60), 20_000]]
    docs_df = create_documents_df(spark, [*rows, *EDGE_CASE_ROWS])
    packed_df = pack_documents(docs_df, tokenizer_file(PACKING_TOKENIZER), window=100)
    pieces = packed_df.orderBy("start").collect()
    encode = load_reference_tokenizer()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 100, 7).collect()
    }
    assert sum(check_sequence_lengths(pieces, 100)) == sum(
        len(encode(text)) + 1 for _, text in rows + EDGE_CASE_ROWS
    )
    ids_by_doc = defaultdict(list)
    for piece in pieces:
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        ids_by_doc[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    for doc_id, text in [*rows, *EDGE_CASE_ROWS[:4], EDGE_CASE_ROWS[-1]]:
        assert ids_by_doc[doc_id] == [*encode(text), 1]
    for row in sequences.values():
        padding = np.frombuffer(row.ids, "<u4")[row.tokens :].tolist()
        assert padding == [7] * (0 if row.tokens.bit_count() == 1 else 100 - row.tokens)


def test_pieces_that_do_not_fit_together_are_split_instead_of_padded(spark):
    docs_df = create_documents_df(spark, [(doc_id, " a" * 59) for doc_id in range(50)])
    pieces = pack_documents(
        docs_df, tokenizer_file(PACKING_TOKENIZER), window=100
    ).collect()
    assert check_sequence_lengths(pieces, 100) == [100] * 30
    coverage = Counter(
        (p.doc_id, pos) for p in pieces for pos in range(p.start, p.start + p.length)
    )
    assert coverage == Counter(
        (doc_id, pos) for doc_id in range(50) for pos in range(60)
    )


def test_handles_empty_input(spark):
    assert pack_documents(
        create_documents_df(spark, []), tokenizer_file(PACKING_TOKENIZER)
    ).isEmpty()


def test_packs_corpus_with_minimal_padding(spark, medium_data):
    pieces = packed_pieces(spark, medium_data).collect()
    encode = load_reference_tokenizer()
    docs = read_arrow_table(medium_data, "documents").to_pylist()
    ids_by_doc = {
        doc["doc_id"]: np.array([*encode(doc["text"]), 1], "<u4") for doc in docs
    }
    lengths = check_sequence_lengths(pieces, 2048)
    assert (
        sum(lengths) == sum(map(len, ids_by_doc.values())) > 0.995 * 2048 * len(lengths)
    )
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
