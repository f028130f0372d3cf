import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from leadrank.llm.piece_model import PieceModel
from leadrank.llm.queries import PIECE_MODEL, sentence_piece_ids
from leadrank.llm.sentence_pieces import decode_pieces, encode_pieces
from leadrank.llm.tokens import tokenizer_file
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    random_words,
)
from tests.support import create_df, read_arrow_table


def write_unigram_model(output_dir, squeeze_spaces=False):
    """Write a small unigram model protobuf with synthetic pieces and scores; return its path."""

    def encode_field(field_number, content):
        return bytes([field_number << 3 | 2, len(content)]) + content

    def serialise_piece(text, score, piece_type):
        fields = (
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type])
        )
        return encode_field(1, fields)

    rng = random.Random(0)
    vocabulary = sorted(
        {word[:4] for word in random_words(150, 0, "abc▁")} | set("abc▁")
    )
    entries = [
        serialise_piece("<unk>", 0, 2),
        *[serialise_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)],
    ]
    entries += [
        serialise_piece(text, -rng.randint(4, 40) / 4, 1) for text in vocabulary
    ]
    byte_fallback = b"\x98\x02\x01"
    remove_extra_whitespaces = bytes([0x20, squeeze_spaces])
    path = output_dir / "unigram.model"
    path.write_bytes(
        b"".join(
            [
                *entries,
                encode_field(2, byte_fallback),
                encode_field(3, remove_extra_whitespaces),
            ]
        )
    )
    return str(path)


def assert_ids_match_reference(spark, path, rows, **options):
    reference = SentencePieceProcessor(model_file=path)
    actual = encode_pieces(
        create_documents_df(spark, rows), PieceModel.load(path), **options
    ).collect()
    assert to_multiset(
        (doc_id, tuple(ids), lossless) for doc_id, ids, lossless in actual
    ) == to_multiset(
        (doc_id, tuple(reference.encode(text or "")), "▁" not in (text or ""))
        for doc_id, text in rows
    )


def test_bpe_ids_match_reference_for_common_and_rare_words(spark):
    rng = random.Random(1)
    reference = SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
    pieces = [
        reference.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, 32_000)
    ]
    texts = [
        "".join(rng.choices(pieces[:size], k=60)) for size in [300, 3000, None] * 60
    ]
    texts += [f"a{char * size}b" for char in " -=.l" for size in range(1, 40)]
    texts += ["<s> </s> <0x41>", "the mark ▁ itself", "there" * 4000, "word " * 500_000]
    rows = [*enumerate(texts, start=1000), *EDGE_CASE_ROWS]
    assert_ids_match_reference(
        spark, tokenizer_file(PIECE_MODEL), rows, max_common_bytes=5000
    )


def test_unigram_ids_match_reference_without_broadcast_words(spark, tmp_path):
    texts = ["".join(random_words(12, seed, "aaabbcc é")) for seed in range(200)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    assert_ids_match_reference(
        spark, write_unigram_model(tmp_path), rows, max_common_bytes=0
    )


def test_handles_empty_input(spark, tmp_path):
    assert_ids_match_reference(spark, write_unigram_model(tmp_path), [])


def test_load_rejects_lossy_model(tmp_path):
    with pytest.raises(ValueError, match="lossless"):
        PieceModel.load(write_unigram_model(tmp_path, squeeze_spaces=True))


def test_decoding_matches_reference_and_skips_invalid_ids(spark):
    path = tokenizer_file(PIECE_MODEL)
    reference = SentencePieceProcessor(model_file=path)
    valid_ids = [
        [],
        [1, *reference.encode("  two 漢🫠 "), 2],
        [0, 272],
        [3 + 0xFF, 272],
        [3 + 0x20, 272],
    ]
    ids_df = create_df(
        spark,
        enumerate([*valid_ids, None, [None, -1, 272, 10**6]]),
        "n int, ids array<int>",
    )
    decoded = ids_df.select("n", decode_pieces("ids", PieceModel.load(path))).collect()
    assert [text for _, text in sorted(decoded)] == [
        *map(reference.decode, valid_ids),
        "",
        "the",
    ]


def test_corpus_encoding_matches_reference_and_is_lossless(spark, small_data):
    reference = SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
    docs = read_arrow_table(small_data, "documents").sort_by("doc_id").to_pylist()
    actual = sorted(map(tuple, sentence_piece_ids(spark, small_data).collect()))
    assert actual == [
        (doc["doc_id"], reference.encode(doc["text"]), True) for doc in docs
    ]
