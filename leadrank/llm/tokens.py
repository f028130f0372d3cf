"""Encode texts as token ids with a ``tokenizers`` file, caching the ids of each distinct word."""

import json
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from leadrank.llm.batches import Words, strings_to_bytes, lengths_to_offsets

MAX_REMEMBERED_BYTES = 32 << 20
WORDS_PER_CALL = 512
# Possible final bytes of a UTF-8 whitespace or control character.
SPACE_ENDINGS = (*range(0x21), *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, by default ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class TextEncoder:
    """Per-worker tokenizer that adds no special tokens and treats any in the input as plain text.

    A plain byte-level tokenizer always splits at the whitespace or punctuation after a word.
    Splitting texts at those boundaries and caching the ids per word gives the same ids several
    times faster. Other tokenizers encode each text in full.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._separable = np.zeros((256, 256), bool)
        self._separable[:, list(b" \n")] = True
        self._separable[SPACE_ENDINGS, :] = False
        letters = string.ascii_letters.encode()
        punctuation = string.punctuation.encode()
        self._separable[np.ix_(list(letters), list(punctuation))] = True
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            encoded = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return pa.array(
                [encoding.ids for encoding in encoded], pa.list_(pa.uint32())
            )
        if self._words.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        words = Words.cut(texts, self._separable)
        vocab_indices = (
            pc.index_in(self._words, words.vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._learn(words.vocabulary.take(cache_misses))
        return words.expand(self._ids.take(cache_indices))

    def _learn(self, words: pa.Array) -> None:
        strings = words.to_numpy(zero_copy_only=False).tolist()
        ids = []
        for start in range(0, len(strings), WORDS_PER_CALL):
            batch = [strings[start : start + WORDS_PER_CALL]]
            ids += self._tokenizer.encode_batch_fast(
                batch, True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, np.uint32)
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), strings_to_bytes(words)[1]
        )
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays(
            [self._ids, pa.ListArray.from_arrays(offsets, ids)]
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and all(token["special"] for token in definition.get("added_tokens", []))
    )
