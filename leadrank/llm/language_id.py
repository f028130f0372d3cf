"""Word-level language identification with a linear-chain conditional random field (CRF).

Each line is a sequence of words. Emission scores come from a word's affixes, character n-grams and
lexicon entry, learned transitions penalise language switches, and forward-backward computes each
word's marginals. A document's language is the one with the largest expected share of its letters.

Only document-level labels are needed: training splices word spans into code-switched sequences.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from leadrank.llm.batches import (
    Words,
    hash_strings,
    map_texts,
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_sorted_indices,
    sanitize_text,
)
from leadrank.llm.chain_crf import forward_backward, potentials

UNDETERMINED = "und"
MAX_LANGUAGES = 256
FEATURE_BITS = 17
MAX_NGRAM_SIZE = 3
AFFIX_LENGTHS = (3, 4)
MIN_LEXICON_COUNT = 5
PURITY_GRADES = 4
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Memory scales with text size times language count, so batches shrink as languages are added.
SLICE_BYTES_BY_LANGUAGES = 8 << 20

TRAINING_STEPS = 60
CHAIN_WORDS = 48
WORDS_PER_STEP = 128 * CHAIN_WORDS
MEAN_RUN_WORDS = 16
LEARNING_RATE = 0.1
TRANSITION_RATE = 0.5


@dataclass(frozen=True)
class Lexicon:
    """Frequent words sorted by hash. Each grade encodes a word's majority language and purity."""

    hashes: np.ndarray
    grades: np.ndarray

    @classmethod
    def count(cls, words: Words, labels: np.ndarray) -> "Lexicon":
        hashes = hash_strings(words.vocabulary)
        totals = np.bincount(words.codes)
        frequent = np.flatnonzero(totals >= MIN_LEXICON_COUNT)
        frequent = frequent[np.argsort(hashes[frequent])]
        counts = np.array(
            [
                np.bincount(words.codes[labels == label], minlength=len(totals))[
                    frequent
                ]
                for label in range(labels.max() + 1)
            ]
        )
        purity = (PURITY_GRADES * counts.max(axis=0) - 1) // totals[frequent]
        return cls(hashes[frequent], 1 + counts.argmax(axis=0) * PURITY_GRADES + purity)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        return np.append(self.grades, 0)[
            find_sorted_indices(self.hashes, hashes)
        ].astype(np.uint64)


class WordFeatures:
    """Hashed character n-gram and word-level features for a vocabulary."""

    def __init__(self, vocabulary: pa.Array, lexicon: Lexicon) -> None:
        self.offsets = lengths_to_offsets(pc.utf8_length(vocabulary).to_numpy() + 1)
        joined_words = " ".join([*vocabulary.to_numpy(zero_copy_only=False), ""])
        code_points = np.frombuffer(joined_words.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        ngrams = [code_points]
        is_letter = code_points != ord(" ")
        for _ in range(max(MAX_NGRAM_SIZE, *AFFIX_LENGTHS) - 1):
            ngrams.append(
                np.roll(ngrams[-1] * is_letter, 1) * HASH_MULTIPLIER + code_points
            )
        first = self.offsets[:-1]
        last = self.offsets[1:] - 2
        hashes = hash_strings(vocabulary)
        word_features = [hashes, lexicon.look_up(hashes)]
        for size in AFFIX_LENGTHS:
            word_features += [
                ngrams[size - 1][np.minimum(first + size - 1, last)],
                ngrams[size - 1][last],
            ]
        indices = [
            self._slots(*feature)
            for feature in enumerate([*ngrams[:MAX_NGRAM_SIZE], *word_features])
        ]
        self.of_letters = indices[:MAX_NGRAM_SIZE]
        self.of_words = indices[MAX_NGRAM_SIZE:]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        char_scores = sum(weights.take(indices, axis=0) for indices in self.of_letters)
        word_scores = sum(weights.take(indices, axis=0) for indices in self.of_words)
        return word_scores + np.add.reduceat(char_scores, self.offsets[:-1])

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        """Compute the weight gradient by summing the per-word ``errors`` for each feature."""
        feature_indices = np.concatenate([*self.of_letters, *self.of_words])
        char_to_word = np.tile(
            offsets_to_parent_indices(self.offsets), len(self.of_letters)
        )
        word_indices = np.append(
            char_to_word, np.tile(np.arange(len(errors)), len(self.of_words))
        )
        return _sum_by(
            feature_indices, errors.take(word_indices, axis=0), 1 << FEATURE_BITS
        )

    @staticmethod
    def _slots(feature_type: int, values: np.ndarray) -> np.ndarray:
        return (
            (values + np.uint64(feature_type << 32)) * HASH_MULTIPLIER
            >> 64 - FEATURE_BITS
        ).view(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF. Its size depends only on the number of languages and the sample size limit."""

    languages: tuple[str, ...]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_documents: int = 4000,
        max_bytes: int = 4 << 20,
        seed: int = 0,
    ) -> "LanguageModel":
        """Train on the ``text`` and ``lang`` columns of a bounded sample of whole documents.

        ``max_documents`` and ``max_bytes`` are split evenly across languages; each language may
        exceed its byte quota by one document. Rows with no language or no letters are skipped, and
        duplicates count once. A model fitted without usable rows predicts ``und`` for every text.
        """
        sample = _stratified_sample(docs, max_documents, max_bytes, seed)
        languages = tuple(sorted(set(sample["lang"].to_pylist()))) or (UNDETERMINED,)
        weights = np.zeros((1 << FEATURE_BITS, len(languages)), np.float32)
        transitions = np.zeros((len(languages), len(languages)), np.float32)
        words = Words.of_letters(sample["text"].combine_chunks())
        if not len(words.codes):
            return cls(
                languages, Lexicon(*np.zeros((2, 0), np.uint64)), weights, transitions
            )
        labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
        labels = labels[offsets_to_parent_indices(words.offsets)]
        model = cls(languages, Lexicon.count(words, labels), weights, transitions)
        model._train(words, labels, np.random.default_rng(seed))
        return model

    @property
    def is_trained(self) -> bool:
        return self.languages != (UNDETERMINED,)

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of each text's ``lang`` and its expected share of letters (``score``).

        Null texts and texts without letters return ``und`` with score 0. Ties go to the language
        that sorts first.
        """
        return self._column(text, self._identify, "struct<lang: string, score: double>")

    def label_words(self, text: Column | str = "text") -> Column:
        """Return each text's lowercased words with their most likely ``lang`` and its ``score``."""
        word_schema = "struct<word: string, lang: string, score: double>"
        return self._column(text, self._label_words, f"array<{word_schema}>")

    def _column(self, text: Column | str, batch_fn, result_type: str) -> Column:
        max_bytes = SLICE_BYTES_BY_LANGUAGES // max(len(self.languages), 4)
        return map_texts(text, batch_fn, result_type, max_bytes)

    def _probabilities(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        lines = pc.split_pattern(texts, "\n")
        words = Words.of_letters(lines.flatten())
        emissions = potentials(
            WordFeatures(words.vocabulary, self.lexicon).scores(self.weights)
        )
        token_emissions = emissions.take(words.codes, axis=0)
        probabilities, _ = forward_backward(
            token_emissions, words.offsets, self.transitions
        )
        text_offsets = words.offsets[lines.offsets.to_numpy()]
        return Words(words.vocabulary, words.codes, text_offsets), probabilities

    def _identify(self, texts: pa.Array) -> pa.Array:
        words, probabilities = self._probabilities(texts)
        lengths = (
            pc.utf8_length(words.vocabulary)
            .to_numpy()
            .astype(np.float32)[words.codes, None]
        )
        coverage = _sum_by(
            offsets_to_parent_indices(words.offsets),
            probabilities * lengths,
            len(texts),
        )
        has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        langs = np.where(
            has_letters, np.array(self.languages)[coverage.argmax(axis=1)], UNDETERMINED
        )
        scores = (
            coverage.max(axis=1)
            / coverage.sum(axis=1).clip(1)
            * (langs != UNDETERMINED)
        )
        return pa.StructArray.from_arrays(
            [pa.array(langs), pa.array(scores)], ["lang", "score"]
        )

    def _label_words(self, texts: pa.Array) -> pa.Array:
        words, probabilities = self._probabilities(texts)
        fields = {
            "word": words.vocabulary.take(words.codes),
            "lang": pa.array(self.languages).take(probabilities.argmax(axis=1)),
            "score": pa.array(probabilities.max(axis=1).clip(max=1), pa.float64()),
        }
        labelled = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(words.offsets, labelled)

    def _train(
        self, words: Words, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Maximise the conditional likelihood of synthetic code-switched sequences with AdaGrad."""
        accumulators = np.ones_like(self.weights), np.ones_like(self.transitions)
        for batch in islice(_generate_shuffled_runs(len(labels), rng), TRAINING_STEPS):
            unique_codes, codes = np.unique(words.codes[batch], return_inverse=True)
            features = WordFeatures(words.vocabulary.take(unique_codes), self.lexicon)
            offsets = np.append(np.arange(0, len(batch), CHAIN_WORDS), len(batch))
            emissions = potentials(features.scores(self.weights))[codes]
            errors, transition_grad = forward_backward(
                emissions, offsets, self.transitions
            )
            targets = labels[batch]
            non_initial = np.flatnonzero(np.arange(len(batch)) % CHAIN_WORDS)
            errors[np.arange(len(batch)), targets] -= 1
            np.subtract.at(
                transition_grad, (targets[non_initial - 1], targets[non_initial]), 1
            )
            grads = (
                features.gradient(_sum_by(codes, errors, len(unique_codes))),
                transition_grad,
            )
            params_and_rates = (self.weights, self.transitions), (
                LEARNING_RATE,
                TRANSITION_RATE,
            )
            for param, rate, grad, accumulator in zip(
                *params_and_rates, grads, accumulators
            ):
                accumulator += grad**2
                param -= rate * grad / np.sqrt(accumulator)


def _stratified_sample(
    docs: DataFrame, max_documents: int, max_bytes: int, seed: int
) -> pa.Table:
    """Sample each language's quota of documents deterministically, regardless of partitioning."""
    labelled = docs.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).toArrow()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    doc_quota, byte_quota = (
        max(limit // max(len(counts), 1), 1) for limit in (max_documents, max_bytes)
    )
    sample_key = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 11) / 2.0**53
    lang_window = Window.partitionBy("lang").orderBy("draw")
    bytes_before = F.sum(octet_length("text")).over(lang_window) - octet_length("text")
    return (
        labelled.select("lang", sanitize_text().alias("text"), sample_key.alias("draw"))
        .join(broadcast(docs.sparkSession.createDataFrame(counts)), "lang")
        .where(col("draw") * col("count") < doc_quota + 20)
        .groupBy("lang", "text")
        .agg(F.min("draw").alias("draw"))
        .withColumn(
            "fits",
            (row_number().over(lang_window) <= doc_quota) & (bytes_before < byte_quota),
        )
        .where("fits")
        .toArrow()
        .sort_by("draw")
    )


def _generate_shuffled_runs(
    word_count: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield mini-batches of word indices indefinitely, as shuffled spans of random length."""
    while True:
        run_ids = (rng.random(word_count) < 1 / MEAN_RUN_WORDS).cumsum()
        order = np.argsort(rng.permutation(run_ids[-1] + 1)[run_ids], kind="stable")
        yield from np.array_split(order, -(-word_count // WORDS_PER_STEP))


def _sum_by(group_ids: np.ndarray, values: np.ndarray, group_count: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, group_count) for column in values.T]
    )
