"""PII detection and redaction with a semi-Markov conditional random field (CRF).

Validated regex matches are always kept. The CRF adds entities that the patterns miss, such as
mistyped card numbers, local phone numbers, obfuscated emails, credentials, names and street
addresses. It scores each candidate span as a whole and predicts boundaries and kinds jointly.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, lit, octet_length, xxhash64

from leadrank.llm.batches import (
    map_texts,
    lengths_to_offsets,
    offsets_to_parent_indices,
    sanitize_text,
)
from leadrank.llm.pii_examples import FORMATS, Example, generate_synthetic_examples
from leadrank.llm.pii_features import (
    ANCHOR,
    FEATURE_BITS,
    MAX_ENTITY_TOKENS,
    TOKEN,
    Tokens,
)
from leadrank.llm.pii_patterns import Span, pattern_spans
from leadrank.llm.semi_crf import best_segments, segment_marginals

KINDS = tuple(FORMATS)
SLICE_BYTES = 1 << 20
TRAINING_STEPS = 100
EXAMPLES_PER_STEP = 40
LEARNING_RATE = 0.5
# Fixed penalty on every span, so only features learned in training can make its score positive.
ENTITY_COST = 8
MAX_CONTEXT_CHARACTERS = 1000
MAX_TOKENS_PER_CONTEXT_WORD = 3

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
SPAN_FIELDS = dict(
    kind=pa.string(), start=pa.int32(), end=pa.int32(), by_pattern=pa.bool_()
)


@dataclass(frozen=True)
class PiiModel:
    """CRF weights per hashed span feature and kind, and transition costs for adjacent entities."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_lines: int = 500, seed: int = 0) -> "PiiModel":
        """Train on synthetic PII, with context words sampled from up to ``max_lines`` corpus lines.

        Falls back to random context words if the corpus is empty.
        """
        sample_modulus = max(docs.count() // max_lines, 1)
        sampled_docs = docs.where(xxhash64("doc_id", lit(seed)) % sample_modulus == 0)
        lines = sampled_docs.select(
            "doc_id", explode(F.split(sanitize_text(), "\n")).alias("line")
        )
        short_lines = lines.where(
            octet_length("line").between(1, MAX_CONTEXT_CHARACTERS)
        )
        hashed = short_lines.select(
            xxhash64(lit(seed), "doc_id", "line").alias("draw"), "line"
        )
        context_words = [
            word
            for row in hashed.orderBy("draw").limit(max_lines).collect()
            if not re.search(ANCHOR, row.line)
            for word in row.line.split()
            if len(re.findall(TOKEN, word)) <= MAX_TOKENS_PER_CONTEXT_WORD
        ]
        return cls.train(generate_synthetic_examples(context_words, seed))

    @classmethod
    def train(
        cls, examples: Iterable[Example], steps: int = TRAINING_STEPS
    ) -> "PiiModel":
        """Maximize the conditional likelihood of short labelled lines with AdaGrad."""
        n_kinds, examples = len(KINDS), iter(examples)
        model = cls(
            np.zeros((1 << FEATURE_BITS, n_kinds), np.float32),
            np.zeros((n_kinds, n_kinds)),
        )
        accumulators = np.full_like(model.weights, 0.1), np.ones_like(model.transitions)
        for _ in range(steps):
            if batch := list(islice(examples, EXAMPLES_PER_STEP)):
                feature_ids, weight_grad, transition_grad = model._gradient(batch)
                accumulators[0][feature_ids] += weight_grad**2
                accumulators[1][:] += transition_grad**2
                model.weights[feature_ids] -= (
                    LEARNING_RATE * weight_grad / np.sqrt(accumulators[0][feature_ids])
                )
                updated = model.transitions - LEARNING_RATE * transition_grad / np.sqrt(
                    accumulators[1]
                )
                model.transitions[:] = updated.clip(max=0)
        return model

    def find(self, text: Column | str = "text") -> Column:
        """Return the PII spans in each full text, sorted by kind (in ``KINDS`` order), then start.

        Offsets are in code points and ends are exclusive. A predicted span is dropped if a
        ``by_pattern`` span covers it. Null or empty text has no spans.
        """

        def find_batch(texts: pa.Array) -> pa.Array:
            spans = self.spans(texts)
            rows = [
                [(*span, by_pattern) for span, by_pattern in spans[i]]
                for i in range(len(texts))
            ]
            return pa.array(rows, pa.list_(pa.struct(SPAN_FIELDS)))

        return map_texts(text, find_batch, SPANS_TYPE, SLICE_BYTES)

    def redact(self, text: Column | str = "text") -> Column:
        """Replace each PII span with a placeholder such as ``<EMAIL>``, preserving nulls.

        Overlapping spans are merged and take the kind of the first span.
        """

        def redact_batch(texts: pa.Array) -> pa.Array:
            redacted = [None] * len(texts)
            for row, spans in self.spans(texts).items():
                redacted[row] = _mask_spans(
                    texts[row].as_py(), [span for span, _ in spans]
                )
            return pa.array(redacted, pa.string())

        return coalesce(map_texts(text, redact_batch, "string", SLICE_BYTES), text)

    def spans(self, texts: pa.Array) -> dict[int, list[tuple[Span, bool]]]:
        """Return ``(span, by_pattern)`` pairs, keyed by the index of their text."""
        split = pc.split_pattern(texts, "\n")
        first_lines = split.offsets.to_numpy()
        lines = split.flatten()
        text_indices = offsets_to_parent_indices(first_lines)
        starts = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
        line_offsets = starts[:-1] - starts[first_lines[text_indices]]
        line_indices = pc.indices_nonzero(
            pc.match_substring_regex(lines, ANCHOR)
        ).to_numpy()
        candidate_lines = lines.take(line_indices).to_pylist()
        pattern_matches = [pattern_spans(line) for line in candidate_lines]
        rows = [
            (line, span, True)
            for line, spans in enumerate(pattern_matches)
            for span in spans
        ]
        rows += [
            (line, span, False)
            for line, span in _drop_covered_spans(
                self.decode(candidate_lines), pattern_matches
            )
        ]
        rows.sort(key=lambda row: (KINDS.index(row[1].kind), row[0], row[1].start))
        spans_by_text = defaultdict(list)
        for line, (kind, start, end), by_pattern in rows:
            text_index = int(text_indices[line_indices[line]])
            offset = int(line_offsets[line_indices[line]])
            spans_by_text[text_index].append(
                (Span(kind, start + offset, end + offset), by_pattern)
            )
        return spans_by_text

    def decode(self, lines: Sequence[str]) -> Iterator[tuple[int, Span]]:
        """Yield ``(line index, span)`` for each entity in a line's highest-scoring labelling."""
        tokens, candidates = Tokens(lines), []
        for first, length, feature_ids in tokens.candidates():
            scores = self._scores(feature_ids)
            rows, kinds = np.nonzero(scores > 0)
            columns = first[rows], first[rows] + length, kinds, scores[rows, kinds]
            candidates += zip(*(column.tolist() for column in columns))
        for start, stop, kind in best_segments(candidates, self.transitions):
            span = Span(
                KINDS[kind], int(tokens.starts[start]), int(tokens.ends[stop - 1])
            )
            yield int(tokens.lines[start]), span

    def _scores(self, feature_ids: np.ndarray) -> np.ndarray:
        return (
            sum(self.weights.take(feature, axis=0) for feature in feature_ids)
            - ENTITY_COST
        )

    def _gradient(
        self, examples: Sequence[Example]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the active feature ids, the weight gradient and the transition gradient.

        Each gradient is the expected counts minus the observed counts.
        """
        tokens = Tokens([line for line, _ in examples])
        first_tokens, lengths, feature_ids = zip(*tokens.candidates())
        length = np.repeat(lengths, list(map(len, first_tokens)))
        first, feature_ids = np.concatenate(first_tokens), np.hstack(feature_ids)
        line = tokens.lines[first]
        starts = tokens.starts[first]
        ends = tokens.ends[first + length - 1]
        line_offsets = np.full(len(examples), len(tokens.lines))
        np.minimum.at(line_offsets, line, first)
        indices = line, first - line_offsets[line], length - 1
        shape = (
            len(examples),
            indices[1].max(initial=0) + MAX_ENTITY_TOKENS,
            MAX_ENTITY_TOKENS,
            len(KINDS),
        )
        scores = np.full(shape, -np.inf)
        scores[indices] = self._scores(feature_ids)
        marginals, transition_grad = segment_marginals(scores, self.transitions)
        errors = marginals[indices]
        gold_spans = [
            (i, KINDS.index(span.kind))
            for line_index, (_, spans) in enumerate(examples)
            for span in sorted(spans, key=lambda span: span.start)
            for i in np.flatnonzero(
                (line == line_index) & (starts == span.start) & (ends == span.end)
            )
        ]
        for i, kind in gold_spans:
            errors[i, kind] -= 1
        for (i, kind), (j, next_kind) in pairwise(gold_spans):
            transition_grad[kind, next_kind] -= first[i] + length[i] == first[j]
        is_significant = np.abs(errors).max(axis=1) > 1e-3
        active_ids, inverse = np.unique(
            feature_ids[:, is_significant], return_inverse=True
        )
        weight_grad = [
            np.bincount(
                inverse.ravel(), np.tile(column, len(feature_ids)), len(active_ids)
            )
            for column in errors[is_significant].T
        ]
        return active_ids, np.transpose(weight_grad), transition_grad


def _drop_covered_spans(
    predictions: Iterable[tuple[int, Span]], pattern_matches: Sequence[list[Span]]
) -> Iterator[tuple[int, Span]]:
    """Drop predicted spans that are fully covered by pattern matches on the same line."""
    covered = [
        {i for span in spans for i in range(span.start, span.end)}
        for spans in pattern_matches
    ]
    for line, span in predictions:
        if not covered[line].issuperset(range(span.start, span.end)):
            yield line, span


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
