"""Candidate span generation and span-level feature extraction for PII detection.

An entity lies within one line, has at most ``MAX_ENTITY_TOKENS`` tokens, and contains an anchor: a
token with a digit, an at sign, or a token shortly after a cue word. Lines without anchors can
therefore skip decoding.
"""

import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np

from leadrank.llm.batches import lengths_to_offsets

MAX_ENTITY_TOKENS = 16
CONTEXT_TOKENS = 3
FEATURE_BITS = 17
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Cue words that may precede an entity, and additional keywords used as lexical features.
CUES = "mr mrs ms dr prof name password pwd secret token key dot".split()
KEYWORDS = (
    "at is mail email com org net ip host card call phone tel ssn api ghp sk live street avenue"
    " road lane address version isbn order commit"
).split()
KEY_PREFIXES = ("AKIA", "ASIA")

TOKEN = r"[^\W_]+|\S"
ANCHOR = rf"[0-9@]|{'|'.join(KEY_PREFIXES)}|(?i:(?:\b|_)(?:{'|'.join(CUES)})(?:\b|_))"


class Tokens:
    """Flattened tokens of a batch of lines, with ``CONTEXT_TOKENS`` padding tokens around each."""

    def __init__(self, lines: Sequence[str]) -> None:
        vocab = {"": 0}
        rows = []
        padding = [(-1, 0, 0, 0)] * CONTEXT_TOKENS
        for line_index, line in enumerate(lines):
            rows += padding
            rows += [
                (line_index, *match.span(), vocab.setdefault(match[0], len(vocab)))
                for match in re.finditer(TOKEN, line)
            ]
        self.lines, self.starts, self.ends, token_ids = np.array(rows + padding).T
        features = np.array([_token_features(token) for token in vocab], np.uint64)[
            token_ids
        ].T.copy()
        self._names, self._shapes, self._classes, digit_counts, is_anchor, is_cue = (
            features
        )
        has_leading_space = (self.starts != np.roll(self.ends, 1)) | (self.starts == 0)
        self._spaced = has_leading_space.astype(np.uint64)
        after_cue = sum(
            np.roll(is_cue, distance) for distance in range(1, CONTEXT_TOKENS + 1)
        )
        self._anchors_before = lengths_to_offsets(
            (is_anchor + after_cue > 0) & (self.lines >= 0)
        )
        self._digits_before = lengths_to_offsets(digit_counts.astype(np.int32))

    def candidates(self) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield ``(first token indices, length, hashed feature ids)`` per candidate span length."""
        anchor_counts = self._anchors_before
        lookahead_counts = anchor_counts[
            (np.arange(len(self.lines)) + MAX_ENTITY_TOKENS).clip(max=len(self.lines))
        ]
        first = np.flatnonzero(lookahead_counts > anchor_counts[:-1])
        span_hashes = np.zeros((3, len(first)), np.uint64)
        for length in range(1, MAX_ENTITY_TOKENS + 1):
            in_line = self.lines[first + length - 1] >= 0
            first, last = first[in_line], first[in_line] + length - 1
            token_hashes = np.stack(
                [self._names[last], self._shapes[last], self._classes[last]]
            )
            span_hashes = (
                span_hashes[:, in_line] * HASH_MULTIPLIER
                + token_hashes
                + self._spaced[last] * (length > 1)
            )
            has_anchor = anchor_counts[last + 1] > anchor_counts[first]
            feature_ids = self._slots(
                first[has_anchor], last[has_anchor], span_hashes[:, has_anchor]
            )
            yield first[has_anchor], length, feature_ids

    def _slots(
        self, first: np.ndarray, last: np.ndarray, span_hashes: np.ndarray
    ) -> np.ndarray:
        terms = self._names
        classes = self._classes
        token_distance = last - first
        digit_counts = (
            self._digits_before[last + 1] - self._digits_before[first]
        ).clip(max=20)
        length_bucket = np.log2(self.ends[last] - self.starts[first]).astype(int)
        left_context = classes[first - 1], self._spaced[first]
        right_context = classes[last + 1], self._spaced[last + 1]
        templates = [
            *zip(span_hashes),
            (token_distance,),
            (token_distance, digit_counts),
            (span_hashes[2], digit_counts),
            (span_hashes[2], length_bucket),
            (span_hashes[1], terms[first]),
            (terms[first],),
            (terms[last],),
            (*left_context, classes[first]),
            (*right_context, classes[last]),
            (*left_context, classes[first - 2], self._spaced[first - 1]),
            (*right_context, classes[last + 2], self._spaced[last + 2]),
            (terms[last + 1],),
            (terms[first - 1], span_hashes[2]),
            (terms[first - 1], terms[first - 2]),
            (terms[first - 1], terms[first - 2], span_hashes[2]),
            (terms[first - 1], terms[first - 2], terms[first - 3]),
        ]
        hashes = np.zeros((len(templates), len(first)), np.uint64)
        for index, parts in enumerate(templates):
            hashes[index] = index << 40
            for part in parts:
                hashes[index] = (
                    hashes[index] + part.astype(np.uint64)
                ) * HASH_MULTIPLIER
        return (hashes >> 64 - FEATURE_BITS).view(np.int64)


def _token_features(token: str) -> tuple[int, ...]:
    """Return a token's term, shape and class hashes, digit count, and anchor and cue flags."""
    lowered = token.lower()
    n_digits = 0 if token.isalpha() else sum(map(token.count, "0123456789"))
    is_access_key = token.startswith(KEY_PREFIXES) and len(token) >= 20
    if is_access_key:
        term = shape = token_class = "key id"
    elif token.isalpha():
        shape = token_class = (
            "lower" if token.islower() else "title" if token.istitle() else "upper"
        )
        term = lowered if lowered in CUES or lowered in KEYWORDS else shape
    elif n_digits and n_digits == len(token):
        token_class, shape = "number", f"{min(n_digits, 20)} digits"
        term = (
            f"{shape} from {token[0]}"
            if n_digits > 3
            else f"{shape} {int(token) < 256}"
        )
    elif n_digits:
        token_class, shape = "mixed", f"mixed {len(token).bit_length()}"
        term = f"{shape} {not lowered.strip('0123456789abcdef')}"
    else:
        term = shape = token_class = token
    hashes = [zlib.crc32(text.encode()) for text in (term, shape, token_class)]
    return (
        *hashes,
        n_digits,
        bool(n_digits) or is_access_key or token == "@",
        lowered in CUES,
    )
