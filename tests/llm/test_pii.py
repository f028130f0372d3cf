"""PII detection and redaction tests. All names, numbers, addresses and credentials are fake."""

import hashlib
import math
import re
from itertools import islice, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadrank.llm.pii import PiiModel
from leadrank.llm.pii_examples import generate_synthetic_examples
from leadrank.llm.pii_patterns import pattern_spans
from leadrank.llm.queries import personal_data
from leadrank.llm.semi_crf import best_segments, segment_marginals
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    random_words,
)
from tests.support import read_arrow_table, collect_tuples


def passes_luhn(digits):
    doubled = "".join(
        str(int(digit) << pos % 2) for pos, digit in enumerate(digits[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


def find_reference_spans(text):
    """Yield validated PII spans by running the reference regexes over the full text."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for label, pattern in patterns.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                label == "email"
                or (label == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (label == "card" and 16 <= len(digits) <= 19 and passes_luhn(digits))
                or (label == "phone" and 8 <= len(digits) <= 15)
            ):
                yield label, *match.span()


def enumerate_labellings(start, num_tokens, max_span_length, num_labels):
    if start == num_tokens:
        yield []
        return
    yield from enumerate_labellings(start + 1, num_tokens, max_span_length, num_labels)
    for stop in range(start + 1, min(start + max_span_length, num_tokens) + 1):
        for rest in enumerate_labellings(stop, num_tokens, max_span_length, num_labels):
            yield from ([(start, stop, label), *rest] for label in range(num_labels))


@pytest.fixture(scope="module")
def model(spark):
    return PiiModel.fit(create_documents_df(spark, []))


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*"a_@.-+ ()\n0é٣", "a@b.c", "1.", "256", "4242", "42424242"])
    )
)
def test_pattern_spans_match_reference_regexes(parts):
    assert pattern_spans("".join(parts)) == list(find_reference_spans("".join(parts)))


@pytest.mark.parametrize("seed", range(5))
def test_semi_crf_inference_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=(6, 3, 2))
    transitions = -rng.random((2, 2))
    scores[np.add.outer(np.arange(6), np.arange(3)) >= 6] = -np.inf

    def get_adjacent_labels(spans):
        return [
            (left[2], right[2])
            for left, right in pairwise(spans)
            if left[1] == right[0]
        ]

    def compute_weight(spans):
        segment_score = sum(
            scores[start, stop - start - 1, label] for start, stop, label in spans
        )
        return math.exp(
            segment_score
            + sum(transitions[pair] for pair in get_adjacent_labels(spans))
        )

    labellings = list(enumerate_labellings(0, 6, 3, 2))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((2, 2))
    total = sum(map(compute_weight, labellings))
    for spans in labellings:
        for start, stop, label in spans:
            marginals[start, stop - start - 1, label] += compute_weight(spans) / total
        for pair in get_adjacent_labels(spans):
            transition_counts[pair] += compute_weight(spans) / total
    actual_marginals, actual_counts = segment_marginals(scores[None], transitions)
    assert actual_marginals[0] == pytest.approx(
        marginals
    ) and actual_counts == pytest.approx(transition_counts)
    positive_indices = np.argwhere(scores > 0)
    candidates = [
        (pos, pos + offset + 1, label, scores[pos, offset, label])
        for pos, offset, label in positive_indices
    ]
    assert best_segments(candidates, transitions) == max(labellings, key=compute_weight)


def test_predicts_exact_spans_on_held_out_examples(model):
    examples = list(
        islice(generate_synthetic_examples(random_words(500, 1), seed=99), 2000)
    )
    expected = {
        (index, span) for index, (_, spans) in enumerate(examples) for span in spans
    }
    predicted = set(model.decode([line for line, _ in examples]))
    assert len(predicted & expected) > 0.93 * max(len(predicted), len(expected))


def test_redacts_pii_and_preserves_other_text(spark, model):
    long_line = "x" * 300_000 + " word" * 100_000
    redactions = {
        "🙂 é\nwrite to jo@example.org, or 10.0.0.1": "🙂 é\nwrite to <EMAIL>, or <IP>",
        "ask Dr. Nora Quill at (415) 555-0134": "ask Dr. <PERSON> at <PHONE>",
        "a mistyped 4111 1111 1111 1112 here": "a mistyped <CARD> here",
        "set password=9f8e7d6c5b4a3928 first": "set password=<SECRET> first",
        "jo at example dot com wrote": "<EMAIL> wrote",
        "1.2.3.4@example.org": "<EMAIL>",
        f"{long_line} jo@example.org": f"{long_line} <EMAIL>",
    }
    non_pii_texts = [
        "Released 2024-03-01 as version 3.",
        "It costs $12.50, or 15% less",
        "the key idea",
    ]
    rows = [*enumerate([*redactions, *non_pii_texts]), *EDGE_CASE_ROWS]
    redacted_df = create_documents_df(spark, rows).select("doc_id", model.redact())
    assert to_multiset(redacted_df) == to_multiset(
        (doc_id, redactions.get(text, text)) for doc_id, text in rows
    )
    assert collect_tuples(
        create_documents_df(spark, EDGE_CASE_ROWS).select(model.find())
    ) == [([],)] * len(EDGE_CASE_ROWS)
    assert create_documents_df(spark, []).select(model.find()).collect() == []


def test_detects_all_reference_spans_in_corpus_and_none_in_plain_prose(
    spark, medium_data
):
    texts = (
        read_arrow_table(medium_data, "documents").to_pandas().set_index("doc_id").text
    )
    results = personal_data(spark, medium_data).collect()
    num_extra_spans = 0
    assert len(results) == len(texts)
    for row in results:
        reference_spans = [
            ":".join(map(str, span)) for span in find_reference_spans(texts[row.doc_id])
        ]
        detected_spans = row.spans.split(",") if row.spans else []
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(reference_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(reference_spans)
        assert [
            span for span in detected_spans if span in reference_spans
        ] == reference_spans
        assert re.search("[0-9@]", texts[row.doc_id]) or not detected_spans
        num_extra_spans += len(detected_spans) - len(reference_spans)
    assert num_extra_spans > 0
