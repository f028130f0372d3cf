import random
from itertools import combinations, product

import numpy as np
import pytest
import regex

from leadrank.llm import line_dedup
from leadrank.llm.line_dedup import distinct_lines, remove_repeated_lines
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    replace_random_words,
    find_connected_components,
    random_words,
)


def normalise_line(line):
    return " ".join(regex.findall(r"[\p{L}\p{M}\d]+", line.lower()))


def are_similar(left, right, percent):
    right_words = np.array(right)
    offsets = np.arange(len(right) + 1)
    distances = offsets
    for word in left:
        min_costs = np.append(
            distances[0] + 1,
            np.minimum(distances[1:] + 1, distances[:-1] + (right_words != word)),
        )
        distances = np.minimum.accumulate(min_costs - offsets) + offsets
    return 100 * distances[-1] <= (100 - percent) * max(len(left), len(right))


def brute_force_line_dedup(rows, percent=80):
    lines = {
        normalise_line(line) for _, text in rows for line in (text or "").split("\n")
    } - {""}
    edges = [
        (left, right)
        for left, right in combinations(lines, 2)
        if are_similar(left.split(), right.split(), percent)
    ]
    component_by_line = find_connected_components(lines, edges)
    seen = set()
    cleaned = {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        kept_lines = []
        for line in (text or "").split("\n"):
            if normalise_line(line) not in seen:
                kept_lines.append(line)
            seen |= component_by_line.get(normalise_line(line), set())
        num_removed = (text or "").count("\n") + 1 - len(kept_lines)
        cleaned[doc_id, text] = doc_id, text and "\n".join(kept_lines), num_removed
    return [cleaned[row] for row in rows], len(edges)


def test_dedup_matches_brute_force_for_similar_lines_and_edge_cases(spark):
    rng, lines = (
        random.Random(0),
        ["", "---", "Accept all cookies!", "accept  ALL cookies\r"] * 9,
    )
    for seed, size in enumerate([12, 60, 90, 150]):
        words = random_words(size, seed)
        lines += [" ".join(replace_random_words(words, i % 3, i)) for i in range(25)]
        lines += [
            " ".join(words[n:] + words[:n]) for n in (size // 10, -(size // 10) - 1)
        ]
        lines += [" ".join(words[::-1])]
    rng.shuffle(lines)
    rows = [
        (n, "\n".join(lines[3 * n : 3 * n + 4])) for n in range(len(lines) // 3)
    ] + EDGE_CASE_ROWS
    docs_df, (expected, num_edges) = create_documents_df(
        spark, rows
    ), brute_force_line_dedup(rows)
    deduped_df = remove_repeated_lines(docs_df)
    assert (
        num_edges > 100 and deduped_df.select("document.*").columns == docs_df.columns
    )
    assert to_multiset(
        deduped_df.select("document.doc_id", "document.text", "removed_lines")
    ) == to_multiset(expected)


def test_handles_long_lines_and_documents_with_many_lines(spark):
    line = " ".join(random_words(150_000, 0))
    docs_df = create_documents_df(
        spark, [(1, line), (2, f"one more {line}"), (3, "again\n" * 100_000)]
    )
    line_row = distinct_lines(docs_df.where("doc_id = 1")).first()
    assert line_row.length == len(line_row.words) == 150_000
    deduped_df = remove_repeated_lines(docs_df).select(
        "document.doc_id", "document.text"
    )
    assert to_multiset(deduped_df) == to_multiset([(1, line), (2, ""), (3, "again\n")])


def test_handles_empty_input(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []


def test_lines_with_evenly_spaced_edits_match_only_within_threshold(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "GRAMS_PER_PASS", 100)
    rows, expected = [], []
    for size, offset, edit_type in product([5, 9, 10, 24, 40, 200], range(5), range(4)):
        words = random_words(size, len(rows))
        edited_words = list(words)
        positions = range(offset, size - size % 5, 5)
        for pos in positions:
            edited_words[pos] = ["", f"{words[pos]} {pos}", str(pos), str(pos)][
                edit_type
            ]
        exceeds_threshold = edit_type == 3
        if exceeds_threshold:
            edited_words[(offset + 2) % 5] = "0th"
        original = " ".join(words)
        edited = " ".join(edited_words)
        text = f"{original}\n{edited}"
        expected.append((len(rows), text if exceeds_threshold else original))
        rows.append((len(rows), text))
    deduped_df = remove_repeated_lines(create_documents_df(spark, rows))
    assert to_multiset(
        deduped_df.select("document.doc_id", "document.text")
    ) == to_multiset(expected)


@pytest.mark.parametrize("percent", [70, 80])
def test_dedup_matches_brute_force_for_small_vocabulary(spark, percent):
    rng = random.Random(percent)
    rows = [
        (n, " ".join(rng.choices("abc", [3, 1, 1], k=rng.randint(1, 21))))
        for n in range(150)
    ]
    expected, num_edges = brute_force_line_dedup(rows, percent)
    deduped_df = remove_repeated_lines(
        create_documents_df(spark, rows), percent=percent
    )
    assert num_edges > 10
    assert to_multiset(
        deduped_df.select("document.doc_id", "document.text", "removed_lines")
    ) == to_multiset(expected)


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_similar = line_dedup._similar

    def spy_similar(pairs_df, **kwargs):
        pair_counts.append(pairs_df.count())
        return original_similar(pairs_df, **kwargs)

    monkeypatch.setattr(line_dedup, "_similar", spy_similar)
    passage = random_words(70, 0)
    lines = [
        [*passage, *[f"own{n}x{pos // 2}" for pos in range(50)]] for n in range(200)
    ]
    lines += [replace_random_words(words, 3, n) for n, words in enumerate(lines[:20])]
    rows = [(n, " ".join(words)) for n, words in enumerate(lines)]
    deduped_df = remove_repeated_lines(create_documents_df(spark, rows))
    expected = [(n, text if n < 200 else "") for n, text in rows]
    assert to_multiset(
        deduped_df.select("document.doc_id", "document.text")
    ) == to_multiset(expected)
    assert sum(pair_counts) < 5 * len(rows)
