import re
from itertools import combinations

import pytest

from leadrank.llm import steps
from leadrank.llm.jaccard_join import drop_similar_documents, similar_documents
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    replace_random_words,
    find_connected_components,
    random_words,
)


def shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    return {tuple(words[start : start + size]) for start in starts}


def brute_force_jaccard_clusters(rows, shingle_size, percent):
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]
    for index, component in find_connected_components(range(len(rows)), edges).items():
        ids = [rows[member][0] for member in component if rows[member][0] is not None]
        yield rows[index][0], len(shingle_sets[index]), min(ids, default=None)


def make_corpus():
    """Return near-duplicates, a transitive chain, texts sharing a passage, and borderline pairs."""
    base_words = random_words(120, 0)
    chain_words = random_words(220, 1)
    passage = random_words(60, 2)
    texts = [replace_random_words(base_words, 1 + i % 4, i) for i in range(60)] + [
        base_words
    ] * 40
    texts += [chain_words[start : start + 150] for start in range(0, 70, 10)]
    texts += [passage + random_words(size, size) for size in range(3, 15)]
    for seed, sizes in enumerate([(20, 23), (19, 23), (20, 24), (19, 24)], start=100):
        texts += [random_words(size, seed) for size in sizes]
    texts += [
        ["Two", "WORDS"],
        ["two\t\vwords"],
        ["É"],
        ["é"],
        ["la"] * 9,
        ["la"] * 300_000,
    ]
    return [
        (800 - i, " ".join(words)) for i, words in enumerate(texts)
    ] + EDGE_CASE_ROWS


@pytest.mark.parametrize(
    ("words", "percent", "hot_from"), [(4, 85, 100_000), (5, 80, 20)]
)
def test_connected_components_match_brute_force(
    spark, monkeypatch, words, percent, hot_from
):
    monkeypatch.setattr(steps, "FEWEST_ROWS_PER_TASK", hot_from)
    result_df = similar_documents(
        create_documents_df(spark, make_corpus()), words, percent
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_jaccard_clusters(make_corpus(), words, percent)
    )


def test_dedup_keeps_lowest_id_per_cluster_and_preserves_columns(spark):
    rows = [
        (2, "a b c"),
        (1, "A b c"),
        (None, "a b c"),
        (3, ""),
        (4, None),
        (None, "alone"),
    ]
    docs_df = create_documents_df(spark, rows)
    deduped_df = drop_similar_documents(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [rows[1], *rows[3:]]
    )


def test_handles_empty_input(spark):
    assert similar_documents(create_documents_df(spark, [])).collect() == []
