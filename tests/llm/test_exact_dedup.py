import hashlib
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadrank.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    misra_gries,
)
from tests.llm.support import EDGE_CASE_ROWS, to_multiset, create_documents_df

ROWS = [
    *[(doc_id, "a common text" + " " * (doc_id % 3)) for doc_id in range(200)],
    *[(200 + i, f"pair {i // 2}") for i in range(300)],
    (600, "a common text"),
    (601, "long " * 400_000),
    (602, "long\v\f" * 400_000),
    *EDGE_CASE_ROWS,
]


def brute_force_dedup(rows):
    by_digest = defaultdict(list)
    for doc_id, text in rows:
        normalised = re.sub(r"[\x20\x09-\x0d]", "", text or "")
        by_digest[hashlib.sha256(normalised.encode()).digest()].append((doc_id, text))
    for digest, group in by_digest.items():
        group.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0))
        for rank, (doc_id, text) in enumerate(group):
            yield text, (doc_id, group[0][0], len(group), rank == 0, digest)


@pytest.mark.parametrize("counters", [3, None])
def test_dedup_matches_brute_force_for_frequent_and_rare_digests(spark, counters):
    docs_df = create_documents_df(spark, ROWS)
    expected = list(brute_force_dedup(ROWS))
    assert to_multiset(mark_exact_duplicates(docs_df, counters)) == to_multiset(
        row for _, row in expected
    )
    deduped_df = drop_exact_duplicates(docs_df, counters)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        (r[0], text) for text, r in expected if r[3]
    )


def test_handles_empty_input(spark):
    assert mark_exact_duplicates(create_documents_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(create_documents_df(spark, [])).isEmpty()


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.binary(max_size=1))), st.integers(1, 4))
def test_misra_gries_respects_size_and_error_bounds(batches, counters):
    stream = [
        pa.record_batch({"digest": pa.array(batch, pa.binary())}) for batch in batches
    ]
    rows = [row for batch in misra_gries(stream, counters) for row in batch.to_pylist()]
    summary = {row["digest"]: row["seen"] for row in rows}
    exact_counts = Counter(sum(batches, []))
    assert len(summary) <= counters
    for digest, count in exact_counts.items():
        assert (
            0 <= count - summary.get(digest, 0) <= exact_counts.total() / (counters + 1)
        )
