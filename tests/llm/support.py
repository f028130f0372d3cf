"""Small test corpora and brute-force reference implementations."""

import random
import string
from collections import Counter

import duckdb
from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key rank digest winner node size length words lines owner document bucket component"
    " score found ids start shard count draw line word position"
).split()

EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n"),
    (904, "?! ... 42"),
    (905, "Twice the very same row"),
    (905, "Twice the very same row"),
    (906, "One id, two texts"),
    (906, "Another text under that id"),
    (None, "A row that has no id"),
    (None, None),
    (-907, "Ünïcödé 漢字 🙂\x00 ẞ İ   end"),
]


def create_documents_df(spark, rows):
    """Create a three-partition DataFrame of (doc_id, text) rows plus ``CONFLICTING_COLUMNS``."""
    extra_cols = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return (
        create_df(spark, rows, "doc_id long, text string")
        .withColumns(extra_cols)
        .repartition(3)
    )


def random_words(count, seed, alphabet=string.ascii_lowercase):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


def replace_random_words(words, num_edits, seed):
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    indices = random.Random(seed).sample(range(len(words)), num_edits)
    replacements = dict(zip(indices, random_words(num_edits, f"edit {seed}")))
    return [replacements.get(index, word) for index, word in enumerate(words)]


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return components


def to_multiset(rows):
    """Convert rows to a multiset for order-insensitive comparison that preserves duplicates."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()
