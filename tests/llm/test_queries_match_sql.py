import pytest

from leadrank.llm import queries, queries_sql
from tests.llm.support import run_sql
from tests.support import assert_same_rows

SQL_BY_QUERY = {
    queries.best_matching_vectors: queries_sql.BEST_INNER_PRODUCTS,
    queries.exact_copies: queries_sql.EXACT_DUPLICATES,
    queries.near_copies: queries_sql.NEAR_DUPLICATE_GROUPS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, medium_data, query):
    assert_same_rows(
        query(spark, medium_data), run_sql(medium_data, SQL_BY_QUERY[query])
    )
