"""Check the corpus queries that can be expressed in SQL against their reference SQL."""

import pytest

from penprint.llm import queries
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    queries.nearest_vectors: queries.NEAREST_VECTORS_SQL,
    queries.benchmark_contamination: queries.BENCHMARK_CONTAMINATION_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, small, query):
    assert_matches_sql(query(spark, small), small, SQL_BY_QUERY[query])
