import pytest

from staywatch.llm import queries, queries_sql
from tests.comparison import assert_matches_sql

QUERY_SQL = {
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.nearest_vectors: queries_sql.NEAREST_VECTORS,
    queries.repeated_passages: queries_sql.DEDUPLICATED_TEXTS,
}


@pytest.mark.parametrize("query", QUERY_SQL)
def test_query_matches_reference_sql(spark, corpus_folder, query):
    assert_matches_sql(query(spark, corpus_folder), QUERY_SQL[query], corpus_folder)
