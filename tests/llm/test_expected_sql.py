"""Tests that compare the similarity joins with their reference SQL."""

from fareline.llm import expected_sql, queries
from tests.support import assert_matches_sql, parametrize_queries


@parametrize_queries(
    (queries.near_duplicate_documents, expected_sql.NEAR_DUPLICATE_DOCUMENTS),
    (queries.near_duplicate_embeddings, expected_sql.NEAR_DUPLICATE_EMBEDDINGS),
)
def test_query_matches_reference_sql(spark, generated_dir, query, sql):
    assert_matches_sql(query(spark, generated_dir), sql, generated_dir)
