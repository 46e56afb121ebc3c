"""DuckDB SQL for the expected result of the exact vector search."""

_VALID_EMBEDDING_PREDICATE = """len(embedding) = 64 AND len(list_filter(embedding, lambda value: isfinite(value))) = 64
    AND len(list_filter(embedding, lambda value: value != 0)) > 0"""

NEAREST_VECTORS = f"""
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, vec_id)::INT AS match_rank,
    vec_id, score
FROM (
    SELECT question_id, vec_id, list_cosine_similarity(asked.embedding::DOUBLE[], held.embedding::DOUBLE[]) AS score
    FROM (FROM question_vectors WHERE {_VALID_EMBEDDING_PREDICATE}) asked, (FROM embeddings WHERE {_VALID_EMBEDDING_PREDICATE}) held)
QUALIFY match_rank <= 5"""
