"""Brute-force DuckDB SQL that computes reference results for selected queries."""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS parts
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM (
    SELECT asking.vec_id AS query_id, other.vec_id,
        list_dot_product(asking.parts, other.parts)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS other ON asking.vec_id != other.vec_id
    WHERE asking.vec_id % 50 = 0
)
QUALIFY rank <= 5
"""

DUPLICATE_EMBEDDINGS_SQL = """
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS parts
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM vectors AS one JOIN vectors AS other ON one.vec_id != other.vec_id
    WHERE list_cosine_similarity(one.parts, other.parts) >= 0.9
), reach (vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reach.vec_id, partner FROM reach JOIN links ON reached = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
    min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reach GROUP BY vec_id
"""

DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE bags AS (
    SELECT doc_id, words[start : start + 4] AS shingle, count(*) AS weight,
        sum(count(*)) OVER (PARTITION BY doc_id) AS total
    FROM (
        SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '\S+') AS words FROM documents
    ), unnest(generate_series(1, greatest(len(words) - 4, 1))) AS _ (start)
    GROUP BY doc_id, shingle
), links AS (
    SELECT one.doc_id, other.doc_id AS partner, sum(least(one.weight, other.weight)) AS overlap
    FROM bags AS one JOIN bags AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.total, other.total
    HAVING 5 * overlap >= 4 * (one.total + other.total - overlap)
), reach (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reach.doc_id, partner FROM reach JOIN links ON reached = links.doc_id
)
SELECT doc_id, min(reached) AS class_id, doc_id = min(reached) AS kept FROM reach GROUP BY doc_id
"""
