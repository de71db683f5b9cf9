"""DuckDB reference queries for brute-force nearest neighbours, used by tests to validate the vector search."""

VALID_VECTORS = """
SELECT vec_id AS id, label, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
"""

COSINE_NEIGHBOURS = f"""
WITH vectors AS MATERIALIZED ({VALID_VECTORS} AND len([x FOR x IN embedding IF x <> 0]) > 0),
scored AS (
    SELECT a.id AS item_id_1, b.id AS item_id_2, list_cosine_similarity(a.vector, b.vector) AS score
    FROM vectors a JOIN vectors b ON a.id <> b.id
)
SELECT item_id_1,
    CAST(row_number() OVER (PARTITION BY item_id_1 ORDER BY round(score, 9) DESC, item_id_2) AS INT) AS rank,
    item_id_2, score
FROM scored QUALIFY rank <= 50
"""
