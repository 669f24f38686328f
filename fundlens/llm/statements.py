"""DuckDB reference SQL for testing the parts of the corpus queries that plain SQL can express."""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS whole
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.whole, v.whole)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""

SECRET_COUNTS_SQL = """
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id,
       len(list_filter(
           regexp_extract_all(
               text,
               '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)',
               2),
           lambda value: length(value) >= 8)) AS n_assign,
       len(regexp_extract_all(text, 'AKIA[A-Z0-9]{12,}')) AS n_access,
       len(regexp_extract_all(text, '[0-9a-f]{32,}')) AS n_hex
FROM texts
"""

SOURCE_TARGETS_SQL = r"""
WITH sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes GROUP BY source
), levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER filled - source_size))
           / (sum(weight) OVER () - sum(weight) OVER filled + weight) AS words_per_weight
    FROM sources
    WINDOW filled AS (ORDER BY source_size / weight, source)
)
SELECT doc_id, size, source_size,
       least(3 * source_size, weight * (SELECT max(words_per_weight) FROM levels)) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
"""
