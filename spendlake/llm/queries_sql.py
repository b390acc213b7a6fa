"""DuckDB equivalents of the queries in :mod:`spendlake.llm.queries` that SQL can express."""

EXACT_TOP_K = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS components
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id,
           list_dot_product(q.components, v.components)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""

LINE_DEDUP = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, place, list(line) OVER ahead AS content, list(place) OVER ahead AS places
    FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later AS (
    SELECT doc_id, places FROM windows WHERE len(places) = 3
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(places) AS place, true AS is_covered FROM later
), cleaned AS (
    SELECT doc_id,
           string_agg(line, chr(10) ORDER BY place) FILTER (WHERE is_covered IS NULL) AS kept,
           count(content) AS n_lines, count(is_covered) AS n_removed_lines
    FROM lines LEFT JOIN windows USING (doc_id, place) LEFT JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, CASE WHEN text IS NOT NULL THEN coalesce(kept, '') END AS text,
       n_lines, n_removed_lines
FROM documents JOIN cleaned USING (doc_id)
"""
