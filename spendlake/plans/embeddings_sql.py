"""DuckDB reference queries for the embedding jobs."""

from spendlake.plans.common_sql import (
    FROM_BRONZE,
    FROM_BRONZE_AND_VECTORS,
    FROM_VECTORS,
)

_HASHED = rf"""{FROM_BRONZE},
category_texts AS (
    SELECT category, category_pos, array_to_string([category] || keywords, ' ') AS text
    FROM taxonomy
),
inputs AS (
    SELECT 'transaction' AS kind, text FROM parsed UNION SELECT 'category', text FROM category_texts
),
tokens AS (
    SELECT text, md5(unnest(regexp_extract_all(text, '[\pL\p{{Nd}}]+'))) AS digest
    FROM (SELECT DISTINCT text FROM inputs)
),
weights AS (
    SELECT text, ('0x' || digest[1:2])::INT % 64 AS place,
           sum(1 - 2 * (('0x' || digest[3:4])::INT % 2)) AS weight
    FROM tokens GROUP BY ALL
),
hashed AS (
    SELECT text, list(coalesce(weight, 0)::DOUBLE ORDER BY place) AS vector
    FROM (SELECT DISTINCT text, unnest(range(64)) AS place FROM inputs)
    LEFT JOIN weights USING (text, place) GROUP BY text
)"""

EMBED_TEXTS = f"""{_HASHED}
SELECT kind, text AS input_text, vector::FLOAT[] AS embedding FROM inputs JOIN hashed USING (text)
"""

ENCODER_LABELS = f"""{_HASHED},
scores AS (
    SELECT a.text, category, category_pos,
           coalesce(list_dot_product(a.vector, b.vector) / nullif(sqrt(
               list_dot_product(a.vector, a.vector) * list_dot_product(b.vector, b.vector)), 0), 0)
               AS similarity
    FROM hashed a, (category_texts JOIN hashed b USING (text))
),
kept AS (
    SELECT *, round(similarity, 9) > 0.3 AS is_above, row_number() OVER (
               PARTITION BY text ORDER BY round(similarity, 9) DESC, category_pos) AS place
    FROM scores QUALIFY place = 1 OR (place <= 3 AND is_above)
)
SELECT arrival_seq, list(category ORDER BY place) AS labels,
       arg_min(similarity, place) AS top_similarity, NOT bool_or(is_above) AS is_fallback
FROM parsed JOIN kept USING (text) GROUP BY arrival_seq
"""

COSINE_SCORES = f"{FROM_VECTORS} SELECT text_id, category, similarity FROM scores"

EMBEDDING_LABELS = f"""{FROM_VECTORS}
SELECT text_id, label_rank, category, similarity, compared <= 0.3 AS is_fallback FROM embedded
"""

CLASSIFY_WITH_FALLBACK = f"""{FROM_BRONZE_AND_VECTORS}
SELECT arrival_seq, IF(text_id IS NULL, 'keyword', 'embedding') AS method,
       coalesce(e.labels, k.labels, []) AS labels,
       coalesce(e.labels[1], k.labels[1], 'other') AS primary_category
FROM parsed LEFT JOIN matches_labels k USING (text)
LEFT JOIN usable ON usable.description = coalesce(parsed.description, '')
                AND usable.merchant = coalesce(parsed.merchant, '')
LEFT JOIN embedded_labels e USING (text_id)
"""

VECTOR_STORE_GAPS = f"""{FROM_VECTORS}
SELECT description, merchant, affected_rows,
       IF((description, merchant) IN (SELECT (description, merchant) FROM texts),
          'unusable', 'missing') AS problem
FROM (SELECT coalesce(description, '') AS description, coalesce(merchant, '') AS merchant,
             count(*) AS affected_rows
      FROM bronze_transactions GROUP BY 1, 2)
ANTI JOIN usable USING (description, merchant)
"""

CLASSIFIER_AGREEMENT = f"""{FROM_VECTORS}
SELECT coalesce(k.labels[1], 'other') AS keyword_category, e.labels[1] AS embedding_category,
       count(*) AS texts, count(*) FILTER (list_has_any(k.labels, e.labels)) AS overlapping,
       count(*) FILTER (list_sort(k.labels) = list_sort(e.labels)) AS identical
FROM usable JOIN embedded_labels e USING (text_id) LEFT JOIN text_matches_labels k USING (text)
GROUP BY 1, 2
"""

EVALUATE_CLASSIFIERS = f"""{FROM_VECTORS},
reviewed AS (SELECT * FROM usable SEMI JOIN truth USING (text_id)),
predicted AS (
    SELECT 'embedding' AS method, text_id, category FROM reviewed JOIN embedded USING (text_id)
    UNION ALL
    SELECT 'keyword', text_id, category FROM reviewed JOIN text_matches USING (text) WHERE is_label
),
counts AS (
    SELECT m.method, t.category,
           (SELECT count(*) FROM predicted p JOIN truth USING (text_id, category)
            WHERE p.method = m.method AND p.category = t.category) AS hits,
           (SELECT count(*) FROM predicted p
            WHERE p.method = m.method AND p.category = t.category) AS given,
           (SELECT count(*) FROM truth JOIN reviewed USING (text_id)
            WHERE truth.category = t.category) AS due
    FROM (VALUES ('keyword'), ('embedding')) AS m (method), taxonomy t
)
SELECT method, category, hits, given - hits AS false_alarms, due - hits AS misses,
       hits / nullif(given, 0) AS precision_score, hits / nullif(due, 0) AS recall_score,
       2 * hits / nullif(given + due, 0) AS f1_score
FROM counts
"""

SIMILARITY_THRESHOLD_SWEEP = f"""{FROM_VECTORS},
judged AS (
    SELECT ranked.*, truth.category IS NOT NULL AS is_right
    FROM ranked LEFT JOIN truth USING (text_id, category)
    WHERE ranked.text_id IN (SELECT text_id FROM truth)
),
settings AS (
    SELECT pct::INT AS threshold_pct, cap::INT AS max_labels, count(text_id) AS predicted,
           count(*) FILTER (is_right) AS hits,
           count(*) FILTER (compared <= pct / 100) AS fallback_texts,
           coalesce(2 * hits / nullif(
               predicted + (SELECT count(*) FROM truth JOIN usable USING (text_id)), 0), 0)
               AS f1_score
    FROM (SELECT pct, cap FROM range(10, 61, 5) AS a (pct), range(1, 4) AS b (cap))
    LEFT JOIN judged ON label_rank = 1 OR (label_rank <= cap AND compared > pct / 100)
    GROUP BY pct, cap
)
SELECT *, row_number() OVER (ORDER BY f1_score DESC, threshold_pct, max_labels) = 1 AS is_best
FROM settings
"""
