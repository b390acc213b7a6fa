"""DuckDB reference queries for the keyword jobs."""

from spendlake.classify.taxonomy import DEFAULT_TAXONOMY
from spendlake.plans.common_sql import (
    FROM_BRONZE,
    FROM_VECTORS,
    build_keyword_matches_cte,
)

KEYWORD_LABELS = f"""{FROM_BRONZE}
SELECT arrival_seq, coalesce(labels, []) AS labels, coalesce(top_score, 0) AS top_score
FROM parsed LEFT JOIN matches_labels USING (text)
"""

KEYWORD_SCORES = f"""{FROM_BRONZE}
SELECT arrival_seq, category, score, matched, is_label FROM parsed JOIN matches USING (text)
"""

PRIMARY_CATEGORY = f"""{FROM_BRONZE}
SELECT arrival_seq, transaction_id, coalesce(labels[1], 'other') AS category,
       coalesce(len(labels) > 1, false) AS is_tie
FROM silver LEFT JOIN matches_labels USING (text)
"""

_BUILT_IN_ROWS = ", ".join(
    f"('{category.name}', {position}, {list(category.keywords)})"
    for position, category in enumerate(DEFAULT_TAXONOMY.categories)
)

DEFAULT_VOCABULARY_LABELS = f"""{FROM_BRONZE},
built_in (category, category_pos, keywords) AS (VALUES {_BUILT_IN_ROWS}),
{build_keyword_matches_cte("built_in_matches", "parsed", "built_in")}
SELECT arrival_seq, category,
       row_number() OVER (PARTITION BY arrival_seq ORDER BY category_pos)::INT AS label_rank, score
FROM parsed JOIN built_in_matches USING (text) WHERE is_label
"""

CATEGORY_COUNTS = f"""{FROM_BRONZE},
labelled AS (SELECT *, unnest(labels) AS category FROM silver JOIN matches_labels USING (text))
SELECT category, count(DISTINCT (description, merchant)) FILTER (arrival_seq IS NOT NULL) AS texts,
       count(DISTINCT merchant) AS merchants, count(arrival_seq) AS silver_rows,
       count(*) FILTER (len(labels) = 1) AS sole_label_rows
FROM taxonomy LEFT JOIN labelled USING (category) GROUP BY category
"""

TOP_CATEGORIES_PER_FILE = f"""{FROM_BRONZE}
SELECT source_file,
       row_number() OVER (PARTITION BY source_file ORDER BY count(*) DESC, category)::INT
           AS category_rank,
       category, count(*) AS texts
FROM (SELECT DISTINCT source_file, description, merchant, text FROM silver)
JOIN matches USING (text) WHERE is_label
GROUP BY source_file, category QUALIFY category_rank <= 5
"""


def _mark_word_boundaries(text: str) -> str:
    """Build SQL that wraps the text and each non-alphanumeric character in boundary markers."""
    marked = rf"regexp_replace({text}, '[^\pL\p{{Nd}}]', chr(1) || '\0' || chr(1), 'g')"
    return f"chr(1) || {marked} || chr(1)"


KEYWORD_HIT_AUDIT = f"""{FROM_BRONZE},
hits AS (
    SELECT *, unnest(matched) AS keyword
    FROM (SELECT text, count(*) AS n FROM parsed GROUP BY text) JOIN matches USING (text)
)
SELECT category, keyword, coalesce(sum(n), 0)::BIGINT AS hit_rows,
       coalesce(sum(n) FILTER (contains({_mark_word_boundaries("text")}, {_mark_word_boundaries("keyword")})), 0)::BIGINT
           AS whole_word_rows,
       coalesce(sum(n) FILTER (is_label), 0)::BIGINT AS labelled_rows,
       coalesce(sum(n) FILTER (score = 1), 0)::BIGINT AS sole_hit_rows
FROM (SELECT DISTINCT category, unnest(keywords) AS keyword FROM taxonomy)
LEFT JOIN hits USING (category, keyword) WHERE keyword <> '' GROUP BY category, keyword
"""

UNCATEGORIZED_MERCHANTS = f"""{FROM_BRONZE}
SELECT row_number() OVER (ORDER BY count(*) FILTER (is_bare) DESC, merchant)::INT AS merchant_rank,
       merchant, count(*) AS transactions, count(*) FILTER (is_bare) AS uncategorized,
       first(description ORDER BY arrival_seq) FILTER (is_bare) AS example_description
FROM (SELECT *, transaction_id NOT IN (SELECT transaction_id FROM bridge) AS is_bare FROM winners)
WHERE merchant IS NOT NULL GROUP BY merchant HAVING uncategorized > 0 QUALIFY merchant_rank <= 100
"""

TAXONOMY_CHANGE_IMPACT = f"""{FROM_BRONZE},
{build_keyword_matches_cte("revised", "winners", "taxonomy_next")}
SELECT coalesce(a.labels[1], 'other') AS old_category,
       coalesce(b.labels[1], 'other') AS new_category, currency, count(*) AS transactions,
       sum(transaction_amount) AS spend
FROM winners LEFT JOIN matches_labels a USING (text) LEFT JOIN revised_labels b USING (text)
WHERE old_category <> new_category GROUP BY ALL
"""

SUGGEST_KEYWORDS = rf"""{FROM_VECTORS},
words AS (
    SELECT DISTINCT text_id, unnest(regexp_extract_all(text, '\pL{{3,}}')) AS word
    FROM texts SEMI JOIN truth USING (text_id)
),
totals AS (SELECT word, count(*) AS total FROM words GROUP BY word),
candidates AS (
    SELECT category, word, count(*) AS support, count(*) / any_value(total) AS confidence
    FROM words JOIN truth USING (text_id) JOIN totals USING (word) JOIN taxonomy USING (category)
    WHERE NOT list_contains(keywords, word) GROUP BY category, word
)
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY support DESC, confidence DESC, word)::INT
           AS word_rank,
       word, support, confidence
FROM candidates WHERE support >= 3 AND confidence >= 0.8 QUALIFY word_rank <= 10
"""
