"""Common table expressions (CTEs) shared by the jobs' reference queries."""

from spendlake.schemas import TRANSACTION_FIELDS

FIELDS = ", ".join(TRANSACTION_FIELDS)


def surrogate_key(*columns: str) -> str:
    """Return a SQL expression that hashes the given string columns into a surrogate key."""
    concat_expr = " || ".join(f"coalesce({column}, 'None')" for column in columns)
    return f"CAST('0x' || left(md5({concat_expr}), 12) AS BIGINT)"


SEARCH_TEXT = r"""
    lower(regexp_replace(coalesce(description, '') || ' ' || coalesce(merchant, ''),
                         '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))"""


def build_keyword_matches_cte(
    cte_name: str, texts_table: str, taxonomy_table: str = "taxonomy"
) -> str:
    """Build CTEs for the matched keywords per text and category, and the top-scoring labels."""
    return f"""
{cte_name} AS (
    SELECT text, category, category_pos, list_sort(list(keyword)) AS matched,
           count(*)::INT AS score, count(*) = max(count(*)) OVER (PARTITION BY text) AS is_label
    FROM (SELECT DISTINCT text FROM {texts_table})
    JOIN (SELECT DISTINCT category, category_pos, unnest(keywords) AS keyword FROM {taxonomy_table})
      ON keyword <> '' AND contains(text, keyword)
    GROUP BY text, category, category_pos
),
{cte_name}_labels AS (
    SELECT text, list(category ORDER BY category_pos) AS labels, max(score) AS top_score
    FROM {cte_name} WHERE is_label GROUP BY text
)"""


def build_category_ctes(suffix: str, matches_cte: str) -> str:
    """Build suffixed ``links``, ``dim_category`` and ``bridge`` CTEs from keyword matches."""
    return f"""
links{suffix} AS (
    SELECT loadable.*, category AS category_type,
           {surrogate_key("category", "merchant")} AS category_id
    FROM loadable JOIN {matches_cte} USING (text) WHERE is_label
),
dim_category{suffix} AS (
    SELECT DISTINCT ON (category_id) category_id, category_type, merchant
    FROM links{suffix} ORDER BY arrival_seq
),
bridge{suffix} AS (SELECT DISTINCT transaction_id, category_id FROM links{suffix})"""


_AMOUNT = r" *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity)) *"
_TIME = r"[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
_DATE = rf" *(\d{{4}}-\d\d-\d\d|\d{{4}}/\d\d/\d\d)({_TIME})? *"

_LAYERS = rf"""
parsed AS (
    SELECT *, {SEARCH_TEXT} AS text, coalesce(contains(email, '@'), false) AS has_at,
           CASE WHEN regexp_full_match(amount, '{_AMOUNT}')
                THEN TRY_CAST(trim(amount) AS DOUBLE) END AS number,
           CASE WHEN regexp_full_match(transaction_date, '{_DATE}')
                 AND NOT starts_with(trim(transaction_date), '0000')
                THEN TRY_CAST(regexp_extract(trim(transaction_date), '^.{{10}}([T ][0-9:.]+)?')
                              AS TIMESTAMP) END AS dated
    FROM raw
),
checked AS (
    SELECT *, coalesce(has_at AND number > 0 AND dated IS NOT NULL, false) AS is_silver FROM parsed
),
silver AS (
    SELECT * REPLACE (number AS amount, dated AS transaction_date), amount AS raw_amount,
           CAST(strftime(dated, '%Y%m%d%H%M') AS BIGINT) AS date_id,
           {surrogate_key("transaction_type", "currency", "payment_method")} AS payment_id,
           CASE WHEN number < 1e16
                THEN CAST(CAST(number AS VARCHAR) AS DECIMAL(18, 2)) END AS transaction_amount,
           CASE WHEN transaction_id IS NULL THEN 'null_transaction_id'
                WHEN user_id IS NULL THEN 'null_user_id'
                WHEN NOT isfinite(number) THEN 'amount_not_finite'
                WHEN number >= 1e16 THEN 'amount_too_large' END AS reason
    FROM checked WHERE is_silver
),
loadable AS (SELECT * FROM silver WHERE reason IS NULL),
winners AS (SELECT DISTINCT ON (transaction_id) * FROM loadable ORDER BY arrival_seq),
fact AS (SELECT transaction_id, date_id, user_id, payment_id, transaction_amount FROM winners),
dim_user AS (
    SELECT DISTINCT ON (user_id)
           user_id, name, street_address AS address, phone AS phone_number, city, country, email
    FROM loadable ORDER BY arrival_seq
),
dim_date AS (
    SELECT DISTINCT date_id, year(dated)::INT AS year, quarter(dated)::INT AS quarter,
           month(dated)::INT AS month, dayname(dated) AS weekday, day(dated)::INT AS day,
           hour(dated)::INT AS hour, minute(dated)::INT AS minute
    FROM loadable
),
dim_payment AS (
    SELECT DISTINCT ON (payment_id)
           payment_id, transaction_type AS payment_type, currency AS payment_currency,
           payment_method
    FROM loadable ORDER BY arrival_seq
),
{build_keyword_matches_cte("matches", "parsed")},
{build_category_ctes("", "matches")}"""

FROM_BRONZE = f"WITH RECURSIVE raw AS (SELECT * FROM bronze_transactions), {_LAYERS}"
"""CTEs over bronze: silver, loadable and deduplicated rows, keyword matches and gold tables."""

_PIVOT_FIELDS = ", ".join(
    f"max(value) FILTER (field_name = '{name}') AS {name}"
    for name in TRANSACTION_FIELDS
)

_FROM_LOG = rf"""
decoded AS (SELECT *, try(decode(msg_value)) AS body FROM log),
judged AS MATERIALIZED (
    SELECT *,
           CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
                WHEN body IS NULL THEN 'bad_utf8'
                WHEN NOT json_valid(body)
                  OR regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'),
                                    '(?i),\s*[\]}}]|nan|inf') THEN 'bad_json'
                WHEN NOT regexp_matches(body, '^\s*\{{') THEN 'not_object' END AS fault
    FROM decoded
),
good AS MATERIALIZED (SELECT msg_offset, sent_at, body FROM judged WHERE fault IS NULL),
members AS (
    SELECT DISTINCT ON (msg_offset, member.key)
           msg_offset, member.key AS field_name, member.type, member.value ->> '$' AS value
    FROM good, json_each(body) AS member ORDER BY member.id DESC
),
raw AS (
    SELECT msg_offset AS arrival_seq, sent_at, {_PIVOT_FIELDS}
    FROM good LEFT JOIN members USING (msg_offset) GROUP BY msg_offset, sent_at
),
{_LAYERS}"""

FROM_MESSAGES = f"WITH log AS (SELECT * FROM topic_messages), {_FROM_LOG}"
"""Like ``FROM_BRONZE``, but over the topic, with CTEs for message validation and JSON fields."""

FROM_PARTITIONS = f"""
WITH timed AS (
    SELECT *, max(appended_at) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS sent_at
    FROM partitioned_messages
),
log AS (
    SELECT * REPLACE (
               row_number() OVER (ORDER BY sent_at, msg_partition, msg_offset, message_id)
               AS msg_offset
           ),
           msg_offset AS partition_offset
    FROM timed
),
{_FROM_LOG}"""
"""Like ``FROM_MESSAGES``, but over the partitioned topic, merged into one ordered log."""

FROM_UPLOADS = rf"""
WITH files AS (
    SELECT file_id, regexp_extract_all(csv_text, '("[^"]*"|[^"\r\n])+') AS lines FROM csv_uploads
),
lines AS (
    SELECT file_id, generate_subscripts(lines, 1) - 1 AS record_no,
           regexp_extract_all(',' || unnest(lines), ',(("[^"]*")+|[^,]*)', 1) AS cells
    FROM files
),
cells AS (
    SELECT file_id, record_no, place,
           IF(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell) AS value
    FROM (SELECT *, generate_subscripts(cells, 1) AS place, unnest(cells) AS cell FROM lines)
),
headers AS (
    SELECT file_id, value AS field_name, max(place) AS place
    FROM cells WHERE record_no = 0 GROUP BY ALL
),
members AS (
    SELECT file_id, record_no, field_name, value
    FROM lines JOIN headers USING (file_id) LEFT JOIN cells USING (file_id, record_no, place)
    WHERE record_no > 0
),
raw AS (
    SELECT row_number() OVER (ORDER BY file_id, record_no) AS arrival_seq, file_id, record_no,
           {_PIVOT_FIELDS}
    FROM members GROUP BY file_id, record_no
),
{_LAYERS}"""
"""Like ``FROM_BRONZE``, but over well-formed CSV uploads, with CTEs for headers and fields."""

FROM_VECTORS = f"""
WITH texts AS (SELECT *, {SEARCH_TEXT} AS text FROM text_vectors),
usable AS (
    SELECT text_id, text, description, merchant, embedding::DOUBLE[] AS vector FROM texts
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
prototypes AS (
    SELECT category, category_pos, prototype::DOUBLE[] AS prototype FROM taxonomy
    WHERE len(prototype) = 64 AND len(list_filter(prototype, lambda x: isfinite(x))) = 64
),
scores AS (
    SELECT text_id, category, category_pos,
           coalesce(list_dot_product(vector, prototype) / nullif(sqrt(
               list_dot_product(vector, vector) * list_dot_product(prototype, prototype)), 0), 0)
               AS similarity
    FROM usable, prototypes
),
ranked AS (
    SELECT *, round(similarity, 9) AS compared, row_number() OVER (
               PARTITION BY text_id ORDER BY round(similarity, 9) DESC, category_pos
           )::INT AS label_rank
    FROM scores
),
embedded AS (SELECT * FROM ranked WHERE label_rank = 1 OR (label_rank <= 3 AND compared > 0.3)),
embedded_labels AS (
    SELECT text_id, list(category ORDER BY label_rank) AS labels FROM embedded GROUP BY text_id
),
truth AS (SELECT DISTINCT text_id, category FROM text_reviews WHERE category IS NOT NULL),
{build_keyword_matches_cte("text_matches", "texts")}"""
"""CTEs over stored texts: similarity scores, keyword and embedding labels, and ground truth."""

FROM_BRONZE_AND_VECTORS = f"{FROM_BRONZE}, {FROM_VECTORS.strip().removeprefix('WITH ')}"
