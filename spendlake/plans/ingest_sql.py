"""DuckDB reference queries for the ingestion jobs."""

from spendlake.plans.common_sql import FIELDS, FROM_MESSAGES, FROM_UPLOADS

READ_CSV_UPLOADS = f"{FROM_UPLOADS} SELECT file_id, record_no, {FIELDS} FROM raw"

SCHEMA_GATE = f"""{FROM_UPLOADS},
shapes AS (
    SELECT file_id, greatest(len(lines) - 1, 0) AS records,
           coalesce((SELECT list(field_name) FROM headers h WHERE h.file_id = f.file_id), [])
               AS names
    FROM files f
)
SELECT file_id, records,
       list_filter(['city', 'country', 'email', 'name', 'phone', 'street_address', 'user_id'],
                   lambda x: x NOT IN names) AS missing_user,
       list_filter(['amount', 'currency', 'description', 'merchant', 'payment_method',
                    'transaction_date', 'transaction_id', 'transaction_type', 'user_id'],
                   lambda x: x NOT IN names) AS missing_fact,
       IF(records = 0, 'empty',
          ['ok', 'partial', 'unusable'][1 + sign(len(missing_user)) + sign(len(missing_fact))])
           AS verdict
FROM shapes
"""

UNION_DRIFTING_FILES = f"""{FROM_UPLOADS}
SELECT field_name AS column_name, count(*) FILTER (value <> '') AS filled_rows,
       count(*) FILTER (value = '') AS empty_rows,
       (SELECT count(*) FROM raw) - count(value) AS null_rows
FROM members GROUP BY field_name
"""

INGEST_BRONZE_STREAM = f"""{FROM_MESSAGES}
SELECT arrival_seq AS msg_offset, sent_at, {FIELDS} FROM raw
"""

MALFORMED_MESSAGES = f"""{FROM_MESSAGES}
SELECT msg_offset, sent_at, fault AS reason, hex(msg_value) AS payload_hex,
       octet_length(msg_value) AS payload_bytes
FROM judged WHERE fault IS NOT NULL
"""

MISKEYED_MESSAGES = f"""{FROM_MESSAGES}
SELECT msg_offset, transaction_id, hex(msg_key) AS key_hex,
       IF(coalesce(key_hex, '') = '', 'no_key', 'wrong_key') AS problem
FROM raw JOIN topic_messages ON msg_offset = arrival_seq
WHERE transaction_id <> '' AND msg_key IS DISTINCT FROM encode(transaction_id)
"""

MESSAGE_SCHEMA_PROFILE = f"""{FROM_MESSAGES}
SELECT field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS messages, count(*) / (SELECT count(*) FROM good) AS share,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM members GROUP BY 1, 2
"""

BRONZE_FLUSH_BATCHES = f"""{FROM_MESSAGES},
pauses AS (
    SELECT msg_offset,
           sent_at > lag(sent_at) OVER (ORDER BY msg_offset) + INTERVAL 30 SECONDS AS after_pause
    FROM good
),
runs AS (SELECT *, count(*) FILTER (after_pause) OVER (ORDER BY msg_offset) AS run FROM pauses),
cuts AS (
    SELECT *, (row_number() OVER (PARTITION BY run ORDER BY msg_offset) - 1) // 100 AS cut FROM runs
)
SELECT row_number() OVER (ORDER BY run, cut) AS batch_no, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, count(*) AS records,
       CASE WHEN count(*) = 100 THEN 'size'
            WHEN max(msg_offset) = (SELECT max(msg_offset) FROM good) THEN 'final'
            ELSE 'idle' END AS reason
FROM cuts GROUP BY run, cut
"""

INGEST_METRICS = """
SELECT source_file, count(*) AS records, min(received_at) AS opened_at,
       max(received_at) AS closed_at, row_number() OVER closing AS files_so_far,
       (sum(count(*)) OVER closing)::BIGINT AS records_so_far
FROM bronze_transactions GROUP BY source_file
WINDOW closing AS (ORDER BY max(received_at), source_file)
"""
