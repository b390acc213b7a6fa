"""DuckDB reference queries for the data quality jobs."""

from spendlake.plans.common_sql import FIELDS, FROM_BRONZE, surrogate_key
from spendlake.schemas import TRANSACTION_FIELDS

CHECK_KEYS = f"""{FROM_BRONZE},
labelled AS (
    SELECT *, {surrogate_key("category", "merchant")} AS category_id
    FROM silver JOIN matches USING (text) WHERE is_label
),
candidates (table_name, has_null, key, content) AS (
    SELECT 'dim_user', user_id IS NULL, [user_id],
           [name, street_address, phone, city, country, email] FROM silver
    UNION ALL
    SELECT 'dim_date', false, [date_id::VARCHAR], [] FROM silver
    UNION ALL
    SELECT 'dim_payment', false, [payment_id::VARCHAR],
           [transaction_type, currency, payment_method] FROM silver
    UNION ALL
    SELECT 'transaction_fact', reason IS NOT NULL, [transaction_id],
           [date_id::VARCHAR, user_id, payment_id::VARCHAR, transaction_amount::VARCHAR] FROM silver
    UNION ALL
    SELECT 'dim_category', false, [category_id::VARCHAR], [category, merchant] FROM labelled
    UNION ALL
    SELECT 'transaction_category_bridge', transaction_id IS NULL,
           [transaction_id, category_id::VARCHAR], [] FROM labelled
),
keys AS (
    SELECT table_name, has_null, count(*) AS n, count(DISTINCT content) AS variants
    FROM candidates GROUP BY table_name, has_null, key
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS candidates,
       coalesce(sum(n) FILTER (has_null), 0)::BIGINT AS null_violations,
       count(*) FILTER (NOT has_null) AS distinct_keys,
       count(*) FILTER (NOT has_null AND n > 1) AS repeated_keys,
       count(*) FILTER (NOT has_null AND variants > 1) AS conflicting_keys
FROM unnest(['dim_user', 'dim_date', 'dim_payment', 'dim_category', 'transaction_fact',
             'transaction_category_bridge']) AS names (table_name)
LEFT JOIN keys USING (table_name) GROUP BY table_name
"""

CHECK_FOREIGN_KEYS = FROM_BRONZE + " UNION ALL ".join(
    f"""
SELECT '{name}' AS foreign_key, {column}::VARCHAR AS missing_key, count(*) AS child_rows
FROM {child} WHERE {column} NOT IN (
    SELECT {column} FROM {parent_rows} WHERE source_file IN (SELECT file_path FROM file_ledger)
) GROUP BY {column}
"""
    for name, child, column, parent_rows in [
        ("fact_date", "fact", "date_id", "loadable"),
        ("fact_user", "fact", "user_id", "loadable"),
        ("fact_payment", "fact", "payment_id", "loadable"),
        ("bridge_fact", "bridge", "transaction_id", "loadable"),
        ("bridge_category", "bridge", "category_id", "links"),
    ]
)

SURROGATE_KEY_COLLISIONS = f"""{FROM_BRONZE},
key_uses (table_name, surrogate_key, arrival_seq, parts) AS (
    SELECT 'dim_payment', payment_id, arrival_seq, [transaction_type, currency, payment_method]
    FROM loadable
    UNION ALL
    SELECT 'dim_category', category_id, arrival_seq, [category_type, merchant] FROM links
)
SELECT table_name, surrogate_key, count(DISTINCT parts) AS combinations, count(*) AS uses,
       min(arrival_seq) AS first_seq, count(*) FILTER (parts IS DISTINCT FROM kept) AS misfiled_uses
FROM (SELECT *, first(parts) OVER (PARTITION BY table_name, surrogate_key ORDER BY arrival_seq)
                    AS kept FROM key_uses)
GROUP BY table_name, surrogate_key HAVING combinations > 1
"""

RESENT_TRANSACTIONS = f"""{FROM_BRONZE}
SELECT transaction_id, count(*) AS arrivals,
       count(*) FILTER (content IS NOT DISTINCT FROM kept) - 1 AS exact_copies,
       arg_min(transaction_amount, arrival_seq) AS kept_amount,
       arg_max(transaction_amount, arrival_seq) AS last_amount,
       count(DISTINCT [user_id]) AS users, count(DISTINCT [merchant]) AS merchants,
       count(DISTINCT [currency]) AS currencies
FROM (SELECT *, row({FIELDS}) AS content,
             first(content) OVER (PARTITION BY transaction_id ORDER BY arrival_seq) AS kept
      FROM loadable)
GROUP BY transaction_id HAVING arrivals > 1
"""

LAYER_RECONCILIATION = f"""{FROM_BRONZE}
SELECT b.received_at::DATE AS received_day, count(*) AS bronze_rows,
       count(*) FILTER (NOT b.is_silver) AS rejected, count(s.reason) AS quarantined,
       count(*) FILTER (b.is_silver AND s.reason IS NULL AND w.arrival_seq IS NULL) AS resent,
       count(w.arrival_seq) AS loaded
FROM checked b LEFT JOIN silver s USING (arrival_seq) LEFT JOIN winners w USING (arrival_seq)
GROUP BY received_day
"""

BRONZE_COLUMN_PROFILE = " UNION ALL ".join(rf"""
SELECT '{name}' AS column_name, count(*) - count(value) AS null_rows,
       count(*) FILTER (value = '') AS empty_rows,
       count(*) FILTER (regexp_matches(value, '^[ \t\r\n]|[ \t\r\n]$')) AS padded_rows,
       count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_length,
       first(value ORDER BY copies DESC, value) AS top_value, coalesce(max(copies), 0) AS top_rows
FROM (SELECT {name} AS value, count({name}) OVER (PARTITION BY {name}) AS copies
      FROM bronze_transactions)
""" for name in TRANSACTION_FIELDS)

LATE_ARRIVALS = f"""{FROM_BRONZE}
SELECT received_at::DATE AS received_day, count(*) FILTER (seconds < 0) AS early_rows,
       count(*) FILTER (seconds BETWEEN 0 AND 3600) AS prompt_rows,
       count(*) FILTER (seconds > 3600 AND seconds <= 86400) AS late_rows,
       count(*) FILTER (seconds > 86400) AS very_late_rows, min(dated) AS oldest_date,
       count(DISTINCT dated::DATE) FILTER (dated < received_at::DATE) AS reopened_days
FROM (SELECT *, (epoch_us(received_at) - epoch_us(dated)) / 1e6 AS seconds FROM silver)
GROUP BY received_day
"""
