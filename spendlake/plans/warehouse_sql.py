"""DuckDB SQL for the expected output of the warehouse jobs."""

from spendlake.plans.common_sql import (
    FROM_BRONZE,
    FROM_BRONZE_AND_VECTORS,
    FROM_MESSAGES,
    FROM_UPLOADS,
    build_category_ctes,
    build_keyword_matches_cte,
    surrogate_key,
)
from spendlake.schemas import BRIDGE, FACT, GOLD_TABLES

DIM_USER = f"{FROM_BRONZE} SELECT * FROM dim_user"
DIM_DATE = f"{FROM_BRONZE} SELECT * FROM dim_date"
DIM_PAYMENT = f"{FROM_BRONZE} SELECT * FROM dim_payment"
DIM_CATEGORY = f"{FROM_BRONZE} SELECT * FROM dim_category"
TRANSACTION_FACT = f"{FROM_BRONZE} SELECT * FROM fact"
TRANSACTION_CATEGORY_BRIDGE = f"{FROM_BRONZE} SELECT * FROM bridge"

_FLAT_STAR = """
SELECT fact.*, weekday, address, payment_currency,
       coalesce(ids, []) AS category_ids, coalesce(types, []) AS category_types
FROM fact
JOIN dim_date USING (date_id) JOIN dim_user USING (user_id) JOIN dim_payment USING (payment_id)
LEFT JOIN (
    SELECT transaction_id, list_sort(list(category_id)) AS ids,
           list_sort(list(DISTINCT category_type)) AS types
    FROM bridge JOIN dim_category USING (category_id) GROUP BY transaction_id
) USING (transaction_id)
"""

SILVER_TO_GOLD = FROM_BRONZE + _FLAT_STAR
CSV_TO_GOLD = FROM_UPLOADS + _FLAT_STAR
STREAM_TO_GOLD = FROM_MESSAGES + _FLAT_STAR

SILVER_TO_GOLD_BY_EMBEDDING = f"""{FROM_BRONZE_AND_VECTORS},
found AS (
    SELECT loadable.*, text_id FROM loadable
    LEFT JOIN usable ON usable.description = coalesce(loadable.description, '')
                    AND usable.merchant = coalesce(loadable.merchant, '')
),
mixed AS (
    SELECT *, {surrogate_key("category", "merchant")} AS category_id FROM (
        SELECT found.*, category, similarity FROM found JOIN embedded USING (text_id)
        UNION ALL
        SELECT found.*, category, NULL FROM found JOIN matches USING (text)
        WHERE is_label AND text_id IS NULL
    )
),
entries AS (SELECT DISTINCT ON (category_id) * FROM mixed ORDER BY arrival_seq)
SELECT mixed.transaction_id, category_id, entries.category AS category_type, entries.merchant,
       max(mixed.similarity) AS similarity
FROM mixed JOIN entries USING (category_id) GROUP BY ALL
"""

_LOAD_NO = "IF(source_file IN (SELECT file_path FROM file_ledger), 1, 2) AS load_no"

_TWO_LOADS = f"""{FROM_BRONZE},
loaded AS (SELECT *, {_LOAD_NO} FROM loadable),
loaded_links AS (SELECT *, {_LOAD_NO} FROM links),
loaded_facts AS (SELECT DISTINCT ON (transaction_id) * FROM loaded ORDER BY load_no, arrival_seq)"""

INCREMENTAL_GOLD = f"""{_TWO_LOADS},
users AS (
    SELECT DISTINCT ON (user_id) user_id, street_address AS address
    FROM loaded ORDER BY load_no, arrival_seq
),
pairs AS (SELECT transaction_id, category_id, min(load_no) AS added FROM loaded_links GROUP BY ALL)
SELECT transaction_id, date_id, user_id, payment_id, transaction_amount, load_no, address,
       count(added) AS bridge_rows, count(*) FILTER (added = 2) AS new_bridge_rows
FROM loaded_facts JOIN users USING (user_id) LEFT JOIN pairs USING (transaction_id) GROUP BY ALL
"""

RECOVER_GOLD_LOAD = _TWO_LOADS + " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, count(*) FILTER (added = 1) AS rows_before,
       rows_before AS rows_while_stopped, count(*) AS rows_after, rows_after AS distinct_keys_after
FROM (SELECT min(load_no) AS added FROM {"loaded_links" if "category_id" in table.key else "loaded"}
      GROUP BY {", ".join(table.key)})
""" for name, table in GOLD_TABLES.items())

MERGE_DAILY_SPEND = f"""{_TWO_LOADS}
SELECT dated::DATE AS spend_day, payment_id, count(*) AS transactions,
       sum(transaction_amount) AS spend,
       CASE WHEN min(load_no) = 2 THEN 'inserted' WHEN max(load_no) = 2 THEN 'updated'
            ELSE 'unchanged' END AS action
FROM loaded_facts GROUP BY spend_day, payment_id
"""

_BOTH_TAXONOMIES = f"""{FROM_BRONZE},
{build_keyword_matches_cte("next_matches", "parsed", "taxonomy_next")},
{build_category_ctes("_next", "next_matches")}"""

RELABEL_AFTER_TAXONOMY_CHANGE = f"""{_BOTH_TAXONOMIES}
SELECT transaction_id, category_id, category_type, 'insert' AS action
FROM (FROM bridge_next EXCEPT FROM bridge) JOIN dim_category_next USING (category_id)
UNION ALL
SELECT transaction_id, category_id, category_type, 'delete'
FROM (FROM bridge EXCEPT FROM bridge_next) JOIN dim_category USING (category_id)
"""

_CURRENT = {FACT: "fact", BRIDGE: "bridge"}
_REFRESHED = {FACT: "fact", BRIDGE: "bridge_next", "dim_category": "dim_category_next"}

WAREHOUSE_FULL_REFRESH = _BOTH_TAXONOMIES + " UNION ALL ".join(
    f"""
SELECT '{name}' AS table_name, {column_no} AS column_no, '{column}' AS column_name,
       '{data_type}' AS data_type, count(*) AS row_count, count(*) - count({column}) AS null_count
FROM {_REFRESHED.get(name, name)}
"""
    for name, table in GOLD_TABLES.items()
    for column_no, (column, data_type) in enumerate(table.columns.items(), start=1)
)

LAYER_REPORT = f"""{FROM_BRONZE}
SELECT 'bronze' AS layer, 'bronze' AS table_name, count(*) AS row_count,
       count(DISTINCT source_file) AS bronze_files FROM raw
UNION ALL SELECT 'silver', 'silver', count(*), NULL FROM silver
""" + "".join(
    f"UNION ALL SELECT 'gold', '{name}', count(*), NULL FROM {_CURRENT.get(name, name)}\n"
    for name in GOLD_TABLES
)

_PREVIEWED = {
    "bronze": ("raw", "arrival_seq"),
    "silver": ("silver", "arrival_seq"),
    **{
        name: (_CURRENT.get(name, name), ", ".join(table.key))
        for name, table in GOLD_TABLES.items()
    },
}

PREVIEWED_KEYS = FROM_BRONZE + " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, row_number() OVER (ORDER BY {key}) AS row_no,
       concat_ws('|', {key}) AS row_key
FROM {relation} QUALIFY row_no <= 5
""" for name, (relation, key) in _PREVIEWED.items())
"""The rows that ``layer_previews`` returns, without their JSON."""
