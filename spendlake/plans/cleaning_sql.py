"""DuckDB reference queries for the cleaning and file-tracking jobs."""

from spendlake.plans.common_sql import FIELDS, FROM_BRONZE

BRONZE_TO_SILVER = f"{FROM_BRONZE} SELECT arrival_seq, {FIELDS} FROM silver"

SILVER_REJECTS = f"""{FROM_BRONZE}
SELECT arrival_seq, source_file, email, amount, transaction_date,
       list_filter([IF(NOT has_at, 'bad_email', NULL), IF(number IS NULL, 'bad_amount', NULL),
                    IF(number <= 0, 'amount_not_positive', NULL),
                    IF(dated IS NULL, 'bad_date', NULL)], lambda x: x IS NOT NULL) AS reasons
FROM checked WHERE NOT is_silver
"""

GOLD_QUARANTINE = f"""{FROM_BRONZE}
SELECT arrival_seq, transaction_id, user_id, raw_amount, reason FROM silver WHERE reason IS NOT NULL
"""

PENDING_FILE_ROWS = f"""{FROM_BRONZE}
SELECT source_file, count(*) AS rows_read, count(*) FILTER (is_silver) AS rows_written
FROM checked WHERE source_file NOT IN (SELECT file_path FROM file_ledger) GROUP BY source_file
"""
"""The ledger entries that ``incremental_silver`` adds, excluding timestamps."""

PENDING_FILES = """
SELECT 's3://lake.example/' || object_key AS file_path, split_part(object_key, '/', 1) AS layer,
       size_bytes, modified_at
FROM lake_objects
WHERE (object_key LIKE 'bronze/%' OR object_key LIKE 'silver/%') AND object_key LIKE '%.parquet'
  AND 's3://lake.example/' || object_key NOT IN (SELECT file_path FROM file_ledger)
"""

FILE_COUNTS = """
WITH listed AS (SELECT *, 's3://lake.example/' || object_key AS file_path FROM lake_objects)
SELECT layer, count(object_key) AS total_files, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       count(processed_at) AS processed_files, count(object_key) - count(processed_at) AS new_files,
       min(modified_at) FILTER (processed_at IS NULL) AS oldest_new_at,
       count(*) FILTER (modified_at > processed_at) AS rewritten_files,
       (SELECT count(*) FROM file_ledger ANTI JOIN listed USING (file_path)
        WHERE starts_with(file_path, 's3://lake.example/' || layer || '/')) AS vanished_files
FROM (VALUES ('bronze'), ('silver'), ('gold')) AS layers (layer)
LEFT JOIN listed ON starts_with(object_key, layer || '/') AND object_key LIKE '%.parquet'
LEFT JOIN file_ledger USING (file_path)
GROUP BY layer
"""
