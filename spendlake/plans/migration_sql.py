"""DuckDB reference queries for the migration jobs that can be expressed in SQL."""

from spendlake.plans.common_sql import FROM_PARTITIONS

STREAM_PARTITIONED_TOPIC = f"""{FROM_PARTITIONS}
SELECT transaction_id, date_id, user_id, payment_id, transaction_amount, msg_partition,
       partition_offset AS msg_offset, arrivals, address, coalesce(links, 0) AS bridge_rows
FROM winners
JOIN log ON log.msg_offset = arrival_seq
JOIN dim_user USING (user_id)
JOIN (SELECT transaction_id, count(*) AS arrivals FROM loadable GROUP BY ALL) USING (transaction_id)
LEFT JOIN (SELECT transaction_id, count(*) AS links FROM bridge GROUP BY ALL) USING (transaction_id)
"""
