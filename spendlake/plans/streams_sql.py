"""DuckDB SQL for the expected output of the streaming jobs once the topic is drained."""

from spendlake.plans.common_sql import FROM_BRONZE, FROM_MESSAGES

_LATEST = """
SELECT DISTINCT ON (user_id) user_id, name, street_address AS address, phone AS phone_number,
       city, country, email, dated AS as_of, [name, street_address, phone, city, country, email]
           AS details
FROM loadable ORDER BY dated DESC, arrival_seq DESC
"""

UPSERT_USER_LATEST = f"""
WITH stored AS ({FROM_BRONZE} {_LATEST}),
streamed AS ({FROM_MESSAGES} {_LATEST}),
final AS (
    SELECT DISTINCT ON (user_id) *
    FROM (SELECT *, 1 AS side FROM stored UNION ALL SELECT *, 2 FROM streamed)
    ORDER BY as_of DESC, side DESC
)
SELECT final.* EXCLUDE (details, side),
       CASE WHEN stored.as_of IS NULL THEN 'inserted'
            WHEN stored.details IS DISTINCT FROM final.details THEN 'updated'
            ELSE 'unchanged' END AS action
FROM final LEFT JOIN stored USING (user_id)
"""

STREAM_NEW_TRANSACTIONS = f"""
WITH stored AS ({FROM_BRONZE} SELECT * FROM fact),
streamed AS ({FROM_MESSAGES} SELECT * FROM winners)
SELECT transaction_id, date_id, user_id, payment_id, transaction_amount, arrival_seq AS msg_offset
FROM streamed ANTI JOIN stored USING (transaction_id)
"""

STREAM_HOURLY_CATEGORY_SPEND = f"""{FROM_MESSAGES}
SELECT date_trunc('hour', dated) AS hour_start, category, currency, count(*) AS transactions,
       sum(transaction_amount) AS spend
FROM (SELECT *, unnest(coalesce(labels, ['other'])) AS category
      FROM winners LEFT JOIN matches_labels USING (text))
GROUP BY ALL
"""

STREAM_QUALITY_ALERTS = f"""{FROM_MESSAGES}
SELECT date_trunc('hour', judged.sent_at) AS hour_start, count(*) AS messages,
       count(fault) AS malformed, count(*) FILTER (NOT has_at) AS bad_email,
       count(arrival_seq) - count(*) FILTER (number > 0) AS bad_amount,
       count(arrival_seq) - count(dated) AS bad_date, count(*) FILTER (NOT is_silver) AS rejected,
       messages >= 10 AND 5 * (malformed + rejected) > messages AS alert
FROM judged LEFT JOIN checked ON arrival_seq = msg_offset GROUP BY hour_start
"""

STREAM_VELOCITY_ALERTS = f"""{FROM_MESSAGES}
SELECT user_id, time_bucket(INTERVAL 5 MINUTES, dated) - to_minutes(back) AS window_start,
       count(DISTINCT transaction_id) AS transactions, count(DISTINCT merchant) AS merchants
FROM loadable, (VALUES (0), (5)) AS steps (back)
GROUP BY user_id, window_start HAVING transactions >= 5
"""

STREAM_USER_SESSIONS = f"""{FROM_MESSAGES},
pauses AS (
    SELECT *, dated > lag(dated) OVER (PARTITION BY user_id ORDER BY dated) + INTERVAL 30 MINUTES
                  AS after_pause
    FROM winners
)
SELECT user_id, min(dated) AS session_start, max(dated) AS session_end, count(*) AS transactions,
       count(DISTINCT merchant) AS merchants
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY dated) AS session
      FROM pauses)
GROUP BY user_id, session
"""

EXACT_MERCHANT_MESSAGES = f"""{FROM_MESSAGES}
SELECT merchant, count(*) AS messages FROM raw WHERE merchant <> '' GROUP BY merchant
"""
"""The exact counts that ``approx_heavy_merchants`` estimates."""
