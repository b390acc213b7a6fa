"""DuckDB reference queries for the reporting jobs."""

from spendlake.plans.common_sql import FROM_BRONZE

_FACTS = f"""{FROM_BRONZE},
facts AS (
    SELECT *, payment_currency AS currency, make_date(year, month, day) AS spend_day,
           make_date(year, month, 1) AS month_start
    FROM fact
    JOIN dim_date USING (date_id) JOIN dim_user USING (user_id) JOIN dim_payment USING (payment_id)
),
fact_categories AS (
    SELECT DISTINCT transaction_id, category_type FROM bridge JOIN dim_category USING (category_id)
)"""

SPEND_BY_CATEGORY = f"""{_FACTS}
SELECT category_type, currency, count(*) AS transactions, count(DISTINCT user_id) AS users,
       sum(transaction_amount) AS spend
FROM facts JOIN fact_categories USING (transaction_id) GROUP BY ALL
"""

ALLOCATED_CATEGORY_SPEND = f"""{_FACTS},
shares AS (
    SELECT month_start, currency, coalesce(category_type, 'other') AS category_type,
           (transaction_amount::DECIMAL(30, 2) * 100)::BIGINT AS cents,
           count(*) OVER (PARTITION BY transaction_id) AS parts,
           row_number() OVER (PARTITION BY transaction_id ORDER BY category_type) AS place
    FROM facts LEFT JOIN fact_categories USING (transaction_id)
)
SELECT month_start, currency, category_type, count(*) AS transactions,
       (sum(cents // parts + (place <= cents % parts)::INT)::DECIMAL(30, 0) * 0.01)::DECIMAL(38, 2)
           AS allocated_spend
FROM shares GROUP BY ALL
"""

CALENDAR_SPEND_ROLLUP = f"""{_FACTS}
SELECT currency,
       CASE grouping(year, quarter, month, day) WHEN 0 THEN 'day' WHEN 1 THEN 'month'
            WHEN 3 THEN 'quarter' WHEN 7 THEN 'year' ELSE 'all' END AS grain,
       year, quarter, month, day, count(*) AS transactions, count(DISTINCT user_id) AS users,
       sum(transaction_amount) AS spend
FROM facts GROUP BY currency, ROLLUP (year, quarter, month, day)
"""

PAYMENT_MIX_CUBE = f"""{_FACTS}
SELECT currency, grouping(country, payment_type, payment_method)::INT AS totalled,
       country, payment_type, payment_method, count(*) AS transactions,
       sum(transaction_amount) AS spend, max(transaction_amount) AS largest
FROM facts GROUP BY currency, CUBE (country, payment_type, payment_method)
"""

WEEKDAY_HOUR_ACTIVITY = f"""{_FACTS}
SELECT weekday, hour::INT AS hour, count(date_id) AS transactions, count(DISTINCT user_id) AS users,
       first(date_id ORDER BY in_minute DESC, date_id) AS peak_date_id,
       coalesce(max(in_minute), 0) AS peak_transactions
FROM (SELECT dayname(DATE '2024-01-01' + (i // 24)::INT) AS weekday, i % 24 AS hour
      FROM range(168) AS week (i))
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY date_id) AS in_minute FROM facts)
USING (weekday, hour) GROUP BY weekday, hour
"""

TOP_MERCHANTS_PER_CATEGORY = f"""{_FACTS}
SELECT category_type, currency,
       row_number() OVER (PARTITION BY category_type, currency
                          ORDER BY sum(transaction_amount) DESC, merchant)::INT AS merchant_rank,
       merchant, count(*) AS transactions, sum(transaction_amount) AS spend
FROM bridge JOIN dim_category USING (category_id) JOIN facts USING (transaction_id)
WHERE merchant IS NOT NULL GROUP BY category_type, currency, merchant QUALIFY merchant_rank <= 10
"""

ROLLING_CATEGORY_SPEND = f"""{_FACTS},
daily AS (
    SELECT category_type, currency, spend_day, sum(transaction_amount) AS spend
    FROM facts JOIN fact_categories USING (transaction_id) GROUP BY ALL
)
SELECT today.*, sum(past.spend) FILTER (today.spend_day - past.spend_day < 7) AS spend_7d,
       sum(past.spend) AS spend_30d
FROM daily today JOIN daily past
  ON today.category_type = past.category_type AND today.currency IS NOT DISTINCT FROM past.currency
 AND today.spend_day - past.spend_day BETWEEN 0 AND 29
GROUP BY ALL
"""

CATEGORY_AFFINITY = f"""{_FACTS},
items AS (
    SELECT *, count(*) OVER (PARTITION BY category_type) AS baskets
    FROM (SELECT DISTINCT user_id, month_start, category_type
          FROM facts JOIN fact_categories USING (transaction_id))
)
SELECT a.category_type AS category_a, b.category_type AS category_b, count(*) AS baskets_both,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT (user_id, month_start)) FROM items)
           / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b USING (user_id, month_start)
WHERE a.category_type < b.category_type GROUP BY 1, 2, 4, 5
"""

USER_MONTHLY_STATEMENT = f"""{_FACTS},
monthly AS (
    SELECT user_id, currency, month_start, name, count(*) AS transactions,
           sum(transaction_amount) AS spend, max(transaction_amount) AS largest
    FROM facts GROUP BY ALL
)
SELECT this.*,
       this.spend - coalesce(
           sum(past.spend) FILTER (past.month_start + INTERVAL 1 MONTH = this.month_start), 0
       ) AS spend_change,
       sum(past.spend) AS spend_to_date
FROM monthly this JOIN monthly past
  ON this.user_id = past.user_id AND this.currency IS NOT DISTINCT FROM past.currency
 AND past.month_start <= this.month_start
GROUP BY 1, 2, 3, 4, 5, 6, 7
"""

COHORT_RETENTION = f"""{_FACTS},
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_users
    FROM (SELECT user_id, min(month_start) AS cohort_month FROM facts GROUP BY user_id)
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since,
       count(DISTINCT user_id) AS active_users, cohort_users,
       active_users / cohort_users AS retention
FROM facts JOIN cohorts USING (user_id) GROUP BY cohort_month, months_since, cohort_users
"""

_SAME_CHARGE = "user_id, merchant, currency, transaction_amount"

_CHARGES = f"""{FROM_BRONZE},
charges AS (
    SELECT *, lag(transaction_id) OVER same AS previous_id, lag(dated) OVER same AS previous_date
    FROM winners WHERE merchant <> '' AND currency <> ''
    WINDOW same AS (PARTITION BY {_SAME_CHARGE} ORDER BY dated, arrival_seq)
)"""

RECURRING_PAYMENTS = f"""{_CHARGES}
SELECT {_SAME_CHARGE}, count(*) AS payments, min(dated)::DATE AS first_day,
       max(dated)::DATE AS last_day
FROM charges GROUP BY {_SAME_CHARGE}
HAVING payments >= 3 AND bool_and(dated::DATE - previous_date::DATE BETWEEN 27 AND 33)
"""

DOUBLE_CHARGES = f"""{_CHARGES}
SELECT transaction_id, {_SAME_CHARGE}, transaction_date, previous_id, previous_date
FROM charges WHERE dated <= previous_date + INTERVAL 120 SECONDS
"""

USER_HISTORY = f"""{FROM_BRONZE},
changes AS (
    SELECT *, [name, street_address, phone, city, country, email] AS details FROM loadable
    QUALIFY details IS DISTINCT FROM
            lag(details) OVER (PARTITION BY user_id ORDER BY dated, arrival_seq)
)
SELECT user_id, row_number() OVER history::INT AS version_no, name, street_address AS address,
       phone AS phone_number, city, country, email, dated AS valid_from,
       lead(dated) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW history AS (PARTITION BY user_id ORDER BY dated, arrival_seq)
"""

LINKED_USER_ACCOUNTS = f"""{FROM_BRONZE},
details AS (
    SELECT DISTINCT user_id, lower(trim(email, ' ')) AS email,
           regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM loadable WHERE user_id <> ''
),
contacts AS (
    SELECT user_id, 'email ' || email AS contact FROM details
    WHERE email NOT LIKE '@%' AND email NOT LIKE '%@'
    UNION ALL
    SELECT user_id, 'phone ' || digits FROM details WHERE length(digits) >= 7
),
edges AS (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM contacts a JOIN contacts b USING (contact)
),
reach (user_id, other) AS (
    SELECT user_id, user_id FROM details
    UNION
    SELECT reach.user_id, edges.other FROM reach JOIN edges ON edges.user_id = reach.other
)
SELECT user_id, min(other) AS group_id, count(DISTINCT other) AS group_size
FROM reach GROUP BY user_id
"""

EXACT_ACTIVE_USERS = f"""{FROM_BRONZE}
SELECT category, coalesce(month, 'all') AS period, count(*) AS row_count,
       count(DISTINCT user_id) AS users
FROM (SELECT user_id, strftime(dated, '%Y-%m') AS month,
             unnest(coalesce(labels, ['other'])) AS category
      FROM loadable LEFT JOIN matches_labels USING (text))
GROUP BY category, ROLLUP (month)
"""
"""Exact counts for validating the ``approx_active_users`` estimates."""

SORTED_AMOUNTS = f"""{FROM_BRONZE}
SELECT currency, payment_method, list_sort(list(transaction_amount)) AS amounts
FROM winners GROUP BY ALL
"""
"""Sorted amounts for validating the ``approx_amount_quantiles`` estimates."""
