-- The transactions in each hour of the week.
-- uses: keyed_transactions
WITH slots AS (
    SELECT (range // 24 + 1)::INT AS day_of_week, (range % 24)::INT AS hour FROM range(168)
),
timed AS (
    SELECT
        dayofweek(day) + 1 AS day_of_week, hour(moment) AS hour, day, customer_id, amount,
        count(*) OVER (PARTITION BY day, hour(moment)) AS that_hour
    FROM keyed_transactions
    WHERE day BETWEEN DATE '2010-01-01' AND DATE '2025-09-22'
)
SELECT
    slots.*, day_of_week IN (1, 7) AS is_weekend, count(day) AS txn_count, count(DISTINCT customer_id) AS customers,
    coalesce(sum(abs(amount)), 0)::DECIMAL(28, 2) AS gross_amount,
    coalesce(max(that_hour), 0) AS peak_count, first(day ORDER BY that_hour DESC, day) AS peak_date
FROM slots NATURAL LEFT JOIN timed
GROUP BY ALL
