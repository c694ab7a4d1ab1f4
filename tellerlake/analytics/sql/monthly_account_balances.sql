-- Every account's balance on every day, summed up by month.
-- uses: daily_closing_entries
WITH account_days AS (
    SELECT product_id, unnest(range(DATE '2024-01-01', DATE '2025-09-01', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT product_id FROM daily_closing_entries)
),
balances AS (
    SELECT product_id, day, closing_balance::DECIMAL(18, 2) AS balance
    FROM account_days ASOF JOIN daily_closing_entries USING (product_id, day)
)
SELECT
    product_id, date_trunc('month', day)::DATE AS month_start, count(*)::INT AS balance_days,
    arg_max(balance, day) AS month_end_balance, min(balance) AS min_daily_balance,
    sum(balance) / count(*) AS average_daily_balance
FROM balances
GROUP BY ALL
