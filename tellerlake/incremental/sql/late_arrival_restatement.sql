-- Each day's totals, split by whether the rows landed more than a day late.
-- uses: keyed_transactions
SELECT
    day AS event_date,
    count(*) FILTER (delay <= 1) AS on_time_count,
    coalesce(sum(amount) FILTER (delay <= 1), 0)::DECIMAL(28, 2) AS on_time_amount,
    count(*) FILTER (delay > 1) AS late_count,
    coalesce(sum(amount) FILTER (delay > 1), 0)::DECIMAL(28, 2) AS late_amount,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS restated_amount,
    max(delay)::INT AS max_delay_days
FROM (SELECT day, amount, landed_at::DATE - day AS delay FROM keyed_transactions WHERE day IS NOT NULL)
GROUP BY ALL
