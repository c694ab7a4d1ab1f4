-- What is owed on each card against its limit.
-- uses: current_balances
WITH cards AS (
    SELECT product_id, max(limit_amount)::DECIMAL(18, 2) AS credit_limit
    FROM product_enrollments
    WHERE product_id IS NOT NULL AND lower(trim(product_type, ' ')) = 'credit card'
    GROUP BY ALL
)
SELECT
    product_id, credit_limit, balance_ts,
    greatest(-balance, 0)::DECIMAL(18, 2) AS owed,
    if(credit_limit > 0, owed / credit_limit, NULL) AS utilization,
    if(credit_limit > 0, owed > credit_limit, NULL) AS over_limit
FROM cards NATURAL LEFT JOIN current_balances
