-- Each holder's whole-cent shares of the balances of their accounts.
-- uses: current_balances
WITH holdings AS (
    SELECT DISTINCT product_id, customer_id FROM product_enrollments
    WHERE product_id IS NOT NULL AND customer_id IS NOT NULL
),
balanced AS (
    SELECT
        customer_id, round(balance * 100)::BIGINT AS cents, count(*) OVER account AS holders,
        customer_id = min(customer_id) OVER account AS is_first
    FROM holdings
    LEFT JOIN current_balances USING (product_id)
    WINDOW account AS (PARTITION BY product_id)
),
shares AS (
    SELECT *, (cents // holders + if(is_first, cents % holders, 0)) * 0.01 AS share FROM balanced
)
SELECT
    customer_id, count(*) AS accounts, count(*) FILTER (holders > 1) AS joint_accounts,
    count(*) - count(share) AS accounts_without_balance,
    coalesce(sum(share) FILTER (share > 0), 0)::DECIMAL(28, 2) AS deposits,
    coalesce(-sum(share) FILTER (share < 0), 0)::DECIMAL(28, 2) AS debts,
    coalesce(sum(share), 0)::DECIMAL(28, 2) AS net_position
FROM shares
GROUP BY ALL
