-- The entries whose balance isn't the previous one plus their amount.
-- uses: keyed_transactions
WITH entries AS (
    SELECT DISTINCT ON (product_id, transaction_id, transaction_date)
        product_id, transaction_id, transaction_date, amount, closing_balance::DECIMAL(18, 2) AS balance
    FROM keyed_transactions
    WHERE state IS DISTINCT FROM 'failed'
        AND COLUMNS(['transaction_id', 'product_id', 'transaction_date', 'amount', 'closing_balance']) IS NOT NULL
    ORDER BY landed_at DESC, amount DESC, closing_balance DESC
)
SELECT
    product_id, transaction_id, transaction_date AS transaction_ts, balance AS closing_balance,
    (amount + lag(balance) OVER account)::DECIMAL(18, 2) AS expected_balance,
    (balance - expected_balance)::DECIMAL(18, 2) AS difference
FROM entries
WINDOW account AS (PARTITION BY product_id ORDER BY transaction_date, transaction_id)
QUALIFY difference <> 0
