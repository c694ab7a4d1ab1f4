-- The debits that leave more owed than the greatest card limit then valid.
-- uses: keyed_transactions, snp_product_enrollments
WITH debits AS (
    SELECT
        transaction_id, customer_id, product_id, moment AS transaction_ts, -closing_balance::DECIMAL(18, 2) AS owed, (
        SELECT max(credit_limit)::DECIMAL(18, 2) FROM snp_product_enrollments
        WHERE product_id = ledger.product_id AND product_type = 'CREDIT CARD'
            AND valid_from <= moment AND moment < coalesce(valid_to, 'infinity')
    ) AS credit_limit
    FROM keyed_transactions AS ledger
    WHERE amount < 0
)
SELECT *, (owed - credit_limit)::DECIMAL(18, 2) AS excess FROM debits WHERE excess > 0
