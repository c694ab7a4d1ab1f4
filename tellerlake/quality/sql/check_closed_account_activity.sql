-- The movements that come after a version of their account and have no valid one.
-- uses: keyed_transactions, dim_product
WITH uncovered AS (
    SELECT
        product_id, moment, amount,
        (SELECT max(valid_to) FROM dim_product WHERE product_id = ledger.product_id AND valid_to <= moment)
            AS closed_at,
        (SELECT min(valid_from) FROM dim_product WHERE product_id = ledger.product_id AND valid_from > moment)
            AS reopened_at
    FROM keyed_transactions AS ledger
    WHERE amount <> 0 AND state IS DISTINCT FROM 'failed' AND NOT EXISTS (
        FROM dim_product
        WHERE product_id = ledger.product_id AND valid_from <= moment AND moment < coalesce(valid_to, 'infinity')
    )
)
SELECT
    product_id, closed_at, reopened_at, count(*) AS txn_count, sum(amount)::DECIMAL(28, 2) AS txn_amount,
    max(moment) AS last_ts
FROM uncovered
WHERE closed_at IS NOT NULL
GROUP BY ALL
