-- Every non-zero transaction counted in each of its four periods, under its type and under all types.
-- uses: keyed_transactions, dim_product
WITH typed AS (
    SELECT customer_id, amount, day, (
        SELECT coalesce(min(nullif(product_type, '')), 'unknown') FROM dim_product
        WHERE product_id = ledger.product_id AND valid_from <= moment AND moment < coalesce(valid_to, 'infinity')
    ) AS kind
    FROM keyed_transactions AS ledger
    WHERE amount <> 0 AND day BETWEEN DATE '2010-01-01' AND DATE '2099-12-30'
),
by_period AS (
    SELECT *, unnest([strftime(day, '%Y-%m'), year(day) || '-Q' || quarter(day), year(day)::TEXT, 'all']) AS period
    FROM typed
)
SELECT
    period, product_type, count(*) AS txn_count, count(DISTINCT customer_id) AS customers,
    sum(greatest(amount, 0))::DECIMAL(28, 2) AS credit_amount, sum(greatest(-amount, 0))::DECIMAL(28, 2) AS debit_amount
FROM (SELECT *, unnest([kind, 'all']) AS product_type FROM by_period)
GROUP BY ALL
