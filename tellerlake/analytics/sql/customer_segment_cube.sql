-- The full mart by gender, age band and holdings, with every subtotal.
-- uses: customer_360_all
WITH banded AS (
    SELECT
        *,
        if(gender IN ('male', 'female'), gender, 'other') AS gender_band,
        CASE
            WHEN date_of_birth IS NULL OR date_of_birth = DATE '1900-01-01' THEN 'unknown'
            WHEN date_of_birth > DATE '2025-09-22' THEN 'unknown'
            WHEN date_of_birth > DATE '1995-09-22' THEN 'under_30'
            WHEN date_of_birth > DATE '1980-09-22' THEN '30_44'
            WHEN date_of_birth > DATE '1965-09-22' THEN '45_59'
            ELSE '60_plus'
        END AS birth_band,
        if(products_held_count < 3, products_held_count::TEXT, '3_plus') AS product_band
    FROM customer_360_all
)
SELECT
    coalesce(gender_band, 'all') AS gender,
    coalesce(birth_band, 'all') AS age_band,
    coalesce(product_band, 'all') AS holdings,
    count(*) AS customers,
    count(*) FILTER (is_active90) AS active_customers,
    sum(txn_amount_90d::DECIMAL(28, 2))::DECIMAL(28, 2) AS txn_amount_90d,
    sum(total_txn_value_lifetime::DECIMAL(28, 2))::DECIMAL(28, 2) AS lifetime_value,
    sum(total_credit_limit_current)::DECIMAL(28, 2) AS credit_limit
FROM banded
GROUP BY CUBE (gender_band, birth_band, product_band)
HAVING customers > 0
