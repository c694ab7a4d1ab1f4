-- Each holder's enrollment facts, paired with the current versions of their accounts.
-- uses: fact_product_enrollments, dim_product
SELECT
    customer_id,
    count(*) AS products_held_count,
    coalesce(string_agg(DISTINCT kind, ', ' ORDER BY kind), '') AS product_types_held,
    coalesce(sum(credit_limit) FILTER (kind = 'credit card'), 0)::DECIMAL(28, 2) AS total_credit_limit_current
FROM fact_product_enrollments
JOIN (SELECT product_id, lower(product_type) AS kind FROM dim_product WHERE is_current) USING (product_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
