-- The enrollment versions valid at each month end, by type.
-- uses: month_ends, snp_product_enrollments
WITH valid AS (
    SELECT
        as_of, customer_id, if(product_type <> '', product_type, 'unknown') AS kind,
        coalesce(credit_limit, 0)::DECIMAL(18, 2) AS amount
    FROM month_ends JOIN snp_product_enrollments ON valid_from <= instant AND instant < coalesce(valid_to, 'infinity')
)
SELECT
    as_of, kind AS product_type, count(*) AS enrollments, count(DISTINCT customer_id) AS customers,
    sum(amount)::DECIMAL(28, 2) AS total_limit,
    (max(holder_total) FILTER (customer_id IS NOT NULL))::DECIMAL(28, 2) AS largest_customer_limit
FROM (SELECT *, sum(amount) OVER (PARTITION BY as_of, kind, customer_id) AS holder_total FROM valid)
GROUP BY ALL
