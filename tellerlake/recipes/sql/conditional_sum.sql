-- Each holder's total of credit card limits.
SELECT customer_id, coalesce(sum(amount) FILTER (kind = 'credit card'), 0)::DECIMAL(28, 2) AS card_limits
FROM (SELECT *, limit_amount::DECIMAL(18, 2) AS amount, lower(trim(product_type, ' ')) AS kind FROM product_enrollments)
GROUP BY ALL
