-- Each holder's distinct folded product types.
SELECT customer_id, coalesce(string_agg(DISTINCT kind, ', ' ORDER BY kind), '') AS product_types
FROM (SELECT customer_id, lower(trim(product_type, ' ')) AS kind FROM product_enrollments)
GROUP BY ALL
