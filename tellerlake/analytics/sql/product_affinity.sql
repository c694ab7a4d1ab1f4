-- How often each two product types have the same holder.
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY kind) AS holders, count(DISTINCT customer_id) OVER () AS everyone
    FROM (
        SELECT DISTINCT customer_id, lower(trim(product_type, ' ')) AS kind
        FROM product_enrollments
        WHERE customer_id IS NOT NULL AND kind <> ''
    )
)
SELECT
    a.kind AS type_a, b.kind AS type_b, a.holders AS holders_a, b.holders AS holders_b, count(*) AS holders_both,
    count(*) / a.holders AS confidence, count(*) / a.holders / (b.holders / a.everyone) AS lift
FROM held AS a
JOIN held AS b ON b.customer_id = a.customer_id AND b.kind <> a.kind
GROUP BY a.kind, b.kind, a.holders, b.holders, a.everyone
