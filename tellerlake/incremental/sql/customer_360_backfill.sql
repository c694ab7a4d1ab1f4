-- Each month end's profiles, computed separately from all events up to then.
-- uses: month_ends, activity_events, snp_customer, snp_product_enrollments
WITH activity AS (
    SELECT
        as_of, customer_id,
        count(amount) FILTER (as_of - day < 90) AS txn_count_90d,
        coalesce(sum(amount) FILTER (as_of - day < 90), 0)::DECIMAL(28, 2) AS txn_amount_90d,
        count(*) FILTER (is_contact AND as_of - day < 90) AS interactions_90d,
        round(coalesce(sum(amount), 0))::DECIMAL(28, 2) AS lifetime_value
    FROM month_ends JOIN activity_events ON day <= as_of
    GROUP BY ALL
),
details AS (
    SELECT as_of, customer_id, email, mobile
    FROM month_ends JOIN snp_customer ON valid_from <= instant AND instant < coalesce(valid_to, 'infinity')
),
held AS (
    SELECT
        as_of, customer_id, count(*) AS products,
        sum(credit_limit::DECIMAL(18, 2)) FILTER (product_type = 'CREDIT CARD') AS limits
    FROM month_ends JOIN snp_product_enrollments ON valid_from <= instant AND instant < coalesce(valid_to, 'infinity')
    GROUP BY ALL
)
SELECT
    * EXCLUDE (products, limits),
    coalesce(products, 0) AS products_held_count,
    coalesce(limits, 0)::DECIMAL(28, 2) AS total_credit_limit
FROM details NATURAL JOIN activity NATURAL LEFT JOIN held
WHERE txn_count_90d + interactions_90d > 0
