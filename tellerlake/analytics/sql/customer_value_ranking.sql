-- All customers in descending order of lifetime value.
-- uses: keyed_transactions
WITH valued AS (
    SELECT customer_id, round(coalesce(sum(amount), 0))::DECIMAL(28, 2) AS lifetime_value
    FROM keyed_transactions
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    rank() OVER best_first AS value_rank,
    sum(greatest(lifetime_value, 0)) OVER best_first
        / nullif(sum(greatest(lifetime_value, 0)) OVER (), 0) AS cumulative_share
FROM valued
WINDOW best_first AS (ORDER BY lifetime_value DESC)
