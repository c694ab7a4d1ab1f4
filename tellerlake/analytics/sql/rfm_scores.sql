-- Fifths of the customers by recency, frequency and money moved.
-- uses: window_events
WITH measured AS (
    SELECT
        customer_id, (DATE '2025-09-22' - max(day))::INT AS recency_days, count(*) AS frequency,
        sum(abs(amount))::DECIMAL(28, 2) AS monetary
    FROM window_events
    WHERE NOT is_contact
    GROUP BY ALL
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM measured
