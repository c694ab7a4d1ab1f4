-- Whether each customer has any event.
-- uses: attach_metrics
SELECT customer_id, transactions + interactions > 0 AS ever_active FROM attach_metrics
