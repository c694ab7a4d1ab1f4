-- The profile of every active customer.
-- uses: customer_360_all
SELECT * EXCLUDE (built_at) FROM customer_360_all WHERE is_active90
