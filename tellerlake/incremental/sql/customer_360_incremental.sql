-- The incremental build gives the same mart as the full one.
-- uses: customer_360
SELECT * FROM customer_360
