-- The stream ends at the same balances as a batch over all rows.
-- uses: current_balances
SELECT * FROM current_balances
