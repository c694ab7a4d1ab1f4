-- Every ledger row with the customer and product versions valid at its second.
-- uses: keyed_transactions, dim_customer, dim_product
SELECT
    transaction_pk, ledger.customer_id, ledger.product_id, transaction_amount, moment AS transaction_ts,
    holder.valid_from AS customer_valid_from, enrollment_pk, product_type, account.valid_from AS product_valid_from
FROM keyed_transactions AS ledger
LEFT JOIN dim_customer AS holder
    ON holder.customer_id = ledger.customer_id
    AND holder.valid_from <= moment AND moment < coalesce(holder.valid_to, 'infinity')
LEFT JOIN dim_product AS account
    ON account.product_id = ledger.product_id
    AND account.valid_from <= moment AND moment < coalesce(account.valid_to, 'infinity')
