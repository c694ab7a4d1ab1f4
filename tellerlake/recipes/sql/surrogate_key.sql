-- The hash of every enrollment's account and holder.
SELECT
    md5(array_to_string(
        [coalesce(id::TEXT, '_dbt_utils_surrogate_key_null_') FOR id IN [product_id, customer_id]], '-'
    )) AS holding_pk,
    product_id, customer_id
FROM product_enrollments
