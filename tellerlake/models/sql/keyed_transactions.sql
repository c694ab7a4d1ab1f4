-- Every ledger row with its key, its day, its whole second, its exact amount and its folded status.
SELECT
    *,
    md5(
        coalesce(transaction_id::TEXT, '_dbt_utils_surrogate_key_null_') || '-'
        || coalesce(strftime(transaction_date, '%Y%m%d%H%M%S'), '_dbt_utils_surrogate_key_null_')
    ) AS transaction_pk,
    transaction_date::DATE AS day,
    strftime(transaction_date, '%Y-%m-%d %H:%M:%S')::TIMESTAMP AS moment,
    transaction_amount::DECIMAL(18, 2) AS amount,
    lower(trim(status, ' ')) AS state
FROM transaction_history
