-- Each inherited version compared with all earlier ones of its customer.
WITH numbered AS (
    SELECT
        customer_id, valid_from, valid_to,
        row_number() OVER (PARTITION BY customer_id ORDER BY valid_from, valid_to NULLS LAST) AS place
    FROM legacy_customer_history
    WHERE valid_to IS NULL OR valid_to > valid_from
)
SELECT
    this.customer_id, this.valid_from, this.valid_to,
    nullif(max(coalesce(earlier.valid_to, 'infinity')), 'infinity') AS earlier_valid_to
FROM numbered AS this
JOIN numbered AS earlier ON earlier.customer_id = this.customer_id AND earlier.place < this.place
WHERE this.valid_from < coalesce(earlier.valid_to, 'infinity')
GROUP BY this.customer_id, this.valid_from, this.valid_to, this.place
