-- Each agreed row lasts until the first later run that lacks its key or agrees on another limit.
-- Rows of a key that last until the same run are one version, which the first of them opens.
-- uses: enrollment_files
WITH runs AS (
    SELECT extract_ts FROM enrollment_files UNION SELECT TIMESTAMP '2025-09-22 23:00'
),
listed AS (
    SELECT *, count(*) OVER (PARTITION BY enrollment_pk, extract_ts) = 1 AS agreed
    FROM (SELECT DISTINCT * FROM enrollment_files)
),
lasting AS (
    SELECT *, least(
        (
            SELECT min(later.extract_ts) FROM listed AS later
            WHERE later.enrollment_pk = this.enrollment_pk AND later.extract_ts > this.extract_ts
                AND later.agreed AND later.credit_limit IS DISTINCT FROM this.credit_limit
        ),
        (
            SELECT min(runs.extract_ts) FROM runs
            WHERE runs.extract_ts > this.extract_ts AND NOT EXISTS (
                FROM listed AS later
                WHERE later.enrollment_pk = this.enrollment_pk AND later.extract_ts = runs.extract_ts
            )
        )
    ) AS valid_to
    FROM listed AS this
    WHERE agreed
)
SELECT
    enrollment_pk, product_id, customer_id, enrollment_date, upper(product_type) AS product_type, credit_limit,
    extract_ts AS valid_from, valid_to
FROM lasting
QUALIFY extract_ts = min(extract_ts) OVER (PARTITION BY enrollment_pk, valid_to)
