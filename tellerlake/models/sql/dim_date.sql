-- One row per calendar day.
SELECT
    range::DATE AS date,
    strftime(range, '%Y%m%d')::BIGINT AS date_pk,
    unnest(date_part(['year', 'quarter', 'month', 'day'], range)::STRUCT(year INT, quarter INT, month INT, day INT)),
    week(range)::INT AS week_of_year,
    dayofweek(range)::INT + 1 AS day_of_week,
    isodow(range) > 5 AS is_weekend,
    last_day(range) AS month_end_date,
    date_trunc('month', range)::DATE AS month_start_date
FROM range(DATE '2010-01-01', DATE '2099-12-31', INTERVAL 1 DAY)
