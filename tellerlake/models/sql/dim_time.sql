-- One row per second of the day.
SELECT
    md5(second_of_day::TEXT) AS time_pk,
    second_of_day,
    unnest(date_part(['hour', 'minute'], clock)),
    second(clock)::INT AS second,
    clock::TEXT AS time_label
FROM (SELECT range::INT AS second_of_day, TIME '00:00:00' + to_seconds(range) AS clock FROM range(86400))
