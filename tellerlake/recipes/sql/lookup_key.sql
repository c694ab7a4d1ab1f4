-- Every transaction's calendar and time keys, computed from its time.
-- uses: split_timestamp
SELECT
    *,
    if(event_date BETWEEN '2010-01-01' AND '2099-12-30', strftime(event_date, '%Y%m%d')::BIGINT, NULL) AS event_date_pk,
    md5(epoch(event_time::TIME)::INT::TEXT) AS event_time_pk
FROM split_timestamp
