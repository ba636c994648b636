-- Per client id and UTC day: events, volume by direction and failures.
SELECT client_id, CAST(created_at AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS events,
    coalesce(CAST(sum(amount) AS DOUBLE), 0) AS total_volume,
    coalesce(CAST(sum(CASE WHEN type = 'pay_in' THEN amount END) AS DOUBLE), 0) AS pay_in_volume,
    coalesce(CAST(sum(CASE WHEN type = 'pay_out' THEN amount END) AS DOUBLE), 0) AS pay_out_volume,
    CAST(count_if(status = 'failed') AS BIGINT) AS failed_events
FROM clean_events GROUP BY 1, 2
