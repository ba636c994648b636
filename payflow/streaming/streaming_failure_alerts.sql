-- Clients with five or more failed events in a 15-minute tumbling window of creation time.
SELECT client_id, time_bucket(INTERVAL 15 MINUTE, created_at) AS window_start,
    time_bucket(INTERVAL 15 MINUTE, created_at) + INTERVAL 15 MINUTE AS window_end,
    CAST(count(*) AS BIGINT) AS events, CAST(count_if(status = 'failed') AS BIGINT) AS failed_events
FROM clean_events
GROUP BY 1, 2, 3
HAVING count_if(status = 'failed') >= 5
