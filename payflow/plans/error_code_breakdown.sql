-- Failed events per clean error code: clients affected, retried and recovered events.
WITH pe AS (SELECT original_event_id, count_if(retry_status = 'success') AS s FROM clean_retries GROUP BY 1)
SELECT e.error_code, CAST(count(*) AS BIGINT) AS failed_events, CAST(count(DISTINCT e.client_id) AS BIGINT) AS clients,
    CAST(count_if(pe.original_event_id IS NOT NULL) AS BIGINT) AS retried_events,
    CAST(count_if(pe.s > 0) AS BIGINT) AS recovered_events,
    round(CAST(count_if(pe.s > 0) AS DOUBLE) * 100 / count(*) * 100) / 100 AS recovery_rate
FROM clean_events e LEFT JOIN pe ON e.event_id = pe.original_event_id
WHERE e.status = 'failed'
GROUP BY 1
