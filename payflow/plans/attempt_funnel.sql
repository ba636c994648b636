-- Per event type: events, failed, retried, reaching attempts 2 and 3, recovered.
WITH pe AS (
    SELECT original_event_id, max(retry_attempt) AS max_a, count_if(retry_status = 'success') AS s
    FROM clean_retries GROUP BY 1
)
SELECT e.type, CAST(count(*) AS BIGINT) AS events, CAST(count_if(e.status = 'failed') AS BIGINT) AS failed_events,
    CAST(count_if(pe.original_event_id IS NOT NULL) AS BIGINT) AS retried_events,
    CAST(count_if(pe.max_a >= 2) AS BIGINT) AS reached_attempt_2,
    CAST(count_if(pe.max_a >= 3) AS BIGINT) AS reached_attempt_3,
    CAST(count_if(pe.s > 0) AS BIGINT) AS recovered_events
FROM clean_events e LEFT JOIN pe ON e.event_id = pe.original_event_id
GROUP BY 1
