-- Completed payments that also have a successful retry.
WITH pe AS (
    SELECT original_event_id, count(*) AS n, min(retry_time) AS first_s
    FROM clean_retries WHERE retry_status = 'success' GROUP BY 1
)
SELECT e.event_id, e.client_id, e.amount, e.currency, CAST(pe.n AS BIGINT) AS successful_retries, pe.first_s AS first_success_time
FROM clean_events e JOIN pe ON e.event_id = pe.original_event_id
WHERE e.status = 'completed'
