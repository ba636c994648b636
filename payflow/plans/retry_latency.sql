-- Hours from creation to the first retry and to the first successful retry, per retried event.
WITH pe AS (
    SELECT original_event_id, count(*) AS n, min(retry_time) AS first_t,
           min(CASE WHEN retry_status = 'success' THEN retry_time END) AS first_s
    FROM clean_retries GROUP BY 1
)
SELECT e.event_id, e.client_id, CAST(pe.n AS BIGINT) AS retries,
    (epoch_us(pe.first_t) - epoch_us(e.created_at)) / 3600000000.0 AS first_retry_hours,
    (epoch_us(pe.first_s) - epoch_us(e.created_at)) / 3600000000.0 AS first_success_hours
FROM clean_events e JOIN pe ON e.event_id = pe.original_event_id
