-- One row per clean event with its client's attributes, delay and retry outcome.
WITH r AS (
    SELECT original_event_id, count(*) AS n, count_if(retry_status = 'success') AS ok,
        arg_max(retry_status, (retry_time, retry_id)) AS last_status
    FROM clean_retries GROUP BY 1
)
SELECT e.* EXCLUDE (ingested_at), c.client_name, coalesce(c.sector, 'unknown') AS sector, coalesce(c.contract_tier, 'unknown') AS contract_tier,
    (epoch_us(e.completed_at) - epoch_us(e.created_at)) / 3600000000.0 AS delay_hours, CAST(coalesce(r.n, 0) AS BIGINT) AS retries,
    r.last_status AS last_retry_status, e.status = 'failed' AND coalesce(r.ok, 0) > 0 AS recovered
FROM clean_events e LEFT JOIN clean_clients c ON c.client_id = e.client_id LEFT JOIN r ON r.original_event_id = e.event_id
