-- Waits of retries since the one before (or the event's creation), per attempt and band of 15 minutes.
WITH w AS (
    SELECT r.*, epoch_us(retry_time) - epoch_us(coalesce(
        lag(retry_time) OVER (PARTITION BY original_event_id ORDER BY retry_time, retry_attempt, retry_id), e.created_at)) AS us
    FROM clean_retries r JOIN clean_events e ON e.event_id = r.original_event_id
)
SELECT retry_attempt, CAST(floor(us / 900000000.0) * 15 AS BIGINT) AS band_start_minutes, CAST(count(*) AS BIGINT) AS retries,
    CAST(sum(us) AS DOUBLE) / count(*) / 60000000.0 AS avg_latency_minutes, CAST(count_if(retry_status = 'success') AS BIGINT) AS successes,
    round(CAST(count_if(retry_status = 'success') AS DOUBLE) * 100 / count(*) * 100) / 100 AS success_rate
FROM w GROUP BY 1, 2
