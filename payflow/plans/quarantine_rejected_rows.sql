-- Every raw event and retry row that cleaning removes, with the first reason it fails.
WITH ev AS (
    SELECT event_id, row_number() OVER (
        PARTITION BY event_id
        ORDER BY created_at_ts ASC NULLS LAST, client_id ASC NULLS LAST, type ASC NULLS LAST,
                 amount ASC NULLS LAST, currency ASC NULLS LAST, status ASC NULLS LAST,
                 error_code ASC NULLS LAST, origin_country ASC NULLS LAST,
                 destination_country ASC NULLS LAST, completed_at ASC NULLS LAST,
                 ingested_at ASC NULLS LAST, created_at ASC NULLS LAST) AS rn
    FROM parsed_events
), rt AS (
    SELECT retry_id, row_number() OVER (
        PARTITION BY retry_id
        ORDER BY retry_time_ts ASC NULLS LAST, original_event_id ASC NULLS LAST,
                 retry_attempt ASC NULLS LAST, retry_status ASC NULLS LAST,
                 ingested_at ASC NULLS LAST, retry_time ASC NULLS LAST) AS rn
    FROM parsed_retries
)
SELECT 'events' AS table_name, event_id AS row_key, 'duplicate' AS reason FROM ev WHERE rn > 1
UNION ALL SELECT 'events', event_id, reject_reason FROM validated_events WHERE reject_reason IS NOT NULL
UNION ALL SELECT 'retries', retry_id, 'duplicate' FROM rt WHERE rn > 1
UNION ALL SELECT 'retries', retry_id, reject_reason FROM validated_retries WHERE reject_reason IS NOT NULL
