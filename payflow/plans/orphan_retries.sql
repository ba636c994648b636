-- Clean retries whose original_event_id equals no clean event_id exactly.
SELECT retry_id, original_event_id, retry_attempt, retry_status, retry_time
FROM clean_retries r
WHERE NOT EXISTS (SELECT 1 FROM clean_events e WHERE e.event_id = r.original_event_id)
