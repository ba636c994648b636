-- Clean retries joined to their clean event; orphan retries never appear.
SELECT r.retry_id, e.event_id, e.client_id, e.type, e.status AS event_status, r.retry_attempt, r.retry_status,
    r.retry_time, e.created_at
FROM clean_retries r JOIN clean_events e ON r.original_event_id = e.event_id
