-- Created or processing events without completion, more than 24 hours older than the latest event.
WITH ref AS (SELECT max(created_at) AS t FROM clean_events)
SELECT event_id, client_id, status, created_at,
    (epoch_us((SELECT t FROM ref)) - epoch_us(created_at)) / 3600000000.0 AS age_hours
FROM clean_events
WHERE status IN ('created', 'processing') AND completed_at IS NULL
  AND (epoch_us((SELECT t FROM ref)) - epoch_us(created_at)) / 3600000000.0 > 24
