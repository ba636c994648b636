-- Clean events completed before they were created, with the (negative) delay in hours.
SELECT event_id, client_id, created_at, completed_at,
       (epoch_us(completed_at) - epoch_us(created_at)) / 3600000000.0 AS delay_hours
FROM clean_events
WHERE completed_at < created_at
