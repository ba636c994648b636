-- Clean events whose stripped client_id equals no clean client_id exactly.
SELECT event_id, client_id, created_at, amount, status
FROM clean_events e
WHERE NOT EXISTS (SELECT 1 FROM clean_clients c WHERE c.client_id = e.client_id)
