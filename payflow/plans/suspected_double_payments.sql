-- Payments whose predecessor among alike ones was created at most 24 hours before.
WITH p AS (
    SELECT *, lag(event_id) OVER alike AS previous_event_id, lag(created_at) OVER alike AS previous_created_at
    FROM clean_events WHERE amount > 0 AND status <> 'failed'
    WINDOW alike AS (PARTITION BY client_id, type, amount, currency, origin_country, destination_country ORDER BY created_at, event_id)
)
SELECT event_id, previous_event_id, client_id, type, amount, currency,
    (epoch_us(created_at) - epoch_us(previous_created_at)) / 1000000.0 AS seconds_apart
FROM p WHERE created_at <= previous_created_at + INTERVAL 24 HOURS
