-- First and last event, active days and days from sign-up to first event, per active clean client.
SELECT c.client_id, min(e.created_at) AS first_event_at, max(e.created_at) AS last_event_at,
    CAST(count(DISTINCT CAST(e.created_at AS DATE)) AS BIGINT) AS active_days,
    CAST(CAST(min(e.created_at) AS DATE) - CAST(any_value(c.sign_up_date) AS DATE) AS INTEGER) AS days_to_first_event
FROM clean_clients c JOIN clean_events e ON c.client_id = e.client_id
GROUP BY c.client_id
