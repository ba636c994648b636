-- Payments above the client's mean plus three sample deviations (clients with 10+ amounts).
WITH s AS (
    SELECT client_id, count(*) AS n, CAST(avg(amount) AS DOUBLE) AS client_mean, stddev_samp(CAST(amount AS DOUBLE)) AS client_sd
    FROM clean_events WHERE amount IS NOT NULL GROUP BY 1
)
SELECT e.event_id, e.client_id, e.amount, s.client_mean, s.client_sd
FROM clean_events e JOIN s ON e.client_id = s.client_id
WHERE s.n >= 10 AND e.amount IS NOT NULL AND CAST(e.amount AS DOUBLE) > s.client_mean + 3 * s.client_sd
