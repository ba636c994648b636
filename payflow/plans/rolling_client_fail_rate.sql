-- Per client and active day: events and failures over the trailing seven days.
WITH d AS (
    SELECT client_id, CAST(created_at AS DATE) AS event_date, count(*) AS n, count_if(status = 'failed') AS f
    FROM clean_events GROUP BY 1, 2
), w AS (
    SELECT a.client_id, a.event_date, CAST(sum(b.n) AS BIGINT) AS window_events, CAST(sum(b.f) AS BIGINT) AS window_failed
    FROM d a JOIN d b ON a.client_id = b.client_id AND b.event_date BETWEEN a.event_date - 6 AND a.event_date
    GROUP BY 1, 2
)
SELECT *, round(CAST(window_failed AS DOUBLE) * 100 / window_events * 100) / 100 AS window_fail_rate FROM w
