-- The three clients moving the most money each UTC day.
WITH d AS (
    SELECT client_id, CAST(created_at AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS events,
        coalesce(CAST(sum(amount) AS DOUBLE), 0) AS total_volume
    FROM clean_events GROUP BY 1, 2
), r AS (
    SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY total_volume DESC, client_id) AS rk FROM d
)
SELECT event_date, CAST(rk AS INTEGER) AS rank, client_id, total_volume, events FROM r WHERE rk <= 3
