-- Events and volume per ISO week (Monday start) with the change from the calendar week before.
WITH w AS (
    SELECT CAST(date_trunc('week', created_at) AS DATE) AS week_start, CAST(count(*) AS BIGINT) AS events,
        coalesce(CAST(sum(amount) AS DOUBLE), 0) AS total_volume
    FROM clean_events GROUP BY 1
)
SELECT a.week_start, a.events, a.total_volume,
    (a.events - p.events) * 100.0 / nullif(p.events, 0) AS events_change_pct,
    (a.total_volume - p.total_volume) * 100.0 / nullif(p.total_volume, 0) AS volume_change_pct
FROM w a LEFT JOIN w p ON p.week_start = a.week_start - 7
