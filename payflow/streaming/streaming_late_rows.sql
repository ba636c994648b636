-- Raw event rows created over an hour before the latest creation time ingested strictly earlier.
WITH g AS (
    SELECT ingested_at, max(created_at_ts) AS m FROM parsed_events GROUP BY 1
), p AS (
    SELECT ingested_at, max(m) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress FROM g
)
SELECT e.event_id, e.created_at_ts AS created_at, e.ingested_at,
    (epoch_us(p.progress) - epoch_us(e.created_at_ts)) / 3600000000.0 AS behind_hours
FROM parsed_events e JOIN p ON e.ingested_at = p.ingested_at
WHERE (epoch_us(p.progress) - epoch_us(e.created_at_ts)) / 3600000000.0 > 1
