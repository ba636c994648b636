-- Hours (20+ events) whose failed share is over twice that of the preceding 168 hours.
WITH h AS (
    SELECT date_trunc('hour', created_at) AS timestamp, count(*) AS events, count_if(status = 'failed') AS failed
    FROM clean_events GROUP BY 1
), b AS (
    SELECT a.timestamp, any_value(a.events) AS events, any_value(a.failed) AS failed,
        CAST(sum(p.failed) AS DOUBLE) / nullif(sum(p.events), 0) AS baseline_rate
    FROM h a LEFT JOIN h p ON p.timestamp >= a.timestamp - INTERVAL 168 HOUR AND p.timestamp < a.timestamp
    GROUP BY a.timestamp
)
SELECT timestamp, CAST(events AS BIGINT) AS events, CAST(failed AS BIGINT) AS failed,
    CAST(failed AS DOUBLE) / events AS hour_rate, baseline_rate
FROM b
WHERE events >= 20 AND baseline_rate IS NOT NULL AND CAST(failed AS DOUBLE) / events > 2 * baseline_rate
