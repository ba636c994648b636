-- Unrounded mean completion delay per UTC creation hour.
SELECT date_trunc('hour', created_at) AS timestamp,
    CAST(sum(epoch_us(completed_at) - epoch_us(created_at)) AS DOUBLE)
        / nullif(count(epoch_us(completed_at) - epoch_us(created_at)), 0) / 3600000000.0 AS avg_delay_hours
FROM clean_events GROUP BY 1
