-- Completion delay statistics per type and status, over events with both times.
SELECT type, status, CAST(count(*) AS BIGINT) AS events,
    CAST(sum(epoch_us(completed_at) - epoch_us(created_at)) AS DOUBLE) / count(*) / 3600000000.0 AS avg_delay_hours,
    min(epoch_us(completed_at) - epoch_us(created_at)) / 3600000000.0 AS min_delay_hours,
    max(epoch_us(completed_at) - epoch_us(created_at)) / 3600000000.0 AS max_delay_hours,
    CAST(count_if(completed_at < created_at) AS BIGINT) AS negative_delays
FROM clean_events WHERE completed_at IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2
